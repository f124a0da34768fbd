"""Jobs that tokenise text and build the two search indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lodgelens.functions.reviews import split_label
from lodgelens.operators import analyzers, tfidf
from lodgelens.operators.catalogue import searchable_text
from lodgelens.operators.reviews import get_review_texts
from lodgelens.operators.segmentation import Segmenter
from lodgelens.operators.tfidf import LOG2, SMOOTH, WeightingScheme
from lodgelens.operators.word_discovery import discover_words, compute_recall_by_word
from lodgelens.plans.run import RunContext
from lodgelens.sources.tables import repartition_if_few_splits
from lodgelens.workspace import working_space

WEIGHT_COLUMNS = ("listing_no", "term", "weight")


def hotel_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each searchable listing's text from its description and its score tags."""
    catalogue = RunContext(spark, data_dir).catalogue
    return catalogue.select(
        "listing_no", "hotel_id", searchable_text().alias("content")
    )


def segment_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment every review body, merging the syllables of each lexicon word into one token."""
    run = RunContext(spark, data_dir)
    return run.segmenter.segment(get_review_texts(run.spread_reviews, "review_no"))


def statistical_word_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment all descriptions and reviews using the lexicon plus the words discovered in them.

    Each text is keyed by `source` and `text_no` (its listing or review number). The discovered
    words are written to `unlisted_words`.
    """
    run = RunContext(spark, data_dir, output_dir)
    discovered_words = unlisted_words(spark, data_dir, output_dir).select("word")
    return Segmenter(run.raw("compound_words").union(discovered_words)).segment(
        _get_all_texts(run)
    )


@working_space()
def unlisted_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the multi-syllable words that occur in the corpus but not in the lexicon."""
    run = RunContext(spark, data_dir, output_dir)
    return run.publish(
        "unlisted_words", discover_words(_get_all_texts(run), run.raw("compound_words"))
    )


def segmenter_holdout_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out 20% of the lexicon and measure the learned segmenter's recall on those words.

    The reviews are written to `holdout_segmentation`, segmented by both the full-lexicon segmenter
    and the learned one.
    """
    run = RunContext(spark, data_dir, output_dir)
    lexicon = run.raw("compound_words")
    is_holdout = split_label(key="word") == "test"
    train_lexicon = lexicon.where(~is_holdout)
    with working_space():
        learned_segmenter = Segmenter(
            train_lexicon.union(
                discover_words(_get_all_texts(run), train_lexicon).select("word")
            )
        )
        reviews = get_review_texts(run.spread_reviews, "review_no")
        for output_column, segmenter in (
            ("listed", run.segmenter),
            ("learned", learned_segmenter),
        ):
            segmented = segmenter.segment(reviews.withColumn("body", col("text")))
            reviews = segmented.drop("tokens", "compounds").withColumnsRenamed(
                {"body": "text", "segmented": output_column}
            )
        segmentations = run.publish("holdout_segmentation", reviews)
    return compute_recall_by_word(segmentations, lexicon.where(is_holdout))


def review_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and clean every review body, keeping only content words."""
    run = RunContext(spark, data_dir)
    return run.review_words.clean_texts(
        get_review_texts(run.spread_reviews, "review_no")
    )


def word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies of plain words for each searchable listing."""
    return _build_postings(RunContext(spark, data_dir), SMOOTH)


def segmented_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies of segmented words for each searchable listing."""
    return _build_postings(RunContext(spark, data_dir), LOG2)


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms of both indexes with their document frequency and IDF."""
    run = RunContext(spark, data_dir)
    return run.per_scheme(lambda scheme: run.build_index(scheme).vocabulary)


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corpus size, vocabulary size and postings volume for both indexes."""
    run = RunContext(spark, data_dir)
    return run.per_scheme(
        lambda scheme: tfidf.compute_postings_statistics(_build_postings(run, scheme))
    )


@working_space()
def tfidf_smooth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the plain-word index, weighted by smoothed TF-IDF."""
    run = RunContext(spark, data_dir, output_dir)
    return run.publish(
        "tfidf_smooth", run.build_index(SMOOTH).weights.select(*WEIGHT_COLUMNS)
    )


@working_space()
def tfidf_log2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the segmented-word index, weighted by base-2 TF-IDF."""
    run = RunContext(spark, data_dir, output_dir)
    return run.publish(
        "tfidf_log2", run.build_index(LOG2).weights.select(*WEIGHT_COLUMNS)
    )


def hotel_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten TF-IDF keywords for each listing."""
    return tfidf.extract_keywords(RunContext(spark, data_dir).build_index(LOG2))


def stop_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that each stop word removes in each of the three analyzers."""
    run = RunContext(spark, data_dir)
    return analyzers.count_stop_word_usage(
        run.raw("stop_words"),
        plain_removed=run.analyzer(SMOOTH).token_uses(run.listing_texts),
        segmented_removed=run.analyzer(LOG2).token_uses(run.listing_texts),
        review_removed=run.review_words.token_uses(
            get_review_texts(run.spread_reviews)
        ),
    )


def _build_postings(run: RunContext, scheme: WeightingScheme) -> DataFrame:
    return run.analyzer(scheme).postings(run.listing_texts)


def _get_all_texts(run: RunContext) -> DataFrame:
    descriptions = run.hotels.select(
        lit("description"), "listing_no", "hotel_description"
    )
    review_bodies = run.reviews.select(lit("review"), "review_no", "body")
    texts = descriptions.union(review_bodies).toDF("source", "text_no", "text")
    return repartition_if_few_splits(texts.dropna(subset="text"), "text_no")
