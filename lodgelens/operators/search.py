"""Free-text search over listings using TF-IDF cosine similarity."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from lodgelens.concurrency import map_concurrently
from lodgelens.operators.analyzers import Analyzer
from lodgelens.operators.catalogue import (
    MIN_COMMENTS,
    exceeds_min_comments,
    searchable_text,
)
from lodgelens.operators.cosine import rank_matches, with_vectors
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ranking import round_score, top_k
from lodgelens.operators.requests import (
    join_answers_to_requests,
    filter_requests_with_positive_k,
)
from lodgelens.operators.telling_terms import pruned_matches
from lodgelens.operators.tfidf import LOG2, SMOOTH, Index, WeightingScheme, l2_normalize
from lodgelens.workspace import materialize

# Maps the method names shown on the site to their weighting schemes.
SEARCH_METHODS = {"Generate Similar": LOG2, "Cosine Similarity": SMOOTH}
DEFAULT_METHOD = "Generate Similar"

# Each comment threshold defines its own corpus, which adds an array element to every term and
# listing, so limit the number of thresholds searched per pass.
THRESHOLDS_PER_PASS = 128

# Maximum number of query terms to push down to index scans as an IN filter. Larger sets are
# filtered by the join alone.
NAMED_TERMS = 100

ANSWER_SCHEMA = "request_id long, rank int, listing_no long, similarity double"


class Corpora(NamedTuple):
    """Nested corpora 0, 1, ... that share one `postings` table (`listing_no`, `term`, `weight`).

    `listings` has a `scales` array and `terms` has `idfs` and `factors` arrays, each with one
    element per corpus that contains the row. Within a corpus, a term's effective weight in a
    listing is the product of its `weight`, its factor and the listing's scale.
    """

    listings: DataFrame
    terms: DataFrame
    postings: DataFrame

    @classmethod
    def of_index(cls, index: Index) -> "Corpora":
        """Wrap an index as a single corpus."""
        ones = array(lit(1.0))
        return cls(
            index.documents.withColumn("scales", ones),
            index.vocabulary.select(
                "term", array("idf").alias("idfs"), ones.alias("factors")
            ),
            index.weights.select("listing_no", "term", "weight"),
        )

    @classmethod
    def above(
        cls, thresholds: list[int], tf_df: DataFrame, scheme: WeightingScheme
    ) -> "Corpora":
        """Build one corpus per `comments_count` threshold, given in ascending order.

        `tf_df` holds materialized term frequencies, plus one null-term marker row per listing.
        """
        passed = F.filter(
            lit(thresholds), lambda threshold: col("comments_count") > threshold
        )
        tf_df = tf_df.where(exceeds_min_comments(thresholds[0])).withColumn(
            "level", size(passed)
        )
        documents = tf_df.where(col("term").isNull()).select("listing_no", "level")
        postings = tf_df.where(col("term").isNotNull())
        non_empty_docs = postings.select("listing_no", "level").distinct()
        corpus_docs = documents if scheme.counts_empty_documents else non_empty_docs
        level_counts = corpus_docs.groupBy("level").count().collect()
        sizes = [
            sum(n for level, n in level_counts if level > c)
            for c in range(len(thresholds))
        ]

        def idf(corpus: Column) -> Column:
            doc_counts = F.filter("levels", lambda entry: entry["level"] > corpus)[
                "count"
            ]
            doc_freq = aggregate(
                doc_counts, lit(0).cast("long"), lambda acc, x: acc + x
            )
            return scheme.idf(doc_freq, lit(sizes)[corpus])

        corpus_ids = sequence(lit(0), col("level") - 1)
        terms = materialize(
            postings.groupBy("term", "level")
            .count()
            .groupBy("term")
            .agg(collect_list(struct("level", "count")), F.max("level"))
            .toDF("term", "levels", "level")
            .select("term", transform(corpus_ids, idf).alias("idfs"))
        )
        exploded_idfs = posexplode(F.slice("idfs", 1, col("level"))).alias(
            "corpus", "idf"
        )
        norms = (
            join_skewed(postings, terms, "term")
            .select("listing_no", "tf", exploded_idfs)
            .groupBy("listing_no", "corpus")
            .agg(sqrt(F.sum(F.pow(col("tf") * col("idf"), 2))).alias("length"))
            .groupBy("listing_no")
            .agg(sort_array(collect_list(struct("corpus", "length")))["length"])
            .toDF("listing_no", "lengths")
        )
        scales = transform(
            corpus_ids, lambda c: zeroifnull(try_divide(lit(1.0), get("lengths", c)))
        )
        return cls(
            documents.join(norms, "listing_no", "left").select(
                "listing_no", scales.alias("scales")
            ),
            terms.withColumn("factors", col("idfs")),
            postings.select(
                "listing_no", "term", col("tf").cast("double").alias("weight")
            ),
        )

    def narrowed_to(self, query_terms: DataFrame) -> "Corpora":
        """Filter to the terms in `query_terms`, if there are few enough for an IN filter."""
        terms = [
            row.term
            for row in query_terms.select("term").distinct().take(NAMED_TERMS + 1)
        ]
        if len(terms) > NAMED_TERMS:
            return self
        is_used = col("term").isin(terms)
        return self._replace(
            terms=self.terms.where(is_used), postings=self.postings.where(is_used)
        )


def build_listing_vectors(index: Index) -> DataFrame:
    """Group the index weights by listing and materialize them for reuse across searches."""
    if index.unscaled is not None:
        return materialize(index.vectors().withColumn("scales", array(lit(1.0))))
    corpus = Corpora.of_index(index)
    return materialize(with_vectors(corpus.listings, corpus.postings, "listing_no"))


def search(
    requests: DataFrame,
    index: Index,
    analyzer: Analyzer,
    vectors: DataFrame | None = None,
) -> DataFrame:
    """Return the top-k listings for each request, in `ANSWER_SCHEMA`.

    `requests` has a unique `request_id`, `query_text` and the number of results `k`. Results are
    padded with listings that share no term with the query, lowest `listing_no` first. When
    searching an index repeatedly, pass `vectors` from `build_listing_vectors` to avoid rebuilding
    them.
    """
    requests = requests.withColumn("corpus", lit(0))

    def get_full_vectors() -> DataFrame:
        return build_listing_vectors(index) if vectors is None else vectors

    return _search(requests, Corpora.of_index(index), analyzer, get_full_vectors)


def search_with_settings(
    requests: DataFrame,
    listings: DataFrame,
    get_analyzer: Callable[[WeightingScheme], Analyzer],
) -> DataFrame:
    """Run distinct requests, each with its own `search_method`, `min_comments` and `num_results`.

    `listings` must be null-filled and classified, but not yet filtered by comment count. They are
    analyzed once per method, regardless of how many thresholds are requested.
    """
    defaults = {"search_method": DEFAULT_METHOD, "min_comments": MIN_COMMENTS}
    requests = materialize(filter_requests_with_positive_k(requests).fillna(defaults))
    texts = listings.select(
        "listing_no", "comments_count", searchable_text().alias("text")
    )

    def run_method(method: str) -> list[DataFrame]:
        method_df = requests.where(col("search_method") == method)
        scheme = SEARCH_METHODS[method]
        analyzer = get_analyzer(scheme)
        tf_df = None
        answers = []
        for thresholds in _paginate_thresholds(method_df):
            if tf_df is None:
                searchable = texts.where(exceeds_min_comments(thresholds[0]))
                tf_df = materialize(analyzer.postings(searchable, mark_texts=True))
            corpus = (array_position(lit(thresholds), col("min_comments")) - 1).cast(
                "int"
            )
            batch_df = method_df.where(corpus >= 0).withColumn("corpus", corpus)
            answers.append(
                _search(batch_df, Corpora.above(thresholds, tf_df, scheme), analyzer)
            )
        return answers

    spark = requests.sparkSession
    answers = chain.from_iterable(map_concurrently(spark, run_method, SEARCH_METHODS))
    return reduce(
        DataFrame.unionByName,
        answers,
        spark.createDataFrame([], ANSWER_SCHEMA).limit(0),
    )


def _search(
    requests: DataFrame,
    corpora: Corpora,
    analyzer: Analyzer,
    get_full_vectors: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run each request against the corpus given in its `corpus` column.

    Queries are deduplicated, and postings are filtered to the query terms. For small batches the
    filter is pushed down, so an index sorted by term skips the other postings. Large batches use
    most terms anyway, so they call `get_full_vectors` instead if it is provided.
    """
    text = coalesce("query_text", lit(""))
    fingerprint = unhex(sha2(concat_ws(":", "corpus", text), 256))
    requests = requests.withColumns({"text": text, "query": fingerprint})
    queries = materialize(
        requests.groupBy("query", "corpus", "text").agg(F.max("k").alias("k"))
    )
    n_queries, max_k = queries.agg(count("*"), zeroifnull(F.max("k"))).first()
    query_terms = analyzer.postings(queries.drop("k"))
    if n_queries <= NAMED_TERMS:
        corpora = corpora.narrowed_to(query_terms)

    idf, factor = (get(name, col("corpus")) for name in ("idfs", "factors"))
    tfidf = join_skewed(query_terms, corpora.terms, "term").where(idf > 0)
    tfidf = tfidf.select(
        "query", "term", (col("tf") * idf).alias("weight"), factor.alias("by")
    )
    tfidf = l2_normalize(tfidf, "query").withColumn("weight", col("weight") * col("by"))
    query_vectors = materialize(with_vectors(queries.drop("text"), tfidf, "query"))

    if get_full_vectors and n_queries > NAMED_TERMS:
        vectors = get_full_vectors()
    else:
        distinct_terms = query_vectors.select(explode("terms").alias("term")).distinct()
        matched_postings = join_skewed(
            corpora.postings, distinct_terms, "term", "left_semi"
        )
        vectors = materialize(
            with_vectors(corpora.listings, matched_postings, "listing_no")
        )
    has_terms = size("terms") > 0
    unmatched = vectors.where(~has_terms).withColumn("level", size("scales"))
    padding = top_k(unmatched, ["level"], ["listing_no"], max_k).select(
        *vectors.columns
    )
    candidates = vectors.where(has_terms).union(padding)

    matches = pruned_matches(query_vectors, candidates, n_queries * vectors.count())
    return join_answers_to_requests(
        requests, rank_matches(matches, max_k), "query"
    ).drop("query")


def _paginate_thresholds(requests: DataFrame) -> Iterator[list[int]]:
    """Yield the distinct `min_comments` values in ascending order, one bounded page at a time."""
    remaining = thresholds = requests.select("min_comments").distinct()
    while page := remaining.orderBy("min_comments").take(THRESHOLDS_PER_PASS):
        yield [row.min_comments for row in page]
        if len(page) < THRESHOLDS_PER_PASS:
            return
        remaining = thresholds.where(col("min_comments") > page[-1].min_comments)


def add_answer_details(
    answers: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """Join the given listing columns onto the answers, placing them before `similarity`."""
    enriched = join_skewed(
        answers, listings.select("listing_no", *columns), "listing_no", "left"
    )
    return enriched.select("request_id", "rank", "listing_no", *columns, "similarity")


def compute_method_agreement(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each request's hit count per `scheme`, their overlap and whether the top hit agrees."""
    ranks = (
        answers.where(round_score("similarity") > 0)
        .groupBy("request_id", "listing_no")
        .pivot("scheme", [SMOOTH.name, LOG2.name])
        .min("rank")
    )
    is_top_in_both = (col("smooth") == 1) & (col("log2") == 1)
    return (
        ranks.unionByName(requests.select("request_id"), allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            count("smooth").cast("int").alias("smooth_hits"),
            count("log2").cast("int").alias("log2_hits"),
            count(col("smooth") + col("log2")).cast("int").alias("shared_hits"),
            (count_if(is_top_in_both) > 0).alias("same_first"),
        )
    )


def find_unknown_terms(
    requests: DataFrame, texts: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return the query terms that do not occur in `texts`. `requests` counts the requests that
    use each term, and `dead_requests` counts those that contain only out-of-vocabulary terms.
    """
    vocabulary = (
        analyzer.postings(texts).select("term", lit(True).alias("known")).distinct()
    )
    queries = requests.groupBy(col("query_text").alias("text")).agg(
        F.min("request_id").alias("query"), count("*").alias("requests")
    )
    terms = join_skewed(analyzer.postings(queries), vocabulary, "term", "left")
    has_no_known_terms = count("known").over(Window.partitionBy("query")) == 0
    return (
        terms.withColumn("dead", when(has_no_known_terms, col("requests")).otherwise(0))
        .where(col("known").isNull())
        .groupBy("term")
        .agg(F.sum("requests").alias("requests"), F.sum("dead").alias("dead_requests"))
    )
