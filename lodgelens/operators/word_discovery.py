"""Discover out-of-vocabulary compound words in a corpus.

Part of the lexicon is held out and the corpus is segmented with the rest. Bigrams that match a
held-out word serve as positive examples for a logistic regression, which learns to distinguish
words from chance co-occurrences using count-based features. The model then scores the bigrams
produced with the full lexicon. Each subsequent pass adds the words discovered so far to the
lexicon, so that longer words can be built from shorter ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count_if,
    inline_outer,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    pmod,
    regexp_count,
    substring_index,
    xxhash64,
)

from lodgelens.operators.joins import join_skewed
from lodgelens.operators.segmentation import (
    MAX_SYLLABLES,
    Segmenter,
    cut_pieces,
    apply_in_slices,
)
from lodgelens.workspace import materialize

HOLDOUT_ONE_IN = 4
MIN_PROBABILITY = 0.6
NUM_PASSES = 2

# Minimum count and lift (observed / expected frequency) for a bigram to be a candidate.
MIN_OCCURRENCES = 3
MIN_LIFT = 2

# Only alphabetic tokens form bigrams.
_TOKEN_PATTERN = r"^\p{L}+(?:_\p{L}+)*$"

_FEATURE_COLUMNS = ["frequency", "of_left", "of_right", "association"]


def discover_words(
    texts: DataFrame, lexicon: DataFrame, num_passes: int = NUM_PASSES
) -> DataFrame:
    """Return the out-of-vocabulary words in `text` as `word`, `occurrences` and `probability`.

    `occurrences` is the word's token count over all texts, segmented with the lexicon plus the
    discovered words. Texts are deduplicated for training. The result is empty unless the training
    data contains both classes.
    """
    corpus = materialize(
        texts.select("text").distinct().select(lower("text").alias("text"))
    )
    lexicon = lexicon.select("word")
    known_words = lexicon.distinct().withColumn("label", lit(1.0))
    train_lexicon = lexicon.where(pmod(xxhash64("word"), lit(HOLDOUT_ONE_IN)) != 0)

    train_df = materialize(
        _build_bigram_features(corpus, train_lexicon)
        .join(known_words, "word", "left")
        .fillna(0.0, "label")
    )
    empty_df = train_df.select(
        "word", "occurrences", lit(0.0).alias("probability")
    ).limit(0)
    if train_df.select("label").distinct().count() < 2:
        return empty_df
    model = _WordClassifier(train_df)

    discovered = empty_df.drop("occurrences")
    for _ in range(num_passes):
        bigrams = _build_bigram_features(
            corpus, lexicon.union(discovered.select("word"))
        )
        new_words = model.likely_words(bigrams.join(known_words, "word", "left_anti"))
        discovered = materialize(discovered.union(new_words.drop("occurrences")))

    # Drop intermediate words that rarely occur outside a longer compound.
    discovered = discovered.groupBy("word").agg(
        F.max("probability").alias("probability")
    )
    discovered = _count_used_words(corpus, lexicon, discovered).where(
        col("occurrences") >= MIN_OCCURRENCES
    )
    return _count_used_words(
        texts, lexicon, materialize(discovered.drop("occurrences"))
    )


def compute_recall_by_word(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the recall of a segmentation against a reference for each compound in `words`.

    `texts` contains `text`, the reference segmentation `listed` and the predicted segmentation
    `learned`. The result has `word`, `occurrences` (count in the reference), `recovered` (how many
    of those are also a single token in the prediction) and `recall`.
    """
    compare_udf = arrow_udf(
        _compare_compound_tokens, "array<struct<word: string, recovered: boolean>>"
    )
    return (
        texts.select(inline_outer(compare_udf("text", "listed", "learned")))
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"), count_if("recovered").alias("recovered")
        )
        .join(words, "word", "left_semi")
        .withColumn("recall", col("recovered") / col("occurrences"))
    )


def _compare_compound_tokens(
    texts: pa.Array, listed: pa.Array, learned: pa.Array
) -> pa.Array:
    def compare_row(
        text: str, reference: str, predicted: str
    ) -> list[tuple[str, bool]]:
        # Segmentation only replaces spaces with underscores, so offsets match in all three strings.
        unsegmented = " ".join(cut_pieces(text))
        predicted = f" {predicted} "
        start = 0
        compounds = []
        for token in reference.split(" "):
            if " " in unsegmented[start : start + len(token)]:
                compounds.append(
                    (token.lower(), predicted.startswith(f" {token} ", start))
                )
            start += len(token) + 1
        return compounds

    def compare_batch(*columns: pa.Array) -> pa.Array:
        results = map(compare_row, *(column.to_pylist() for column in columns))
        token_type = pa.struct({"word": pa.string(), "recovered": pa.bool_()})
        return pa.array(results, pa.list_(token_type))

    return apply_in_slices(compare_batch, texts, listed, learned, share=1 / 4)


def _count_used_words(
    texts: DataFrame, lexicon: DataFrame, discovered: DataFrame
) -> DataFrame:
    """Segment with the extended lexicon and count `occurrences` of each discovered word used."""
    return (
        Segmenter(lexicon.union(discovered.select("word")))
        .count(texts, _count_compound_tokens)
        .select(lower("item").alias("word"), "occurrences")
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
        .join(discovered, "word")
    )


def _count_compound_tokens(tokens: pa.ListArray) -> pa.StructArray:
    """Count the occurrences of each token that contains an underscore."""
    vocabulary = tokens.values.dictionary
    counts = np.bincount(tokens.values.indices.to_numpy())
    value_counts = pa.StructArray.from_arrays(
        [vocabulary, counts], ["values", "counts"]
    )
    return value_counts.filter(pc.match_substring(vocabulary, "_"))


def _count_bigrams(tokens: pa.ListArray) -> pa.StructArray:
    """Count bigrams, each formatted as two space-separated tokens.

    An empty side is a wildcard, so such an entry holds the marginal count of the other token.
    """
    vocabulary = tokens.values.dictionary
    token_ids = tokens.values.indices.to_numpy().astype(np.int64)
    is_alpha = pc.match_substring_regex(vocabulary, _TOKEN_PATTERN).to_numpy(
        zero_copy_only=False
    )[token_ids]
    is_same_text = np.diff(pc.list_parent_indices(tokens).to_numpy()) == 0
    positions = np.flatnonzero(is_alpha[:-1] & is_alpha[1:] & is_same_text)
    vocabulary = pa.concat_arrays([pa.array([""]), vocabulary])
    left = (token_ids[positions] + 1) * len(vocabulary)
    right = token_ids[positions + 1] + 1
    bigram_ids, counts = np.unique(
        np.concatenate([left + right, left, right]), return_counts=True
    )
    bigrams = pc.binary_join_element_wise(
        *map(vocabulary.take, np.divmod(bigram_ids, len(vocabulary))), " "
    )
    return pa.StructArray.from_arrays([bigrams, counts], ["values", "counts"])


def _build_bigram_features(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each frequent bigram as a candidate `word` with its classifier features."""
    count = col("occurrences")
    is_marginal = (col("left") == "") | (col("right") == "")
    bigrams = materialize(
        Segmenter(lexicon)
        .count(corpus, _count_bigrams)
        .where((count >= MIN_OCCURRENCES) | col("item").endswith(" "))
        .select(
            substring_index("item", " ", 1).alias("left"),
            substring_index("item", " ", -1).alias("right"),
            count,
        )
    )
    candidates = (
        bigrams.where(~is_marginal)
        .withColumn("word", concat_ws("_", "left", "right"))
        .where(_count_syllables("word") <= MAX_SYLLABLES)
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        marginals = bigrams.where(col(other_side) == "").select(
            side, count.alias(f"{side}_total")
        )
        candidates = join_skewed(candidates, marginals, side)
    prob_given_left = count / col("left_total")
    prob_given_right = count / col("right_total")
    joint_prob = count / (
        bigrams.where(col("right") == "").agg(F.sum(count)).scalar() + 1
    )
    lift = prob_given_left * prob_given_right / joint_prob
    return candidates.where(lift >= MIN_LIFT).select(
        "word",
        "occurrences",
        log(count).alias("frequency"),
        log(prob_given_left).alias("of_left"),
        log(prob_given_right).alias("of_right"),
        # Normalised pointwise mutual information.
        (log(lift) / -log(joint_prob)).alias("association"),
    )


def _count_syllables(column: str) -> Column:
    return regexp_count(column, lit("_")) + 1


class _WordClassifier:
    """Positive-unlabelled classifier that separates words from chance co-occurrences.

    Bigrams with `label` 0 include the undiscovered words, which scales all predicted probabilities
    down by a constant factor. That factor is estimated from the known words and divided out (Elkan
    and Noto, "Learning Classifiers from Only Positive and Unlabeled Data", 2008).
    """

    def __init__(self, train_df: DataFrame) -> None:
        self._features = VectorAssembler(
            inputCols=_FEATURE_COLUMNS, outputCol="features"
        )
        estimator = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4)
        self._regression = estimator.fit(self._features.transform(train_df))
        positive_scores = self._estimate(train_df.where(col("label") == 1))
        self._typical = positive_scores.agg(
            percentile_approx("probability", 0.5)
        ).first()[0]

    def likely_words(self, bigrams: DataFrame) -> DataFrame:
        calibrated_prob = least(col("probability") / self._typical, lit(1.0))
        predictions = self._estimate(bigrams).withColumn("probability", calibrated_prob)
        return predictions.where(col("probability") >= MIN_PROBABILITY)

    def _estimate(self, bigrams: DataFrame) -> DataFrame:
        predictions = self._regression.transform(self._features.transform(bigrams))
        probability = vector_to_array("probability")[1].alias("probability")
        return predictions.select("word", "occurrences", probability)
