"""All-pairs cosine similarity search over listings, using prefix filtering.

With terms ordered from rare to common, a vector's tail of common terms can't make a pair similar
by itself if its L2 norm is below the threshold. So only the prefix of rare terms is joined
(Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    when,
)

from lodgelens.operators.cosine import (
    dot_product,
    find_matches_above_threshold,
    pack_vectors,
)
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ranking import SCORE_DECIMALS, round_score
from lodgelens.operators.tfidf import Index
from lodgelens.workspace import materialize

HIGH_SIMILARITY_THRESHOLD = 0.8

# Terms in the prefixes of more than this fraction of listings are excluded from the join, since
# tiled matching is faster for them. The resulting listing count is clamped to the bounds below.
FREQUENT_TERM_FRACTION = 0.005
CROWDED_AT_LEAST = 100
CROWDED_AT_MOST = 5000

# Budget of join output rows per listing; terms that would exceed it are also treated as frequent.
JOIN_PAIRS_PER_LISTING = 4

# Extend prefixes by this margin, so that pairs sharing only a term or two by chance are pruned
# before verification.
_PREFIX_MARGIN = 0.05


def find_similar_pairs(
    index: Index, threshold: float = HIGH_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs `listing_no` < `other_listing_no` with rounded `similarity` >= `threshold`.

    A listing is flagged `crowded` if its prefix contains a frequent term, as in a large group of
    duplicates. Pairs of two flagged listings come from the sharded index. All others come from the
    prefix join, which grows at most linearly with the catalogue. Neither path misses a pair.
    """
    floor = threshold - 10.0**-SCORE_DECIMALS
    if floor <= _PREFIX_MARGIN:
        raise ValueError(
            f"The threshold must be above {_PREFIX_MARGIN}, not {threshold}"
        )
    vectors = materialize(_with_prefixes(index, floor - _PREFIX_MARGIN))
    prefixes = vectors.select("listing_no", "tail", inline("prefix"))
    frequent_terms = _find_frequent_terms(prefixes, vectors.count())
    flagged_listings = materialize(
        join_skewed(prefixes, frequent_terms, "term", "left_semi")
        .select("listing_no", lit(True).alias("crowded"))
        .distinct()
    )
    rare_prefixes = join_skewed(prefixes, frequent_terms, "term", "left_anti")
    pairs = _verify(
        _candidates(rare_prefixes.join(flagged_listings, "listing_no", "left"), floor),
        vectors,
    )
    if not flagged_listings.isEmpty():
        flagged_vectors = vectors.join(
            flagged_listings, "listing_no", "left_semi"
        ).drop("prefix", "tail")
        pairs = pairs.unionByName(find_matches_above_threshold(flagged_vectors, floor))
    return pairs.where(round_score("similarity") >= threshold)


def _find_frequent_terms(prefixes: DataFrame, num_listings: int) -> DataFrame:
    """Return the prefix terms that exceed the frequency limit or the join's row budget."""
    max_frequency = min(
        max(num_listings * FREQUENT_TERM_FRACTION, CROWDED_AT_LEAST), CROWDED_AT_MOST
    )
    term_frequencies = materialize(
        prefixes.groupBy("term").agg(count("*").alias("uses"))
    )
    histogram = (
        term_frequencies.where(col("uses") <= max_frequency)
        .groupBy("uses")
        .count()
        .collect()
    )
    num_pairs = 0
    for frequency, num_terms in sorted(histogram):
        num_pairs += num_terms * math.comb(frequency, 2)
        if num_pairs > JOIN_PAIRS_PER_LISTING * num_listings:
            return term_frequencies.where(col("uses") >= frequency)
    return term_frequencies.where(col("uses") > max_frequency)


def _with_prefixes(index: Index, max_tail_norm: float) -> DataFrame:
    """Return packed vectors with their `prefix` and the L2 norm of the remaining `tail`."""
    weights = index.weights.join(index.vocabulary.select("term", "df"), "term")
    common_first_window = Window.partitionBy("listing_no").orderBy(desc("df"), "term")
    cumulative_norm = sqrt(F.sum(F.pow("weight", 2)).over(common_first_window))
    in_tail = col("length") <= max_tail_norm
    return pack_vectors(
        weights.withColumn("length", cumulative_norm),
        "listing_no",
        collect_list(when(~in_tail, struct("term", "weight"))).alias("prefix"),
        F.max(when(in_tail, col("length")).otherwise(0.0)).alias("tail"),
    )


def _candidates(prefixes: DataFrame, floor: float) -> DataFrame:
    """Return pairs whose upper bound (prefix dot product + larger tail norm) reaches `floor`."""
    other_prefixes = prefixes.withColumnsRenamed(
        {c: f"other_{c}" for c in prefixes.columns if c != "term"}
    )
    prefix_dot_product = F.sum(col("weight") * col("other_weight"))
    return (
        prefixes.join(other_prefixes, "term")
        .where(col("listing_no") < col("other_listing_no"))
        .where(col("crowded").isNull() | col("other_crowded").isNull())
        .groupBy("listing_no", "other_listing_no")
        .agg(
            (prefix_dot_product + F.max(greatest("tail", "other_tail"))).alias(
                "at_most"
            )
        )
        .where(col("at_most") >= floor)
    )


def _verify(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    vector_maps = vectors.select(
        "listing_no", map_from_arrays("terms", "weights").alias("vector")
    )
    vector_pairs = candidates.join(vector_maps, "listing_no").join(
        vector_maps.toDF("other_listing_no", "other_vector"), "other_listing_no"
    )
    similarity = dot_product(col("vector"), col("other_vector")).alias("similarity")
    return vector_pairs.select("listing_no", "other_listing_no", similarity)
