"""Exact and approximate nearest-neighbour search over listings, and competitor grouping."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    rint,
    xxhash64,
)

from lodgelens.operators.catalogue import get_first_listings
from lodgelens.operators.components import connected_components
from lodgelens.operators.cosine import (
    find_matches_within_blocks,
    find_pairwise_matches,
    find_query_matches,
    rank_matches,
    with_vectors,
)
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ranking import round_score, add_row_position, top_k
from lodgelens.operators.tfidf import Index
from lodgelens.workspace import materialize

NUM_NEIGHBOURS = 5

# Approximate search sorts the catalogue in several different orders and only compares listings
# within the same fixed-size block.
NUM_SORT_ORDERS = 4
LISTINGS_PER_BLOCK = 512

# Exponent applied to term weights when sampling sort keys; favours a listing's distinctive terms.
_KEY_SHARPNESS = 4


def find_nearest_listings(
    index: Index,
    anchors: DataFrame | None = None,
    k: int = NUM_NEIGHBOURS,
    keep_zeros: bool = True,
) -> DataFrame:
    """Return the exact `k` nearest neighbours of every listing, or only of those in `anchors`.

    The result has `listing_no`, `rank`, `similar_listing_no` and `similarity`. The cost is
    O(distinct anchors * distinct listings), whereas `find_approx_nearest_listings` is linear.

    Among listings with identical text, only the first `k + 1` can appear as neighbours. Later
    duplicates are not scored and instead reuse the neighbours of the last of those `k + 1`.
    """
    vectors = materialize(
        index.vectors(_vector_fingerprint().alias("text")).fillna({"text": ""})
    )
    with_cutoffs = join_skewed(
        vectors, _find_duplicate_cutoffs(vectors, k + 1), "text", "left"
    ).drop("text")
    query_mapping = with_cutoffs.select(
        "listing_no", least("listing_no", "last").alias("query")
    )
    candidates = with_cutoffs.where(
        least("listing_no", "last") == col("listing_no")
    ).drop("last")
    if anchors is not None:
        query_mapping = query_mapping.join(anchors, "listing_no", "left_semi")
    query_ids = query_mapping.select("query").distinct()
    # All-pairs search reuses each score for both listings, so it is cheaper when most are queried.
    if anchors is None or 2 * query_ids.count() > candidates.count():
        matches = find_pairwise_matches(candidates, k, keep_zeros)
    else:
        queries = candidates.withColumnRenamed("listing_no", "query").withColumn(
            "k", lit(k + 1)
        )
        queries = queries.join(query_ids, "query", "left_semi")
        matches = find_query_matches(queries, candidates, keep_zeros).withColumn(
            "k", lit(k)
        )
        matches = matches.where(col("query") != col("listing_no"))
    neighbours = rank_matches(matches, k).withColumnRenamed(
        "listing_no", "similar_listing_no"
    )
    return join_skewed(query_mapping, neighbours, "query").drop("query")


def _find_duplicate_cutoffs(vectors: DataFrame, n: int) -> DataFrame:
    """For each `text` shared by at least `n` listings, return the nth `listing_no` as `last`."""
    ranked = top_k(vectors.select("text", "listing_no"), ["text"], ["listing_no"], n)
    return materialize(ranked.where(col("rank") == n).drop("rank").toDF("text", "last"))


def find_hotel_neighbours(
    hotels: DataFrame, catalogue: DataFrame, index: Index
) -> DataFrame:
    """Return the neighbours of the first catalogue listing of each `hotel_id` in `hotels`."""
    hotel_ids = hotels.select("hotel_id").distinct()
    anchors = materialize(
        get_first_listings(catalogue, "hotel_id", "listing_no").join(
            hotel_ids, "hotel_id", "left_semi"
        )
    )
    return anchors.join(find_nearest_listings(index, anchors), "listing_no")


def find_approx_nearest_listings(
    index: Index,
    k: int = NUM_NEIGHBOURS,
    num_orders: int = NUM_SORT_ORDERS,
    block_listings: int = LISTINGS_PER_BLOCK,
) -> DataFrame:
    """Approximate `find_nearest_listings`: similarities are exact, but neighbours may be missed.

    Each sort order uses a weighted MinHash signature, which places listings with the same
    high-weight terms close together. The sorted rows are split into equal-sized blocks, so a
    common signature spans many blocks. More sort orders or larger blocks improve recall.
    """
    minhashes = array(*(_weighted_minhash(seed) for seed in range(num_orders)))
    signatures = array(
        *(
            F.slice(concat("samples", "samples"), offset + 1, num_orders)
            for offset in range(num_orders)
        )
    )
    vectors = materialize(_vectors(index, minhashes.alias("samples")).drop("corpus"))
    signature_rows = vectors.select(
        "listing_no", explode(signatures).alias("signature")
    )
    num_rows = vectors.count() * num_orders
    num_blocks = max(1, math.ceil(num_rows / block_listings))
    block_id = floor(col("position") * (num_blocks / max(num_rows, 1)))
    ordered = add_row_position(signature_rows, ["signature", "listing_no"])
    block_assignments = ordered.select("listing_no", block_id.alias("block")).distinct()
    blocked_vectors = vectors.join(block_assignments, "listing_no")
    matches = find_matches_within_blocks(blocked_vectors, num_blocks, k).dropDuplicates(
        ["query", "listing_no"]
    )
    return rank_matches(matches, k).toDF(
        "listing_no", "rank", "similar_listing_no", "similarity"
    )


def _vectors(index: Index, agg_expr: Column) -> DataFrame:
    return with_vectors(index.documents, index.weights, "listing_no", agg_expr)


def _vector_fingerprint() -> Column:
    """Aggregate a vector's terms and weights into an order-independent 128-bit hash."""
    quantized_weight = rint(col("weight") * 1e12)
    hashes = (
        bit_xor(xxhash64(lit(seed), "term", quantized_weight)) for seed in range(2)
    )
    return concat_ws(":", *hashes)


def _weighted_minhash(seed: int) -> Column:
    """Aggregate a vector into the hash of one sampled term; similar vectors tend to collide."""
    term_hash = xxhash64(lit(seed), "term")
    uniform = (pmod(term_hash, lit(1 << 30)) + 1) / (1 << 30)
    return min_by(term_hash, -log(uniform) / F.pow("weight", _KEY_SHARPNESS))


def add_neighbour_details(
    neighbours: DataFrame, catalogue: DataFrame, *columns: str
) -> DataFrame:
    """Add the neighbour's `columns` before `similarity`; select its id as `similar_hotel_id`."""
    renamed = catalogue.withColumnsRenamed(
        {"listing_no": "similar_listing_no", "hotel_id": "similar_hotel_id"}
    )
    details = renamed.select("similar_listing_no", *columns)
    leading_columns = [name for name in neighbours.columns if name != "similarity"]
    enriched = join_skewed(neighbours, details, "similar_listing_no", "left")
    return enriched.select(*leading_columns, *columns, "similarity")


def find_competitor_groups(catalogue: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Group listings into connected components of mutual neighbours with non-zero similarity."""
    endpoints = ("listing_no", "similar_listing_no")
    mutual_edges = materialize(
        neighbours.where(round_score("similarity") > 0)
        .groupBy(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .count()
        .where(col("count") == 2)
        .drop("count")
    )
    degrees = (
        mutual_edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .count()
    )
    components = materialize(connected_components(mutual_edges).join(degrees, "node"))
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    groups = join_skewed(components, component_sizes, "component").withColumnRenamed(
        "node", "listing_no"
    )
    return catalogue.join(groups, "listing_no", "left").select(
        "listing_no",
        coalesce("component", "listing_no").alias("group_no"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce("count", lit(0)).cast("int").alias("links"),
    )
