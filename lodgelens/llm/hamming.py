"""Link all 64-bit fingerprints within a Hamming distance without an all-pairs comparison.

When split into b blocks, two fingerprints that differ in at most d bits match on at least b - d
blocks. Each fingerprint is therefore bucketed once per combination of b - d blocks, and only
fingerprints in the same bucket are compared (Manku, Jain and Das Sarma, "Detecting Near-Duplicates
for Web Crawling", 2007).
"""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

FINGERPRINT_BITS = 64

# Bucket keys are sized so a fingerprint is expected to collide with at most this many unrelated ones.
EXPECTED_RANDOM_NEIGHBOURS = 4
# Buckets up to this size are self-joined. Larger ones are treated as clusters of near duplicates.
MAX_SELF_JOIN_BUCKET_SIZE = 16
# Large buckets are split into slices of about this size, and a task processes two at a time.
SLICE_FINGERPRINTS = 2048


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` match under at least one.

    Larger inputs use more blocks and therefore longer keys: at distance 4, keys have 12 bits for up
    to 16,000 fingerprints, 20 for up to 4 million and 32 for up to 17 billion. The key length does
    not affect which fingerprints are linked.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS // 4 - 1} bits."
        )
    for n_blocks in range(max_distance + 1, FINGERPRINT_BITS + 1):
        boundaries = [FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)]
        blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        masks = [
            sum(subset) for subset in combinations(blocks, n_blocks - max_distance)
        ]
        if n_fingerprints <= EXPECTED_RANDOM_NEIGHBOURS << min(
            mask.bit_count() for mask in masks
        ):
            break
    return masks


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct values of a materialized `fingerprint` column.

    Every edge has a Hamming distance of at most `max_distance`, and any two fingerprints within
    that distance are connected. In large buckets they may be connected by a path rather than a
    direct edge.
    """
    masks = np.array(block_masks(max_distance, fingerprints.count()), np.uint64).view(
        np.int64
    )
    bucketed_df = fingerprints.select(
        "fingerprint", explode(lit(masks)).alias("mask")
    ).select(
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
        "fingerprint",
    )
    bucket_sizes_df = (
        bucketed_df.groupBy("bucket")
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )
    candidates_df = materialize(join_skewed(bucketed_df, bucket_sizes_df, "bucket"))

    small_buckets_df = candidates_df.where(
        col("size") <= MAX_SELF_JOIN_BUCKET_SIZE
    ).select("bucket", "fingerprint")
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    small_bucket_edges_df = (
        small_buckets_df.toDF("bucket", "a")
        .join(small_buckets_df.toDF("bucket", "b"), "bucket")
        .where((col("a") < col("b")) & (distance <= max_distance))
        .select("a", "b")
    )
    large_bucket_edges_df = _link_large_buckets(
        candidates_df.where(col("size") > MAX_SELF_JOIN_BUCKET_SIZE), max_distance
    )
    return small_bucket_edges_df.union(large_bucket_edges_df).distinct()


def _link_large_buckets(large_buckets_df: DataFrame, max_distance: int) -> DataFrame:
    """Emit a spanning forest for each pair of slices in a bucket, keeping group sizes bounded."""
    n_slices = ceil(col("size") / SLICE_FINGERPRINTS)
    slice_id = pmod(xxhash64("fingerprint"), n_slices)
    slice_pairs_df = (
        large_buckets_df.select(
            "*", explode(sequence(lit(0), n_slices - 1)).alias("other")
        )
        .where((col("other") != slice_id) | (n_slices == 1))
        .select(
            "bucket",
            least(slice_id, "other").alias("low"),
            greatest(slice_id, "other").alias("high"),
            "fingerprint",
        )
    )
    return slice_pairs_df.groupBy("bucket", "low", "high").applyInArrow(
        lambda group: _build_spanning_forest(
            group["fingerprint"].to_numpy(), max_distance
        ),
        "a long, b long",
    )


def _build_spanning_forest(fingerprints: np.ndarray, max_distance: int) -> pa.Table:
    """Build a spanning forest by graph traversal, comparing only against unvisited fingerprints."""
    unvisited = np.sort(fingerprints.view(np.uint64))
    edges, frontier = [], []
    while len(unvisited):
        if frontier:
            current = frontier.pop()
        else:
            current, unvisited = unvisited[0], unvisited[1:]
        is_neighbour = np.bitwise_count(unvisited ^ current) <= max_distance
        edges += [(current, neighbour) for neighbour in unvisited[is_neighbour]]
        frontier.extend(unvisited[is_neighbour])
        unvisited = unvisited[~is_neighbour]
    endpoints = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.table({"a": endpoints.min(axis=1), "b": endpoints.max(axis=1)})
