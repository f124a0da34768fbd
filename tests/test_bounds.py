"""Tests for exact nearest-neighbour search with upper-bound pruning."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.operators import bounds, cosine
from tests.support import assert_same_rows, track_scored_pairs, collect_tuples


def make_topic_vectors(
    rng: np.random.Generator, num_vectors: int, num_topics: int
) -> np.ndarray:
    """Generate unit vectors with five high-weight topic terms and random low-weight terms."""
    matrix = (
        rng.random((num_vectors, 200)) * (rng.random((num_vectors, 200)) < 0.1) / 10
    )
    for row, topic in zip(matrix, rng.integers(0, num_topics, num_vectors)):
        row[5 * topic : 5 * topic + 5] += rng.random(5) + [1, 0, 0, 0, 0]
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_listing_table(matrix: np.ndarray) -> pa.Table:
    terms = [[f"t{n}" for n in np.flatnonzero(row)] for row in matrix]
    weights = [row[row > 0] for row in matrix]
    return pa.table(
        {"listing_no": np.arange(len(matrix)), "terms": terms, "weights": weights}
    )


def brute_force_neighbours(matrix: np.ndarray, keep_zeros: bool) -> list[tuple]:
    rows = []
    for anchor, scores in enumerate(matrix @ matrix.T):
        ranked = np.argsort(-scores.round(6), kind="stable")
        nearest = ranked[(ranked != anchor) & (keep_zeros | (scores[ranked] > 0))][
            :5
        ].tolist()
        rows += [
            (anchor, rank, n, float(scores[n])) for rank, n in enumerate(nearest, 1)
        ]
    return rows


@pytest.mark.parametrize("keep_zeros", [False, True])
def test_prunes_most_pairs_without_losing_neighbours(spark, monkeypatch, keep_zeros):
    monkeypatch.setattr(cosine, "BOUNDED_FROM", 1)
    monkeypatch.setattr(cosine, "BLOCK_VECTORS", 300)
    matrix = make_topic_vectors(np.random.default_rng(1), 1500, 40)
    matrix[:3], matrix[3:12] = 0, matrix[20]
    scored_pairs = track_scored_pairs(spark, monkeypatch)
    matches = cosine.find_pairwise_matches(
        spark.createDataFrame(to_listing_table(matrix)), 5, keep_zeros
    )
    assert_same_rows(
        collect_tuples(cosine.rank_matches(matches, 5)),
        brute_force_neighbours(matrix, keep_zeros),
    )
    assert scored_pairs.value < 0.3 * len(matrix) ** 2


def test_listings_with_same_top_term_are_balanced_across_shards(spark):
    listings = spark.createDataFrame(
        to_listing_table(make_topic_vectors(np.random.default_rng(2), 2000, 1))
    )
    sizes = collect_tuples(
        cosine._assign_blocks_by_topic(listings, 4).groupBy("block").count()
    )
    assert sizes == [(block, pytest.approx(500, rel=0.15)) for block in range(4)]


@given(
    st.integers(0, 10_000),
    st.integers(1, 119),
    st.booleans(),
    st.sampled_from([1, 8, 30]),
)
@settings(deadline=None, database=None)
def test_exact_with_loose_bounds_duplicates_and_tiny_shards(
    seed, split_at, keep_zeros, pair_cost
):
    rng = np.random.default_rng(seed)
    matrix = make_topic_vectors(rng, 120, rng.integers(1, 8))
    matrix[rng.integers(0, 120, 15)], matrix[rng.integers(0, 120, 3)] = matrix[0], 0
    listings = to_listing_table(matrix).take(rng.permutation(120))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cosine, "_SINGLE_PAIR_COST", pair_cost)
        patch.setattr(bounds, "FOLDED_TERMS", rng.choice([0, 30, 512]))
        patch.setattr(bounds, "FOLDED_COLUMNS", rng.choice([1, 16, 256]))
        patch.setattr(bounds, "CHUNK_CELLS", rng.choice([500, 100_000]))
        patch.setattr(bounds, "_PAIRS_AT_ONCE", rng.choice([50, 100_000]))
        patch.setattr(bounds, "_GRACE", rng.choice([2, 32]))
        shards = []
        for part in (listings[:split_at], listings[split_at:]):
            encoded = cosine._dictionary_encode_terms(
                *part.sort_by("listing_no").to_batches()
            )
            shards.append(
                cosine._with_intra_shard_matches(pa.table(encoded), 5, keep_zeros)
            )
        tiles = [
            cosine._align_term_ids(*subset)
            for subset in (shards[:1], shards[1:], shards)
        ]
        matches = [
            m
            for tile in tiles
            for m in cosine._top_k_above_thresholds(tile, 5, keep_zeros)
        ]

    actual = pa.concat_tables(matches).to_pandas()
    actual["order"] = -actual["similarity"].round(6)
    actual = (
        actual.sort_values(["query", "order", "listing_no"]).groupby("query").head(5)
    )
    actual["rank"] = actual.groupby("query").cumcount() + 1
    rows = actual[["query", "rank", "listing_no", "similarity"]].itertuples(
        index=False, name=None
    )
    assert_same_rows(list(rows), brute_force_neighbours(matrix, keep_zeros))
