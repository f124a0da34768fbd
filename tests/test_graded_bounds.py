"""Tests for exact nearest-neighbour search within and between groups of related listings."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.operators import cosine, graded_bounds
from lodgelens.operators.kernels import to_sparse_rows
from tests.support import assert_same_rows, track_scored_pairs, collect_tuples
from tests.test_bounds import (
    to_listing_table,
    make_topic_vectors,
    brute_force_neighbours,
)
from tests.test_topics import about


def test_prunes_cross_topic_pairs_within_a_shard(spark, monkeypatch):
    monkeypatch.setattr(cosine, "BOUNDED_FROM", 1)
    monkeypatch.setattr(cosine, "_WEIGHED_PER_BLOCK", 300)
    matrix = about(np.random.default_rng(1), np.arange(3000) % 10)
    scored_pairs = track_scored_pairs(spark, monkeypatch)
    matches = cosine.find_pairwise_matches(
        spark.createDataFrame(to_listing_table(matrix)), 5
    )
    assert_same_rows(
        collect_tuples(cosine.rank_matches(matches, 5)),
        brute_force_neighbours(matrix, True),
    )
    assert 0 < scored_pairs.value < 0.2 * len(matrix) ** 2


def test_few_low_thresholds_do_not_force_wide_projections_for_other_pairs(monkeypatch):
    rng = np.random.default_rng(2)
    costs = []
    original_fn = graded_bounds._folded_cells
    left, right = (about(rng, np.full(600, topic)) for topic in (0, 1))
    sides = to_sparse_rows(to_listing_table(left), to_listing_table(right))
    thresholds = [np.where(np.arange(600) % 20, 0.4, 0.06) for _ in sides]

    def record_cost(projections, cutoffs, indices):
        costs.append(projections[0].shape[1] * len(indices[0]) * len(indices[1]))
        return original_fn(projections, cutoffs, indices)

    monkeypatch.setattr(graded_bounds, "_folded_cells", record_cost)
    groups = (graded_bounds.VectorGroup(side, np.arange(600)) for side in sides)
    pair_counts = np.zeros((600, 600), int)
    for pairs in graded_bounds.find_cascade_candidate_pairs(*groups, thresholds, 1.0):
        np.add.at(pair_counts, pairs, 1)

    assert pair_counts.max() == 1
    assert pair_counts[left @ right.T > np.minimum.outer(*thresholds)].all()
    assert 0 < sum(costs) < 3 * graded_bounds.WIDTHS[0] * pair_counts.size


@given(st.integers(0, 10_000), st.integers(1, 149), st.booleans())
@settings(deadline=None, database=None, max_examples=40)
def test_exact_for_any_grouping_or_sample_size(seed, split_at, keep_zeros):
    rng = np.random.default_rng(seed)
    matrix = make_topic_vectors(rng, 150, rng.integers(1, 5))
    matrix[rng.integers(0, 150, 15)], matrix[rng.integers(0, 150, 3)] = matrix[0], 0
    group_ids = np.where(
        rng.random(150) < 0.1, rng.integers(0, 5, 150), matrix.argmax(axis=1) // 5
    )
    listings = (
        to_listing_table(matrix)
        .append_column("family", [group_ids])
        .take(rng.permutation(150))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            graded_bounds, "WIDTHS", [(2, 4, 8), (12, 24), (48, 96, 192)][seed % 3]
        )
        patch.setattr(graded_bounds, "LAST_WIDTH", rng.choice([16, 1024]))
        patch.setattr(graded_bounds, "SMALLEST_GROUP", rng.choice([1, 20]))
        patch.setattr(graded_bounds, "LARGEST_GROUP", rng.choice([30, 200]))
        patch.setattr(graded_bounds, "_TRIAL_VECTORS", rng.choice([2, 512]))
        patch.setattr(graded_bounds, "_EDGE", rng.choice([7, 448]))
        patch.setattr(graded_bounds, "_PAIRS_AT_ONCE", rng.choice([20, 100_000]))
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
