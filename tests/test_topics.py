"""Tests for sharding by topic and the cheap similarity upper bounds between shards."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.operators import bounds, cosine
from lodgelens.operators.kernels import PostingLists, to_sparse_rows
from lodgelens.operators.topics import Topics
from tests.support import collect_tuples
from tests.test_bounds import to_listing_table


def about(rng: np.random.Generator, topics: np.ndarray) -> np.ndarray:
    """Generate unit vectors from a subset of each topic's 100 terms plus low-weight noise terms."""
    matrix = (
        rng.random((len(topics), 2000)) * (rng.random((len(topics), 2000)) < 0.03) / 5
    )
    for row, topic in zip(matrix, topics):
        row[100 * topic : 100 * topic + 100] += rng.random(100) * (
            rng.random(100) < 0.4
        )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_same_topic_listings_are_colocated_regardless_of_top_terms(spark):
    topics = np.arange(1200) % 4
    listings = spark.createDataFrame(
        to_listing_table(about(np.random.default_rng(1), topics))
    )
    assignments = np.array(
        collect_tuples(
            cosine._assign_blocks_by_topic(listings, 4).select("listing_no", "block")
        )
    )
    assert assignments[:, 0].tolist() == list(range(1200))
    assert all(
        np.bincount(assignments[topics == topic, 1]).max() > 285 for topic in range(4)
    )


def test_cross_topic_pairs_are_pruned_without_scanning_posting_lists(monkeypatch):
    rng, scanned_terms = np.random.default_rng(2), []
    shards = to_sparse_rows(
        *(to_listing_table(about(rng, np.full(300, topic))) for topic in (0, 1))
    )
    monkeypatch.setattr(
        PostingLists, "add_products", lambda _, q, __: scanned_terms.extend(q.columns)
    )
    thresholds = [np.full(300, 0.4), np.full(300, 0.4)]

    assert (
        sum(
            len(rows)
            for rows, _ in bounds.find_candidate_pairs(*shards, thresholds, 1 / 30)
        )
        == 0
    )
    assert np.isfinite(thresholds).all()
    assert not scanned_terms


@given(st.integers(0, 10_000), st.sampled_from([1, 7, 256]))
@settings(deadline=None, database=None, max_examples=30)
def test_upper_bounds_hold_under_full_projection(seed, num_columns):
    rng = np.random.default_rng(seed)
    left, right = (about(rng, rng.integers(0, 3, 20)) for _ in range(2))
    left[0], left[1] = right[0], 0
    shards = to_sparse_rows(to_listing_table(left), to_listing_table(right))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bounds, "WHOLE_FOLDS", (num_columns,))
        projection = bounds._choose_full_projection(
            *shards, [np.full(20, 2.0)] * 2, 1 / 30
        )

    assert 0 <= projection.max() < num_columns
    upper_bounds = np.vstack(
        [chunk for _, chunk in bounds.iter_upper_bounds(*shards, projection)]
    )
    assert (upper_bounds >= left @ right.T).all()


@pytest.mark.parametrize("sampled", [0, 1, 2])
def test_empty_or_all_zero_sample_yields_single_topic(sampled):
    matrix = about(np.random.default_rng(3), np.arange(6))
    matrix[:2] = 0
    listings = to_listing_table(matrix)
    assert Topics.learned_from(listings[:sampled]).of(listings).tolist() == [0] * 6
