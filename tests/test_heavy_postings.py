"""Tests for searches that read only the highest-weight postings of each shard in sequence."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.operators import cosine, telling_terms
from lodgelens.operators.kernels import TopKAccumulator
from tests.support import table, collect_tuples

VECTOR_SCHEMA = "terms array<string>, weights array<double>"


def to_vector_table(matrix: np.ndarray, **columns) -> pa.Table:
    terms = pa.array([np.flatnonzero(row) for row in matrix], pa.list_(pa.int64()))
    weights = pa.array([row[row > 0] for row in matrix], pa.list_(pa.float64()))
    return pa.table({"terms": terms, "weights": weights, **columns})


def test_resolves_queries_without_rare_terms():
    rng = np.random.default_rng(3)
    listing_matrix = (
        rng.lognormal(size=(8000, 50)) * (rng.random((8000, 50)) < 0.1) / 100
    )
    query_matrix = rng.permuted(np.tile(np.arange(50) < 4, (100, 1)), axis=1) / 2
    k = np.full(100, 5)
    queries = to_vector_table(query_matrix, k=k, corpus=np.zeros(100, int))
    listings = to_vector_table(listing_matrix, listing_no=np.arange(8000))
    top_k = TopKAccumulator(k, 6)

    assert telling_terms.settle(queries, listings, np.ones((1, 8000)), top_k).all()
    expected = np.argsort(-(query_matrix @ listing_matrix.T).round(6), kind="stable")[
        :, :5
    ]
    assert top_k.result()[1].tolist() == expected.ravel().tolist()


def test_skips_posting_lists_when_shard_has_no_candidates(monkeypatch):
    listing_matrix = np.tile([0.1, 0.0], (1000, 1))
    k = np.full(2, 2)
    queries = to_vector_table(np.eye(2), k=k, corpus=np.zeros(2, int))
    listings = to_vector_table(listing_matrix, listing_no=np.arange(1000))
    top_k = TopKAccumulator(k, 6)
    top_k.add_cells(np.zeros(2, int), np.array([2000, 2001]), np.array([0.9, 0.8]))
    scales = np.append(np.nan, np.ones(999))[None]
    monkeypatch.setattr(
        telling_terms, "gathered", lambda *_: pytest.fail("Lists were read")
    )

    assert telling_terms.settle(queries, listings, scales, top_k).all()
    assert list(zip(*top_k.result())) == [
        (0, 2000, 0.9),
        (0, 2001, 0.8),
        (1, 1, 0),
        (1, 2, 0),
    ]


def test_matches_per_batch_do_not_grow_with_shard_count(spark, monkeypatch):
    monkeypatch.setattr(cosine, "BLOCK_VECTORS", 25)
    queries = [(n, 2, ["t"], [1.0]) for n in range(75)]
    listings = [(n, ["t"], [(n + 1) / 100]) for n in range(100)]
    matches = cosine.find_query_matches(
        table(spark, f"query long, k int, {VECTOR_SCHEMA}", queries),
        table(spark, f"listing_no long, {VECTOR_SCHEMA}", listings),
    )
    assert collect_tuples(matches) == [
        (n, 2, m, (m + 1) / 100) for n in range(75) for m in (98, 99)
    ]


@given(
    st.integers(0, 10_000),
    st.integers(1, 4),
    st.booleans(),
    st.sampled_from([0, 3e-6, 0.5]),
)
@settings(deadline=None, database=None)
def test_sharded_top_k_with_ties_and_corpora_matches_full_sort(
    seed, num_shards, keep_zeros, noise
):
    rng = np.random.default_rng(seed)
    listing_matrix = rng.choice([1e-8, 0.01, 0.1], (300, 12)) * (
        1 + noise * rng.random((300, 12))
    )
    listing_matrix *= rng.random(listing_matrix.shape) < np.geomspace(0.9, 1e-3, 12)
    query_matrix = rng.random((30, 12)) * (rng.random((30, 12)) < 0.2)
    k = rng.choice([1, 3, 5, 2**31 - 1], 30).astype(np.int32)
    corpus = rng.integers(0, 2, 30)
    scales = [rng.choice([0.0, 0.5, 1.0], rng.integers(1, 3)) for _ in listing_matrix]
    queries = to_vector_table(query_matrix, query=np.arange(30), k=k, corpus=corpus)
    listings = to_vector_table(listing_matrix, listing_no=np.arange(300), scales=scales)
    first, *rest = [
        (queries, listings.take(np.arange(n, 300, num_shards)))
        for n in range(num_shards)
    ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(telling_terms, "CANDIDATE_SHARE", rng.choice([0.05, 1]))
        patch.setattr(telling_terms, "_CANDIDATES_AT_ONCE", rng.choice([20, 10_000]))
        patch.setattr(telling_terms, "_CACHED_CELLS", rng.choice([50, 1000]))
        patch.setattr(cosine, "HELD_MATCHES", rng.choice([500, 100_000]))
        matches = cosine._top_k_for_queries(
            *first, keep_zeros, telling_terms.settle, rest
        )
        actual = pa.concat_tables(matches).sort_by("listing_no").to_pandas()

    for row, row_scores in enumerate(query_matrix @ listing_matrix.T):
        row_scores *= [np.append(scale, np.nan)[corpus[row]] for scale in scales]
        eligible = np.flatnonzero(row_scores >= 0 if keep_zeros else row_scores > 0)
        expected = eligible[np.argsort(-row_scores[eligible].round(6), kind="stable")][
            : k[row]
        ]
        keys, scores = (
            actual.loc[actual["query"] == row, ["listing_no", "similarity"]]
            .to_numpy()
            .T
        )
        ranked = np.argsort(-scores.round(6), kind="stable")[: k[row]]
        assert list(keys[ranked]) == list(expected)
        assert scores[ranked] == pytest.approx(row_scores[expected], rel=1e-12)
