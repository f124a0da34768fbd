"""Tests for scoring queries against an entire shard in a single pass."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.operators import cosine, kernels


def to_vector_table(matrix: np.ndarray, **columns: np.ndarray) -> pa.Table:
    terms = [np.flatnonzero(row) for row in matrix]
    weights = [row[row > 0] for row in matrix]
    return pa.table({"terms": terms, "weights": weights, **columns})


def test_searches_shard_in_one_pass_without_ranking_full_rows(monkeypatch):
    rng = np.random.default_rng(5)
    listing_matrix = (
        rng.random((10_000, 60))
        * (rng.random((10_000, 60)) < np.geomspace(0.9, 1e-4, 60))
        / 8
    )
    query_matrix = rng.random((200, 60)) * (rng.random((200, 60)) < 0.04)
    calls, original_fn = [], cosine.sparse_products
    monkeypatch.setattr(
        cosine, "sparse_products", lambda *args: calls.append(1) or original_fn(*args)
    )
    monkeypatch.setattr(
        kernels, "best_cells", lambda *_: pytest.fail("Whole rows were ranked")
    )

    queries = to_vector_table(query_matrix, query=np.arange(200), k=np.full(200, 5))
    listings = to_vector_table(listing_matrix, listing_no=np.arange(10_000))
    (actual,) = cosine._top_k_for_queries(queries, listings, True, None)

    expected = np.argsort(-(query_matrix @ listing_matrix.T).round(6), kind="stable")[
        :, :5
    ]
    assert actual["listing_no"].to_pylist() == expected.ravel().tolist()
    assert len(calls) == 1


@given(
    st.integers(0, 10_000),
    st.integers(650, 2500),
    st.booleans(),
    st.sampled_from([0, 3e-6]),
)
@settings(deadline=None, database=None)
def test_top_k_of_long_rows_with_ties_matches_full_sort(
    seed, chunk_size, keep_zeros, noise
):
    rng = np.random.default_rng(seed)
    values = [0.0, 1e-8, 0.5, 0.5 + 1e-8, 0.9, -np.inf, np.nan]
    scores = np.array(
        [rng.choice(values, 2500, p=rng.dirichlet([0.1] * 7)) for _ in range(8)]
    )
    scores *= 1 + noise * rng.random(scores.shape)
    k = rng.integers(1, 6, 8)
    top_k = kernels.TopKAccumulator(k, 6, keep_zeros)
    for start in rng.permutation(range(0, 2500, chunk_size)):
        top_k.add(
            0, scores[:, start : start + chunk_size].copy(), np.arange(start, 2500)
        )

    rows, keys, _ = top_k.result()
    for row, row_scores in enumerate(scores):
        eligible = np.flatnonzero(row_scores >= 0 if keep_zeros else row_scores > 0)
        ranked = eligible[np.argsort(-row_scores[eligible].round(6), kind="stable")]
        assert list(keys[rows == row]) == list(ranked[: k[row]])
