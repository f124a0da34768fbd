import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lodgelens.operators.kernels import as_matrix
from lodgelens.operators.least_squares import (
    matrix_to_list_array,
    read_messages,
    solve_block,
    solve_ridge,
)


def test_solves_large_block_with_bounded_memory():
    guest_ids = np.arange(200_000, dtype=np.int32)
    hotel_ids = np.arange(50, dtype=np.int32)
    factors = np.random.default_rng(1).random((50, 10), np.float32)
    ratings = pa.table(
        {
            "own": guest_ids,
            "own_ratings": np.ones(len(guest_ids), np.int64),
            "other": guest_ids % 50,
            "other_block": guest_ids % 3,
            "rating": np.full(len(guest_ids), 8.0),
        }
    )
    null_equations = pa.nulls(50, pa.list_(pa.float64()))
    messages = pa.table(
        {
            "id": hotel_ids,
            "factors": matrix_to_list_array(factors),
            "equations": null_equations,
        }
    )

    tracemalloc.start()
    try:
        solution = solve_block(ratings, messages, 10, 0.5)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak < 40e6
    expected = 8 * factors / ((factors**2).sum(axis=1, keepdims=True) + 0.5)
    assert solution["id"].to_pylist() == guest_ids.tolist()
    error = np.abs(as_matrix(solution["factors"]) - expected[guest_ids % 50]).max()
    assert error == pytest.approx(0, abs=1e-5)


def test_reads_messages_from_many_blocks_without_extra_copy():
    rng = np.random.default_rng(3)
    ids = rng.permutation(200_000).astype(np.int32)
    factors = rng.random((200_000, 10), np.float32)
    null_equations = pa.nulls(len(ids), pa.list_(pa.float64()))
    messages = pa.table(
        {
            "id": ids,
            "factors": matrix_to_list_array(factors[ids]),
            "equations": null_equations,
        }
    )

    tracemalloc.start()
    try:
        _, actual = read_messages(
            pa.Table.from_batches(messages.to_batches(10_000)), 10, 0.5
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert (actual == factors).all()
    assert peak < 1.3 * factors.nbytes


@pytest.mark.parametrize("size", [1, 5, 10])
def test_batched_ridge_solve_matches_individual_solves(monkeypatch, size):
    rng = np.random.default_rng(2)
    design = rng.normal(size=(300, 7, size))
    moments = rng.normal(size=(300, size))
    grams = design.transpose(0, 2, 1) @ design
    expected = np.linalg.solve(grams + 0.7 * np.eye(size), moments[..., None])[..., 0]
    rows, columns = np.triu_indices(size)
    equations = np.vstack([np.full(300, 7), grams[:, rows, columns].T, moments.T]).T
    original_equations = equations.copy()
    monkeypatch.setattr(np.linalg, "solve", lambda *_: pytest.fail("Solved one by one"))
    assert solve_ridge(equations, size, 0.1) == pytest.approx(expected, rel=1e-6)
    assert (equations == original_equations).all()
