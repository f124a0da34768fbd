import tracemalloc

import numpy as np
import pytest

from lodgelens.operators.kernels import best_cells


@pytest.mark.parametrize("scale", [1e-8, 1.0, 1e40])
def test_selects_top_k_of_long_rows_without_allocating_rounded_copy(scale):
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(40, 20_000)) * scale
    k = rng.integers(1, 6, 40)
    scores[:5, 2:] = -np.inf
    tracemalloc.start()
    try:
        rows, columns = best_cells(scores, k, 9)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak < scores.nbytes / 4
    for row, row_scores in enumerate(scores):
        ranked = np.argsort(-np.rint(row_scores * 1e9), kind="stable")[: k[row]]
        assert list(columns[rows == row]) == list(ranked[row_scores[ranked] > -np.inf])
