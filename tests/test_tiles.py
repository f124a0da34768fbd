"""Tests for tiled search: intermediate writes, shuffles and top-k selection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens import workspace
from lodgelens.operators import cosine, telling_terms
from lodgelens.operators.kernels import TopKAccumulator
from tests.support import table, collect_tuples

VECTOR_SCHEMA = "terms array<string>, weights array<double>"


@pytest.fixture
def sides(spark):
    """Return 100 queries and 100 listings, where query n shares a term only with listing n."""
    queries = [(n, 0, 1, [f"t{n}"], [1.0]) for n in range(100)]
    listings = [(n, [1.0], [f"t{n}"], [1.0]) for n in range(100)]
    return (
        table(spark, f"query long, corpus int, k int, {VECTOR_SCHEMA}", queries),
        table(
            spark, f"listing_no long, scales array<double>, {VECTOR_SCHEMA}", listings
        ),
    )


def test_rare_term_pruning_does_not_materialize_candidates(sides, monkeypatch):
    monkeypatch.setattr(
        workspace, "working_folder", lambda _: pytest.fail("A table was written")
    )
    matches = telling_terms.pruned_matches(*sides, telling_terms.FEWEST_PAIRS)
    assert collect_tuples(matches) == [(n, 1, n, 1.0) for n in range(100)]


def test_vectors_are_not_replicated_per_tile(sides, monkeypatch, capsys):
    monkeypatch.setattr(cosine, "BLOCK_VECTORS", 40)
    matches = cosine.find_query_matches(*sides, keep_zeros=False)
    assert collect_tuples(matches) == [(n, 1, n, 1.0) for n in range(100)]
    matches.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan
    assert "explode" not in plan and "Broadcast" not in plan


@given(st.integers(0, 1000), st.integers(1, 60), st.booleans(), st.sampled_from("CF"))
@settings(deadline=None, database=None)
def test_top_k_accumulator_matches_full_sort(seed, chunk_size, keep_zeros, layout):
    rng = np.random.default_rng(seed)
    values = [0.0, 1e-8, 0.5, 0.5 + 1e-8, 0.9, -np.inf, np.nan]
    scores = np.array(
        [rng.choice(values, 60, p=rng.dirichlet([0.3] * 7)) for _ in range(8)]
    )
    k = rng.integers(1, 6, 8)
    accumulator = TopKAccumulator(k, 6, keep_zeros)
    for start in rng.permutation(range(0, 60, chunk_size)):
        accumulator.add(
            0, scores[:, start : start + chunk_size].copy(layout), np.arange(start, 60)
        )

    rows, keys, _ = accumulator.result()
    for row, row_scores in enumerate(scores):
        eligible = np.flatnonzero(row_scores >= 0 if keep_zeros else row_scores > 0)
        ranked = sorted(eligible, key=lambda key: (-round(row_scores[key], 6), key))
        assert list(keys[rows == row]) == ranked[: k[row]]
