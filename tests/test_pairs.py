"""Tests for the cost and correctness of all-pairs similarity search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lodgelens.operators import cosine, pairs
from lodgelens.operators.analyzers import PlainAnalyzer
from lodgelens.operators.tfidf import SMOOTH, build_index
from tests.support import assert_same_rows, table, collect_tuples, words


def test_prefix_join_produces_few_candidates_per_listing(spark, monkeypatch):
    rng = random.Random(1)
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(100), 12)) for _ in range(200)
    ]
    texts_df = table(
        spark, "listing_no long, text string", enumerate([*texts, texts[0], "zz", "zz"])
    )
    join_inputs = []
    original_candidates = pairs._candidates
    monkeypatch.setattr(
        pairs,
        "_candidates",
        lambda *args: join_inputs.append(args[0]) or original_candidates(*args),
    )
    similar_pairs = pairs.find_similar_pairs(
        build_index(texts_df, PlainAnalyzer(words(spark)), SMOOTH)
    )

    assert_same_rows(collect_tuples(similar_pairs), [(0, 200, 1.0), (201, 202, 1.0)])
    term_counts = [
        count for _, count in collect_tuples(join_inputs[0].groupBy("term").count())
    ]
    assert 0 < sum(count * (count - 1) // 2 for count in term_counts) <= 4 * 203


@pytest.mark.parametrize("single_pair_cost", [1, 10**9])
def test_pairwise_and_batch_scoring_find_all_pairs_above_threshold(
    monkeypatch, single_pair_cost
):
    monkeypatch.setattr(cosine, "_SINGLE_PAIR_COST", single_pair_cost)
    monkeypatch.setattr(cosine, "STRIP_LISTINGS", 32)
    rng = np.random.default_rng(3)
    matrix = rng.random((90, 12)) ** 4 * (
        rng.random((90, 12)) < np.linspace(1, 0.2, 12)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    shard = pa.table(
        {
            "listing_no": np.arange(90),
            "terms": [np.flatnonzero(row) for row in matrix],
            "weights": [row[row > 0] for row in matrix],
        }
    )
    actual = pa.concat_tables(
        cosine._iter_pairs_above_threshold(shard, shard, 0.8)
    ).drop_columns("k")

    cosines = np.triu(matrix @ matrix.T, 1)
    expected = [
        (a, b, float(cosines[a, b])) for a, b in np.argwhere(cosines >= 0.8).tolist()
    ]
    assert expected
    assert_same_rows(
        sorted(tuple(row.values()) for row in actual.to_pylist()), expected
    )
