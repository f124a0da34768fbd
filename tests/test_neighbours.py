"""Compare similarity search with dense brute force, using low limits to cover every code path."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.operators import cosine, kernels, pairs
from lodgelens.operators.analyzers import PlainAnalyzer
from lodgelens.operators.neighbours import (
    find_nearest_listings,
    find_approx_nearest_listings,
)
from lodgelens.operators.tfidf import SMOOTH, build_index
from tests.support import (
    assert_same_rows,
    track_scored_pairs,
    table,
    collect_tuples,
    words,
)


@pytest.fixture(scope="module")
def index(spark):
    """Index texts on 12 topics, plus near-duplicates, an outlier and 100 duplicates of one text."""
    rng = random.Random(4)

    def make_text(topic: int) -> str:
        topic_terms = [f"t{topic}w{rng.randrange(15)}" for _ in range(20)]
        return " ".join(
            topic_terms + [f"common{int(rng.paretovariate(0.7))}" for _ in range(20)]
        )

    texts = [make_text(n % 12) for n in range(180)]
    texts += [f"{texts[n % 3]} extra{n} " + "common1 " * n for n in range(19)] + [
        "loner"
    ]
    texts += texts[:1] * 100
    rng.shuffle(texts)
    texts_df = table(spark, "listing_no long, text string", enumerate(texts))
    return build_index(texts_df, PlainAnalyzer(words(spark)), SMOOTH)


@pytest.fixture(scope="module")
def cosines(index) -> np.ndarray:
    weights = index.weights.toPandas().pivot(
        index="listing_no", columns="term", values="weight"
    )
    matrix = weights.fillna(0).to_numpy()
    return matrix @ matrix.T


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(cosine, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(cosine, "STRIP_LISTINGS", 32)


def brute_force_neighbours(cosines: np.ndarray, keep_zeros: bool = True) -> list[tuple]:
    rows = []
    for anchor, scores in enumerate(cosines):
        candidates = [
            n
            for n, score in enumerate(scores)
            if n != anchor and (keep_zeros or score > 0)
        ]
        nearest = sorted(candidates, key=lambda n: (-round(scores[n], 6), n))[:5]
        rows += [
            (anchor, rank, n, float(scores[n])) for rank, n in enumerate(nearest, 1)
        ]
    return rows


@pytest.mark.parametrize("keep_zeros", [True, False])
def test_neighbours_are_exact_across_many_tiles(
    index, cosines, small_blocks, keep_zeros
):
    actual = find_nearest_listings(index, keep_zeros=keep_zeros)
    assert_same_rows(
        collect_tuples(actual), brute_force_neighbours(cosines, keep_zeros)
    )


def test_each_listing_pair_is_scored_once(spark, index, small_blocks, monkeypatch):
    monkeypatch.setattr(cosine, "STRIP_LISTINGS", 1)
    scored_pairs = track_scored_pairs(spark, monkeypatch)
    find_nearest_listings(index).collect()
    # Only the first six of the 101 identical listings are scored.
    assert scored_pairs.value == 205 * 206 // 2


def test_unknown_anchors_are_ignored(spark, index, cosines):
    anchors = [*range(250, 300), 9999]
    actual = find_nearest_listings(index, table(spark, "listing_no long", zip(anchors)))
    assert_same_rows(
        collect_tuples(actual),
        [row for row in brute_force_neighbours(cosines) if row[0] in anchors],
    )


def test_large_anchor_set_scores_no_more_pairs_than_all_pairs_search(
    spark, index, cosines, small_blocks, monkeypatch
):
    monkeypatch.setattr(cosine, "STRIP_LISTINGS", 1)
    scored_pairs = track_scored_pairs(spark, monkeypatch)
    actual = find_nearest_listings(
        index, table(spark, "listing_no long", zip(range(280)))
    )
    assert_same_rows(
        collect_tuples(actual),
        [row for row in brute_force_neighbours(cosines) if row[0] < 280],
    )
    assert scored_pairs.value == 205 * 206 // 2


def test_approximate_neighbours_are_close_to_exact_with_small_blocks(index, cosines):
    approx = collect_tuples(find_approx_nearest_listings(index, block_listings=24))
    exact = brute_force_neighbours(cosines)
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert all(anchor != neighbour for anchor, _, neighbour, _ in approx)
    assert [row[3] for row in approx] == pytest.approx(
        [cosines[row[0], row[2]] for row in approx]
    )
    assert sum(row[3] for row in approx) >= 0.9 * sum(row[3] for row in exact)


@pytest.mark.parametrize(
    ("threshold", "crowded"), [(0.8, 1000), (0.8, 20), (0.5, 8), (0.5, 0)]
)
def test_finds_all_similar_pairs(
    index, cosines, small_blocks, monkeypatch, threshold, crowded
):
    monkeypatch.setattr(pairs, "CROWDED_AT_LEAST", crowded)
    monkeypatch.setattr(pairs, "CROWDED_AT_MOST", crowded)
    expected = [
        (a, b, float(cosines[a, b]))
        for a, b in combinations(range(len(cosines)), 2)
        if round(cosines[a, b], 6) >= threshold
    ]
    assert_same_rows(
        collect_tuples(pairs.find_similar_pairs(index, threshold)), expected
    )


sparse_vectors = st.lists(
    st.dictionaries(st.sampled_from("abcdefgh"), st.floats(0.01, 1)),
    min_size=1,
    max_size=12,
)


@given(sparse_vectors, sparse_vectors, st.integers(1, 200), st.integers(0, 20))
@settings(deadline=None, database=None)
def test_sparse_products_match_naive_dot_products(
    queries, listings, chunk_cells, speedup
):
    def to_arrow(vectors: list[dict]) -> pa.Table:
        terms = pa.array([list(v) for v in vectors], pa.list_(pa.string()))
        weights = pa.array([list(v.values()) for v in vectors], pa.list_(pa.float64()))
        return pa.table({"terms": terms, "weights": weights})

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kernels, "CHUNK_CELLS", chunk_cells)
        patch.setattr(kernels, "_MATRIX_SPEEDUP", speedup)
        chunks = [
            chunk
            for _, chunk in kernels.sparse_products(
                to_arrow(queries), to_arrow(listings)
            )
        ]
    expected = [
        [sum(w * listing.get(t, 0) for t, w in q.items()) for listing in listings]
        for q in queries
    ]
    assert np.vstack(chunks) == pytest.approx(np.array(expected))
