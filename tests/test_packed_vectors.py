"""Tests for vectors that are L2-normalized after being packed into arrays."""

import pytest
from pyspark.sql.functions import arrays_zip, inline

from lodgelens.operators.neighbours import find_nearest_listings
from lodgelens.operators.tfidf import (
    LOG2,
    SMOOTH,
    build_index_from_postings,
    prune_common_terms,
)
from tests.support import assert_same_rows, table, collect_tuples

TERM_COUNTS = [
    {"a": 2, "b": 1},
    {"a": 1, "c": 3},
    {"a": 1},
    {},
    {"a": 4, "b": 2},
    {"a": 1, "d": 1},
]


def make_index(spark, term_counts, scheme=SMOOTH):
    rows = [
        (n, *entry)
        for n, tf in enumerate(term_counts)
        for entry in [*tf.items(), (None, None)]
    ]
    postings = table(spark, "listing_no long, term string, tf long", rows)
    return build_index_from_postings(postings, scheme, "listing_no")


def assert_packed_without_a_window(index, capsys):
    vectors = index.vectors()
    unpacked = vectors.select("listing_no", inline(arrays_zip("terms", "weights")))
    assert_same_rows(
        collect_tuples(unpacked),
        collect_tuples(index.weights.select("listing_no", "term", "weight")),
    )
    assert vectors.count() == len(TERM_COUNTS)
    vectors.explain()
    assert "Window" not in capsys.readouterr().out


@pytest.mark.parametrize("scheme", [SMOOTH, LOG2], ids=lambda scheme: scheme.name)
def test_new_index_is_packed_without_window_shuffle(spark, capsys, scheme):
    assert_packed_without_a_window(make_index(spark, TERM_COUNTS, scheme), capsys)


def test_pruned_index_is_packed_without_window_shuffle(spark, capsys):
    assert_packed_without_a_window(
        prune_common_terms(make_index(spark, TERM_COUNTS), 2), capsys
    )


def test_large_term_counts_do_not_cause_false_duplicates(spark):
    term_counts = [{"a": 10**8, "b": factor * 10**8} for factor in (1, 1, 9, 9)]
    neighbours = find_nearest_listings(make_index(spark, term_counts), k=1)
    pairs = collect_tuples(neighbours.select("listing_no", "similar_listing_no"))
    assert pairs == [(0, 1), (1, 0), (2, 3), (3, 2)]
