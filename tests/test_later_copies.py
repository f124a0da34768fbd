"""Tests that later duplicates of a text are filtered out using only their keys."""

from lodgelens.operators import neighbours
from tests.support import collect_tuples
from tests.test_packed_vectors import make_index


def test_filters_duplicates_without_ranking_or_rematerializing_vectors(
    spark, monkeypatch
):
    input_columns = []

    def spy_on(fn):
        return lambda df, *args: input_columns.append(df.columns) or fn(df, *args)

    for name in ("materialize", "top_k"):
        monkeypatch.setattr(neighbours, name, spy_on(getattr(neighbours, name)))
    term_counts = [{"a": 1, "b": 2}] * 4 + [{"a": 1, "c": 5}, {"c": 1}, {}, {}, {}]
    actual = neighbours.find_nearest_listings(make_index(spark, term_counts), k=1)

    pairs = collect_tuples(actual.select("listing_no", "similar_listing_no"))
    assert pairs == list(enumerate([1, 0, 0, 0, 5, 4, 0, 0, 0]))
    assert sum("weights" in columns for columns in input_columns) == 1
