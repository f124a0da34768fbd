import random
import statistics

import pytest
from pyspark.sql.functions import desc

from lodgelens.operators import medians
from lodgelens.operators.ranking import MAP_SIDE_TOP_K, add_row_position, top_k
from tests.support import table, collect_tuples


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_positions_follow_code_point_order_within_each_group(spark):
    keys = ["", " ", "Z", "a", "đ", "Ｚ", "😊", *(f"k{n}" for n in range(300))]
    groups = {"a": keys, "b": keys[:1], "c": keys[:50]}
    df = table(
        spark,
        "kind string, key string",
        [(k, key) for k in groups for key in groups[k]],
    )
    expected = [
        (kind, key, n) for kind in groups for n, key in enumerate(sorted(groups[kind]))
    ]
    for num_partitions in (1, 5):
        assert (
            collect_tuples(
                add_row_position(df.repartition(num_partitions), ["key"], "kind")
            )
            == expected
        )


@pytest.mark.parametrize("k", [3, MAP_SIDE_TOP_K + 200])
def test_top_k_handles_skewed_group_sizes(spark, k):
    sizes = {"hot": 2000, "small": 2}
    df = table(
        spark, "name string, n int", [(g, n) for g in sizes for n in range(sizes[g])]
    )
    expected = [
        (g, size - r, r)
        for g, size in sizes.items()
        for r in range(1, min(k, size) + 1)
    ]
    assert collect_tuples(top_k(df, ["name"], [desc("n")], k)) == sorted(expected)


@pytest.mark.parametrize("histogram_limit", [medians.HISTOGRAM_LIMIT, 2])
def test_medians_are_exact_at_low_and_high_cardinality(
    spark, monkeypatch, histogram_limit
):
    monkeypatch.setattr(medians, "HISTOGRAM_LIMIT", histogram_limit)
    rng = random.Random(2)
    columns = {
        "even": [1.0, 2.0, 4.0, 10.0],
        "decimal": [8.1, 8.2],
        "repeats": [5.0] * 100 + [rng.uniform(0, 30) for _ in range(201)],
        "none": [],
    }
    rows = [
        (i, *(v[i] if i < len(v) else None for v in columns.values()))
        for i in range(310)
    ]
    df = table(
        spark, "no int, " + ", ".join(f"{name} double" for name in columns), rows
    )
    assert medians.compute_exact_medians(df, list(columns), "no") == {
        "even": 3.0,
        "decimal": 8.15,
        "repeats": statistics.median(columns["repeats"]),
        "none": None,
    }
