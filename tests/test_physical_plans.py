"""Tests for physical plan properties that only matter at scale and don't show in query results."""

import re

import pytest
from pyspark.sql.functions import col, count, when, xxhash64

from lodgelens.jobs import JOBS
from lodgelens.operators import cosine
from lodgelens.operators.joins import join_skewed


@pytest.fixture
def plan_of(spark, sample_data, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(job: str) -> str:
        JOBS[job](spark, str(sample_data / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, capsys, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(100_000, numPartitions=8).select(
        key, xxhash64("id").alias("noise")
    )
    joined_df = join_skewed(
        skewed_df, skewed_df.select("key").where("key <> 1").distinct(), "key", how
    )
    count_df = joined_df.distinct().agg(count("*"))

    assert count_df.collect()[0][0] == {"left": 100_000, "left_anti": 1}.get(
        how, 99_999
    )
    count_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["search_smooth"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, monkeypatch, job):
    monkeypatch.setattr(cosine, "BLOCK_VECTORS", 5)
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(job))


@pytest.mark.parametrize("job", ["segmented_postings", "review_clean_text"])
def test_segmentation_udf_is_evaluated_once(plan_of, job):
    plan = plan_of(job)
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_term_counting_needs_no_python_udf_or_extra_shuffle(plan_of):
    plan = plan_of("word_postings")
    assert "Python" not in plan
    assert "ENSURE_REQUIREMENTS" not in plan
