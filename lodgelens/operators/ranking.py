"""Distributed ranking and row numbering that never sort a whole table or group in one task."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

# Floating-point sums depend on the order of addition, so scores are compared at this precision.
SCORE_DECIMALS = 6

# Largest k for which Spark limits each group to k rows map-side, before the window's shuffle.
MAP_SIDE_TOP_K = 1000

# `monotonically_increasing_id` stores the row's position within its partition in these low bits.
_POSITION_MASK = (1 << 33) - 1


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking and comparison."""
    return F.round(score, SCORE_DECIMALS)


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group with a 1-based `rank`. `by` columns must be non-null."""
    if k <= MAP_SIDE_TOP_K:
        rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn("rank", rank).where(col("rank") <= k)
    numbered = add_row_position(df, [*by, *order])
    group_offsets = numbered.groupBy(*by).agg(F.min("position").alias("start"))
    rank = col("position") - col("start") + 1
    top_rows = join_skewed(numbered, group_offsets, by).where(rank <= k)
    return top_rows.select(*df.columns, rank.cast("int").alias("rank"))


def top_variable_k(
    df: DataFrame, by: str, order: Sequence[Column | str], max_k: int
) -> DataFrame:
    """Like `top_k`, but read each group's limit from its `k` column, which is at most `max_k`.

    Groups with a large `k` are ranked separately, so the others are still limited map-side.
    """
    if max_k <= MAP_SIDE_TOP_K:
        ranked = top_k(df, [by], order, max_k)
    else:
        df = materialize(df)
        is_small_k = col("k") <= MAP_SIDE_TOP_K
        ranked = top_k(df.where(is_small_k), [by], order, MAP_SIDE_TOP_K).unionByName(
            top_k(df.where(~is_small_k), [by], order, max_k)
        )
    return ranked.where(col("rank") <= col("k"))


def add_row_position(
    df: DataFrame, order: Sequence[Column | str], kind: str | None = None
) -> DataFrame:
    """Add a consecutive, 0-based `position` column following `order`, which must have no ties.

    `kind` may name a low-cardinality string column; numbering restarts for each of its values.
    Rows are range-partitioned and sorted, and each partition is offset by the row count of those
    before it. Only these counts, one per partition and kind, are collected to the driver.
    """
    sort_keys = [kind, *order] if kind else order
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("range_no", spark_partition_id())
        .withColumn(
            "position", monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    kind_col = col(kind) if kind else lit("")
    partition_sizes, kind_sizes = Counter(), Counter()
    for partition_id, kind_value, size in (
        partitioned.groupBy("range_no", kind_col).count().collect()
    ):
        partition_sizes[partition_id] += size
        kind_sizes[kind_value] += size

    preceding_sizes = [
        partition_sizes[partition_id]
        for partition_id in range(max(partition_sizes, default=0))
    ]
    offset = lit(np.cumsum([0, *preceding_sizes], dtype=np.int64))[col("range_no")]
    for kind_value in sorted(kind_sizes)[:-1]:
        offset -= when(kind_col > kind_value, kind_sizes[kind_value]).otherwise(0)
    return partitioned.withColumn("position", offset + col("position")).drop("range_no")


def get_column_max(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if it has no non-null values."""
    return df.agg(F.max(column)).first()[0] or 0


def collect_in_rank_order(value: Column) -> Column:
    """Aggregate `value` over a group's few `top_k` rows into an array ordered by `rank`."""
    return sort_array(collect_list(struct("rank", value.alias("value"))))["value"]
