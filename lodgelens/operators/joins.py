"""Joins for skewed data, where one join key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which has hot keys, with a `lookup` that has few rows per key.

    Spark broadcasts the lookup if its measured size is small. Otherwise, adaptive query execution
    (AQE) splits each skewed partition of `df` across tasks, but only if no adjacent operator shares
    the join's partitioning. A lookup just aggregated by the join key, or a downstream aggregation
    that includes the key, would silently disable skew handling. This function prevents both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup, keys[0]), keys, how), keys[0]
    )


def _hide_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with their partitioning by `key` hidden from the query planner."""
    return df.withColumn(key, explode(array(key)))
