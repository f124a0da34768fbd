"""Exact median computation for columns of any size."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ranking import add_row_position

# Maximum number of distinct values to collect to the driver; scores have only a few hundred.
HISTOGRAM_LIMIT = 100_000


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str], key: str
) -> dict[str, float | None]:
    """Return the median of each column's non-null values, or None if it has none.

    `key` must uniquely identify a row. Builds a histogram of distinct values in one pass, and
    falls back to a distributed sort only if the histogram exceeds `HISTOGRAM_LIMIT`.
    """
    values = df.unpivot(key, list(columns), "name", "value").dropna(subset="value")
    histogram = (
        values.groupBy("name", "value").count().limit(HISTOGRAM_LIMIT + 1).collect()
    )
    if len(histogram) <= HISTOGRAM_LIMIT:
        middle_values = _middle_values_from_histogram(histogram)
    else:
        middle_values = _middle_values_by_sorting(values, key)
    return {
        name: _decimal_mean(middle_values[name]) if name in middle_values else None
        for name in columns
    }


def _middle_values_from_histogram(histogram: list[Row]) -> dict[str, list[float]]:
    bins_by_column = defaultdict(list)
    for name, value, count in sorted(histogram):
        bins_by_column[name].append((value, count))
    middle_values = {}
    for name, bins in bins_by_column.items():
        cumulative_counts = list(accumulate(count for _, count in bins))
        positions = ((cumulative_counts[-1] - 1) // 2, cumulative_counts[-1] // 2)
        middle_values[name] = [
            bins[bisect_right(cumulative_counts, position)][0] for position in positions
        ]
    return middle_values


def _middle_values_by_sorting(values: DataFrame, key: str) -> dict[str, list[float]]:
    numbered = add_row_position(values, ["value", key], kind="name")
    last_positions = numbered.groupBy("name").agg(F.max("position").alias("last"))
    is_middle = F.abs(2 * col("position") - col("last")) <= 1
    middle_rows = join_skewed(numbered, last_positions, "name").where(is_middle)
    return dict(middle_rows.groupBy("name").agg(collect_list("value")).collect())


def _decimal_mean(values: list[float]) -> float:
    """Average with decimal arithmetic, so 8.1 and 8.2 give 8.15, not 8.149999999999999."""
    return float(sum(Decimal(repr(value)) for value in values) / len(values))
