"""Operators for request logs, which are delivered at least once and often repeat a query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, log2, sequence

from lodgelens.functions.reviews import requested_result_count
from lodgelens.operators.joins import join_skewed

FIRST_PAGE_SIZE = 8


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`. Duplicates are identical, so any one of them can be kept."""
    return requests.dropDuplicates(["request_id"])


def filter_requests_with_positive_k(requests: DataFrame) -> DataFrame:
    """Add the requested result count as `k` and keep the requests where it is positive."""
    return requests.withColumn("k", requested_result_count()).where(col("k") > 0)


def join_answers_to_requests(
    requests: DataFrame, answers: DataFrame, join_key: str
) -> DataFrame:
    """Join each request to its top `k` ranked answers on the `join_key` column.

    The join also matches on page, so that one request with a very large `k` doesn't inflate the
    join output for every other request with the same key.
    """
    pages = explode(sequence(lit(0), _page_of_rank("k"))).alias("page")
    request_pages = requests.select("request_id", join_key, "k", pages)
    joined = join_skewed(
        request_pages,
        answers.withColumn("page", _page_of_rank("rank")),
        [join_key, "page"],
    )
    return joined.where(col("rank") <= col("k")).select("request_id", *answers.columns)


def _page_of_rank(rank_col: str) -> Column:
    """Return the 0-based page of a rank; each page is as large as all earlier pages combined."""
    return ceil(log2(ceil(col(rank_col) / FIRST_PAGE_SIZE)))
