"""Attributes derived from the raw columns of a review or a request."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
    when,
)

from lodgelens.functions.text import folded
from lodgelens.schemas import GUEST_COLUMNS

# The site's labels for the two score levels compared in word reports.
HIGH_LEVEL = "Trên cả tuyệt vời"
LOW_LEVEL = "Hài Lòng"

# Percentage of reviews used for training, and the seed of the train/test split.
TRAIN_PERCENT = 80
SPLIT_SEED = 42

DEFAULT_RESULTS = 5


def guest_key() -> Column:
    """Build a surrogate user id from name, nationality and travel group; null if the name is null."""
    key = concat_ws("_", *map(folded, GUEST_COLUMNS))
    return when(col("reviewer_name").isNotNull(), key)


def is_complete() -> Column:
    """Return whether the review has both a body and a reviewer name."""
    return col("body").isNotNull() & col("reviewer_name").isNotNull()


def level_label() -> Column:
    """Map the two compared score levels to `high` and `low`, and all others to null."""
    level = col("score_level")
    return when(level == HIGH_LEVEL, "high").when(level == LOW_LEVEL, "low")


def split_label(
    train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED, key: str = "review_no"
) -> Column:
    """Assign `train` or `test` by hashing `key`, so the split is stable across reruns and retries."""
    digest = md5(concat(col(key).cast("string"), lit(f":{seed}")))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("long") % 100
    return when(bucket < train_percent, "train").otherwise("test")


def requested_result_count() -> Column:
    """Return the request's `num_results`, defaulting to `DEFAULT_RESULTS`."""
    return coalesce("num_results", lit(DEFAULT_RESULTS))
