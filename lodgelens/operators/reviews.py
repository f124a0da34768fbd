"""Parse raw reviews into typed columns and derive guest tables from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, row_number, struct

from lodgelens.functions.dates import written_date
from lodgelens.functions.reviews import guest_key, is_complete, level_label
from lodgelens.functions.scores import lenient_score
from lodgelens.functions.text import strip_quotes
from lodgelens.schemas import GUEST_COLUMNS

TYPED_COLUMNS = (
    "review_no",
    "hotel_id",
    "guest_key",
    "score",
    "score_level",
    "review_day",
    "title",
)

PICKLIST_SIZE = 1000


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Parse `score`, unquote `title`, add `guest_key` and `review_day`; bad values become null."""
    return reviews.withColumns(
        {
            "guest_key": guest_key(),
            "score": lenient_score("score"),
            "review_day": written_date("review_date"),
            "title": strip_quotes("title"),
        }
    )


def filter_reviews_with_hotel_id(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null `hotel_id`, whether or not that hotel has a listing."""
    return reviews.where(col("hotel_id").isNotNull())


def get_review_texts(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and `body`, aliased as `text`, from reviews with a non-null body."""
    return reviews.where(col("body").isNotNull()).select(
        *columns, col("body").alias("text")
    )


def get_high_and_low_texts(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return the review texts for the high and low score levels, labelled by `side`."""
    labelled = reviews.withColumn("side", level_label()).where(col("side").isNotNull())
    return get_review_texts(labelled, *columns, "side")


def build_guest_directory(reviews: DataFrame) -> DataFrame:
    """Count each guest's complete reviews, distinct hotels and distinct spellings."""
    review_counts = (
        reviews.where(is_complete()).groupBy(*GUEST_COLUMNS, "hotel_id").count()
    )
    return review_counts.groupBy(guest_key().alias("guest_key")).agg(
        F.sum("count").alias("reviews"),
        count_distinct("hotel_id").alias("hotel_count"),
        count_distinct(struct(*GUEST_COLUMNS)).alias("spellings"),
    )


def build_guest_picklist(reviews: DataFrame, size: int = PICKLIST_SIZE) -> DataFrame:
    """Return the first `size` guests in code point order, with their `rank`.

    The limit is applied first, so only those rows go through the single-partition window.
    """
    guests = (
        reviews.where(is_complete()).select(guest_key().alias("guest_key")).distinct()
    )
    rank = row_number().over(Window.orderBy("guest_key")).alias("rank")
    return guests.orderBy("guest_key").limit(size).select(rank, "guest_key")
