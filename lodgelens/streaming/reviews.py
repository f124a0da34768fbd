"""Live tables maintained from the review stream.

A review may arrive years after its date and must still be counted, so there is no watermark. State
is keyed by hotel and month or label, never by review. Word counts are too large for the state
store: each micro-batch writes partial counts, which are summed on read and during compaction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, max_by
from pyspark.sql.streaming import StreamingQuery

from lodgelens.functions.dates import utc_date
from lodgelens.operators import insight
from lodgelens.operators.analyzers import ReviewAnalyzer
from lodgelens.operators.review_words import get_top_words, count_words
from lodgelens.operators.reviews import (
    TYPED_COLUMNS,
    get_high_and_low_texts,
    filter_reviews_with_hotel_id,
    parse_reviews,
)
from lodgelens.schemas import RAW_TABLE_SCHEMAS
from lodgelens.streaming.live_table import LiveTable


class TypedReviewsTable(LiveTable):
    """One typed row per review, with `days_late` from the review date to the collection date.

    The table is append-only, so it is written with Spark's built-in exactly-once file sink.
    """

    def on_stream(self, stream: DataFrame) -> DataFrame:
        days_late = datediff(utc_date("collected_at"), "review_day").alias("days_late")
        return parse_reviews(stream).select(*TYPED_COLUMNS, days_late)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        path = self._table.path
        writer = self.on_stream(stream).writeStream.format("parquet")
        writer = writer.options(
            path=f"{path}/rows", checkpointLocation=f"{path}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def read(self) -> DataFrame:
        typed_df = self.on_stream(
            self.spark.createDataFrame([], RAW_TABLE_SCHEMAS["hotel_reviews"])
        )
        return self.spark.read.schema(typed_df.schema).parquet(
            f"{self._table.path}/rows"
        )


class MonthlyTrendTable(LiveTable):
    """Review volume and mean score per hotel and month."""

    def on_stream(self, stream: DataFrame) -> DataFrame:
        return insight.aggregate_reviews_by_month(stream)

    def merge(self, df: DataFrame) -> DataFrame:
        # Counts never decrease, so the row with the most reviews is the latest.
        return df.groupBy("hotel_id", "month_end").agg(
            F.max("reviews").alias("reviews"),
            max_by("avg_score", "reviews").alias("avg_score"),
        )


class ReviewBreakdownsTable(LiveTable):
    """Review counts per hotel, dimension and label."""

    def on_stream(self, stream: DataFrame) -> DataFrame:
        return insight.compute_breakdowns(stream)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hotel_id", "dimension", "label").agg(
            F.max("reviews").alias("reviews")
        )


class TopReviewsTable(LiveTable):
    """Top reviews per hotel, computed by merging the top reviews of each micro-batch."""

    def on_stream(self, stream: DataFrame) -> DataFrame:
        return parse_reviews(stream).select("hotel_id", "review_no", "score", "title")

    def on_batch(self, batch: DataFrame) -> DataFrame:
        return self.merge(batch)

    def merge(self, df: DataFrame) -> DataFrame:
        return insight.get_top_reviews(df).select(
            "hotel_id", "rank", "review_no", "score", "title"
        )


class TopWordsTable(LiveTable):
    """Most frequent words in each hotel's high- and low-scoring reviews, from full word counts."""

    GROUP = ("hotel_id", "side")

    def __init__(
        self, spark: SparkSession, path: str, analyzer: ReviewAnalyzer
    ) -> None:
        super().__init__(spark, path)
        self._analyzer = analyzer

    def on_batch(self, batch: DataFrame) -> DataFrame:
        texts_df = get_high_and_low_texts(
            filter_reviews_with_hotel_id(batch), "hotel_id"
        )
        return count_words(self._analyzer.occurrences(texts_df), self.GROUP)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.GROUP, "word").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def read(self) -> DataFrame:
        return get_top_words(super().read(), self.GROUP)
