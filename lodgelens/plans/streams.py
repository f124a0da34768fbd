"""Jobs that backfill a live table from a raw table in several runs, resuming from a checkpoint.

To stream continuously from a folder of incoming files, see `LiveTable.start` and `read_inbox`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators.factorization import RatingModel, TrainingSet
from lodgelens.operators.ratings import get_training_split
from lodgelens.operators.search import build_listing_vectors
from lodgelens.operators.tfidf import SMOOTH, Index
from lodgelens.plans.run import MODEL_TABLE, RunContext
from lodgelens.streaming.inbox import backfill
from lodgelens.streaming.requests import RecommendationsTable, SearchAnswersTable
from lodgelens.streaming.reviews import (
    TopReviewsTable,
    ReviewBreakdownsTable,
    MonthlyTrendTable,
    TopWordsTable,
    TypedReviewsTable,
)
from lodgelens.workspace import working_space


def stream_reviews_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming reviews and append each to the typed review table exactly once."""
    run = RunContext(spark, data_dir, output_dir)
    table_factory = partial(TypedReviewsTable, spark, run.path("live_reviews"))
    return backfill(run.reviews, "review_no", table_factory)


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each hotel's monthly review count and mean score, with no cutoff for late data."""
    run = RunContext(spark, data_dir, output_dir)
    table_factory = partial(MonthlyTrendTable, spark, run.path("live_monthly_trend"))
    return backfill(run.reviews, "review_no", table_factory)


def stream_review_breakdowns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each hotel's five review breakdowns."""
    run = RunContext(spark, data_dir, output_dir)
    table_factory = partial(ReviewBreakdownsTable, spark, run.path("live_breakdowns"))
    return backfill(run.reviews, "review_no", table_factory)


def stream_top_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each hotel's top three reviews."""
    run = RunContext(spark, data_dir, output_dir)
    table_factory = partial(TopReviewsTable, spark, run.path("live_best_reviews"))
    return backfill(run.reviews, "review_no", table_factory)


def stream_top_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the top words in each hotel's high- and low-scoring reviews."""
    run = RunContext(spark, data_dir, output_dir)
    table_factory = partial(
        TopWordsTable, spark, run.path("live_word_counts"), run.review_words
    )
    return backfill(run.spread_reviews, "review_no", table_factory)


@working_space()
def stream_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each search request exactly once, using a stored index built on first use."""
    run = RunContext(spark, data_dir, output_dir)
    index_path = run.path("live_search_index")
    if Index.is_saved(spark, index_path):
        index = Index.load(spark, index_path)
    else:
        index = run.build_index(SMOOTH).save(index_path)
    analyzer = run.analyzer(SMOOTH)
    vectors = build_listing_vectors(index)
    table_factory = partial(
        SearchAnswersTable, spark, run.path("live_answers"), index, analyzer, vectors
    )
    return backfill(run.raw("search_requests"), "request_id", table_factory)


@working_space()
def stream_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each recommendation request exactly once, using a model fitted on first use."""
    run = RunContext(spark, data_dir, output_dir)
    model_path = run.path(MODEL_TABLE)
    if not run.table(MODEL_TABLE).exists():
        TrainingSet(get_training_split(run.ratings)).fit().save(model_path)

    def create_table() -> RecommendationsTable:
        model = RatingModel.load(spark, model_path)
        return RecommendationsTable(spark, run.path("live_recommendations"), model)

    return backfill(run.raw("recommend_requests"), "request_id", create_table)
