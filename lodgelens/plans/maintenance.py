"""Jobs that update stored tables incrementally, without a full rebuild."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lodgelens.operators.analyzers import PlainAnalyzer
from lodgelens.operators.maintenance import (
    HotelTable,
    IdRegistry,
    RefreshableIndex,
    versions_from_export,
    versions_from_updates,
)
from lodgelens.plans.run import RunContext
from lodgelens.sources.deliveries import split_into_batches
from lodgelens.workspace import materialize, working_space

NUM_UPDATE_BATCHES = 2
SECOND_LOAD_START = datetime(2024, 1, 1, tzinfo=UTC)


@working_space()
def catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export and the listing updates into a table with one current row per hotel."""
    run = RunContext(spark, data_dir, output_dir)
    table = HotelTable(spark, run.path("current_hotels"))
    table.merge(versions_from_export(run.hotels))
    for batch in split_into_batches(
        run.raw("hotel_updates"), "update_no", NUM_UPDATE_BATCHES
    ):
        table.merge(versions_from_updates(batch))
    return table.read()


@working_space()
def search_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the export, then refresh the stored index by analysing only the updated listings."""
    run = RunContext(spark, data_dir, output_dir)
    index = RefreshableIndex(
        spark, run.path("search_index"), PlainAnalyzer(run.raw("stop_words"))
    )
    index.merge(versions_from_export(run.hotels))
    index.merge(versions_from_updates(run.raw("hotel_updates")))
    return index.read()


@working_space()
def surrogate_ids_extend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Write surrogate ids for two successive loads of ratings, keeping existing ids stable."""
    run = RunContext(spark, data_dir, output_dir)
    load_no_col = (
        when(col("collected_at") >= second_load_from, 2).otherwise(1).alias("load_no")
    )
    ratings = materialize(
        run.rated_reviews.select("guest_key", "hotel_id", load_no_col)
    )
    registry = IdRegistry(spark, run.path("id_registry"))
    for load_no in (1, 2):
        registry.extend(ratings.where(col("load_no") == load_no), load_no)
    return registry.read()
