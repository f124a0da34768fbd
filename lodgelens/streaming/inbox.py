"""Streaming reads and backfills through inbox folders, where raw data lands as Parquet files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgelens.sources.deliveries import split_into_batches
from lodgelens.streaming.live_table import LiveTable
from lodgelens.workspace import materialize, path_exists

NUM_BACKFILL_BATCHES = 3

# Approximate size limit for each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 << 30


def read_inbox(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in `path`."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(path)


def backfill(
    source_df: DataFrame,
    key: str,
    table_factory: Callable[[], LiveTable],
    num_batches: int = NUM_BACKFILL_BATCHES,
) -> DataFrame:
    """Replay a raw table through a live table's inbox in `key` order and return the table's rows.

    Each batch is a separate streaming run that reopens the table, resumes from its checkpoint,
    processes the available data and stops. Keys already in the inbox are skipped, so the backfill
    is idempotent: it can be interrupted, repeated, or rerun after the source has grown.
    """
    spark = source_df.sparkSession
    schema = source_df.schema
    inbox = table_factory().inbox
    if path_exists(spark, inbox):
        existing_df = spark.read.schema(schema).parquet(inbox)
        source_df = materialize(source_df.join(existing_df, key, "left_anti"))
    for batch in split_into_batches(source_df, key, num_batches):
        batch.write.mode("append").parquet(inbox)
        table = table_factory()
        table.catch_up(read_inbox(spark, inbox, schema))
    return table.read()
