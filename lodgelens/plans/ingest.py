"""Jobs that ingest and export files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans.run import RunContext
from lodgelens.sources.csv_files import (
    HOTEL_EXPORT,
    REVIEW_EXPORT,
    ExportFormat,
    read_csv,
    write_csv,
)
from lodgelens.sources.deliveries import load_export_contents
from lodgelens.sources.word_files import read_word_file, write_word_file
from lodgelens.workspace import working_folder, working_space

logger = logging.getLogger(__name__)


@working_space()
def hotel_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the hotel export files into one raw table and report any rejected files."""
    return _ingest(RunContext(spark, data_dir, output_dir), "hotel_files", HOTEL_EXPORT)


@working_space()
def review_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the review export files into one raw table and report any rejected files."""
    return _ingest(
        RunContext(spark, data_dir, output_dir), "review_files", REVIEW_EXPORT
    )


def review_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reviews as multi-line CSV and read them back as a downstream consumer would."""
    reviews = RunContext(spark, data_dir).spread_reviews.drop("collected_at")
    export_dir = f"{working_folder(spark)}/reviews"
    write_csv(reviews, export_dir)
    return read_csv(spark, export_dir, reviews.schema)


def stop_word_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stop words to a word file and read it back as a table of distinct words."""
    export_dir = f"{working_folder(spark)}/stop_words"
    write_word_file(RunContext(spark, data_dir).raw("stop_words"), export_dir)
    return read_word_file(spark, export_dir)


def _ingest(
    run: RunContext, source_table: str, export_format: ExportFormat
) -> DataFrame:
    records, rejected_files = load_export_contents(run.raw(source_table), export_format)
    rejected_table = f"{source_table}_refused"
    if rejected_count := run.publish(rejected_table, rejected_files).count():
        logger.warning(
            "Refused %d of the %s; see %s",
            rejected_count,
            source_table,
            run.path(rejected_table),
        )
    return run.publish(f"{source_table}_ingest", records.drop("position"))
