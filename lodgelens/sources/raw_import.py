"""Initialize a data folder from the site's source files: two CSV exports and two word lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lodgelens.operators.ranking import add_row_position
from lodgelens.schemas import RAW_TABLE_SCHEMAS
from lodgelens.sources.csv_files import (
    HOTEL_EXPORT,
    REVIEW_EXPORT,
    ExportFormat,
    load_exports,
)
from lodgelens.sources.tables import get_table_path
from lodgelens.sources.word_files import read_word_file

EXPORT_FORMATS = {"hotels": HOTEL_EXPORT, "hotel_reviews": REVIEW_EXPORT}
WORD_LIST_TABLES = ("stop_words", "compound_words")


def import_exports(
    spark: SparkSession,
    source: str,
    data_dir: str,
    name: str,
    header: str | None = None,
) -> DataFrame:
    """Import CSV exports into the new raw table `name` and return the rejected files.

    Records are numbered from 1, ordered by file name and position. Values that cannot be cast and
    columns missing from the exports are null. Pass `header` for exports with extra or reordered
    columns; columns are matched by name.
    """
    export_format = ExportFormat(header) if header else EXPORT_FORMATS[name]
    records, rejected_files = load_exports(spark, source, export_format)
    id_field, *fields = RAW_TABLE_SCHEMAS[name]
    numbered_df = add_row_position(
        records.withColumnRenamed("position", "line"), ["file", "line"]
    )
    columns = [(col("position") + 1).alias(id_field.name)]
    for field in fields:
        value = col(field.name) if field.name in records.columns else lit(None)
        columns.append(value.try_cast(field.dataType).alias(field.name))
    numbered_df.select(*columns).write.parquet(get_table_path(data_dir, name))
    return rejected_files


def import_words(spark: SparkSession, source: str, data_dir: str, name: str) -> None:
    """Import a word file into the new raw table `name`."""
    read_word_file(spark, source).select("word").write.parquet(
        get_table_path(data_dir, name)
    )
