"""CSV I/O for hotel and review exports, handling BOMs, multi-line fields and escaped quotes."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StructType

from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

BYTE_ORDER_MARK = "\N{BOM}"

_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default value would drop NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ExportFormat:
    """The expected header of a CSV export and the unused columns to drop on load."""

    header: str
    unused: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.header.lower().replace(" ", "_").split(",")


# Header rows of the site's two exports.
HOTEL_EXPORT = ExportFormat(
    "Hotel_ID,Hotel_Name,Hotel_Rank,Hotel_Address,Total_Score,Location,Cleanliness,Service,"
    "Facilities,Value_for_money,Comfort_and_room_quality,comments_count,Hotel_Description",
    unused=("comfort_and_room_quality",),
)
REVIEW_EXPORT = ExportFormat(
    "Hotel ID,Reviewer Name,Nationality,Group Name,Room Type,Score,Score Level,Review Date,"
    "Title,Body"
)


class LoadedExports(NamedTuple):
    """Parsed records and rejected files from a CSV load.

    `records` contains `file`, a `position` that increases within each file, the fields as strings
    and a `well_formed` flag. `refused` contains each rejected `file` and the `reason`.
    """

    records: DataFrame
    refused: DataFrame


def load_exports(
    spark: SparkSession, path: str, export_format: ExportFormat
) -> LoadedExports:
    """Read a file or folder of CSV exports, rejecting files without the expected header.

    LF and CRLF line endings may be mixed within a file. Records with the wrong field count are kept
    and flagged. Multi-line CSV is not splittable, so parallelism is limited by the number of files.
    """
    header_checks = materialize(_check_headers(spark, path, export_format.header))
    reason = when(col("blank"), "no_header").otherwise("wrong_header")
    has_valid_header = col("lf") | col("crlf")
    rejected_files = header_checks.where(~has_valid_header).select(
        "file", reason.alias("reason")
    )

    fields = [
        _normalize_field(name).alias(name)
        for name in export_format.columns
        if name not in export_format.unused
    ]
    records = join_skewed(
        _read_records(spark, path, export_format),
        header_checks.where(has_valid_header),
        "file",
    )
    return LoadedExports(
        records.select("file", "position", *fields, "well_formed"), rejected_files
    )


def _check_headers(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Flag whether each file's first line is the header ending in `lf` or `crlf`, or is `blank`."""
    lines = (
        spark.read.text(path, lineSep="\n")
        .where(col("_metadata.file_block_start") == 0)
        .select(
            col("_metadata.file_path").alias("file"),
            monotonically_increasing_id().alias("position"),
            "value",
        )
    )

    def first_line_equals(line: str) -> Column:
        is_match = col("value").isin(line, BYTE_ORDER_MARK + line)
        return F.min(when(is_match, col("position"))).eqNullSafe(F.min("position"))

    return lines.groupBy("file").agg(
        first_line_equals(header).alias("lf"),
        first_line_equals(f"{header}\r").alias("crlf"),
        (first_line_equals("") | first_line_equals("\r")).alias("blank"),
    )


def _read_records(
    spark: SparkSession, path: str, export_format: ExportFormat
) -> DataFrame:
    """Parse the records of all files, using LF as the line separator.

    With CRLF endings, the CR remains in the last field if that field is unquoted, and only the raw
    record distinguishes it from a quoted CR. Spark exposes the raw text only for corrupt records,
    so the schema includes an extra column to force a mismatch.
    """
    columns = export_format.columns
    schema = ", ".join(
        f"{name} string" for name in [*columns, "surplus_field", "raw_record"]
    )
    records = spark.read.csv(
        path,
        schema,
        multiLine=True,
        columnNameOfCorruptRecord="raw_record",
        **_CSV_OPTIONS,
    )
    raw_record = col("raw_record")
    last_field_index = regexp_count(
        regexp_replace(raw_record, _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    fields = []
    for index, name in enumerate(columns):
        has_trailing_cr = (
            (col("last") == index)
            & ~raw_record.endswith('"')
            & col(name).endswith("\r")
        )
        field = when(has_trailing_cr, left(name, length(name) - 1)).otherwise(col(name))
        fields.append(field.alias(name))
    is_empty_line = col(columns[0]).eqNullSafe("\r") & raw_record.eqNullSafe("")
    return (
        records.where(~is_empty_line)
        .withColumn("last", last_field_index)
        .select(
            col("_metadata.file_path").alias("file"),
            monotonically_increasing_id().alias("position"),
            *fields,
            col("last").eqNullSafe(len(columns) - 1).alias("well_formed"),
        )
    )


def _normalize_field(name: str) -> Column:
    """Normalize line breaks to LF in fields from CRLF files, and convert empty strings to null."""
    normalized = replace(name, lit("\r\n"), lit("\n"))
    return nullif(when(col("crlf"), normalized).otherwise(col(name)), lit(""))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as CSV that round-trips through `read_csv`."""
    df.write.csv(path, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. Empty strings become null and malformed files raise an error."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        **_CSV_OPTIONS,
    )
