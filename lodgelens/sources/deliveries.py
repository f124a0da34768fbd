"""Helpers for loading files stored as table rows and for splitting tables into batches."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, regexp_extract

from lodgelens.sources.csv_files import ExportFormat, LoadedExports, load_exports
from lodgelens.workspace import resolve_hadoop_path, working_folder


def split_into_batches(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into `num_batches` contiguous `key` ranges with similar row counts."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(percentile_approx(key, quantiles)).first()[0] or [0] * num_batches
    )
    bound_filters = [
        lit(False),
        *(col(key) <= bound for bound in upper_bounds[:-1]),
        lit(True),
    ]
    return [
        df.where(~up_to_lower & up_to_upper)
        for up_to_lower, up_to_upper in pairwise(bound_filters)
    ]


def load_export_contents(
    files: DataFrame, export_format: ExportFormat
) -> LoadedExports:
    """Parse each row's `content` with `load_exports`, replacing `file` with `file_no`."""
    loaded = load_exports(
        files.sparkSession, write_to_staging_folder(files), export_format
    )
    file_no = regexp_extract("file", r"(-?\d+)\.csv$", 1).cast("long").alias("file_no")
    return LoadedExports(*(df.select(file_no, *df.columns[1:]) for df in loaded))


def write_to_staging_folder(files: DataFrame) -> str:
    """Write each `content` as `<file_no>.csv` on the executors and return the new folder's path."""
    spark = files.sparkSession
    staging_dir = working_folder(spark)
    _, hadoop_path = resolve_hadoop_path(spark, staging_dir)
    # Arrow uses the s3 scheme for Hadoop's s3a file system.
    uri = quote(re.sub("^s3a:", "s3:", hadoop_path.toString()), safe="/:@")
    written_df = files.mapInArrow(partial(_write_files, uri), "file_no long")
    written_df.write.format("noop").mode("append").save()
    return staging_dir


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, staging_dir = FileSystem.from_uri(uri)
    for batch in batches:
        for file_no, content in zip(batch["file_no"], batch["content"]):
            # Write to a hidden temp file and then rename it, so failed or retried tasks are safe.
            temp_path = f"{staging_dir}/.{uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                # Spark skips zero-byte files, so write a newline to ensure they are reported.
                stream.write((content.as_py() or "\n").encode())
            file_system.move(temp_path, f"{staging_dir}/{file_no}.csv")
        yield batch.select(["file_no"])
