"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Sets the fallback directory for local sessions started without `spark.checkpoint.dir`.
WORK_DIR_ENV_VAR = "LODGELENS_WORK_DIR"

_scoped_paths: ContextVar[list[tuple[JavaObject, JavaObject]]] = ContextVar(
    "working_space"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured; there is no default."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir and re.fullmatch(r"local(\[.*\])?", context.master):
        shared_dir = os.environ.get(WORK_DIR_ENV_VAR)
    if not shared_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/lodgelens/{purpose}-{uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for `path` and the fully qualified path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def working_folder(spark: SparkSession) -> str:
    """Create a temp directory, deleted when the enclosing `working_space` or application exits."""
    temp_dir = new_temp_path(spark, "working")
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    if (cleanup_paths := _scoped_paths.get(None)) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        cleanup_paths.append((file_system, hadoop_path))
    return temp_dir


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a temp directory as Parquet and read them back, using `spark` if given.

    Unlike a cache, the result survives executor loss, and the planner sees its actual size when
    deciding what to broadcast.
    """
    spark = spark or rows.sparkSession
    temp_dir = working_folder(spark)
    rows.write.mode("append").parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def working_space() -> Iterator[None]:
    """On exit, delete the temp directories created inside the block or decorated function.

    Any data needed afterwards must therefore be read from a persisted table.
    """
    cleanup_paths = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for file_system, hadoop_path in cleanup_paths:
            file_system.delete(hadoop_path, True)
