"""Readers for the tables in a corpus directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.sources.tables import get_table_path
from lodgelens.workspace import resolve_hadoop_path

# Below this size per core, Parquet files have too few row groups to keep the cores busy.
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table.

    Small inputs with fewer files than cores are repartitioned; larger inputs are not shuffled.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    files = documents.inputFiles()
    if len(files) >= cores:
        return documents
    resolved_paths = (resolve_hadoop_path(spark, file) for file in files)
    total_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return (
        documents.repartition(cores)
        if total_bytes < cores * _SMALL_INPUT_BYTES_PER_CORE
        else documents
    )
