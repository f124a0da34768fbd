"""Access to the raw Parquet tables in a data folder, each stored as `<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lower, xxhash64, zeroifnull

from lodgelens.schemas import RAW_TABLE_SCHEMAS

# Maps each declared type to the stored types that Spark can losslessly read as that type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp": ("timestamp_ntz",),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema. Undeclared columns are never read."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def validate_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise `ValueError` listing all declared columns that are missing or of incompatible type."""
    errors = []
    for name in table_names:
        actual_types = dict(spark.read.parquet(get_table_path(data_dir, name)).dtypes)
        for field in RAW_TABLE_SCHEMAS[name]:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual not in (expected, *_COMPATIBLE_TYPES.get(expected, ())):
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise ValueError("Unexpected input columns: " + "; ".join(errors))


def compute_files_digest(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> str:
    """Return a short hash of the file paths, sizes and modification times of the given tables."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load([get_table_path(data_dir, name) for name in table_names])
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(lower(F.hex(zeroifnull(digest)))).first()[0]


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the scan has fewer input splits than there are cores.

    Use this before expensive text processing. A DataFrame that already has enough partitions is
    returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.select(key).rdd.getNumPartitions()
    return df if num_splits >= num_cores else df.repartition(num_cores, key)
