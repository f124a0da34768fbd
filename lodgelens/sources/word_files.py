"""Word lists stored as UTF-8 text, with one entry per line and no header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count


def write_word_file(words: DataFrame, path: str) -> None:
    """Write the `word` column to a new folder as text, one word per line."""
    words.select("word").write.text(path)


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct non-empty lines verbatim as `word`, adding `times_listed` and `compound`."""
    lines = spark.read.text(path).where(col("value") != "")
    return (
        lines.groupBy(col("value").alias("word"))
        .agg(count("*").alias("times_listed"))
        .withColumn("compound", col("word").contains("_"))
    )
