"""Word list lookups that work whether or not the list is small enough to broadcast."""

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    when,
    xxhash64,
)

from lodgelens.operators.joins import join_skewed

# Lists within these limits are broadcast; larger ones fall back to a join.
BROADCAST_ENTRIES = 200_000
BROADCAST_ENTRY_BYTES = 200


class WordList:
    """A lookup table with a `word` column. Matching is exact, and duplicates have no effect."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table.select("word").dropna()

    @cached_property
    def entries(self) -> frozenset[str] | None:
        """All entries, or None if the list is too large to broadcast."""
        word_or_null = when(octet_length("word") <= BROADCAST_ENTRY_BYTES, col("word"))
        words = [
            word
            for (word,) in self.table.select(word_or_null).take(BROADCAST_ENTRIES + 1)
        ]
        return (
            None
            if len(words) > BROADCAST_ENTRIES or None in words
            else frozenset(words)
        )

    def drop_rows(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` value is not in the list."""
        return join_skewed(df, self.table.toDF(column), column, "left_anti").select(
            *df.columns
        )

    def drop_elements(self, df: DataFrame, column: str) -> DataFrame:
        """Remove the list's words from an array column, preserving order and duplicates."""
        if self.entries is None:
            matched_df = self.with_listed(df, column, col(column))
            filtered_words = F.filter(
                column, lambda word: ~array_contains("listed", word)
            )
            return matched_df.withColumn(column, filtered_words).drop("listed")
        remover = StopWordsRemover(
            inputCol=column,
            outputCol="kept",
            stopWords=sorted(self.entries),
            caseSensitive=True,
        )
        return remover.transform(df).withColumn(column, col("kept")).drop("kept")

    def with_listed(self, df: DataFrame, source: str, candidates: Column) -> DataFrame:
        """Add a `listed` array column containing the `candidates` that are in the list.

        `candidates` is an array expression derived from column `source`. Each row gets only the
        subset of a large list that it needs. The join key is a hash of `source`; a collision is
        harmless because it only adds entries that the row never looks up.
        """
        keyed_df = df.withColumn("source_hash", xxhash64(source))
        matches = (
            keyed_df.select(
                "source_hash", explode(array_distinct(candidates)).alias("word")
            )
            .join(self.table, "word", "left_semi")
            .groupBy("source_hash")
            .agg(collect_set("word").alias("listed"))
        )
        listed_col = coalesce("listed", array()).alias("listed")
        return join_skewed(keyed_df, matches, "source_hash", "left").select(
            *df.columns, listed_col
        )
