"""Review word frequencies. Inputs have one row per `word` occurrence, with the review's `side`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from lodgelens.operators.ranking import top_k
from lodgelens.workspace import materialize

NUM_TOP_WORDS = 10


def count_words(tokens: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the `occurrences` of each word in each group."""
    return tokens.groupBy(*by, "word").agg(count("*").alias("occurrences"))


def count_words_and_hotels(tokens: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like `count_words`, but also count each word's distinct hotels as `hotel_count`."""
    return (
        count_words(tokens, [*by, "hotel_id"])
        .groupBy(*by, "word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("hotel_id").alias("hotel_count"),
        )
    )


def get_top_words(
    word_counts: DataFrame, by: Sequence[str], k: int = NUM_TOP_WORDS
) -> DataFrame:
    """Return the `k` most frequent words in each group, breaking ties by code point order."""
    ranked = top_k(word_counts, by, [desc("occurrences"), "word"], k)
    return ranked.select(
        *by, "rank", *(name for name in word_counts.columns if name not in by)
    )


def compute_word_contrast(tokens: DataFrame) -> DataFrame:
    """Count each word per `side` and add the high/low `ratio` of add-one smoothed frequencies."""
    word_counts = materialize(
        tokens.groupBy("word").agg(
            *(
                count_if(col("side") == side).alias(f"{side}_count")
                for side in ("high", "low")
            )
        )
    )
    high_smoothed = col("high_count") + 1
    low_smoothed = col("low_count") + 1
    high_total, low_total = word_counts.agg(
        F.sum(high_smoothed), F.sum(low_smoothed)
    ).first()
    return word_counts.withColumn(
        "ratio", (high_smoothed / lit(high_total)) / (low_smoothed / lit(low_total))
    )
