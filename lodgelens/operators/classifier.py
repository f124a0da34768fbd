"""A multinomial naive Bayes model that classifies reviews as high- or low-rated from their words.

The model is a table with one row per word, so the vocabulary can be of any size. The class prior is
stored under the empty string, which acts as a bias token that occurs once in every review.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    split,
    when,
)

from lodgelens.operators.joins import join_skewed
from lodgelens.operators.review_words import compute_word_contrast

# Decimal sums don't depend on the order of addition, so identical texts get equal probabilities.
_LOG_ODDS_TYPE = "decimal(12,8)"


def fit_level_model(reviews: DataFrame) -> DataFrame:
    """Fit on `clean_text` and the label `side`, returning each `word`'s high-class `log_odds`."""
    contrast_df = compute_word_contrast(
        reviews.select("side", explode(_words()).alias("word"))
    )
    high_count, low_count = (
        count_if(col("side") == side) + 1 for side in ("high", "low")
    )
    prior_df = reviews.agg(
        lit("").alias("word"), (high_count / low_count).alias("ratio")
    )
    ratios_df = prior_df.unionByName(contrast_df.select("word", "ratio"))
    return ratios_df.select("word", log("ratio").cast(_LOG_ODDS_TYPE).alias("log_odds"))


def predict_level(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Replace `clean_text` with `p_high` and `predicted_side`.

    The other columns must uniquely identify a review. Out-of-vocabulary words are ignored.
    """
    key_columns = [name for name in reviews.columns if name != "clean_text"]
    words_df = reviews.select(
        *key_columns, explode(array_append(_words(), "")).alias("word")
    )
    return (
        join_skewed(words_df, model, "word")
        .groupBy(*key_columns)
        .agg((1 / (1 + exp(-F.sum("log_odds")))).alias("p_high"))
        .withColumn(
            "predicted_side", when(col("p_high") >= 0.5, "high").otherwise("low")
        )
    )


def _words() -> Column:
    return array_remove(split("clean_text", " "), "")
