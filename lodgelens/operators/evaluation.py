"""Evaluation of rating models on the holdout split."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, when, zeroifnull

from lodgelens.concurrency import map_concurrently
from lodgelens.functions.reviews import DEFAULT_RESULTS
from lodgelens.operators.factorization import AlsSettings, RatingModel, TrainingSet
from lodgelens.operators.ranking import collect_in_rank_order
from lodgelens.operators.ratings import (
    MIN_LIKED_RATING,
    get_holdout_split,
    get_training_split,
)
from lodgelens.operators.recommendations import top_hotels
from lodgelens.workspace import materialize

PARAMETER_GRID = tuple(
    AlsSettings(factor_count=factor_count, regularisation=regularisation)
    for factor_count in (5, 10)
    for regularisation in (0.1, 0.5, 1.0)
)


class Trial(NamedTuple):
    """A fitted model and its holdout error; `rmse` is None if no holdout rating can be scored."""

    settings: AlsSettings
    model: RatingModel
    scored_ratings: int
    rmse: float | None


def compute_holdout_error(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the split sizes and the errors of `predictions` and a mean baseline."""
    is_training = col("split") == "train"
    train_count, holdout_count, train_mean = ratings.agg(
        count_if(is_training),
        count_if(~is_training),
        avg(when(is_training, col("rating"))),
    ).first()
    return predictions.agg(
        lit(train_count).cast("long").alias("train_ratings"),
        lit(holdout_count).cast("long").alias("test_ratings"),
        count("*").alias("scored_ratings"),
        _rmse(lit(train_mean)).alias("baseline_rmse"),
        _rmse(col("prediction")).alias("rmse"),
        avg(F.abs(col("prediction") - col("rating"))).alias("mae"),
    )


def run_trials(
    ratings: DataFrame, grid: Sequence[AlsSettings] = PARAMETER_GRID
) -> list[Trial]:
    """Run a grid search and return the trials by ascending RMSE, with simpler models first on ties."""
    training = TrainingSet(get_training_split(ratings))

    def run_trial(settings: AlsSettings) -> Trial:
        model = RatingModel(materialize(training.fit(settings).vectors))
        predictions = model.predict(get_holdout_split(ratings))
        scored_count, rmse = predictions.agg(
            count("*"), _rmse(col("prediction"))
        ).first()
        return Trial(settings, model, scored_count, rmse)

    trials = map_concurrently(ratings.sparkSession, run_trial, grid)
    return sorted(
        trials,
        key=lambda t: (
            t.rmse or 0.0,
            t.settings.factor_count,
            t.settings.regularisation,
        ),
    )


def evaluate_ranking(
    model: RatingModel, ratings: DataFrame, k: int = DEFAULT_RESULTS
) -> DataFrame:
    """Compute each guest's precision, recall and reciprocal rank at `k` on liked holdout hotels."""
    liked = get_holdout_split(ratings).where(col("rating") >= MIN_LIKED_RATING)
    relevant = materialize(
        model.predict(liked).select("guest_key", "hotel_id").distinct()
    )
    relevant_counts = relevant.groupBy("guest_key").agg(count("*").alias("relevant"))
    guests = materialize(model.guests.join(relevant_counts, "guest_key"))
    is_hit = col("liked").isNotNull()
    recommendations = (
        top_hotels(guests, model.hotels, k)
        .join(
            relevant.withColumn("liked", lit(True)), ["guest_key", "hotel_id"], "left"
        )
        .groupBy("guest_key")
        .agg(
            collect_in_rank_order(col("hotel_id")).alias("recommended"),
            count_if(is_hit).cast("int").alias("hits"),
            F.min(when(is_hit, col("rank"))).alias("first_hit"),
        )
    )
    return recommendations.join(guests, "guest_key").select(
        "guest_key",
        "relevant",
        "recommended",
        "hits",
        (col("hits") / k).alias(f"precision_at_{k}"),
        (col("hits") / col("relevant")).alias(f"recall_at_{k}"),
        zeroifnull(1 / col("first_hit")).alias("reciprocal_rank"),
    )


def _rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction - col("rating"), 2)))
