"""Jobs that prepare the ratings, then train and evaluate the rating model."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import evaluation, ratings
from lodgelens.operators.ratings import TRIPLE_COLUMNS
from lodgelens.plans.run import MODEL_TABLE, RunContext
from lodgelens.workspace import working_space

_TRIAL_SCHEMA = "factor_count int, regularisation decimal(2,1), scored_ratings long, rmse double, best boolean"


def rating_triples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a (guest, hotel, rating) triple for every complete review of a valid hotel."""
    run = RunContext(spark, data_dir, output_dir)
    return run.publish("rating_triples", run.rated_reviews.select(*TRIPLE_COLUMNS))


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the ratings to a deterministic 80/20 train/test split."""
    return RunContext(spark, data_dir).rated_reviews.select(*TRIPLE_COLUMNS, "split")


@working_space()
def surrogate_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write dense integer ids for guests and hotels, and the ratings with those ids attached."""
    run = RunContext(spark, data_dir, output_dir)
    ids = run.publish(
        "surrogate_ids",
        ratings.assign_ids(ratings.count_ratings_by_entity(run.ratings)),
    )
    run.publish("numbered_ratings", ratings.attach_ids(run.ratings, ids))
    return ids


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline ratings for hotels adjusted for guest bias, and vice versa."""
    return ratings.compute_bias_baseline(RunContext(spark, data_dir).rated_reviews)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; hotels are only comparable within one."""
    return ratings.find_rating_components(RunContext(spark, data_dir).rated_reviews)


@working_space()
def als_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the rating model, and return the latent factors of every guest and hotel."""
    vectors = RunContext(spark, data_dir, output_dir).model.vectors
    return vectors.select("kind", "entity_key", "train_ratings", "factors")


@working_space()
def als_holdout_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model's predictions for the holdout set, clamped to the rating scale."""
    return RunContext(spark, data_dir, output_dir).predict_held_out()


def als_holdout_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the model's error and coverage on the holdout set against a constant baseline."""
    run = RunContext(spark, data_dir, output_dir)
    return evaluation.compute_holdout_error(run.ratings, run.predict_held_out())


def als_ranking_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each guest's top five recommendations against their highly rated holdout hotels."""
    run = RunContext(spark, data_dir, output_dir)
    return evaluation.evaluate_ranking(run.model, run.ratings)


@working_space()
def als_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate six rank/regularisation combinations on the holdout set and save the best model."""
    run = RunContext(spark, data_dir, output_dir)
    trials = evaluation.run_trials(run.ratings)
    trials[0].model.save(run.path(MODEL_TABLE))
    rows = [
        (
            params.factor_count,
            Decimal(str(params.regularisation)),
            scored_count,
            rmse,
            index == 0,
        )
        for index, (params, _, scored_count, rmse) in enumerate(trials)
    ]
    return spark.createDataFrame(rows, _TRIAL_SCHEMA)
