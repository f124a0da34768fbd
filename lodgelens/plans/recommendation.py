"""Jobs that recommend hotels to guests."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import recommendations
from lodgelens.operators.factorization import solve_guest_factors
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ratings import get_holdout_split
from lodgelens.operators.tfidf import SMOOTH
from lodgelens.plans.run import RunContext
from lodgelens.workspace import materialize, working_space


@working_space()
def guest_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the rating model and write recommendations, with hotel names, for known guests' requests.

    The model's holdout predictions are also written, for monitoring.
    """
    run = RunContext(spark, data_dir, output_dir)
    run.predict_held_out()
    results = recommendations.answer_requests(
        run.requests("recommend_requests"), run.model
    )
    enriched_results = recommendations.name_hotels(results, run.valid_hotels)
    return run.publish("guest_recommendations", enriched_results)


@working_space()
def als_top_hotels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top five hotels for every guest in the model."""
    run = RunContext(spark, data_dir, output_dir)
    top_hotels = recommendations.top_hotels(run.model.guests, run.model.hotels)
    return run.publish("als_top_hotels", top_hotels)


def als_top_unseen_hotels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five hotels for every known guest, excluding those they have rated."""
    run = RunContext(spark, data_dir, output_dir)
    return recommendations.top_hotels(
        run.model.guests, run.model.hotels, seen=run.ratings
    )


def als_top_hotels_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return approximate top five hotels per known guest, each within 0.1 of the exact result."""
    return recommendations.nearly_top_hotels(
        RunContext(spark, data_dir, output_dir).model
    )


def als_top_guests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five guests for every hotel by predicted rating."""
    return recommendations.top_guests(RunContext(spark, data_dir, output_dir).model)


def als_fold_in_guests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold in guests absent from the training set and recommend hotels without refitting."""
    run = RunContext(spark, data_dir, output_dir)
    new_guest_ratings = join_skewed(
        get_holdout_split(run.ratings), run.model.guests, "guest_key", "left_anti"
    )
    guest_factors = run.publish(
        "new_guest_vectors", solve_guest_factors(new_guest_ratings, run.model.hotels)
    )
    top_hotels = recommendations.top_hotels(guest_factors, run.model.hotels).join(
        guest_factors, "guest_key"
    )
    return top_hotels.select(
        "guest_key", "ratings_used", "rank", "hotel_id", "predicted_rating"
    )


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend listings by text similarity to the hotels that each guest rated highly."""
    run = RunContext(spark, data_dir)
    return recommendations.by_content(
        run.rated_reviews, run.catalogue, run.build_index(SMOOTH)
    )


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve cold-start requests with the top hotels of the guest's travel group."""
    run = RunContext(spark, data_dir)
    columns = ("guest_key", "group_name", "hotel_id", "rating", "split")
    ratings = materialize(run.rated_reviews.select(*columns))
    return recommendations.for_unknown_guests(
        run.requests("recommend_requests"), ratings
    )
