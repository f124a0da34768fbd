"""Jobs that clean and validate listings and reviews."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import catalogue, reviews
from lodgelens.plans.run import RunContext


def catalogue_lenient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the searchable catalogue, with scores parsed leniently, imputed and classified."""
    run = RunContext(spark, data_dir, output_dir)
    return run.publish("catalogue_lenient", run.catalogue)


def catalogue_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the recommendation catalogue: listings whose six scores are all valid."""
    run = RunContext(spark, data_dir, output_dir)
    return run.publish("catalogue_strict", run.valid_hotels)


def catalogue_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each catalogue includes each raw listing, with the drop reason if not."""
    return catalogue.get_drop_reasons(RunContext(spark, data_dir).hotels)


def catalogue_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputation median, imputed value count and class sizes for each score."""
    return catalogue.summarize_scores(RunContext(spark, data_dir).hotels)


def score_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw score string with its value under strict and lenient parsing."""
    run = RunContext(spark, data_dir)
    return catalogue.profile_score_formats(run.hotels, run.reviews)


def hotel_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hotel names in order, each with the canonical listing used in reports."""
    return catalogue.build_name_directory(RunContext(spark, data_dir).hotels)


def hotel_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the scores and classes of each searchable listing for display."""
    base_columns = ("listing_no", "hotel_name", "hotel_address", "hotel_rank")
    profiles = catalogue.with_display_texts(RunContext(spark, data_dir).catalogue)
    return profiles.select(
        *base_columns, "total_text", "total_text_long", "aspect_texts"
    )


def reviews_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reviews with a numeric score, a date, a guest key and an unquoted title."""
    run = RunContext(spark, data_dir, output_dir)
    typed_reviews = reviews.parse_reviews(run.reviews).select(*reviews.TYPED_COLUMNS)
    return run.publish("reviews_typed", typed_reviews)


def guest_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive guests from name, nationality and travel group, and count their reviews."""
    return reviews.build_guest_directory(RunContext(spark, data_dir).reviews)


def guest_picklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 guests for the site's picklist."""
    return reviews.build_guest_picklist(RunContext(spark, data_dir).reviews)
