"""Clean raw listings into the two catalogues: lenient for search, strict for recommendation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    min_by,
    nullif,
    struct,
    upper,
    when,
)

from lodgelens.functions.scores import (
    lenient_score,
    score_class,
    format_score,
    strict_score,
)
from lodgelens.functions.text import strip_white_space
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.medians import compute_exact_medians
from lodgelens.operators.ranking import add_row_position
from lodgelens.schemas import ASPECT_COLUMNS, LISTING_INFO_COLUMNS, SCORE_COLUMNS

# A listing is searchable if it has more comments than this. Requests can override the default.
MIN_COMMENTS = 5

CATALOGUE_COLUMNS = (
    "listing_no",
    *LISTING_INFO_COLUMNS,
    "hotel_description",
    "comments_count",
    *SCORE_COLUMNS,
    *(f"{name}_class" for name in SCORE_COLUMNS),
)

ScoreParser = Callable[[str], Column]


def build_lenient_catalogue(
    hotels: DataFrame, min_comments: int = MIN_COMMENTS
) -> DataFrame:
    """Return the searchable listings: `build_imputed_listings` filtered by comment count."""
    return build_imputed_listings(hotels).where(exceeds_min_comments(min_comments))


def build_imputed_listings(hotels: DataFrame) -> DataFrame:
    """Return listings with a description and at least one score, median-imputed and classified."""
    return impute_and_classify(get_scored_listings(hotels), "listing_no").select(
        *CATALOGUE_COLUMNS
    )


def build_strict_catalogue(hotels: DataFrame) -> DataFrame:
    """Return classified listings that have a description and six strictly valid scores."""
    valid_df = _parse_scores(hotels, strict_score).dropna(
        subset=["hotel_description", *SCORE_COLUMNS]
    )
    return _classify_scores(valid_df).select(*CATALOGUE_COLUMNS)


def get_scored_listings(hotels: DataFrame) -> DataFrame:
    """Return listings with a description and at least one score, parsed leniently."""
    described_df = hotels.where(col("hotel_description").isNotNull())
    return _parse_scores(described_df, lenient_score).where(
        coalesce(*SCORE_COLUMNS).isNotNull()
    )


def impute_and_classify(listings: DataFrame, key: str) -> DataFrame:
    """Impute each missing score with its column's exact median and add the `_class` columns."""
    return _classify_scores(
        _impute_scores(listings, compute_exact_medians(listings, SCORE_COLUMNS, key))
    )


def exceeds_min_comments(min_comments: int = MIN_COMMENTS) -> Column:
    """Return whether the site-reported comment count exceeds `min_comments`; null if unknown."""
    return col("comments_count") > min_comments


def score_tags() -> Column:
    """Return a classified listing's six searchable score tags, such as `location_high`."""
    return array(*(concat(lit(f"{name}_"), f"{name}_class") for name in SCORE_COLUMNS))


def searchable_text() -> Column:
    """Concatenate a classified listing's description and score tags."""
    description = nullif(strip_white_space("hotel_description"), lit(""))
    return concat_ws(" ", description, score_tags())


def get_first_listings(listings: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `columns` from the row with the lowest `listing_no` for each non-null `key`."""
    first_listing = min_by(struct(*columns), "listing_no").alias("first")
    return (
        listings.dropna(subset=key)
        .groupBy(key)
        .agg(first_listing)
        .select(key, "first.*")
    )


def with_display_texts(catalogue: DataFrame) -> DataFrame:
    """Add `total_text`, `total_text_long` and the five `aspect_texts`, such as `8.5 (HIGH)`."""
    aspect_texts = (
        format_string("%s (%s)", format_score(col(name), 1), upper(f"{name}_class"))
        for name in ASPECT_COLUMNS
    )
    return catalogue.withColumns(
        {
            "total_text": format_score(col("total_score"), 1),
            "total_text_long": format_score(col("total_score"), 2),
            "aspect_texts": array(*aspect_texts),
        }
    )


def build_name_directory(hotels: DataFrame) -> DataFrame:
    """Return the distinct hotel names, ranked by code point, each mapped to its first listing."""
    per_hotel_df = (
        hotels.dropna(subset="hotel_name")
        .groupBy("hotel_name", "hotel_id")
        .agg(F.min("listing_no").alias("first_no"), count("*").alias("rows"))
    )
    names_df = per_hotel_df.groupBy("hotel_name").agg(
        F.min("first_no").alias("listing_no"),
        min_by("hotel_id", "first_no").alias("hotel_id"),
        F.sum("rows").alias("listings"),
        count("hotel_id").alias("hotel_count"),
    )
    rank = (col("position") + 1).alias("rank")
    return add_row_position(names_df, ["hotel_name"]).select(
        "hotel_name", rank, *names_df.columns[1:]
    )


def get_drop_reasons(hotels: DataFrame) -> DataFrame:
    """Return each raw listing's status in both catalogues: `kept` or the first drop reason."""
    no_description = col("hotel_description").isNull()
    lenient_status = (
        when(col("lenient_missing") == len(SCORE_COLUMNS), "no_scores")
        .when(no_description, "no_description")
        .when(exceeds_min_comments(), "kept")
        .otherwise("few_comments")
    )
    strict_status = (
        when(col("strict_missing") > 0, "invalid_score")
        .when(no_description, "no_description")
        .otherwise("kept")
    )
    missing_counts = {
        "lenient_missing": _count_missing_scores(lenient_score),
        "strict_missing": _count_missing_scores(strict_score),
    }
    status_df = hotels.withColumns(missing_counts).select(
        "listing_no",
        "hotel_id",
        *missing_counts,
        lenient_status.alias("lenient_status"),
        strict_status.alias("strict_status"),
    )
    duplicate_ids_df = hotels.groupBy("hotel_id").count().where(col("count") > 1)
    return join_skewed(status_df, duplicate_ids_df, "hotel_id", "left").select(
        *status_df.columns, col("count").isNotNull().alias("repeated_id")
    )


def summarize_scores(hotels: DataFrame) -> DataFrame:
    """Return each score's imputation median, imputed row count and listing count per class."""
    listings = get_scored_listings(hotels)
    summaries = []
    for name, value in compute_exact_medians(
        listings, SCORE_COLUMNS, "listing_no"
    ).items():
        median = lit(value).cast("double")
        level = score_class(coalesce(name, median))
        summaries.append(
            struct(
                lit(name).alias("score_name"),
                median.alias("median_score"),
                count_if(col(name).isNull() & median.isNotNull()).alias(
                    "filled_listings"
                ),
                *(
                    count_if(level == c).alias(f"{c}_listings")
                    for c in ("low", "medium", "high")
                ),
            )
        )
    totals_df = listings.where(exceeds_min_comments()).agg(
        array(*summaries).alias("summaries")
    )
    return totals_df.select(inline("summaries"))


def profile_score_formats(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each distinct raw score string in both tables and add its strict and lenient values."""
    hotel_scores_df = hotels.unpivot(
        [], list(SCORE_COLUMNS), "source_column", "raw_text"
    )
    review_scores_df = reviews.unpivot([], ["score"], "source_column", "raw_text")
    return (
        hotel_scores_df.unionByName(review_scores_df)
        .dropna(subset="raw_text")
        .groupBy("source_column", "raw_text")
        .agg(count("*").alias("occurrences"))
        .withColumn("strict_value", strict_score("raw_text"))
        .withColumn("lenient_value", lenient_score("raw_text"))
    )


def _parse_scores(hotels: DataFrame, parser: ScoreParser) -> DataFrame:
    return hotels.withColumns({name: parser(name) for name in SCORE_COLUMNS})


def _count_missing_scores(parser: ScoreParser) -> Column:
    return sum(parser(name).isNull().cast("int") for name in SCORE_COLUMNS)


def _impute_scores(
    listings: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    return listings.withColumns(
        {name: coalesce(name, lit(medians[name])) for name in SCORE_COLUMNS}
    )


def _classify_scores(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {f"{name}_class": score_class(col(name)) for name in SCORE_COLUMNS}
    )
