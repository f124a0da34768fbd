"""Reports on each hotel's scores and reviews.

Every report partially aggregates the reviews within each task before any shuffle or join. This
limits skew: a hotel with a third of all reviews only contributes its distinct labels or months.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    desc_nulls_last,
    explode,
    inline,
    inline_outer,
    last_day,
    lead,
    lit,
    min_by,
    months_between,
    sequence,
    struct,
    try_divide,
    when,
)

from lodgelens.functions.scores import lenient_score, score_label
from lodgelens.operators.catalogue import get_first_listings
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ranking import round_score, top_k
from lodgelens.operators.reviews import filter_reviews_with_hotel_id, parse_reviews
from lodgelens.schemas import ASPECT_COLUMNS, SCORE_COLUMNS
from lodgelens.workspace import materialize

BREAKDOWN_DIMENSIONS = (
    "nationality",
    "group_name",
    "room_type",
    "score",
    "score_level",
)
GUEST_DIMENSIONS = ("nationality", "group_name")

TOP_REVIEW_COUNT = 3
REVIEW_DISPLAY_COLUMNS = (
    "review_no",
    "reviewer_name",
    "group_name",
    "score",
    "review_date",
    "title",
    "body",
)


def build_overview(hotels: DataFrame) -> DataFrame:
    """Return the first raw listing for each hotel name, with scores parsed but not imputed."""
    detail_columns = (
        "listing_no",
        "hotel_id",
        "hotel_address",
        "hotel_rank",
        "hotel_description",
    )
    first_listings = get_first_listings(
        hotels, "hotel_name", *detail_columns, *SCORE_COLUMNS
    )
    return first_listings.withColumns(
        {name: lenient_score(name) for name in SCORE_COLUMNS}
    )


def compare_with_all(hotels: DataFrame) -> DataFrame:
    """Compare each raw listing's five aspect scores with the means over all raw listings."""
    parsed = hotels.withColumns(
        {aspect: lenient_score(aspect) for aspect in ASPECT_COLUMNS}
    )
    means = parsed.agg(
        *(F.round(avg(aspect), 2).alias(aspect) for aspect in ASPECT_COLUMNS)
    ).first()
    aspect_structs = (
        struct(
            lit(aspect).alias("aspect"),
            col(aspect).alias("hotel_score"),
            lit(means[aspect]).cast("double").alias("all_hotels_score"),
        )
        for aspect in ASPECT_COLUMNS
    )
    return parsed.select("listing_no", "hotel_id", inline(array(*aspect_structs)))


def compare_with_peers(catalogue: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compare each listing's five aspect scores with those of its few nearest neighbours."""
    peer_scores = catalogue.select(
        col("listing_no").alias("similar_listing_no"),
        struct(*ASPECT_COLUMNS).alias("peer"),
    )
    peers = join_skewed(neighbours, peer_scores, "similar_listing_no").select(
        "listing_no", "peer"
    )
    aspect_structs = (
        struct(
            lit(aspect).alias("aspect"),
            F.max(aspect).alias("hotel_score"),
            avg(f"peer.{aspect}").alias("peer_score"),
            count_if(round_score(f"peer.{aspect}") > round_score(aspect))
            .cast("int")
            .alias("better_peers"),
        )
        for aspect in ASPECT_COLUMNS
    )
    return (
        catalogue.join(peers, "listing_no", "left")
        .groupBy("listing_no")
        .agg(array(*aspect_structs).alias("rows"))
        .select("listing_no", inline_outer("rows"))
    )


def compute_breakdowns(reviews: DataFrame) -> DataFrame:
    """Count each hotel's reviews by `dimension` and `label`, all five dimensions in one pass."""
    labelled = filter_reviews_with_hotel_id(reviews).withColumn(
        "score", lenient_score("score")
    )
    labelled = labelled.withColumn("score", score_label(col("score")))
    return (
        _unpivot_dimensions(labelled, ["hotel_id"], BREAKDOWN_DIMENSIONS)
        .groupBy("hotel_id", "dimension", "label")
        .agg(F.count("*").alias("reviews"))
    )


def compute_guest_mix(reviews: DataFrame) -> DataFrame:
    """Compute review share and mean score by nationality and travel group, per hotel and overall."""
    hotel_label_stats = materialize(
        _unpivot_dimensions(
            parse_reviews(filter_reviews_with_hotel_id(reviews)),
            ["hotel_id", "score"],
            GUEST_DIMENSIONS,
        )
        .groupBy("hotel_id", "dimension", "label")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("score").alias("points"),
            F.count("score").alias("scored"),
        )
    )
    totals = dict(hotel_label_stats.groupBy("dimension").sum("reviews").collect())
    totals_map = create_map(
        *(lit(x) for d in GUEST_DIMENSIONS for x in (d, totals.get(d, 0)))
    )
    label_stats = hotel_label_stats.groupBy("dimension", "label").agg(
        (F.sum("reviews") / totals_map[col("dimension")]).alias("all_share"),
        try_divide(F.sum("points"), F.sum("scored")).alias("all_avg_score"),
    )
    hotel_totals = hotel_label_stats.groupBy("hotel_id", "dimension").agg(
        F.sum("reviews").alias("hotel_total")
    )
    with_hotel_totals = join_skewed(
        hotel_label_stats, hotel_totals, ["hotel_id", "dimension"]
    )
    return join_skewed(with_hotel_totals, label_stats, ["label", "dimension"]).select(
        "hotel_id",
        "dimension",
        "label",
        "reviews",
        (col("reviews") / col("hotel_total")).alias("hotel_share"),
        try_divide("points", "scored").alias("avg_score"),
        "all_share",
        "all_avg_score",
    )


def _unpivot_dimensions(
    reviews: DataFrame, id_columns: list[str], dimensions: Sequence[str]
) -> DataFrame:
    return reviews.unpivot(id_columns, list(dimensions), "dimension", "label").dropna(
        subset="label"
    )


def aggregate_reviews_by_month(reviews: DataFrame) -> DataFrame:
    """Compute `reviews` and `avg_score` per hotel and `month_end`, for months with reviews."""
    # Drop undated reviews after aggregating; filtering first would parse every date twice.
    return (
        parse_reviews(filter_reviews_with_hotel_id(reviews))
        .groupBy("hotel_id", last_day("review_day").alias("month_end"))
        .agg(F.count("review_day").alias("reviews"), avg("score").alias("avg_score"))
        .where(col("reviews") > 0)
    )


def compute_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Return the output of `aggregate_reviews_by_month` with gaps filled by empty months.

    Each month is exploded into itself and the gap that follows it, which avoids a calendar join.
    """
    next_month = lead("month_end").over(
        Window.partitionBy("hotel_id").orderBy("month_end")
    )
    months_to_next = coalesce(
        months_between(next_month, "month_end").cast("int"), lit(1)
    )
    has_reviews = col("offset") == 0
    return (
        aggregate_reviews_by_month(reviews)
        .withColumn("span", months_to_next)
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "hotel_id",
            last_day(add_months("month_end", "offset")).alias("month_end"),
            when(has_reviews, col("reviews")).otherwise(0).alias("reviews"),
            when(has_reviews, col("avg_score")).alias("avg_score"),
        )
    )


def get_top_reviews(
    parsed_reviews: DataFrame, count: int = TOP_REVIEW_COUNT
) -> DataFrame:
    """Return each hotel's highest-scored reviews with their `rank`, breaking ties by `review_no`."""
    order_by = [desc_nulls_last("score"), "review_no"]
    return top_k(
        filter_reviews_with_hotel_id(parsed_reviews), ["hotel_id"], order_by, count
    )


def compute_review_totals(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return first-listing totals and collected review stats for each hotel ID in either table."""
    listing_stats = (
        hotels.dropna(subset="hotel_id")
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("listings"),
            min_by("comments_count", "listing_no").alias("comments_count"),
            min_by(lenient_score("total_score"), "listing_no").alias("total_score"),
        )
    )
    review_stats = (
        parse_reviews(filter_reviews_with_hotel_id(reviews))
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("reviews"),
            avg("score").alias("avg_score"),
            F.min("review_day").alias("first_day"),
            F.max("review_day").alias("last_day"),
        )
    )
    joined = listing_stats.join(review_stats, "hotel_id", "full").fillna(
        0, ["listings", "reviews"]
    )
    return joined.select(
        "hotel_id",
        "listings",
        "reviews",
        *listing_stats.columns[2:],
        *review_stats.columns[2:],
    )


def build_insight_report(
    hotels: DataFrame,
    *,
    aspects: DataFrame,
    counts: DataFrame,
    months: DataFrame,
    words: DataFrame,
) -> DataFrame:
    """Union four reports per hotel name into rows of `section`, `label`, `amount` and `score`.

    The inputs are the results of `compare_with_all`, `compute_breakdowns` and
    `compute_monthly_trend`, and the top words per hotel and side. Each name in `hotels` resolves
    to its first listing.
    """
    first_listings = materialize(
        get_first_listings(hotels, "hotel_name", "listing_no", "hotel_id")
    )
    listing_rows = (
        aspects.join(first_listings.drop("hotel_id"), "listing_no")
        .withColumnsRenamed(
            {
                "aspect": "label",
                "hotel_score": "hotel",
                "all_hotels_score": "all_hotels",
            }
        )
        .unpivot(
            ["hotel_name", "hotel_id", "label"],
            ["hotel", "all_hotels"],
            "section",
            "score",
        )
    )
    sections = [
        _to_report_section(counts, col("dimension"), "label", "reviews"),
        _to_report_section(months, lit("month"), "month_end", "reviews", "avg_score"),
        _to_report_section(words, concat("side", lit("_words")), "word", "occurrences"),
    ]
    review_rows = reduce(DataFrame.unionByName, sections).join(
        first_listings, "hotel_id"
    )
    report = review_rows.unionByName(listing_rows, allowMissingColumns=True)
    return report.select(
        "hotel_name", "hotel_id", "section", "label", "amount", "score"
    )


def _to_report_section(
    df: DataFrame,
    section: Column,
    label_col: str,
    amount_col: str,
    score_col: str | None = None,
) -> DataFrame:
    return df.select(
        "hotel_id",
        section.alias("section"),
        col(label_col).cast("string").alias("label"),
        col(amount_col).alias("amount"),
        (col(score_col) if score_col else lit(None).cast("double")).alias("score"),
    )
