"""Build the denormalized detail view, with one row per listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, struct

from lodgelens.operators.catalogue import with_display_texts
from lodgelens.operators.insight import REVIEW_DISPLAY_COLUMNS, get_top_reviews
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ranking import collect_in_rank_order
from lodgelens.operators.reviews import parse_reviews


def build_detail_cards(
    catalogue: DataFrame, reviews: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return each listing's attributes, formatted scores, `best_reviews` and `similar_listings`."""
    top_reviews_df = (
        get_top_reviews(parse_reviews(reviews))
        .groupBy("hotel_id")
        .agg(
            collect_in_rank_order(struct(*REVIEW_DISPLAY_COLUMNS)).alias("best_reviews")
        )
    )
    similar_df = neighbours.groupBy("listing_no").agg(
        collect_in_rank_order(col("similar_listing_no")).alias("similar_listings")
    )
    cards_df = with_display_texts(catalogue).join(similar_df, "listing_no", "left")
    return join_skewed(cards_df, top_reviews_df, "hotel_id", "left").select(
        "listing_no",
        "hotel_id",
        "hotel_name",
        "hotel_address",
        "hotel_rank",
        "hotel_description",
        "total_text",
        "aspect_texts",
        _coalesce_to_empty_array("best_reviews"),
        _coalesce_to_empty_array("similar_listings"),
    )


def _coalesce_to_empty_array(column: str) -> Column:
    return coalesce(column, array()).alias(column)
