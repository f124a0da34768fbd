"""Jobs that compute text similarity between listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lodgelens.operators.cards import build_detail_cards
from lodgelens.operators.catalogue import exceeds_min_comments
from lodgelens.operators.clustering import cluster_listings
from lodgelens.operators.insight import compare_with_peers
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.neighbours import (
    find_competitor_groups,
    add_neighbour_details,
    find_nearest_listings,
    find_approx_nearest_listings,
    find_hotel_neighbours,
)
from lodgelens.operators.pairs import find_similar_pairs
from lodgelens.operators.tfidf import LOG2, SMOOTH, prune_common_terms
from lodgelens.plans.run import RunContext
from lodgelens.schemas import DISPLAY_COLUMNS
from lodgelens.workspace import working_space

# A term is distinctive if it appears in at most 1 in N listings (maximum document frequency).
DISTINCTIVE_ONE_IN = 5


@working_space()
def similar_hotels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish exactly five nearest neighbours for each searchable listing."""
    run = RunContext(spark, data_dir, output_dir)
    enriched_df = add_neighbour_details(run.neighbours, run.hotels, "similar_hotel_id")
    return run.publish("similar_hotels", enriched_df)


@working_space()
def similar_hotels_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five nearest neighbours among listings whose scores are all valid."""
    run = RunContext(spark, data_dir, output_dir)
    corpus, neighbours = _get_strict_catalogue_and_neighbours(run)
    enriched_df = add_neighbour_details(neighbours, corpus, *DISPLAY_COLUMNS)
    return run.publish("similar_hotels_strict", enriched_df)


def similar_hotels_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar listings for each hotel lookup. Unknown hotels produce no rows."""
    run = RunContext(spark, data_dir)
    lookups = run.requests("hotel_lookups").select("request_id", "hotel_id")
    neighbours = find_hotel_neighbours(lookups, run.catalogue, run.build_index(SMOOTH))
    enriched_df = add_neighbour_details(neighbours, run.hotels, "hotel_name")
    return join_skewed(lookups, enriched_df, "hotel_id").drop("hotel_id")


def similar_hotels_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbours per listing after pruning common terms."""
    index = prune_common_terms(
        RunContext(spark, data_dir).build_index(SMOOTH), DISTINCTIVE_ONE_IN
    )
    return find_nearest_listings(index, keep_zeros=False)


def similar_hotels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per listing, at a cost linear in catalogue size."""
    return find_approx_nearest_listings(RunContext(spark, data_dir).build_index(SMOOTH))


def similar_hotel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all listing pairs with cosine similarity >= 0.8, such as duplicates and hotel chains."""
    run = RunContext(spark, data_dir)
    pairs = find_similar_pairs(run.build_index(LOG2))
    hotel_ids = run.hotels.select("listing_no", "hotel_id")
    is_same_hotel = coalesce(col("hotel_id") == col("other_hotel_id"), lit(False))
    return (
        pairs.join(hotel_ids, "listing_no", "left")
        .join(
            hotel_ids.toDF("other_listing_no", "other_hotel_id"),
            "other_listing_no",
            "left",
        )
        .select(*pairs.columns, is_same_hotel.alias("same_hotel"))
    )


def similar_hotel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build competitor groups from listings that are mutual nearest neighbours."""
    run = RunContext(spark, data_dir)
    return find_competitor_groups(run.catalogue, run.neighbours)


def hotel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the searchable listings into ten clusters for browsing and comparison."""
    return cluster_listings(RunContext(spark, data_dir).build_index(SMOOTH).weights)


def hotel_vs_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each searchable listing's aspect scores with those of its nearest neighbours."""
    run = RunContext(spark, data_dir)
    return compare_with_peers(run.catalogue, run.neighbours)


@working_space()
def hotel_detail_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each searchable listing's detail card: attributes, top reviews and neighbours."""
    run = RunContext(spark, data_dir, output_dir)
    cards = build_detail_cards(run.catalogue, run.reviews, run.neighbours)
    return run.publish("hotel_detail_cards", cards)


@working_space()
def hotel_detail_cards_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a recommendation detail card for each listing whose scores are all valid."""
    run = RunContext(spark, data_dir, output_dir)
    _, neighbours = _get_strict_catalogue_and_neighbours(run)
    cards = build_detail_cards(run.valid_hotels, run.reviews, neighbours)
    return run.publish("hotel_detail_cards_strict", cards)


def _get_strict_catalogue_and_neighbours(
    run: RunContext,
) -> tuple[DataFrame, DataFrame]:
    """Return valid listings above the comment threshold and their neighbours within that set."""
    corpus = run.valid_hotels.where(exceeds_min_comments())
    return corpus, run.neighbours_within(corpus)
