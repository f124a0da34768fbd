"""Rating extraction, guest and hotel id assignment, bias baselines and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, when

from lodgelens.functions.reviews import guest_key, is_complete, split_label
from lodgelens.functions.scores import strict_score
from lodgelens.operators.components import connected_components
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ranking import add_row_position
from lodgelens.workspace import materialize

TRIPLE_COLUMNS = ("review_no", "guest_key", "hotel_id", "rating")

# Key column for each of the two entity kinds that a rating links.
ENTITY_KEYS = {"guest": "guest_key", "hotel": "hotel_id"}

# Minimum rating at which a guest is considered to like the hotel.
MIN_LIKED_RATING = 8.0

BIAS_ITERATIONS = 10
BIAS_DAMPING = 5
_ITERATIONS_PER_CHECKPOINT = 2


def rated_reviews(reviews: DataFrame, valid_hotels: DataFrame) -> DataFrame:
    """Return complete reviews of valid hotels whose score passes strict parsing.

    Adds the `guest_key`, `rating` and `split` columns.
    """
    scored = reviews.where(is_complete()).withColumn("rating", strict_score("score"))
    valid_ids = valid_hotels.select("hotel_id").distinct()
    rated = join_skewed(
        scored.dropna(subset="rating"), valid_ids, "hotel_id", "left_semi"
    )
    return rated.withColumns({"guest_key": guest_key(), "split": split_label()})


def get_training_split(ratings: DataFrame) -> DataFrame:
    """Return the ratings used for model training."""
    return ratings.where(col("split") == "train")


def get_holdout_split(ratings: DataFrame) -> DataFrame:
    """Return the ratings held out for model evaluation."""
    return ratings.where(col("split") == "test")


def count_ratings_by_entity(ratings: DataFrame) -> DataFrame:
    """Count the `ratings` of each guest and hotel, keyed by `kind` and `entity_key`."""
    keys = ratings.select(*(col(key).alias(kind) for kind, key in ENTITY_KEYS.items()))
    return (
        keys.unpivot([], list(ENTITY_KEYS), "kind", "entity_key")
        .groupBy("kind", "entity_key")
        .agg(count("*").alias("ratings"))
    )


def assign_ids(keys: DataFrame, existing_ids: DataFrame | None = None) -> DataFrame:
    """Assign a dense 32-bit `entity_id` to each `entity_key`, in key order within its `kind`.

    If `existing_ids` is given, return only new keys, continuing from each kind's highest id.
    """
    start_id = lit(0)
    if existing_ids is not None:
        keys = keys.join(existing_ids, ["kind", "entity_key"], "left_anti")
        for kind, max_id in existing_ids.groupBy("kind").max("entity_id").collect():
            start_id = when(col("kind") == kind, max_id + 1).otherwise(start_id)
    entity_id = coalesce(
        (start_id + col("position")).try_cast("int"),
        raise_error("There are more keys than 32-bit ids."),
    )
    numbered = add_row_position(keys, ["entity_key"], kind="kind")
    return numbered.select(
        "kind", "entity_key", entity_id.alias("entity_id"), *keys.columns[2:]
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter to one entity kind and rename `entity_key` to that kind's key column."""
    filtered = df.where(col("kind") == kind).drop("kind")
    return filtered.withColumnRenamed("entity_key", ENTITY_KEYS[kind])


def attach_ids(ratings: DataFrame, ids: DataFrame) -> DataFrame:
    """Add the integer ids `guest_no` and `hotel_no` to ratings."""
    columns = ratings.columns
    for kind, key in ENTITY_KEYS.items():
        id_lookup = filter_by_kind(ids, kind).select(
            key, col("entity_id").alias(f"{kind}_no")
        )
        ratings = join_skewed(ratings, id_lookup, key)
    return ratings.select(*columns, "guest_no", "hotel_no")


def compute_bias_baseline(
    ratings: DataFrame, sweeps: int = BIAS_ITERATIONS
) -> DataFrame:
    """Compute the mean rating and the bias-adjusted rating of each guest and hotel.

    Hotel and guest biases are estimated alternately, each correcting for the other, and are damped
    towards zero for entities with few ratings.
    """
    pair_totals = materialize(
        ratings.groupBy("guest_key", "hotel_id").agg(
            count("*").alias("n"), F.sum("rating").alias("points")
        )
    )
    global_mean = lit(pair_totals.agg(F.sum("points") / F.sum("n")).first()[0]).cast(
        "double"
    )

    def estimate_bias(pairs_with_other_bias: DataFrame, key: str) -> DataFrame:
        residual_sum = F.sum(col("points") - col("n") * (global_mean + col("bias")))
        return pairs_with_other_bias.groupBy(key).agg(
            F.sum("n").alias("ratings"),
            (F.sum("points") / F.sum("n")).alias("avg_rating"),
            (residual_sum / (F.sum("n") + BIAS_DAMPING)).alias("bias"),
        )

    def join_bias(biases: DataFrame, key: str) -> DataFrame:
        return join_skewed(pair_totals, biases.select(key, "bias"), key)

    hotel_biases = estimate_bias(pair_totals.withColumn("bias", lit(0.0)), "hotel_id")
    for remaining in reversed(range(sweeps - 1)):
        guest_biases = estimate_bias(join_bias(hotel_biases, "hotel_id"), "guest_key")
        hotel_biases = estimate_bias(join_bias(guest_biases, "guest_key"), "hotel_id")
        if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
            hotel_biases = materialize(hotel_biases)
    guest_biases = estimate_bias(join_bias(hotel_biases, "hotel_id"), "guest_key")

    def format_output(biases: DataFrame, kind: str) -> DataFrame:
        return biases.select(
            lit(kind).alias("kind"),
            col(ENTITY_KEYS[kind]).alias("entity_key"),
            "ratings",
            "avg_rating",
            (global_mean + col("bias")).alias("adjusted_rating"),
        )

    return format_output(guest_biases, "guest").unionByName(
        format_output(hotel_biases, "hotel")
    )


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return each hotel's connected `component` and its size, linking hotels that share a guest.

    Each guest contributes edges from their hotels to the one with the smallest `hotel_id`. This
    connects the same hotels as a clique would, with a linear rather than quadratic edge count.
    """
    guest_hotels = materialize(ratings.select("guest_key", "hotel_id").distinct())
    min_hotel_by_guest = guest_hotels.groupBy("guest_key").agg(
        F.min("hotel_id").alias("home")
    )
    edges = materialize(
        join_skewed(guest_hotels, min_hotel_by_guest, "guest_key")
        .groupBy(col("hotel_id").alias("a"), col("home").alias("b"))
        .count()
    )
    guest_counts = edges.where(col("a") == col("b")).select(
        col("a").alias("node"), "count"
    )
    components = connected_components(edges.drop("count"))
    component_sizes = (
        components.join(guest_counts, "node", "left")
        .groupBy("component")
        .agg(count("*").alias("hotel_count"), F.sum("count").alias("guest_count"))
    )
    return join_skewed(components, component_sizes, "component").select(
        col("node").alias("hotel_id"), "component", "hotel_count", "guest_count"
    )
