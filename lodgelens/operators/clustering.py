"""Cluster listings by running spherical k-means on their TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

DEFAULT_NUM_CLUSTERS = 10

# Terms are hashed into this many features while fitting, which bounds the size of the centroids.
NUM_HASHED_FEATURES = 1 << 16


def cluster_listings(
    weights: DataFrame,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
    seed: int = 42,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Return each listing's `cluster_no`, `cluster_size` and cosine `similarity` to its centroid.

    `cluster_no` is the lowest `listing_no` in the cluster. Similarity is computed on the original,
    unhashed terms. Increase `num_features` for larger vocabularies.
    """
    weights = materialize(weights.select("listing_no", "term", "weight"))
    assignments_df = materialize(
        _assign_clusters(weights, num_clusters, seed, num_features)
    )
    labelled_df = weights.join(assignments_df, "listing_no")
    centroids_df = materialize(
        labelled_df.groupBy("cluster", "term").agg(F.sum("weight").alias("mass"))
    )
    norms_df = centroids_df.groupBy("cluster").agg(
        sqrt(F.sum(F.pow("mass", 2))).alias("length")
    )
    cluster_stats_df = assignments_df.groupBy("cluster").agg(
        F.min("listing_no").alias("cluster_no"), count("*").alias("cluster_size")
    )
    similarity = least(col("product") / col("length"), lit(1.0)).alias("similarity")
    return (
        join_skewed(labelled_df, centroids_df, ["term", "cluster"])
        .groupBy("listing_no", "cluster")
        .agg(F.sum(col("weight") * col("mass")).alias("product"))
        # Small enough to broadcast: one row per cluster.
        .join(broadcast(cluster_stats_df.join(norms_df, "cluster")), "cluster")
        .select("listing_no", "cluster_no", "cluster_size", similarity)
    )


def _assign_clusters(
    weights: DataFrame, num_clusters: int, seed: int, num_features: int
) -> DataFrame:
    if weights.isEmpty():
        return weights.select("listing_no", lit(0).alias("cluster"))
    vectors_df = materialize(_build_hashed_vectors(weights, num_features))
    kmeans = KMeans(
        k=num_clusters, distanceMeasure="cosine", seed=seed, predictionCol="cluster"
    )
    return kmeans.fit(vectors_df).transform(vectors_df).select("listing_no", "cluster")


def _build_hashed_vectors(weights: DataFrame, num_features: int) -> DataFrame:
    feature_index = pmod(F.hash("term"), lit(num_features)).alias("feature")
    sparse_vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(num_features).alias("size"),
        col("cells.feature").alias("indices"),
        col("cells.value").alias("values"),
    )
    vector_structs_df = (
        weights.repartition("listing_no")
        .groupBy("listing_no", feature_index)
        .agg(F.sum("weight").alias("value"))
        .groupBy("listing_no")
        .agg(sort_array(collect_list(struct("feature", "value"))).alias("cells"))
        .select("listing_no", sparse_vector.alias("features"))
    )
    # A struct can't be cast to VectorUDT, but an identity `mapInArrow` can return it as that type.
    schema = StructType().add("listing_no", "long").add("features", VectorUDT())
    return vector_structs_df.mapInArrow(lambda batches: batches, schema)
