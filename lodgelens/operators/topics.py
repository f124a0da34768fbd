"""Cluster sparse vectors into topics using spherical k-means on a bounded sample.

Topics only determine which vectors are co-located. Poor clustering hurts performance but does not
affect results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lodgelens.operators.kernels import SparseRows

NUM_TOPICS = 128

# Topics are fitted on at most this many vectors, using only their most frequent terms.
SAMPLE_SIZE = 8192
_MAX_VOCABULARY_SIZE = 8192
_ITERATIONS = 6

# Topics smaller than this fraction of the mean size are dropped so their vectors get reassigned.
_MIN_TOPIC_SIZE_RATIO = 1 / 4

# Topics whose centroids exceed this cosine similarity belong to the same family.
_RELATED_TOPIC_THRESHOLD = 0.35


def fit_topics(sample: DataFrame) -> "Topics":
    """Fit topics on up to `SAMPLE_SIZE` rows with `terms` and `weights` columns."""
    return Topics.learned_from(
        sample.select("terms", "weights").limit(SAMPLE_SIZE).toArrow()
    )


def assign_topic(topics: "Topics") -> Column:
    """Return the topic ID for a row's `terms` and `weights`. Similar topics have nearby IDs."""

    @arrow_udf("int")
    def predict_topic(terms: pa.Array, weights: pa.Array) -> pa.Array:
        return pa.array(topics.of(pa.table({"terms": terms, "weights": weights})))

    return predict_topic("terms", "weights")


@dataclass(frozen=True)
class Topics:
    """Unit-norm centroids (`centres`), with one column per topic and one row per vocabulary term."""

    vocabulary: pa.Array
    centres: np.ndarray

    @classmethod
    def learned_from(cls, sample: pa.Table) -> "Topics":
        """Fit topics on a sample. Always produces at least one, even if the sample is empty."""
        terms, counts = pc.list_flatten(sample["terms"]).value_counts().flatten()
        vocabulary = terms.take(
            np.argsort(-counts.to_numpy(), kind="stable")[:_MAX_VOCABULARY_SIZE]
        )
        vectors = _project_onto_vocabulary(sample, vocabulary)
        k = max(1, min(NUM_TOPICS, len(sample)))
        seeds = np.random.default_rng(0).permutation(len(sample))[:k]
        centroids = _compute_centroids(vectors.take(seeds), np.arange(len(seeds)), k)
        for _ in range(_ITERATIONS):
            labels = _find_nearest_centroids(vectors, centroids)
            keep_mask = (
                np.bincount(labels, minlength=k)
                >= _MIN_TOPIC_SIZE_RATIO * len(sample) / k
            )
            centroids = np.ascontiguousarray(
                _compute_centroids(vectors, labels, k)[:, keep_mask]
            )
        return cls(
            vocabulary,
            np.ascontiguousarray(centroids[:, _order_by_similarity(centroids)]),
        )

    def of(self, vectors: pa.Table) -> np.ndarray:
        """Return the ID of the nearest topic for each vector."""
        return _find_nearest_centroids(
            _project_onto_vocabulary(vectors, self.vocabulary), self.centres
        )

    def families(self) -> np.ndarray:
        """Label each topic with the lowest ID in its connected component of related topics."""
        adjacency = self.centres.T @ self.centres > _RELATED_TOPIC_THRESHOLD
        return (
            np.linalg.matrix_power(adjacency, len(adjacency))
            .argmax(axis=1)
            .astype(np.int32)
        )


def _project_onto_vocabulary(vectors: pa.Table, vocabulary: pa.Array) -> SparseRows:
    columns = (
        pc.index_in(pc.list_flatten(vectors["terms"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    lengths = pc.list_value_length(vectors["terms"]).to_numpy()
    weights = pc.list_flatten(vectors["weights"]).to_numpy().astype(np.float32)
    return SparseRows(lengths, columns, weights, len(vocabulary)).where(columns >= 0)


def _find_nearest_centroids(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    row_slices = map(slice, vectors.starts[:-1].tolist(), vectors.starts[1:].tolist())
    scores = (
        vectors.weights[s] @ centroids.take(vectors.columns[s], axis=0)
        for s in row_slices
    )
    return np.fromiter((row.argmax() for row in scores), np.int32, len(vectors))


def _compute_centroids(vectors: SparseRows, labels: np.ndarray, k: int) -> np.ndarray:
    flat_indices = vectors.columns * k + labels.repeat(vectors.lengths)
    sums = np.bincount(flat_indices, vectors.weights, vectors.width * k).reshape(-1, k)
    norms = np.linalg.norm(sums, axis=0)
    return (sums / np.where(norms > 0, norms, 1)).astype(np.float32)


def _order_by_similarity(centroids: np.ndarray) -> list[int]:
    """Return the topics in single-linkage leaf order, merging the most similar pairs first."""
    clusters = [[n] for n in range(centroids.shape[1])]
    pairs = np.triu_indices(centroids.shape[1], 1)
    merge_order = np.argsort(-(centroids.T @ centroids)[pairs], kind="stable")
    for i, j in np.transpose(pairs)[merge_order].tolist():
        if clusters[i] is not clusters[j]:
            merged = clusters[i] + clusters[j]
            for topic in merged:
                clusters[topic] = merged
    return clusters[0]
