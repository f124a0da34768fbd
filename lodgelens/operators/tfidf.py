"""TF-IDF indexes stored as long-format weight tables, with two weighting schemes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, log, log2, sqrt, transform

from lodgelens.operators.analyzers import Analyzer
from lodgelens.operators.cosine import with_vectors
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.ranking import round_score, top_k
from lodgelens.sources.store import StoredTable
from lodgelens.workspace import materialize

NUM_KEYWORDS = 10

_INDEX_TABLES = ("documents", "vocabulary", "weights")


@dataclass(frozen=True)
class WeightingScheme:
    """A term weighting scheme. `idf` is a function of document frequency and corpus size."""

    name: str
    idf: Callable[[Column, Column], Column]
    counts_empty_documents: bool


SMOOTH = WeightingScheme(
    "smooth", lambda doc_freq, n: log((1 + n) / (1 + doc_freq)) + 1, True
)
LOG2 = WeightingScheme("log2", lambda doc_freq, n: log2(n / doc_freq), False)


@dataclass(frozen=True)
class Index:
    """The TF-IDF index of a corpus.

    `documents` has the document key. `vocabulary` has `term`, `df`, `occurrences` and `idf`.
    `weights` has the key, `term`, `tf` and `weight`; each document's weights are positive and
    L2-normalized. A freshly built index also has the raw weights in `unscaled`, which avoids the
    normalization shuffle.
    """

    documents: DataFrame
    vocabulary: DataFrame
    weights: DataFrame
    unscaled: DataFrame | None = None

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `path` holds a complete index. The weights table is written last."""
        return StoredTable(spark, f"{path}/weights").exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Index":
        """Load the index saved at `path`."""
        return cls(
            *(StoredTable(spark, f"{path}/{name}").read() for name in _INDEX_TABLES)
        )

    def vectors(self, *aggregates: Column) -> DataFrame:
        """Return one row per listing with `terms`, `weights` and `aggregates` over its weight rows.

        The aggregates may see unnormalized weights, so they must be scale-invariant. Normalizing
        the packed arrays avoids shuffling and sorting one row per weight.
        """
        if self.unscaled is None:
            return with_vectors(self.documents, self.weights, "listing_no", *aggregates)
        norm = sqrt(F.sum(col("weight") * col("weight"))).alias("length")
        packed = with_vectors(
            self.documents, self.unscaled, "listing_no", norm, *aggregates
        )
        normalized = transform("weights", lambda weight: weight / col("length"))
        return packed.withColumn("weights", normalized).drop("length")

    def in_term_order(self) -> "Index":
        """Sort the index by term for storage, so that scans for a few terms skip most row groups.

        Including `listing_no` in the sort key lets a hot term span as many files as it needs.
        """
        weights = self.weights.orderBy("term", "listing_no")
        return Index(self.documents, self.vocabulary.orderBy("term"), weights)

    def save(self, path: str) -> "Index":
        """Write the three tables to `path` and return an index backed by the stored tables."""
        spark = self.weights.sparkSession
        sorted_index = self.in_term_order()
        tables = ((name, getattr(sorted_index, name)) for name in _INDEX_TABLES)
        return Index(
            *(StoredTable(spark, f"{path}/{name}").replace(df) for name, df in tables)
        )


def build_index(texts: DataFrame, analyzer: Analyzer, scheme: WeightingScheme) -> Index:
    """Build a TF-IDF index from `texts`, which has `listing_no` and `text` columns."""
    postings = materialize(analyzer.postings(texts, mark_texts=True))
    return build_index_from_postings(postings, scheme, "listing_no")


def build_index_from_postings(
    tf_df: DataFrame, scheme: WeightingScheme, key: str
) -> Index:
    """Build an index from materialized postings with one null-term marker row per document."""
    documents = tf_df.where(col("term").isNull()).select(key)
    postings = tf_df.where(col("term").isNotNull()).select(key, "term", "tf")
    corpus_docs = (
        documents if scheme.counts_empty_documents else postings.select(key).distinct()
    )
    vocabulary = materialize(
        postings.groupBy("term")
        .agg(F.count("*").alias("df"), F.sum("tf").alias("occurrences"))
        .withColumn("idf", scheme.idf(col("df"), lit(corpus_docs.count())))
    )
    idfs = vocabulary.where(col("idf") > 0).select("term", "idf")
    weight = (col("tf") * col("idf")).alias("weight")
    weights = join_skewed(postings, idfs, "term").select(key, "term", "tf", weight)
    return Index(documents, vocabulary, l2_normalize(weights, key), weights)


def prune_common_terms(index: Index, one_in: int) -> Index:
    """Drop terms that occur in more than `1 / one_in` of the listings, then renormalize."""
    is_common = col("df") * one_in > index.documents.count()
    weights = index.weights if index.unscaled is None else index.unscaled
    pruned_weights = join_skewed(
        weights, index.vocabulary.where(is_common), "term", "left_anti"
    )
    vocabulary = index.vocabulary.where(~is_common)
    return Index(
        index.documents,
        vocabulary,
        l2_normalize(pruned_weights, "listing_no"),
        pruned_weights,
    )


def l2_normalize(weights: DataFrame, key: str) -> DataFrame:
    """Scale `weight` so that each key's vector has unit L2 norm."""
    weight = col("weight")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return weights.withColumn("weight", weight / norm)


def compute_postings_statistics(postings: DataFrame) -> DataFrame:
    """Return one row with the listing, term, posting and token counts and the maximum `df`."""
    postings = materialize(postings)
    terms = postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("uses")
    )
    totals = terms.agg(
        F.count("*").alias("terms"),
        F.sum("df").alias("postings"),
        F.sum("uses").alias("tokens"),
        F.max("df").alias("max_df"),
    )
    n_listings = postings.agg(count_distinct("listing_no")).scalar()
    return totals.fillna(0).select(n_listings.alias("listings"), "*")


def extract_keywords(index: Index, count: int = NUM_KEYWORDS) -> DataFrame:
    """Return the `count` highest-weighted terms of each listing."""
    ranked = top_k(
        index.weights, ["listing_no"], [round_score("weight").desc(), "term"], count
    )
    return ranked.select("listing_no", "rank", "term", "weight")
