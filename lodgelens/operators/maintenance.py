"""Incrementally maintained tables. Merges are idempotent, so a batch can safely be reapplied."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bitwise_not,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from lodgelens.functions.text import term_counts
from lodgelens.operators.analyzers import PlainAnalyzer
from lodgelens.operators.catalogue import (
    impute_and_classify,
    exceeds_min_comments,
    score_tags,
    get_scored_listings,
)
from lodgelens.operators.ranking import top_k
from lodgelens.operators.ratings import assign_ids, count_ratings_by_entity
from lodgelens.operators.tfidf import SMOOTH, build_index_from_postings
from lodgelens.schemas import LISTING_INFO_COLUMNS, SCORE_COLUMNS
from lodgelens.sources.store import StoredTable
from lodgelens.workspace import materialize

LISTING_CONTENT_COLUMNS = (
    *LISTING_INFO_COLUMNS[1:],
    *SCORE_COLUMNS,
    "comments_count",
    "hotel_description",
)
_VERSION_COLUMNS = ("hotel_id", "origin", "origin_no", "crawled_at")


def versions_from_export(hotels: DataFrame) -> DataFrame:
    """Convert hotel export rows to versioned hotel records."""
    return _to_versions(
        hotels.withColumn("crawled_at", lit(None)), "export", "listing_no"
    )


def versions_from_updates(updates: DataFrame) -> DataFrame:
    """Convert recrawled listings to versioned hotel records."""
    return _to_versions(updates, "update", "update_no")


def _to_versions(listings: DataFrame, origin: str, sequence_col: str) -> DataFrame:
    return listings.dropna(subset="hotel_id").select(
        "hotel_id",
        lit(origin).alias("origin"),
        col(sequence_col).alias("origin_no"),
        col("crawled_at").cast("timestamp"),
        *LISTING_CONTENT_COLUMNS,
    )


def _version_precedence() -> Column:
    """Build a sort key that is highest for the latest update, or else the first exported row."""
    is_update = col("origin") == "update"
    tiebreaker = when(is_update, col("origin_no")).otherwise(bitwise_not("origin_no"))
    return struct(
        is_update.alias("is_update"), "crawled_at", tiebreaker.alias("number")
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the highest-precedence version of each hotel."""
    return top_k(versions, ["hotel_id"], [_version_precedence().desc()], 1).drop("rank")


class HotelTable:
    """Table of the current raw record for each hotel. A merge writes only the changed hotels."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, merge=current_versions)

    def merge(self, versions: DataFrame) -> None:
        """Upsert versions that supersede the stored ones or belong to new hotels."""
        incoming = current_versions(versions)
        if not self._table.exists():
            self._table.replace(self._as_stored(incoming))
            return
        existing = self._table.read().select(
            "hotel_id", _version_precedence().alias("stored")
        )
        upserts = materialize(
            incoming.join(existing, "hotel_id", "left")
            .where(col("stored").isNull() | (_version_precedence() > col("stored")))
            .drop("stored")
        )
        if not upserts.isEmpty():
            self._table.add(self._as_stored(upserts))

    def read(self) -> DataFrame:
        """Return the current records, including their `origin` and `origin_no`."""
        return self._table.read().drop("crawled_at")

    def revision(self) -> int:
        """Return the revision number, which increases whenever the table changes."""
        return self._table.revision()

    def _as_stored(self, versions: DataFrame) -> DataFrame:
        return versions


class _AnalysedHotelTable(HotelTable):
    """Hotel table that stores each description as term counts instead of raw text."""

    def __init__(self, spark: SparkSession, path: str, analyzer: PlainAnalyzer) -> None:
        super().__init__(spark, path)
        self._analyzer = analyzer

    def _as_stored(self, versions: DataFrame) -> DataFrame:
        texts = versions.select(
            *_VERSION_COLUMNS,
            *SCORE_COLUMNS,
            "comments_count",
            col("hotel_description").alias("text"),
        )
        tokens = self._analyzer.tokenize(texts)
        return tokens.withColumn("hotel_description", term_counts("tokens")).drop(
            "tokens"
        )


class RefreshableIndex:
    """Plain-word TF-IDF index keyed by `hotel_id` and refreshed as hotel versions are merged.

    Each description is tokenized once, on ingestion. Medians, tags and document frequencies
    depend on all hotels, so the weights are recomputed from the stored term counts.
    """

    def __init__(self, spark: SparkSession, path: str, analyzer: PlainAnalyzer) -> None:
        self._analyzer = analyzer
        self._hotels = _AnalysedHotelTable(spark, f"{path}/hotels", analyzer)
        self._weights = StoredTable(spark, f"{path}/weights")

    def merge(self, versions: DataFrame) -> None:
        """Upsert hotel versions and rebuild the stored weights if they are stale."""
        self._hotels.merge(versions)
        revision_label = f"hotels{self._hotels.revision()}"
        if not self._weights.holds(revision_label):
            self._weights.replace(self._weigh(), revision_label)

    def read(self) -> DataFrame:
        """Return the stored index with columns `hotel_id`, `term`, `tf` and `weight`."""
        return self._weights.read()

    def _weigh(self) -> DataFrame:
        listings = materialize(get_scored_listings(self._hotels.read()))
        catalogue = impute_and_classify(listings, "hotel_id").where(
            exceeds_min_comments()
        )
        tag_tf = lit(1).cast("long").alias("tf")
        tag_terms = transform(
            score_tags(), lambda tag: struct(tag.alias("term"), tag_tf)
        )
        terms_with_sentinel = array_append(concat("hotel_description", tag_terms), None)
        counts = catalogue.select("hotel_id", inline(terms_with_sentinel))
        postings = materialize(
            self._analyzer.stop_words.drop_rows(counts, "term")
            .groupBy("hotel_id", "term")
            .agg(F.sum("tf").alias("tf"))
        )
        return build_index_from_postings(postings, SMOOTH, "hotel_id").weights


class IdRegistry:
    """Append-only mapping of guests and hotels to integer ids. Assigned ids never change."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path)

    def extend(self, ratings: DataFrame, load_no: int) -> None:
        """Assign ids to the unregistered keys in `ratings` and append them to the registry."""
        existing_ids = self.read() if self._table.exists() else None
        new_ids = assign_ids(
            count_ratings_by_entity(ratings).drop("ratings"), existing_ids
        )
        if existing_ids is None or not new_ids.isEmpty():
            self._table.add(new_ids.withColumn("load_no", lit(load_no)))

    def read(self) -> DataFrame:
        """Return each `kind`, `entity_key` and `entity_id` with the `load_no` that added it."""
        return self._table.read()
