"""Pipeline steps shared by jobs."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgelens.concurrency import map_concurrently
from lodgelens.operators.analyzers import (
    Analyzer,
    PlainAnalyzer,
    ReviewAnalyzer,
    SegmentedWordAnalyzer,
)
from lodgelens.operators.catalogue import (
    build_lenient_catalogue,
    searchable_text,
    build_strict_catalogue,
)
from lodgelens.operators.factorization import RatingModel, TrainingSet
from lodgelens.operators.neighbours import find_nearest_listings
from lodgelens.operators.ratings import (
    TRIPLE_COLUMNS,
    get_holdout_split,
    rated_reviews,
    get_training_split,
)
from lodgelens.operators.requests import deduplicate_requests
from lodgelens.operators.review_words import get_top_words, count_words
from lodgelens.operators.reviews import (
    get_high_and_low_texts,
    filter_reviews_with_hotel_id,
)
from lodgelens.operators.segmentation import Segmenter
from lodgelens.operators.tfidf import LOG2, SMOOTH, Index, WeightingScheme, build_index
from lodgelens.sources.store import StoredTable
from lodgelens.sources.tables import read_table, repartition_if_few_splits
from lodgelens.workspace import materialize, new_temp_path

MODEL_TABLE = "rating_model"


class RunContext:
    """Access to the raw tables, intermediate results and output directory of one job run.

    Properties are evaluated lazily and memoised. No state is shared between runs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._output_dir = output_dir
        self._tables: dict[str, StoredTable] = {}

    def raw(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_table(self.spark, self._data_dir, name)

    def requests(self, name: str) -> DataFrame:
        """Read and deduplicate a request log."""
        return deduplicate_requests(self.raw(name))

    @cached_property
    def output_dir(self) -> str:
        return self._output_dir or new_temp_path(self.spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return the named output table."""
        return self._tables.setdefault(name, StoredTable(self.spark, self.path(name)))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named output table with `df` and return the stored data."""
        return self.table(name).replace(df)

    @cached_property
    def hotels(self) -> DataFrame:
        return self.raw("hotels")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.raw("hotel_reviews")

    @cached_property
    def spread_reviews(self) -> DataFrame:
        """The reviews, repartitioned if needed to parallelise text processing."""
        return repartition_if_few_splits(self.reviews, "review_no")

    @cached_property
    def catalogue(self) -> DataFrame:
        """The searchable listings."""
        return build_lenient_catalogue(self.hotels)

    @cached_property
    def valid_hotels(self) -> DataFrame:
        """The listings eligible for recommendation."""
        return build_strict_catalogue(self.hotels)

    @cached_property
    def listing_texts(self) -> DataFrame:
        """`listing_no` and `text` of the searchable listings."""
        return get_listing_texts(self.catalogue)

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(self.raw("compound_words"))

    @cached_property
    def review_words(self) -> ReviewAnalyzer:
        return ReviewAnalyzer(self.raw("stop_words"), self.segmenter)

    def analyzer(self, scheme: WeightingScheme) -> Analyzer:
        """Return the text analyzer for a weighting scheme."""
        if scheme is SMOOTH:
            return PlainAnalyzer(self.raw("stop_words"))
        return SegmentedWordAnalyzer(self.raw("stop_words"), self.segmenter)

    def build_index(self, scheme: WeightingScheme) -> Index:
        """Build a TF-IDF index of the searchable listings."""
        return build_index(self.listing_texts, self.analyzer(scheme), scheme)

    def stored_index(self, scheme: WeightingScheme, edition: str) -> Index:
        """Load the index that a refresh wrote to the output directory for `edition`."""
        table_names = (
            "catalogue_lenient",
            f"vocabulary_{scheme.name}",
            f"tfidf_{scheme.name}",
        )
        catalogue, vocabulary, weights = (
            self.table(name).read(edition) for name in table_names
        )
        return Index(catalogue.select("listing_no"), vocabulary, weights)

    def neighbours_within(self, listings: DataFrame) -> DataFrame:
        """Find each listing's nearest neighbours, using only `listings` as the corpus."""
        return find_nearest_listings(
            build_index(get_listing_texts(listings), self.analyzer(SMOOTH), SMOOTH)
        )

    def per_scheme(self, compute: Callable[[WeightingScheme], DataFrame]) -> DataFrame:
        """Run `compute` for both schemes concurrently and union with a leading `scheme` column."""
        # Initialise the cached property first so that the threads don't each compute it.
        _ = self.listing_texts

        def compute_with_label(scheme: WeightingScheme) -> DataFrame:
            return compute(scheme).select(lit(scheme.name).alias("scheme"), "*")

        return DataFrame.unionByName(
            *map_concurrently(self.spark, compute_with_label, (SMOOTH, LOG2))
        )

    @cached_property
    def neighbours(self) -> DataFrame:
        """The nearest neighbours of every searchable listing."""
        return find_nearest_listings(self.build_index(SMOOTH))

    def word_uses(self, reviews: DataFrame, *columns: str) -> DataFrame:
        """Explode high- and low-rated reviews into one row per `word`, with `side` and `columns`."""
        return self.review_words.occurrences(get_high_and_low_texts(reviews, *columns))

    @cached_property
    def hotel_top_words(self) -> DataFrame:
        """The most frequent words in each hotel's high- and low-rated reviews."""
        occurrences = self.word_uses(
            filter_reviews_with_hotel_id(self.spread_reviews), "hotel_id"
        )
        group_columns = ("hotel_id", "side")
        return get_top_words(count_words(occurrences, group_columns), group_columns)

    @cached_property
    def rated_reviews(self) -> DataFrame:
        """The reviews that qualify as ratings, with all their columns."""
        return rated_reviews(self.reviews, self.valid_hotels)

    @cached_property
    def ratings(self) -> DataFrame:
        """The ratings and their `split`, materialised for reuse."""
        return materialize(self.rated_reviews.select(*TRIPLE_COLUMNS, "split"))

    @cached_property
    def model(self) -> RatingModel:
        """The rating model, fitted on the training set and saved to the output directory."""
        return (
            TrainingSet(get_training_split(self.ratings))
            .fit()
            .save(self.path(MODEL_TABLE))
        )

    def predict_held_out(self) -> DataFrame:
        """Write and return the model's predictions for the holdout set."""
        holdout_df = get_holdout_split(self.ratings).drop("split")
        return self.publish("als_holdout_predictions", self.model.predict(holdout_df))


def get_listing_texts(catalogue: DataFrame) -> DataFrame:
    """Return the searchable `text` for each `listing_no`."""
    return repartition_if_few_splits(catalogue, "listing_no").select(
        "listing_no", searchable_text().alias("text")
    )
