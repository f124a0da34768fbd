"""Serving layer for individual queries against the tables written by `site_refresh`."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lodgelens.functions.reviews import DEFAULT_RESULTS
from lodgelens.operators.cards import build_detail_cards
from lodgelens.operators.catalogue import (
    MIN_COMMENTS,
    build_imputed_listings,
    get_first_listings,
)
from lodgelens.operators.factorization import RatingModel
from lodgelens.operators.insight import build_insight_report
from lodgelens.operators.neighbours import add_neighbour_details
from lodgelens.operators.recommendations import name_hotels, top_hotels
from lodgelens.operators.requests import filter_requests_with_positive_k
from lodgelens.operators.reviews import PICKLIST_SIZE
from lodgelens.operators.search import (
    DEFAULT_METHOD,
    SEARCH_METHODS,
    add_answer_details,
    search,
    search_with_settings,
)
from lodgelens.plans.run import MODEL_TABLE, RunContext
from lodgelens.plans.site import TABLES
from lodgelens.schemas import RAW_TABLE_SCHEMAS, DISPLAY_COLUMNS


class Insight(NamedTuple):
    """A hotel's attributes and description (`head`) and its insight report (`report`)."""

    head: DataFrame
    report: DataFrame


class Site:
    """Query API for the site. All results are sorted in display order.

    Stored tables are read as of the latest refresh that was complete when the instance was created.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        self._run = RunContext(spark, data_dir, output_dir)
        self.edition = self._run.table(TABLES[-1]).last_label()
        if self.edition is None:
            raise FileNotFoundError(f"No refresh has been completed in {output_dir}")

    def hotel_names(self, prefix: str = "", results: int = PICKLIST_SIZE) -> DataFrame:
        """Return the first hotel names that start with `prefix`, for use with `insight`."""
        return self._picklist("hotel_overview", "hotel_name", prefix, results)

    def guests(self, prefix: str = "", results: int = PICKLIST_SIZE) -> DataFrame:
        """Return the first guest keys that start with `prefix`, for use with `recommend`."""
        return self._picklist("guest_directory", "guest_key", prefix.lower(), results)

    def search(
        self,
        text: str,
        method: str = DEFAULT_METHOD,
        min_comments: int = MIN_COMMENTS,
        results: int = DEFAULT_RESULTS,
    ) -> DataFrame:
        """Return the top listings for a free-text query, using one of the two `SEARCH_METHODS`.

        Only the default `min_comments` has a stored index; other values build one at query time.
        """
        run, scheme = self._run, SEARCH_METHODS[method]
        request = run.spark.createDataFrame(
            [(0, None, text, method, min_comments, results)],
            RAW_TABLE_SCHEMAS["search_requests"],
        )
        if min_comments == MIN_COMMENTS:
            listings = self._stored("catalogue_lenient")
            index = run.stored_index(scheme, self.edition)
            matches = search(
                filter_requests_with_positive_k(request), index, run.analyzer(scheme)
            )
        else:
            listings = build_imputed_listings(run.hotels)
            matches = search_with_settings(request, listings, run.analyzer)
        enriched_df = add_answer_details(
            matches, listings, "hotel_id", *DISPLAY_COLUMNS
        )
        return enriched_df.drop("request_id").orderBy("rank")

    def card(self, hotel_id: str) -> DataFrame:
        """Return the detail card for each searchable listing of a hotel."""
        return self._cards(hotel_id, "catalogue_lenient", "similar_hotels")

    def recommended_card(self, hotel_id: str) -> DataFrame:
        """Return a recommended hotel's detail cards, even if it is below the comment threshold."""
        return self._cards(hotel_id, "catalogue_strict", "similar_hotels_strict")

    def similar(self, hotel_id: str) -> DataFrame:
        """Return the listings most similar to a hotel, or no rows if it is not searchable."""
        catalogue = self._stored("catalogue_lenient")
        hotel_listings = catalogue.where(col("hotel_id") == hotel_id)
        first_listing = get_first_listings(hotel_listings, "hotel_id", "listing_no")
        neighbours = self._stored("similar_hotels").join(
            first_listing, "listing_no", "left_semi"
        )
        return add_neighbour_details(neighbours, catalogue, *DISPLAY_COLUMNS).orderBy(
            "rank"
        )

    def insight(self, hotel_name: str) -> Insight:
        """Return a hotel's overview and insight report. Both are empty for an unknown name."""
        overview = self._stored("hotel_overview").where(col("hotel_name") == hotel_name)
        # Filter on literal keys so that predicate pushdown can skip other hotels' row groups.
        listing_no, hotel_id = overview.select("listing_no", "hotel_id").first() or (
            None,
            None,
        )
        hotel_filter = col("hotel_id") == hotel_id
        report = build_insight_report(
            overview,
            aspects=self._stored("hotel_vs_all").where(col("listing_no") == listing_no),
            counts=self._stored("review_breakdowns").where(hotel_filter),
            months=self._stored("monthly_trend").where(hotel_filter),
            words=self._stored("top_words_high_low").where(hotel_filter),
        )
        amount_desc = when(col("section") != "month", col("amount")).desc()
        return Insight(overview, report.orderBy("section", amount_desc, "label"))

    def recommend(self, guest_key: str, results: int = DEFAULT_RESULTS) -> DataFrame:
        """Return a guest's top hotels by predicted rating, or no rows for an unknown guest."""
        model = RatingModel(self._stored(MODEL_TABLE))
        guest = model.guests.where(col("guest_key") == guest_key)
        recommendations = top_hotels(guest, model.hotels, results)
        return name_hotels(recommendations, self._stored("catalogue_strict")).orderBy(
            "rank"
        )

    def _cards(
        self, hotel_id: str, catalogue_table: str, neighbours_table: str
    ) -> DataFrame:
        hotel_filter = col("hotel_id") == hotel_id
        listings = self._stored(catalogue_table).where(hotel_filter)
        neighbours = self._stored(neighbours_table).join(
            listings, "listing_no", "left_semi"
        )
        cards = build_detail_cards(
            listings, self._run.reviews.where(hotel_filter), neighbours
        )
        return cards.orderBy("listing_no")

    def _picklist(self, table: str, column: str, prefix: str, limit: int) -> DataFrame:
        matches = self._stored(table).where(col(column).startswith(prefix))
        return matches.select(column).orderBy(column).limit(limit)

    def _stored(self, name: str) -> DataFrame:
        return self._run.table(name).read(self.edition)
