"""Jobs that run and analyse free-text search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgelens.functions.reviews import DEFAULT_RESULTS
from lodgelens.operators.catalogue import build_imputed_listings
from lodgelens.operators.search import (
    add_answer_details,
    compute_method_agreement,
    search,
    search_with_settings,
    find_unknown_terms,
)
from lodgelens.operators.tfidf import LOG2, SMOOTH, WeightingScheme
from lodgelens.plans.run import RunContext
from lodgelens.schemas import DISPLAY_COLUMNS
from lodgelens.sources.tables import repartition_if_few_splits
from lodgelens.workspace import working_space


@working_space()
def hotel_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top listings for each request, using its method, threshold and result limit."""
    run = RunContext(spark, data_dir, output_dir)
    listings = build_imputed_listings(run.hotels)
    requests = run.requests("search_requests")
    results = search_with_settings(
        requests, repartition_if_few_splits(listings, "listing_no"), run.analyzer
    )
    enriched_results = add_answer_details(
        results, listings, "hotel_id", *DISPLAY_COLUMNS
    )
    return run.publish("hotel_search", enriched_results)


def search_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listings for every query from the plain-word index."""
    run = RunContext(spark, data_dir)
    return add_answer_details(
        _search_with_defaults(run, SMOOTH), run.hotels, "hotel_id"
    )


def search_log2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listings for every query from the segmented-word index."""
    run = RunContext(spark, data_dir)
    return add_answer_details(_search_with_defaults(run, LOG2), run.hotels, "hotel_id")


def search_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the two search methods for every query."""
    run = RunContext(spark, data_dir)
    results = run.per_scheme(lambda scheme: _search_with_defaults(run, scheme))
    return compute_method_agreement(run.raw("search_requests"), results)


def search_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query terms that don't occur in any searchable listing."""
    run = RunContext(spark, data_dir)
    requests = run.requests("search_requests")
    return run.per_scheme(
        lambda scheme: find_unknown_terms(
            requests, run.listing_texts, run.analyzer(scheme)
        )
    )


def _search_with_defaults(run: RunContext, scheme: WeightingScheme) -> DataFrame:
    """Run every request with the default settings, ignoring per-request overrides."""
    requests = run.requests("search_requests").withColumn("k", lit(DEFAULT_RESULTS))
    return search(requests, run.build_index(scheme), run.analyzer(scheme))
