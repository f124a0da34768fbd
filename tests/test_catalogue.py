from lodgelens.operators.catalogue import (
    get_drop_reasons,
    build_lenient_catalogue,
    searchable_text,
    build_strict_catalogue,
    with_display_texts,
)
from tests.support import make_listing, make_raw_table, collect_tuples


def test_medians_are_computed_after_dropping_empty_listings_and_before_comment_filter(
    spark,
):
    rows = [
        make_listing(1, location=None),
        make_listing(2, location="8,1"),
        make_listing(3, location="8,2", comments_count=5),
        make_listing(4, None, location="1"),
    ]
    catalogue = with_display_texts(
        build_lenient_catalogue(make_raw_table(spark, "hotels", rows))
    )
    assert collect_tuples(catalogue, "listing_no", "location") == [(1, 8.15), (2, 8.1)]
    assert catalogue.orderBy("listing_no").first().aspect_texts[0] == "8.2 (HIGH)"


def test_all_null_score_column_stays_unknown(spark):
    hotels = make_raw_table(
        spark, "hotels", [make_listing(1, "\xa0Gần  biển\n", None, location="7,96")]
    )
    catalogue = with_display_texts(build_lenient_catalogue(hotels))
    row = catalogue.withColumn("text", searchable_text()).first()
    assert (row.total_text, row.aspect_texts[:2]) == (
        "N/A",
        ["8.0 (MEDIUM)", "N/A (UNKNOWN)"],
    )
    assert row.text.startswith(
        "Gần  biển total_score_unknown location_medium cleanliness_unknown"
    )


def test_drop_reasons_are_consistent_with_both_catalogues(spark):
    rows = [
        make_listing(1, ""),
        make_listing(2, None, "nan", hotel_id="h1"),
        make_listing(3, None, hotel_id=None),
        make_listing(4, service=" 8", hotel_id=None),
        make_listing(5, comments_count=None),
    ]
    hotels = make_raw_table(spark, "hotels", rows)
    assert collect_tuples(get_drop_reasons(hotels).drop("hotel_id")) == [
        (1, 0, 0, "kept", "kept", True),
        (2, 6, 6, "no_scores", "invalid_score", True),
        (3, 0, 0, "no_description", "no_description", False),
        (4, 0, 1, "kept", "invalid_score", False),
        (5, 0, 0, "few_comments", "kept", False),
    ]
    assert collect_tuples(build_lenient_catalogue(hotels), "listing_no") == [(1,), (4,)]
    assert collect_tuples(build_strict_catalogue(hotels), "listing_no") == [(1,), (5,)]
