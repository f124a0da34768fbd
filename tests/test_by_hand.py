"""Small test cases with hand-computed expected results, independent of the SQL definitions."""

import math
from datetime import date

from lodgelens.operators import insight, search
from lodgelens.operators.analyzers import PlainAnalyzer
from lodgelens.operators.neighbours import find_competitor_groups, find_nearest_listings
from lodgelens.operators.ratings import compute_bias_baseline
from lodgelens.operators.tfidf import SMOOTH, Index, build_index, prune_common_terms
from lodgelens.plans.indexing import stop_word_usage
from lodgelens.schemas import ASPECT_COLUMNS
from tests.support import (
    assert_same_rows,
    make_listing,
    make_raw_table,
    review,
    table,
    collect_tuples,
    words,
    write_raw_tables,
)

RATINGS_SCHEMA = "guest_key string, hotel_id string, rating double"
NEIGHBOURS_SCHEMA = "listing_no long, similar_listing_no long, similarity double"


def make_index(spark, *texts: str) -> Index:
    texts_df = table(spark, "listing_no long, text string", enumerate(texts))
    return build_index(texts_df, PlainAnalyzer(words(spark)), SMOOTH)


def test_biases_after_one_sweep(spark):
    ratings = table(
        spark, RATINGS_SCHEMA, [("a", "x", 10.0), ("a", "y", 7.0), ("b", "y", 4.0)]
    )
    # The mean is 7 and damping is 5. Residuals sum to 3 for x (one rating) and -3 for y (two).
    bias_x, bias_y = 3 / 6, -3 / 7
    assert_same_rows(
        collect_tuples(compute_bias_baseline(ratings, sweeps=1)),
        [
            ("hotel", "x", 1, 10.0, 7 + bias_x),
            ("hotel", "y", 2, 5.5, 7 + bias_y),
            ("guest", "a", 2, 8.5, 7 + (3 - bias_x - bias_y) / 7),
            ("guest", "b", 1, 4.0, 7 + (-3 - bias_y) / 6),
        ],
    )


def test_guest_mix(spark):
    stays = [
        ("h1", "vn", "8"),
        ("h1", "fr", None),
        ("h2", "vn", "6"),
        ("h2", "vn", "4"),
    ]
    rows = [
        review(n, h, nationality=country, score=s)
        for n, (h, country, s) in enumerate(stays)
    ]
    assert collect_tuples(
        insight.compute_guest_mix(make_raw_table(spark, "hotel_reviews", rows))
    ) == [
        ("h1", "nationality", "fr", 1, 0.5, None, 0.25, None),
        ("h1", "nationality", "vn", 1, 0.5, 8.0, 0.75, 6.0),
        ("h2", "nationality", "vn", 2, 1.0, 5.0, 0.75, 6.0),
    ]


def test_review_totals(spark):
    hotels = [
        make_listing(1),
        make_listing(2, hotel_id="h1", comments_count=99),
        make_listing(3),
    ]
    reviews = [
        review(1),
        review(2, score="7", review_date="1 tháng 1 2020"),
        review(3, "h9"),
    ]
    totals = insight.compute_review_totals(
        make_raw_table(spark, "hotels", hotels),
        make_raw_table(spark, "hotel_reviews", reviews),
    )
    assert collect_tuples(totals) == [
        ("h1", 2, 2, 10, 8.5, 8.0, date(2020, 1, 1), date(2024, 3, 5)),
        ("h3", 1, 0, 10, 8.5, None, None, None),
        ("h9", 0, 1, None, None, 9.0, date(2024, 3, 5), date(2024, 3, 5)),
    ]


def test_common_terms_are_pruned_before_normalization(spark):
    index = make_index(spark, "all aa", "all aa bb", "all bb", "all")
    similarity = math.sqrt(0.5)
    assert_same_rows(
        collect_tuples(
            find_nearest_listings(prune_common_terms(index, one_in=2), keep_zeros=False)
        ),
        [
            (0, 1, 1, similarity),
            (1, 1, 0, similarity),
            (1, 2, 2, similarity),
            (2, 1, 1, similarity),
        ],
    )


def test_peer_comparison(spark):
    schema = ", ".join(
        ["listing_no long", *(f"{aspect} double" for aspect in ASPECT_COLUMNS)]
    )
    catalogue = table(
        spark, schema, [(n, *[score] * 5) for n, score in enumerate([7.0, 9.0, 7.0])]
    )
    neighbours = table(
        spark, NEIGHBOURS_SCHEMA, [(0, 1, 0.5), (0, 2, 0.0), (1, 0, 0.5)]
    )
    comparison = insight.compare_with_peers(catalogue, neighbours).where(
        "aspect = 'service'"
    )
    expected = [(0, 7.0, 8.0, 1), (1, 9.0, 7.0, 0), (2, 7.0, None, 0)]
    assert collect_tuples(comparison.drop("aspect")) == expected


def test_groups_require_mutual_neighbours_with_positive_similarity(spark):
    mutual = [(1, 2, 0.9), (2, 3, 0.1), (4, 5, 0.0)]
    edges = [*mutual, *((b, a, similarity) for a, b, similarity in mutual), (4, 1, 0.8)]
    catalogue = table(spark, "listing_no long", zip(range(1, 6)))
    groups = collect_tuples(
        find_competitor_groups(catalogue, table(spark, NEIGHBOURS_SCHEMA, edges))
    )
    assert groups == [
        (1, 1, 3, 1),
        (2, 1, 3, 2),
        (3, 1, 3, 1),
        (4, 4, 1, 0),
        (5, 5, 1, 0),
    ]


def test_method_agreement_counts_only_hits(spark):
    smooth = [(1, 7, 0.9), (2, 8, 0.5), (3, 9, 0.0)]
    log2 = [(1, 7, 0.4), (2, 9, 0.3), (3, 5, 0.1)]
    rows = [
        *(("smooth", 1, *row) for row in smooth),
        *(("log2", 1, *row) for row in log2),
    ]
    results = table(spark, f"scheme string, {search.ANSWER_SCHEMA}", rows)
    agreement = search.compute_method_agreement(
        table(spark, "request_id long", [(1,), (2,)]), results
    )
    assert collect_tuples(agreement) == [(1, 2, 3, 1, True), (2, 0, 0, 0, False)]


def test_request_is_unmatched_only_if_all_terms_are_unknown(spark):
    queries = enumerate(["pool spa", "spa spa và", "spa gym", None])
    requests = table(spark, "request_id long, query_text string", queries)
    texts = table(spark, "listing_no long, text string", [(1, "pool")])
    unknown_terms = search.find_unknown_terms(
        requests, texts, PlainAnalyzer(words(spark, "và"))
    )
    assert collect_tuples(unknown_terms) == [("gym", 1, 1), ("spa", 3, 2)]


def test_stop_word_usage_counts_removals_per_analyzer(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path,
        hotels=[make_listing(1, "Rất là đẹp, là ở")],
        hotel_reviews=[review(1, body="là2 là rất là")],
        stop_words=[{"word": word} for word in ("là", "là", "rất_là", "ở", "xa")],
        compound_words=[{"word": "rất_là"}],
    )
    expected = [("là", 2, 1, 2), ("rất_là", 0, 1, 1), ("xa", 0, 0, 0), ("ở", 0, 1, 0)]
    assert collect_tuples(stop_word_usage(spark, raw_dir)) == expected
