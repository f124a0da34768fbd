from datetime import date

from lodgelens.operators import insight
from lodgelens.operators.classifier import fit_level_model, predict_level
from lodgelens.operators.reviews import parse_reviews
from tests.support import make_raw_table, review, table, collect_tuples


def test_monthly_trend_fills_months_without_reviews(spark):
    rows = [
        review(1, review_date="31 tháng 1 2024", score="1"),
        review(2, review_date="2 tháng 4 2024", score="3"),
        review(3, review_date="30 tháng 4 2024", score="bad"),
        review(4, review_date="undated"),
        review(5, None),
    ]
    assert collect_tuples(
        insight.compute_monthly_trend(make_raw_table(spark, "hotel_reviews", rows))
    ) == [
        ("h1", date(2024, 1, 31), 1, 1.0),
        ("h1", date(2024, 2, 29), 0, None),
        ("h1", date(2024, 3, 31), 0, None),
        ("h1", date(2024, 4, 30), 2, 3.0),
    ]


def test_equivalent_score_formats_normalize_to_one_label(spark):
    rows = [
        review(1, score="8"),
        review(2, score="8,0", room_type=""),
        review(3, score="8f"),
    ]
    assert collect_tuples(
        insight.compute_breakdowns(make_raw_table(spark, "hotel_reviews", rows))
    ) == [
        ("h1", "room_type", "", 1),
        ("h1", "score", "8.0", 2),
    ]


def test_top_reviews_are_sorted_numerically_not_lexicographically(spark):
    rows = [
        review(n, score=score) for n, score in enumerate([None, "9,0", "10", "9", "2"])
    ]
    top_reviews = insight.get_top_reviews(
        parse_reviews(make_raw_table(spark, "hotel_reviews", rows))
    )
    assert collect_tuples(top_reviews, "rank", "review_no") == [(1, 2), (2, 1), (3, 3)]


def test_out_of_vocabulary_reviews_fall_back_to_prior(spark):
    labelled = [("high", "good"), ("high", "good"), ("low", "bad bad")]
    unlabelled = enumerate(["good", "bad " * 900, "new", ""])
    training = table(spark, "side string, clean_text string", labelled)
    texts = table(spark, "review_no long, clean_text string", unlabelled)
    predictions = collect_tuples(predict_level(texts, fit_level_model(training)))
    assert [(round(p_high, 3), label) for _, p_high, label in predictions] == [
        (0.818, "high"),
        (0.0, "low"),
        (0.6, "high"),
        (0.6, "high"),
    ]
