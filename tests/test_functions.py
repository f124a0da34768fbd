import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from lodgelens.functions.reviews import guest_key, split_label
from lodgelens.functions.scores import (
    clamp_score,
    lenient_score,
    score_class,
    score_label,
    format_score,
    strict_score,
)
from lodgelens.functions.text import (
    plain_words,
    strip_quotes,
    strip_white_space,
    term_counts,
)
from tests.awkward import decomposed
from tests.support import table


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = table(spark, f"x {input_type}", [(value,) for value in cases])
        results = [row[0] for row in input_df.select(column_fn(col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_strict_score_accepts_only_digits_with_optional_decimal_separator(check):
    invalid = [
        "-1",
        "+8",
        "1e3",
        " 8",
        "8\n",
        "9.",
        ",5",
        "7,5,0",
        "８",
        "",
        "9" * 400,
        None,
    ]
    check(
        strict_score,
        {"8,5": 8.5, "8.5": 8.5, "10": 10.0, "011": 11.0} | dict.fromkeys(invalid),
    )


def test_lenient_score_accepts_signs_exponents_and_ascii_whitespace(check):
    valid = {
        "8,5": 8.5,
        "-1": -1.0,
        "+8": 8.0,
        "1e3": 1000.0,
        " 8\t\n": 8.0,
        "9.": 9.0,
        ",5": 0.5,
    }
    invalid = [
        "8f",
        "7d",
        "inf",
        "NaN",
        "1e999",
        "0x10",
        "\xa08",
        "7,5,0",
        ".",
        "- 1",
        "",
        None,
    ]
    check(lenient_score, valid | dict.fromkeys(invalid))


def test_score_class_thresholds_are_six_and_eight(check):
    classes = {5.99: "low", 6.0: "medium", 7.99: "medium", 8.0: "high", None: "unknown"}
    check(score_class, classes, "double")


def test_clamp_score_preserves_null(check):
    check(clamp_score, {-1.0: 0.0, 5.0: 5.0, 11.0: 10.0, None: None}, "double")


def test_format_score_rounds_decimal_value_half_away_from_zero(check):
    cases = {
        8.35: "8.4",
        8.25: "8.3",
        -0.15: "-0.2",
        7.96: "8.0",
        12345.0: "12345.0",
        None: "N/A",
    }
    check(lambda score: format_score(score, 1), cases, "double")


def test_score_label_omits_exponent_and_extra_trailing_zeros(check):
    check(
        score_label,
        {8.0: "8.0", 8.54: "8.54", -1.0: "-1.0", -0.0: "0.0", None: None},
        "double",
    )
    literals = [
        f"{mantissa}e{n}"
        for mantissa in ("1", "-1.25", "1.23456789")
        for n in range(-9, 16)
    ]
    fixed_point = {
        float(literal): format(Decimal(literal), "f") for literal in literals
    }
    check(
        score_label,
        {x: t if "." in t else f"{t}.0" for x, t in fixed_point.items()},
        "double",
    )


def test_plain_words_extracts_unicode_tokens_of_at_least_two_characters(check):
    cases = {
        "Khách sạn gần_trung a 5 sao, 35m²": [
            "khách",
            "sạn",
            "gần_trung",
            "sao",
            "35m²",
        ],
        decomposed("khách"): ["kha", "ch"],
        "": [],
    }
    check(plain_words, cases)


def test_strips_whitespace_and_quotes(check):
    check(
        strip_white_space,
        {"\xa0\t a \n b\N{EM SPACE}\r\n": "a \n b", " \n": "", None: None},
    )
    check(strip_quotes, {'“It\'s "ok"”': "It's ok", None: None})


def test_term_counts_match_python_counter(spark):
    rng = random.Random(1)
    arrays = [rng.choices(["a", "b", "ă", ""], k=length) for length in range(12)]
    tokens_df = table(spark, "tokens array<string>", [(tokens,) for tokens in arrays])
    actual = [
        list(map(tuple, row[0]))
        for row in tokens_df.select(term_counts("tokens")).collect()
    ]
    assert actual == [sorted(Counter(tokens).items()) for tokens in arrays]


def test_guest_key_skips_null_parts_but_keeps_empty_strings(spark):
    guests = table(
        spark,
        "reviewer_name string, nationality string, group_name string",
        [
            (" ĐỨC ", None, "Solo"),
            ("\tAn", "", "x"),
            ("", None, None),
            (None, "a", "b"),
        ],
    )
    keys = [row[0] for row in guests.select(guest_key()).collect()]
    assert keys == ["đức_solo", "\tan__x", "", None]


def test_split_label_assigns_about_80_percent_to_train(spark):
    reviews = spark.range(20_000).toDF("review_no")
    assert reviews.where(split_label() == "train").count() == pytest.approx(
        16_000, rel=0.02
    )
