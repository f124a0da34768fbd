"""Parse, classify and format scores, which arrive as text with a decimal comma or point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_like,
    regexp_replace,
    repeat,
    replace,
    rpad,
    substring_index,
    when,
)

# Number formats accepted by strict and lenient parsing.
STRICT_NUMBER = r"\A[0-9]+([.,][0-9]+)?\z"
LENIENT_NUMBER = r"\A\s*[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Bounds of the rating scale, and inclusive lower bounds of the medium and high classes.
MIN_SCORE = 0.0
MAX_SCORE = 10.0
MEDIUM_SCORE_THRESHOLD = 6.0
HIGH_SCORE_THRESHOLD = 8.0


def strict_score(text: Column | str) -> Column:
    """Parse digits with at most one decimal separator between them; return null for other text."""
    return _parse_finite_number(text, STRICT_NUMBER)


def lenient_score(text: Column | str) -> Column:
    """Parse like `strict_score`, but also accept padding, a sign, an exponent, `.5` and `9.`."""
    return _parse_finite_number(text, LENIENT_NUMBER)


def _parse_finite_number(text: Column | str, pattern: str) -> Column:
    normalized = replace(text, lit(","), lit("."))
    number = when(regexp_like(text, lit(pattern)), normalized).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def score_class(score: Column) -> Column:
    """Classify the score as `low`, `medium` or `high`, or `unknown` if it is null."""
    return (
        when(score >= HIGH_SCORE_THRESHOLD, "high")
        .when(score >= MEDIUM_SCORE_THRESHOLD, "medium")
        .when(score.isNotNull(), "low")
        .otherwise("unknown")
    )


def clamp_score(score: Column) -> Column:
    """Clamp the score to the rating scale, preserving nulls."""
    clamped = least(greatest(score, lit(MIN_SCORE)), lit(MAX_SCORE))
    return when(score.isNotNull(), clamped)


def format_score(score: Column, decimals: int) -> Column:
    """Format the score to fixed decimal places, rounding half away from zero; `N/A` for null."""
    text = format_string(f"%.{decimals}f", F.round(score, decimals))
    return when(score.isNotNull(), text).otherwise("N/A")


def score_label(score: Column) -> Column:
    """Format the score with the fewest decimals needed (at least one) and no exponent."""
    text = score.cast("string")
    return (
        when(score == 0, "0.0")
        .when(text.contains("E"), _expand_scientific_notation(text))
        .otherwise(text)
    )


def _expand_scientific_notation(text: Column) -> Column:
    """Convert a number such as `-1.25E7` or `1.0E-4` to plain decimal notation."""
    sign = regexp_extract(text, "^-?", 0)
    digits = regexp_replace(text, r"0*E.*|[-.]", "")
    point_position = substring_index(text, "E", -1).try_cast("int") + 1
    padded = rpad(digits, greatest(length(digits), point_position + 1), "0")
    large_form = overlay(padded, lit("."), point_position + 1, 0)
    small_form = concat(lit("0."), repeat(lit("0"), -point_position), digits)
    return concat(sign, when(point_position > 0, large_form).otherwise(small_form))
