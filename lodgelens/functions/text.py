"""Tokenize text and clean it for display."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Straight and curly double quotes, which are stripped from titles for display.
DOUBLE_QUOTES = '"“”'


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes."""
    return reduce(replace, map(lit, DOUBLE_QUOTES), text)


def plain_words(text: Column | str) -> Column:
    """Extract lowercase tokens of at least two letters, numbers or underscores, in order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def folded(text: Column | str) -> Column:
    """Lowercase the text and trim spaces, for matching user-entered labels."""
    return trim(lower(text))


def term_counts(tokens: Column | str) -> Column:
    """Return the distinct tokens of an array as structs of `term` and term frequency `tf`.

    Frequencies are computed by sorting the tokens and run-length encoding them.
    """

    def count_runs(sorted_tokens: Column) -> Column:
        def is_run_end(end: Column) -> Column:
            return ~get(sorted_tokens, end - 1).eqNullSafe(get(sorted_tokens, end))

        def build_counts(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, i: struct(
                    get(sorted_tokens, end - 1).alias("term"),
                    (end - coalesce(get(run_ends, i - 1), lit(0)))
                    .cast("long")
                    .alias("tf"),
                ),
            )

        return _bind_once(
            F.filter(sequence(lit(1), array_size(sorted_tokens)), is_run_end),
            build_counts,
        )

    return _bind_once(sort_array(tokens), count_runs)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of at every reference in a lambda."""
    return transform(array(value), func)[0]
