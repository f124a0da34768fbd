"""Three analyzers that convert a `text` column into terms.

Each works row by row, apart from the stop word lookup, so counting terms needs no shuffle.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    count,
    explode_outer,
    inline,
    length,
    lower,
    regexp_replace,
    size,
    split,
    zeroifnull,
)

from lodgelens.functions.text import plain_words, term_counts
from lodgelens.operators.segmentation import Segmenter
from lodgelens.operators.word_lists import WordList

# Symbols that are not search terms when they appear as standalone tokens.
IGNORED_SYMBOLS = ",.-:;?%()+/'&"

MIN_REVIEW_WORD_LENGTH = 3


class Analyzer(ABC):
    """Tokenizes text and removes stop words. Columns other than `text` pass through."""

    # `ignored` tokens are dropped before stop word matching; the minimum length applies after it.
    ignored: tuple[str, ...] = ("",)
    shortest = 1

    def __init__(self, stop_words: DataFrame) -> None:
        self.stop_words = WordList(stop_words)

    @abstractmethod
    def tokenize(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with an unfiltered `tokens` array."""

    def is_term(self, token: Column) -> Column:
        """Return whether a token is a valid term, without checking for stop words."""
        return ~token.isin(*self.ignored) & (length(token) >= self.shortest)

    def token_uses(self, texts: DataFrame) -> DataFrame:
        """Return one row per token occurrence, as `word`, before stop word and length filtering."""
        # A plain `explode` would make the planner compute the tokens twice, once for a filter.
        exploded_df = self.tokenize(texts).withColumn("word", explode_outer("tokens"))
        return exploded_df.where(~col("word").isin(*self.ignored)).drop("tokens")

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Return one row per term occurrence, as `word`.

        This is cheaper than `postings` for counting terms across many texts.
        """
        terms_df = self.token_uses(texts).where(self.is_term(col("word")))
        return self.stop_words.drop_rows(terms_df, "word")

    def postings(self, texts: DataFrame, mark_texts: bool = False) -> DataFrame:
        """Return one row per text and `term`, with its term frequency `tf`.

        With `mark_texts`, every text also gets a sentinel row with a null term, so that even texts
        without terms can be counted and listed downstream without rescanning the input.
        """
        counts = term_counts("tokens")
        if mark_texts:
            counts = array_append(coalesce(counts, array()), None)
        postings_df = self.tokenize(texts).select("*", inline(counts)).drop("tokens")
        valid_df = postings_df.where(col("term").isNull() | self.is_term(col("term")))
        return self.stop_words.drop_rows(valid_df, "term")

    def clean_texts(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `clean_text` (its terms, in order) and `words` (the term count)."""
        terms_df = self.tokenize(texts).withColumn(
            "tokens", F.filter("tokens", self.is_term)
        )
        return (
            self.stop_words.drop_elements(terms_df, "tokens")
            .withColumns(
                {"clean_text": array_join("tokens", " "), "words": size("tokens")}
            )
            .drop("tokens")
        )


class PlainAnalyzer(Analyzer):
    """Extracts lowercase, unsegmented words (single syllables) of at least two characters."""

    def tokenize(self, texts: DataFrame) -> DataFrame:
        return texts.withColumn("tokens", plain_words("text")).drop("text")


class _SegmentingAnalyzer(Analyzer):
    def __init__(self, stop_words: DataFrame, segmenter: Segmenter) -> None:
        super().__init__(stop_words)
        self._segmenter = segmenter

    def _segment(self, texts: DataFrame, token_string: Column) -> DataFrame:
        tokens_df = self._segmenter.segment(texts).withColumn(
            "tokens", split(token_string, " ")
        )
        return tokens_df.drop("segmented", "compounds")


class SegmentedWordAnalyzer(_SegmentingAnalyzer):
    """Extracts lowercase segmented words, removing ASCII digits and common standalone symbols."""

    ignored = ("", *IGNORED_SYMBOLS)

    def tokenize(self, texts: DataFrame) -> DataFrame:
        return self._segment(texts, lower(regexp_replace("segmented", "[0-9]+", "")))


class ReviewAnalyzer(_SegmentingAnalyzer):
    """Extracts lowercase segmented words from reviews, removing all digits and short words."""

    shortest = MIN_REVIEW_WORD_LENGTH

    def tokenize(self, texts: DataFrame) -> DataFrame:
        lowercase_df = texts.withColumn("text", lower("text"))
        return self._segment(lowercase_df, regexp_replace("segmented", r"\p{Nd}+", ""))


def count_stop_word_usage(stop_words: DataFrame, **token_dfs: DataFrame) -> DataFrame:
    """Count the rows that each distinct stop word removes from each of the named `token_dfs`."""
    usage_df = stop_words_df = stop_words.select("word")
    for name, tokens_df in token_dfs.items():
        counts_df = tokens_df.groupBy("word").agg(count("*").alias(name))
        usage_df = usage_df.unionByName(
            counts_df.join(stop_words_df, "word", "left_semi"), allowMissingColumns=True
        )
    return usage_df.groupBy("word").agg(
        *(zeroifnull(F.sum(n)).alias(n) for n in token_dfs)
    )
