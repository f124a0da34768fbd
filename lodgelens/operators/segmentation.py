"""Lexicon-based Vietnamese word segmentation: join space-separated syllables into compound words.

Spark has no Unicode normalization, so this is the one text processing step that runs in Python, on
Arrow batches.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lodgelens.operators.kernels import spans
from lodgelens.operators.word_lists import WordList

MAX_SYLLABLES = 4

# Tokenized text takes many times the memory of its input, so limit the bytes processed at a time.
SLICE_BYTES = 1 << 22

# Generating every candidate n-gram takes far more memory still, so it uses smaller slices.
_NGRAM_SLICE_FRACTION = 1 / 8

# Matches a run of letters, numbers and underscores, or any other non-whitespace character. Python's
# \s also matches four control characters that Unicode doesn't classify as whitespace.
_TOKEN_PATTERN = re.compile(r"\w+|[\S\x1c-\x1f]")

SEGMENTED_SCHEMA = "segmented string, tokens int, compounds int"
_SEGMENTED_ARROW_TYPE = pa.struct(
    {"segmented": pa.string(), "tokens": pa.int32(), "compounds": pa.int32()}
)


class Lexicon(NamedTuple):
    """Lexicon entries and their prefixes (`beginnings`), which let a scan stop early."""

    words: frozenset[str]
    beginnings: frozenset[str]

    @classmethod
    def of(cls, entries: Iterable[str]) -> "Lexicon":
        words = frozenset(entries)
        prefixes = (
            word[:i] for word in words for i, char in enumerate(word) if char == "_"
        )
        return cls(words, frozenset(prefixes))


def cut_pieces(text: str | None) -> list[str]:
    """Normalize text to NFC and tokenize it into syllables, numbers and single symbols."""
    return _TOKEN_PATTERN.findall(unicodedata.normalize("NFC", text or ""))


def join_compounds(text: str | None, lexicon: Lexicon) -> tuple[str, int, int]:
    """Segment text by greedy longest match, returning (text, token count, compound count)."""
    words, prefixes = lexicon
    syllables = cut_pieces(text)
    lowered = " ".join(syllables).lower().split(" ")
    tokens, n_compounds, start = [], 0, 0
    while start < len(syllables):
        ngram, end = lowered[start], start + 1
        if ngram in prefixes:
            for last in range(start + 1, min(start + MAX_SYLLABLES, len(syllables))):
                ngram = f"{ngram}_{lowered[last]}"
                if ngram in words:
                    end = last + 1
                if ngram not in prefixes:
                    break
        if end - start > 1:
            tokens.append("_".join(syllables[start:end]))
            n_compounds += 1
        else:
            tokens.append(syllables[start])
        start = end
    return " ".join(tokens), len(tokens), n_compounds


def apply_in_slices(
    func: Callable[..., pa.Array],
    texts: pa.Array,
    *columns: pa.Array,
    share: float = 1.0,
) -> pa.Array:
    """Apply `func` to a batch in slices of about `share * SLICE_BYTES` bytes of text."""
    slices = _iter_slice_bounds(texts, share)
    return pa.concat_arrays(
        [
            func(*(column[start:end] for column in (texts, *columns)))
            for start, end in slices
        ]
        or [func(texts, *columns)]
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, share: float = 1.0
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any extra columns that yields results per slice.

    Spark sizes batches by row count, so the output for a full batch of long texts could be very
    large.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, end in _iter_slice_bounds(columns[0], share):
                yield func(*(column[start:end] for column in columns))
        # Python workers are reused across tasks and would otherwise hold peak memory while idle.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)


def _iter_slice_bounds(
    texts: pa.Array, share: float = 1.0
) -> Iterator[tuple[int, int]]:
    return spans(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES * share)


def join_compounds_batch(
    texts: pa.Array, words: pa.Array, prefixes: pa.Array
) -> pa.Array:
    """Vectorized `join_compounds`, taking the two `Lexicon` fields as Arrow arrays."""
    offsets, codes, vocab = _tokenize_batch(texts)
    is_last = np.zeros(len(codes), bool)
    is_last[offsets[offsets > 0] - 1] = True

    lowered = pa.array([token.lower() for token in vocab.to_pylist()], pa.string())
    is_prefix = pc.is_in(lowered, prefixes).to_numpy(zero_copy_only=False)
    pos = np.flatnonzero(is_prefix[codes] & ~is_last)
    match_spans = np.zeros(len(codes), np.int8)
    ngrams = lowered.take(codes[pos])
    for step in range(1, MAX_SYLLABLES):
        ngrams = pc.binary_join_element_wise(
            ngrams, lowered.take(codes[pos + step]), "_"
        )
        match_spans[pos[pc.is_in(ngrams, words).to_numpy(zero_copy_only=False)]] = step
        active = (
            pc.is_in(ngrams, prefixes).to_numpy(zero_copy_only=False)
            & ~is_last[pos + step]
        )
        pos, ngrams = pos[active], ngrams.filter(active)
    match_starts = _find_leftmost_matches(match_spans)

    sep_ids = np.where(is_last, np.int32(0), np.int32(1))
    for step in range(1, MAX_SYLLABLES):
        sep_ids[match_starts[match_spans[match_starts] >= step] + step - 1] = 2
    forms = pa.concat_arrays(
        pc.binary_join_element_wise(vocab, sep, "") for sep in ("", " ", "_")
    )
    parts = pa.ListArray.from_arrays(offsets, forms.take(sep_ids * len(vocab) + codes))
    n_joins = np.diff(np.searchsorted(np.flatnonzero(sep_ids == 2), offsets))
    counts = np.diff(offsets) - n_joins, np.diff(np.searchsorted(match_starts, offsets))
    fields = [
        pc.binary_join(parts, ""),
        *(pa.array(count, pa.int32()) for count in counts),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(_SEGMENTED_ARROW_TYPE))


def _tokenize_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts, returning per-text offsets, dictionary-encoded tokens and the dictionary.

    Tokens never span whitespace, so each distinct whitespace-delimited chunk is tokenized once.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    chunks = split.values.dictionary_encode()
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    tokenized = pa.array(map(cut_pieces, distinct_chunks), pa.list_(pa.string()))
    tokens = tokenized.values.dictionary_encode()
    codes = pa.ListArray.from_arrays(tokenized.offsets, tokens.indices).take(
        chunks.indices
    )
    return (
        codes.offsets.take(split.offsets).to_numpy(),
        codes.values.to_numpy(),
        tokens.dictionary,
    )


def _find_leftmost_matches(match_spans: np.ndarray) -> np.ndarray:
    """Return the start positions of the leftmost non-overlapping matches.

    `match_spans` holds, for each token, how many following tokens its longest match covers.
    """
    starts = np.flatnonzero(match_spans)
    ends = starts + match_spans[starts]
    is_selected = np.ones(len(starts), bool)
    for i in (
        np.flatnonzero(starts[1:] <= np.maximum.accumulate(ends)[:-1]) + 1
    ).tolist():
        if starts[i] <= ends[i - 1]:
            is_selected[i], ends[i] = False, ends[i - 1]
    return starts[is_selected]


class Segmenter:
    """Segments the `text` column of a DataFrame using a lexicon of compound words."""

    def __init__(self, compound_words: DataFrame) -> None:
        self._words = WordList(compound_words)

    def segment(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `segmented`, `tokens` and `compounds`. Null is treated as empty."""
        other_cols = [name for name in texts.columns if name != "text"]
        if self._words.entries is None:
            ngrams = sliced_udf(
                _extract_candidate_compounds, "array<string>", _NGRAM_SLICE_FRACTION
            )("text")
            texts = self._words.with_listed(texts, "text", ngrams)
            result = sliced_udf(_segment_with_row_lexicon, SEGMENTED_SCHEMA)(
                "text", "listed"
            )
        else:
            result = self._segment_with_broadcast("text")
        return texts.withColumn("result", result).select(*other_cols, "result.*")

    def count(
        self, texts: DataFrame, counter: Callable[[pa.ListArray], pa.StructArray]
    ) -> DataFrame:
        """Return the total `occurrences` of each `item` that `counter` finds in the segmented texts.

        `counter` takes the dictionary-encoded tokens of a slice of texts and returns its items as
        `values` and `counts`. Only these partial counts leave the segmenting task, not the texts.
        """
        texts, lexicon = texts.select("text"), None
        if self._words.entries is None:
            texts = self.segment(texts).select("segmented")
        else:
            lexicon = self._lexicon

        def count_slice(text_slice: pa.Array) -> pa.RecordBatch:
            if lexicon is not None:
                text_slice = join_compounds_batch(text_slice, *lexicon.value).field(
                    "segmented"
                )
            tokens = pc.split_pattern(text_slice, " ")
            encoded = pa.ListArray.from_arrays(
                tokens.offsets, tokens.values.dictionary_encode()
            )
            return pa.record_batch(counter(encoded).flatten(), ["item", "count"])

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    count_slice(batch[0][start:end])
                    for start, end in _iter_slice_bounds(batch[0])
                )
            pa.default_memory_pool().release_unused()

        counts = texts.mapInArrow(count_partition, "item string, count long")
        return counts.groupBy("item").agg(F.sum("count").alias("occurrences"))

    @cached_property
    def _lexicon(self) -> Broadcast:
        sc = self._words.table.sparkSession.sparkContext
        lexicon = Lexicon.of(self._words.entries)
        return sc.broadcast([pa.array(sorted(field), pa.string()) for field in lexicon])

    def _segment_with_broadcast(self, column: str) -> Column:
        lexicon = self._lexicon

        def segment(texts: pa.Array) -> pa.Array:
            return join_compounds_batch(texts, *lexicon.value)

        return sliced_udf(segment, SEGMENTED_SCHEMA)(column)


def _extract_candidate_compounds(texts: pa.Array) -> pa.Array:
    def extract_ngrams(text: str | None) -> list[str]:
        syllables = [syllable.lower() for syllable in cut_pieces(text)]
        return [
            "_".join(syllables[start : start + length])
            for length in range(2, MAX_SYLLABLES + 1)
            for start in range(len(syllables) - length + 1)
        ]

    def process_slice(text_slice: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_ngrams, text_slice.to_pylist()), pa.list_(pa.string())
        )

    return apply_in_slices(process_slice, texts, share=_NGRAM_SLICE_FRACTION)


def _segment_with_row_lexicon(texts: pa.Array, listed: pa.Array) -> pa.Array:
    def segment(text_slice: pa.Array, words: pa.Array) -> pa.Array:
        lexicons = map(Lexicon.of, words.to_pylist())
        return pa.array(
            map(join_compounds, text_slice.to_pylist(), lexicons), _SEGMENTED_ARROW_TYPE
        )

    return apply_in_slices(segment, texts, listed)
