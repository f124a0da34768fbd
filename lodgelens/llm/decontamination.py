"""Detect and remove benchmark passages that leaked into training documents."""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from lodgelens.llm.batches import make_arrow_udf, share, to_struct_array
from lodgelens.llm.columns import (
    join_on_document_key,
    document_key,
    sanitize_text,
    with_struct_fields,
)
from lodgelens.llm.suffix_automaton import SuffixAutomaton
from lodgelens.llm.window_filter import might_contain_window, split_normalised_words
from lodgelens.llm.words import TokenizedTexts
from lodgelens.workspace import materialize

_SPANS_SCHEMA = "array<struct<start: long, end: long, longest_match: long, item_ids: array<string>>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
    }
)


class BenchmarkMatcher:
    """A word-level suffix automaton over benchmark items, with windows indexed by end state."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, window: int
    ) -> None:
        words = split_normalised_words(texts)
        encoded = words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy().astype(np.int64)
        self.word_pairs = pd.Index(np.unique(symbols[:-1] << 32 | symbols[1:]))
        items = [symbols[start:end].tolist() for start, end in pairwise(words.bounds)]
        self.narrowest = min([window, *filter(None, map(len, items))])
        self.automaton = automaton = SuffixAutomaton(items)

        self.windows: dict[int, dict[int, set]] = {}
        for item_id, item in zip(item_ids, items):
            width = min(window, len(item))
            for state in automaton.windows(item, width):
                self.windows.setdefault(state, {}).setdefault(width, set()).add(item_id)
        # Map each state to its nearest suffix-link ancestor with windows, defaulting to the root.
        self.next_windows = [0] * len(automaton.links)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            link = automaton.links[state]
            self.next_windows[state] = (
                link if link in self.windows else self.next_windows[link]
            )

    def spans(self, words: TokenizedTexts) -> Iterator[tuple[int, dict]]:
        """Yield (text index, span) for each span covered by matching windows.

        A match cannot include a word or bigram that is absent from the items. Texts are split at
        those points, and only segments long enough for a window are run through the automaton.
        """
        symbols = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        bigram_starts = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        bigram_keys = (
            symbols[bigram_starts].astype(np.int64) << 32 | symbols[bigram_starts + 1]
        )
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[
            bigram_starts[self.word_pairs.get_indexer(bigram_keys) >= 0] + 1
        ] = False
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = (np.diff(boundaries) >= self.narrowest) & (
            symbols[boundaries[:-1]] >= 0
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        for text_idx, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            for span in self._stream(
                symbols[start:end].tolist(), start - int(words.bounds[text_idx])
            ):
                yield text_idx, span

    def _stream(self, symbols: list[int], word_offset: int) -> list[dict]:
        def iter_window_matches() -> Iterator[dict]:
            matches = self.automaton.longest_matches(symbols)
            for end, (state, length) in enumerate(matches, word_offset + 1):
                while state:
                    for width, item_ids in self.windows.get(state, {}).items():
                        if width <= length:
                            yield _make_span(end - width, end, length, item_ids)
                    state = self.next_windows[state]

        return _merge_overlapping_spans(iter_window_matches())


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: Fraction = Fraction(1, 20),
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Flag and remove overlap between each full `text` and the `benchmark` (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit
    if it is part of a match of `window` consecutive words of an item, or of an entire shorter item.
    The following columns are added, overwriting any with the same names:

    - `n_words`: the number of words in the text.
    - `spans`: merged overlapping matches, each with its word range [`start`, `end`),
      `longest_match` and `item_ids`.
    - `clean_text`: the text with the spans removed.
    - `n_hit`: the number of matched words.
    - `item_ids`: the ids of all matched items, sorted as strings.
    - `contaminated`: whether hits make up at least `max_coverage` of the words.

    Null or empty documents and items have no words. Duplicate item ids are reported once, and items
    with a null id still match but are not reported. Each input row produces one output row, even if
    it is a duplicate or has a null `doc_id`. An empty benchmark matches nothing.

    Items are sized first and hash-partitioned into blocks of about `automaton_bytes` of text; a
    block's automaton needs roughly 200 times that much memory. Blocks are collected and broadcast
    one at a time. A single block takes one pass over the documents and no shuffle. Any additional
    blocks share one extra pass, which prefilters the documents that might contain a window.
    """
    spark = documents.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    n_bytes = items_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / automaton_bytes)
    item_block = pmod(xxhash64("item_id", "text"), lit(n_blocks))

    def broadcast_matcher(block: int) -> Broadcast:
        block_items = items_df.where(item_block == block).toArrow()
        texts = block_items["text"].combine_chunks()
        return share(
            spark, BenchmarkMatcher(block_items["item_id"].to_pylist(), texts, window)
        )

    prior_spans = lit(None).cast(_SPANS_SCHEMA)
    matches_df = None
    if n_blocks > 1:
        items_df = materialize(items_df)
        is_candidate = might_contain_window(sanitize_text(), items_df, n_bytes, window)
        candidates_df = materialize(
            documents.select("doc_id", "text").where(is_candidate)
        )
    for block in range(1, n_blocks):
        matcher = broadcast_matcher(block)
        hits_df = with_struct_fields(
            candidates_df, _find_contaminated_spans(matcher, prior_spans)
        ).where(size("spans") > 0)
        hits_df = hits_df.select(document_key(), "spans")
        matches_df = materialize(
            hits_df if matches_df is None else hits_df.union(matches_df)
        )
        matcher.destroy()
    if matches_df is not None:
        matches_df = matches_df.groupBy("document").agg(
            flatten(collect_set("spans")).alias("spans")
        )
        documents = join_on_document_key(documents, matches_df)
        prior_spans = col("spans")

    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    meets_threshold = (
        n_hit * max_coverage.denominator >= col("n_words") * max_coverage.numerator
    )
    return with_struct_fields(
        documents, _find_contaminated_spans(broadcast_matcher(0), prior_spans)
    ).withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "n_hit": n_hit,
            "item_ids": array_sort(array_distinct(flatten("spans.item_ids"))),
            "contaminated": (n_hit > 0) & meets_threshold,
        }
    )


def _find_contaminated_spans(matcher: Broadcast, prior_spans: Column) -> Column:
    """Return `n_words`, `spans` merged with `prior_spans`, and `clean_text` (null if no spans)."""

    def scan_batch(texts: pa.Array, batch_prior_spans: pa.Array) -> pa.StructArray:
        words = split_normalised_words(texts)
        spans_by_row = [row_spans or [] for row_spans in batch_prior_spans.to_pylist()]
        for row_idx, span in matcher.value.spans(words):
            spans_by_row[row_idx].append(span)
        merged_spans = [
            _merge_overlapping_spans(sorted(row_spans, key=lambda span: span["end"]))
            for row_spans in spans_by_row
        ]
        clean_texts = [
            _remove_spans(text, row_spans) if row_spans else None
            for text, row_spans in zip(texts, merged_spans)
        ]
        return to_struct_array(
            n_words=words.counts(),
            spans=pa.array(merged_spans, pa.list_(_SPAN_ARROW_TYPE)),
            clean_text=pa.array(clean_texts, pa.string()),
        )

    return_schema = f"n_words long, spans {_SPANS_SCHEMA}, clean_text string"
    return make_arrow_udf(scan_batch, return_schema)(sanitize_text(), prior_spans)


def _make_span(
    start: int, end: int, longest_match: int, item_ids: Iterable[str | None]
) -> dict:
    return {
        "start": start,
        "end": end,
        "longest_match": longest_match,
        "item_ids": item_ids,
    }


def _merge_overlapping_spans(spans: Iterable[dict]) -> list[dict]:
    """Merge overlapping spans. The input must be sorted by `end`."""
    merged = []
    for span in spans:
        span = span | {"item_ids": set(span["item_ids"])}
        while merged and merged[-1]["end"] > span["start"]:
            previous = merged.pop()
            previous["item_ids"] |= span["item_ids"]
            longest_match = max(previous["longest_match"], span["longest_match"])
            start = min(previous["start"], span["start"])
            span = _make_span(start, span["end"], longest_match, previous["item_ids"])
        merged.append(span)
    return [span | {"item_ids": sorted(span["item_ids"] - {None})} for span in merged]


def _remove_spans(text: pa.StringScalar, spans: list[dict]) -> str:
    """Remove each span from the text, from its first word through its last."""
    text_bytes = text.as_py().encode()
    words = split_normalised_words(pa.array([text]))
    word_starts = words.byte_starts
    word_ends = word_starts + pc.binary_length(words.values).to_numpy()
    keep_starts = [0, *(word_ends[span["end"] - 1] for span in spans)]
    keep_ends = [*(word_starts[span["start"]] for span in spans), len(text_bytes)]
    return b"".join(
        text_bytes[start:end] for start, end in zip(keep_starts, keep_ends)
    ).decode()
