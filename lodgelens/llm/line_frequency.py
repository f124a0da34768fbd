"""Quality rules that remove per-host boilerplate lines, such as menus and footers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lodgelens.llm.batches import (
    make_arrow_udf,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    share,
    to_struct_array,
    to_list,
)
from lodgelens.llm.columns import (
    join_on_document_key,
    document_key,
    bind_once,
    sanitize_text,
    with_struct_fields,
)
from lodgelens.llm.text_signals import (
    SIGNALS_SCHEMA,
    compute_signals,
    with_text_signals,
)
from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

# Maximum number of boilerplate line hashes to broadcast (8 bytes each). Larger sets use a join.
BROADCAST_LINES = 1 << 22

_INLINE_WHITESPACE = b" \t\v\f\r"


class QualityRules(NamedTuple):
    """Thresholds for `apply_quality_rules`.

    A line is boilerplate for a host if it appears in more than `line_documents` of the host's
    documents and in more than a `line_share` fraction of them. A document is flagged as `depleted`
    if boilerplate makes up more than `removed_share` of its word characters. It fails the base
    rules if it has fewer than `min_words` words, or if more than `repeat_share` of its words are in
    repeated trigrams.
    """

    line_documents: int = 10
    line_share: float = 0.002
    removed_share: float = 0.5
    min_words: int = 50
    repeat_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove per-`host` boilerplate lines from each text and flag low-quality documents.

    Adds the columns of `with_text_signals`, `removed_lines` (zero-based line numbers),
    `removed_chars`, `clean_text`, `base_failed`, `depleted` and `kept` (neither flag is set),
    replacing existing columns with those names. Texts are shuffled only if there are more than
    `BROADCAST_LINES` boilerplate lines and `clean_text` or `text` is used; the result is the same.

    Lines are compared ignoring whitespace and case, with every number normalised to 0. Document
    frequency counts distinct texts, so a line counts once per document, and duplicate rows or
    exact copies don't turn their own content into boilerplate. Values equal to a threshold pass.
    Rows with a null host are grouped as one host, and `doc_id` may be null or duplicated. A null or
    empty text has no lines and fails the base rules. Texts are never truncated. Returns one row per
    input row.
    """
    lines = materialize(_explode_hashed_lines(documents, host))
    boilerplate = materialize(_find_boilerplate_lines(lines, rules))
    if boilerplate.count() <= BROADCAST_LINES:
        with_signals = _add_signals_by_lookup(documents, host, boilerplate)
    else:
        with_signals = _add_signals_by_join(
            documents, host, join_skewed(lines, boilerplate, "line")
        )
    too_short = col("n_words") < rules.min_words
    repetitive = col("n_repeat_words") > rules.repeat_share * col("n_words")
    too_much_boilerplate = col("removed_chars") > rules.removed_share * col(
        "word_chars"
    )
    return with_signals.withColumns(
        {
            "clean_text": _remove_lines(sanitize_text(), col("removed_lines")),
            "base_failed": too_short | repetitive,
            "depleted": too_much_boilerplate,
            "kept": ~(too_short | repetitive | too_much_boilerplate),
        }
    )


def _explode_hashed_lines(documents: DataFrame, host: str) -> DataFrame:
    """Return one row per line from `_hash_lines`, with its `document` key and `host` hash."""
    hash_lines_udf = make_arrow_udf(
        _hash_lines, "array<struct<line_no: int, chars: int, line: long>>"
    )
    host_hash = xxhash64(host)
    # Compute the key first: in the same select as the generator, it would rehash the text per line.
    keyed = documents.select(
        document_key(host), host_hash, hash_lines_udf(sanitize_text(), host_hash)
    )
    keyed = keyed.toDF("document", "host", "lines")
    # With a non-outer generator, the optimizer would infer a filter and run the UDF twice per text.
    return keyed.select("document", "host", inline_outer("lines")).where(
        "line IS NOT NULL"
    )


def _hash_lines(texts: pa.Array, host_hashes: pa.Array) -> pa.ListArray:
    """Hash each text's non-blank lines. `line` is a hash of the host and the normalised line."""
    encoded = to_list(texts.cast(pa.binary()))
    stripped = [text.translate(None, _INLINE_WHITESPACE) for text in encoded]
    split_lines = pc.split_pattern(pa.array(stripped, pa.string()), "\n")
    offsets = split_lines.offsets.to_numpy()
    char_counts = pc.utf8_length(split_lines.values).to_numpy()
    non_blank = np.flatnonzero(char_counts)
    text_indices = offsets_to_parent_indices(offsets)[non_blank]
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(split_lines.values.take(non_blank)), "[0-9]+", "0"
    )
    seeds = host_hashes.to_numpy().view(np.uint64)[text_indices].tolist()
    hashes = map(xxh64_intdigest, to_list(normalised.cast(pa.binary())), seeds)
    lines = to_struct_array(
        line_no=(non_blank - offsets[text_indices]).astype(np.int32),
        chars=char_counts[non_blank],
        line=np.fromiter(hashes, np.uint64, len(non_blank)).view(np.int64),
    )
    return to_list_array(lines, np.searchsorted(non_blank, offsets))


def _find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the hashes of lines that exceed both document frequency thresholds.

    The distinct count shuffles by grouping key and text hash, which mitigates skew from hot hosts
    and lines.
    """
    distinct_text_count = count_distinct("document.text_hash")
    host_counts = lines.groupBy("host").agg(distinct_text_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(
        distinct_text_count.alias("documents")
    )
    return (
        join_skewed(
            line_counts.where(col("documents") > rules.line_documents),
            host_counts,
            "host",
        )
        .where(col("documents") > rules.line_share * col("host_documents"))
        .select("line")
    )


def _add_signals_by_lookup(
    documents: DataFrame, host: str, boilerplate: DataFrame
) -> DataFrame:
    """Add the signal and removal columns in one pass, rehashing lines to avoid a shuffle."""
    boilerplate_hashes = share(
        documents.sparkSession, np.sort(boilerplate.toArrow()["line"].to_numpy())
    )

    def compute_batch_signals(texts: pa.Array, host_hashes: pa.Array) -> pa.StructArray:
        lines = _hash_lines(texts, host_hashes)
        line_numbers, char_counts, hashes = (
            field.to_numpy() for field in lines.values.flatten()
        )
        is_removed = boilerplate_hashes.value.searchsorted(
            hashes, "right"
        ) > boilerplate_hashes.value.searchsorted(hashes)
        offsets = lengths_to_offsets(is_removed)[lines.offsets.to_numpy()]
        return to_struct_array(
            **compute_signals(texts),
            removed_lines=to_list_array(line_numbers[is_removed], offsets),
            removed_chars=np.diff(lengths_to_offsets(char_counts[is_removed])[offsets]),
        )

    schema = f"{SIGNALS_SCHEMA}, removed_lines array<int>, removed_chars long"
    return with_struct_fields(
        documents,
        make_arrow_udf(compute_batch_signals, schema)(sanitize_text(), xxhash64(host)),
    )


def _add_signals_by_join(
    documents: DataFrame, host: str, removed_lines: DataFrame
) -> DataFrame:
    """Add the signal columns and join the removal columns aggregated from `removed_lines`.

    `removed_lines` holds the boilerplate rows of `_explode_hashed_lines`.
    """
    total_chars = aggregate("lines.chars", lit(0).cast("long"), lambda acc, x: acc + x)
    removals = materialize(
        removed_lines.groupBy("document")
        .agg(sort_array(collect_set(struct("line_no", "chars"))).alias("lines"))
        .select("document", "lines.line_no", total_chars)
        .toDF("document", "removed_lines", "removed_chars")
    )
    return join_on_document_key(
        with_text_signals(documents), removals, document_key(host)
    ).withColumns(
        {
            "removed_lines": coalesce("removed_lines", array()),
            "removed_chars": coalesce("removed_chars", lit(0)),
        }
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(size(line_numbers) == 0, text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
