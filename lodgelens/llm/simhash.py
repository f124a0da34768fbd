"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    lpad,
    min_by,
    row_number,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from lodgelens.llm.batches import (
    make_arrow_udf,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_buffer,
)
from lodgelens.llm.columns import document_key, unused_column_name, sanitize_text
from lodgelens.llm.hamming import find_near_duplicate_edges
from lodgelens.llm.words import WHITE_SPACE, split_words
from lodgelens.operators.components import connected_components
from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

SEED = 42


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a signed integer.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words`
    consecutive words is joined with spaces and hashed with XXH64, and a fingerprint bit is set if
    it is set in more than half of the hashes. A shorter text forms a single shingle, and a text
    with no words has fingerprint zero.
    """
    fingerprint_udf = make_arrow_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    return fingerprint_udf(coalesce(text, lit("")))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits), `component_id` and `component_size`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest `doc_id` in the connected component. It is null only if all ids in the component are.
    Null, empty and blank texts have fingerprint zero and are linked like any other; long texts are
    not truncated. Duplicate rows are preserved, other columns are ignored, and empty input gives
    empty output.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    components = members.groupBy("component").agg(
        F.min("document.doc_id").alias("component_id"),
        count("*").alias("component_size"),
    )
    return join_skewed(members, components, "component").select(
        "document.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Ties are broken by text
    hash and then by the other columns, so the result is deterministic.

    Representatives are selected using document keys only. A text is shuffled at most once, to join
    on its key, unless it is kept and several rows share both that text and its id.
    """
    document = col("document")
    sort_key = struct(document["doc_id"].isNull(), document)
    representatives = materialize(
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("component", "document")
        .count()
        .groupBy("component")
        .agg(min_by(struct("document", "count"), sort_key).alias("first"))
        .select("first.*")
    )
    key_col = unused_column_name(documents)
    keyed = documents.withColumn(key_col, document_key())
    unique_rows = join_skewed(
        keyed,
        representatives.where("count = 1").select(document.alias(key_col)),
        key_col,
    )
    duplicate_keys = materialize(
        representatives.where("count > 1").select(document.alias(key_col))
    )
    if duplicate_keys.isEmpty():
        return unique_rows.drop(key_col)
    return unique_rows.union(
        _deduplicate_by_key(key_col, join_skewed(keyed, duplicate_keys, key_col))
    ).drop(key_col)


def _deduplicate_by_key(key_col: str, df: DataFrame) -> DataFrame:
    """Keep the first row per key, ordered by the columns other than `text`.

    Each task sends only its own first row per key to the shuffle.
    """
    rank_col = unused_column_name(df)
    other_columns = [
        f"`{name.replace('`', '``')}`" for name in df.drop(key_col, "text").columns
    ]
    key_window = Window.partitionBy(key_col).orderBy(to_json(struct(*other_columns)))
    ranked = df.withColumn(rank_col, row_number().over(key_window))
    return ranked.where(col(rank_col) == 1).drop(rank_col)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and connected `component`.

    Identical fingerprints are deduplicated into a single graph vertex.
    """
    fingerprinted = materialize(
        documents.select(
            document_key(), simhash(sanitize_text(), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())
    components = connected_components(
        materialize(find_near_duplicate_edges(distinct_fingerprints, max_distance))
    )
    members = join_skewed(
        fingerprinted,
        components.toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, WHITE_SPACE, lower=True)
    widths = np.minimum(words.counts(), shingle_words)
    n_shingles = words.counts() - widths + (widths > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    text_indices = offsets_to_parent_indices(shingle_offsets)
    first_words = (
        np.arange(len(text_indices)) + (words.bounds - shingle_offsets)[text_indices]
    )

    # Join all words with single spaces so that every shingle is a contiguous slice of one buffer.
    joined = pc.binary_join(to_list_array(words.values, words.bounds[[0, -1]]), " ")
    joined = to_buffer(joined)[0]
    word_offsets = to_buffer(words.values)[1] + np.arange(len(words.values) + 1)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + widths[text_indices]] - 1
    shingles = (
        joined[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_indices)
    )

    # A histogram per hash byte takes an eighth of the work of counting each bit separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    text_indices *= 256
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_indices + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority = 2 * (histogram @ byte_to_bits) > n_shingles[:, None]
        fingerprints[:, byte_index] = np.packbits(majority, axis=1)[:, 0]
    return pa.array(fingerprints.view("<i8")[:, 0])
