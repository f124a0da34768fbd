"""A Bloom filter over benchmark word windows (n-grams) that rules out most documents in one pass.

There are no false negatives: a text containing a benchmark window always passes the filter. False
positives are rare; they cost an extra exact check but never change the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or
from xxhash import xxh3_64_intdigest

from lodgelens.llm.batches import make_arrow_udf, share, slice_by_size, to_list
from lodgelens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

# The filter uses one byte per byte of benchmark text, capped at this many 8-byte cells.
MOST_CELLS = 1 << 23

# Number of cells probed per window, and number of bits set in each of those cells.
_NUM_PROBES = 4
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def might_contain_window(
    text: Column, items_df: DataFrame, n_bytes: int, window_size: int
) -> Column:
    """Return whether `text` may contain an item's `window_size`-gram, or an entire shorter item.

    `n_bytes` is the total size of the `text` column of `items_df`. Texts must not be null. Only the
    filter's cells are collected and broadcast, so exceeding its capacity just raises the false
    positive rate.
    """
    n_cells = min(n_bytes // 8 + 1, MOST_CELLS)
    bloom_filter_bc = share(
        items_df.sparkSession, _build_bloom_filter(items_df, n_cells, window_size)
    )

    def probe_filter(texts: pa.Array) -> pa.BooleanArray:
        is_candidate = np.zeros(len(texts), bool)
        for _, hashes, text_indices in _iter_ngram_hashes(
            split_normalised_words(texts), window_size
        ):
            for _ in range(_NUM_PROBES):
                hashes, cell_indices, bitmasks = _compute_bloom_probes(hashes, n_cells)
                is_present = bloom_filter_bc.value[cell_indices] & bitmasks == bitmasks
                hashes = hashes[is_present]
                text_indices = text_indices[is_present]
            is_candidate[text_indices] = True
        return pa.array(is_candidate)

    return make_arrow_udf(probe_filter, "boolean")(text)


def _build_bloom_filter(
    items_df: DataFrame, n_cells: int, window_size: int
) -> np.ndarray:
    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[0][rows] for batch in batches for rows in slice_by_size(batch[0])
        ):
            words = split_normalised_words(texts)
            ngram_sizes = np.minimum(words.counts(), window_size)
            for n, hashes, text_indices in _iter_ngram_hashes(words, window_size):
                hashes = hashes[ngram_sizes[text_indices] == n]
                for _ in range(_NUM_PROBES):
                    hashes, cell_indices, bitmasks = _compute_bloom_probes(
                        hashes, n_cells
                    )
                    yield pa.record_batch(
                        [cell_indices, bitmasks.view(np.int64)], ["cell", "bits"]
                    )

    probes_df = items_df.select("text").mapInArrow(
        generate_probes, "cell int, bits long"
    )
    nonzero_cells = (
        probes_df.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _iter_ngram_hashes(
    words: TokenizedTexts, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, n-gram hashes, text indices) for each n from 1 to `max_n`."""
    dict_encoded = words.values.cast(pa.binary()).dictionary_encode()
    text_indices = words.owners()
    distinct_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_list(dict_encoded.dictionary)), np.uint64
    )
    hashes = word_hashes = distinct_hashes[dict_encoded.indices.to_numpy()]
    for n in range(1, max_n + 1):
        end_text_indices = text_indices[n - 1 :]
        within_text = text_indices[: len(hashes)] == end_text_indices
        yield n, hashes[within_text], end_text_indices[within_text]
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[n:]


def _compute_bloom_probes(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remix the hashes and return them with the cell index and bitmask that each one maps to."""
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    bitmasks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * i & 63) for i in range(_NUM_PROBES)]
    )
    return hashes, ((hashes >> 32) * n_cells >> 32).astype(np.int32), bitmasks
