"""Text scoring with a prediction by partial matching (PPM) model pretrained on a corpus.

The model is PPMC (Moffat, "Implementing the PPM Data Compression Scheme", 1990). A byte is
predicted from the longest context it followed in training. Each longer context seen in training
costs an escape, whose count is the number of distinct bytes that followed that context, and those
bytes are then excluded from the shorter contexts. Below the empty context, all remaining bytes are
equally likely.

The context trie is stored as two DataFrames, so it need not fit on one machine. A byte string is
encoded as an integer with a leading 1 bit before its bytes: dropping the last byte gives an edge's
context, and dropping the first follows the suffix link to the next shorter context.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    max_by,
    sequence,
    shiftright,
    when,
)

from lodgelens.llm.batches import to_buffer
from lodgelens.llm.columns import join_on_document_key
from lodgelens.llm.key_sums import KeyReader, count_keys, sum_over_keys
from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

MAX_ORDER = 6
ALPHABET_SIZE = 256

# Sentinel bytes that never occur in valid UTF-8: START pads the initial context, END ends the text.
START, END = b"\xfe", b"\xff"

_POSITIONS_PER_BATCH = 1 << 20


class PpmModel(NamedTuple):
    """A trie of byte contexts of length up to `order`.

    `edges` has one row per `key` (a context of `depth` bytes plus a byte seen after it), with its
    `count` and log10 probability `value`. `nodes` has one row per `context`, with the log10 backoff
    weight `escape` that rescales the next shorter context's probabilities after an escape.
    """

    order: int
    read_keys: KeyReader
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 4, lower: bool = False
    ) -> "PpmModel":
        """Train on every byte and end marker of every `text`, lowercasing ASCII if `lower` is set.

        Nothing is sampled or pruned. A null or empty text contributes only its end marker, and
        duplicate rows are counted each time. With empty input, every byte has probability 1/256.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        read_keys = partial(_iter_byte_ngrams, order=order, lower=lower)
        edges = materialize(
            _build_trie_edges(materialize(count_keys(documents, read_keys)), order)
        )
        return cls(order, read_keys, edges, materialize(_build_trie_nodes(edges)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, `code_bits` and `bits_per_byte`, replacing existing columns with those names.

        `score` is the log10 probability of the untruncated `text` plus its end marker, and
        `code_bits` is its code length. The end marker counts as a byte, and is the only byte of a
        null or empty text. Returns one row per input row, even for duplicates or a null `doc_id`.
        """
        return join_on_document_key(documents, self.document_scores(documents))

    def document_scores(self, documents: DataFrame) -> DataFrame:
        """Return the columns added by `score` for each distinct `document` key."""
        max_order_edges = self.edges.where(col("depth") == self.order)
        sums = sum_over_keys(
            documents, self.read_keys, max_order_edges, self._after_escapes
        )
        bits = -col("total") / math.log10(2)
        return sums.select(
            "document",
            col("total").alias("score"),
            bits.alias("code_bits"),
            (bits / col("n_keys")).alias("bits_per_byte"),
        )

    def _after_escapes(self, unseen_keys: DataFrame) -> DataFrame:
        """Compute the backoff log10 probability `value` of each `key` unseen at the maximum order."""
        suffixes = _explode_depths(unseen_keys, 0, self.order).select(
            col("key").alias("asked"), "depth", _key_suffix("depth + 1").alias("key")
        )
        suffixes = join_skewed(
            suffixes, self.edges.select("key", "value"), "key", "left"
        )
        suffixes = join_skewed(
            suffixes.withColumn("context", _context_key()),
            self.nodes,
            "context",
            "left",
        )
        # A byte seen after a context was also seen after every shorter one, so all escapes precede
        # the longest match.
        escape_total = F.sum(when(col("value").isNull(), coalesce("escape", lit(0.0))))
        longest_match = max_by("value", when(col("value").isNotNull(), col("depth")))
        return suffixes.groupBy(col("asked").alias("key")).agg(
            (
                escape_total + coalesce(longest_match, lit(-math.log10(ALPHABET_SIZE)))
            ).alias("value")
        )


def _build_trie_edges(max_order_counts: DataFrame, order: int) -> DataFrame:
    """Build all edges, each with its context's out-degree (`branches`) and total count (`mass`).

    `mass` includes escapes. A shorter context is updated only when a longer one escapes, so a
    byte's count there is the number of distinct longer contexts it followed (update exclusion).
    """
    lower_order_counts = (
        _explode_depths(max_order_counts, 1, order)
        .select(_key_suffix("depth + 1").alias("key"), "depth")
        .distinct()
        .groupBy(_key_suffix("depth").alias("key"), (col("depth") - 1).alias("depth"))
        .count()
    )
    # A context has at most 256 edges, so window partitions stay small.
    context_window = Window.partitionBy(_context_key())
    branches = count("*").over(context_window)
    return (
        lower_order_counts.unionByName(max_order_counts.withColumn("depth", lit(order)))
        .withColumns(
            {
                "branches": branches,
                "mass": F.sum("count").over(context_window) + branches,
            }
        )
        .withColumn("value", log10(col("count") / col("mass")))
    )


def _build_trie_nodes(edges: DataFrame) -> DataFrame:
    """Compute each context's log10 escape probability, renormalised for its excluded bytes."""
    suffix_edges = edges.select(
        col("key").alias("link"),
        col("count").alias("excluded"),
        col("mass").alias("below"),
    )
    # Edges of the empty context have no suffix link and fall back to a count of 1 per symbol.
    linked = edges.withColumn("link", _key_suffix("depth")).join(
        suffix_edges, "link", "left"
    )
    suffix_mass = F.max(coalesce("below", lit(ALPHABET_SIZE)))
    exclusion_factor = suffix_mass / (suffix_mass - F.sum(coalesce("excluded", lit(1))))
    return linked.groupBy(_context_key().alias("context")).agg(
        log10(F.max("branches") / F.max("mass") * exclusion_factor).alias("escape")
    )


def _explode_depths(keys: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    return keys.select(
        "key", explode(sequence(lit(min_depth), lit(max_depth))).alias("depth")
    )


def _context_key() -> Column:
    return shiftright("key", 8)


def _key_suffix(length_expr: str) -> Column:
    """Encode the trailing bytes of `key` as a key. `length_expr` is the byte count, in SQL."""
    leading_one = expr(f"shiftleft(1L, 8 * ({length_expr}))")
    return col("key") % leading_one + leading_one


def _iter_byte_ngrams(
    texts: pa.Array, order: int, lower: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-gram keys with their per-text offsets.

    Each key encodes a byte or end marker together with the `order` bytes before it.
    """
    texts = (pc.ascii_lower(texts) if lower else texts).cast(pa.binary())
    data, offsets = to_buffer(
        pc.binary_join_element_wise(START * order, texts, END, b"")
    )
    symbols = np.frombuffer(data, np.uint8)
    byte_windows = np.ndarray(len(data), ">i8", bytes(7) + data, strides=(1,))
    leading_one = ALPHABET_SIZE ** (order + 1)
    for batch_start in range(0, len(data), _POSITIONS_PER_BATCH):
        batch = slice(batch_start, batch_start + _POSITIONS_PER_BATCH)
        target_positions = np.flatnonzero(symbols[batch] != START[0])
        keys = (byte_windows[batch] & (leading_one - 1))[target_positions] | leading_one
        yield keys, np.searchsorted(target_positions, offsets - batch_start)
