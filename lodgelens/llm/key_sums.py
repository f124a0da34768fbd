"""Distributed counting and scoring for language models whose tables may not fit on one machine.

A model represents a text as a sequence of 64-bit keys, such as n-grams, and the log probability of
the text is the sum of one value per key. Values for the most frequent keys are broadcast, and only
occurrences of the remaining keys are shuffled and joined. The sums are therefore exact for any table
size, while hot keys and most of the data volume are handled map-side.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
)

from lodgelens.llm.batches import (
    make_arrow_udf,
    to_list_array,
    offsets_to_parent_indices,
    share,
    slice_by_size,
    to_struct_array,
)
from lodgelens.llm.columns import document_key, sanitize_text
from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

# Yields (keys, offsets) blocks for a batch of texts, where the offsets delimit each text's keys.
KeyReader = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]

# Maximum number of keys to broadcast, at 16 bytes each.
BROADCAST_KEYS = 1 << 20
# A task merges its buffered counts whenever it holds more than this many.
_PENDING_COUNTS = 1 << 21


def count_keys(documents: DataFrame, read_keys: KeyReader) -> DataFrame:
    """Return the `count` of each `key` across all texts, pre-aggregating before the shuffle."""

    def merge_counts(
        pending: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*pending))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return keys[group_starts], np.add.reduceat(counts[order], group_starts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for texts in (
            batch[0][row_slice]
            for batch in batches
            for row_slice in slice_by_size(batch[0])
        ):
            for keys, _ in read_keys(texts):
                pending.append(np.unique(keys, return_counts=True))
                if sum(len(keys) for keys, _ in pending) > _PENDING_COUNTS:
                    pending = [merge_counts(pending)]
                    if len(pending[0][0]) > _PENDING_COUNTS // 2:
                        yield pa.record_batch(list(pending.pop()), ["key", "count"])
        if pending:
            yield pa.record_batch(list(merge_counts(pending)), ["key", "count"])

    partial_counts_df = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    return (
        partial_counts_df.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def sum_over_keys(
    documents: DataFrame,
    read_keys: KeyReader,
    table: DataFrame,
    unseen_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `n_keys`, `n_unseen` and the `total` of the key values for each distinct `document`.

    `table` holds the `count` and `value` of every known `key`. `unseen_values` receives the
    distinct keys missing from `table` and adds their `value` column.
    """
    frequent_keys = _select_frequent_keys(table).select("key", "value").toArrow()
    # Missing keys get index -1, which selects the appended zero.
    values = np.append(frequent_keys["value"].to_numpy(), 0.0)
    lookup = share(
        documents.sparkSession, (pd.Index(frequent_keys["key"].to_numpy()), values)
    )
    sum_frequent_udf = make_arrow_udf(
        lambda texts: _sum_frequent_keys(texts, read_keys, *lookup.value),
        "n_keys long, total double, rare array<long>",
    )
    partial_sums_df = materialize(
        documents.select(
            document_key(), inline(array(sum_frequent_udf(sanitize_text())))
        ).withColumn("row_no", monotonically_increasing_id())
    )

    rare_df = partial_sums_df.select("row_no", explode("rare").alias("key"))
    rare_df = materialize(
        join_skewed(rare_df, table.select("key", "value"), "key", "left")
    )
    unseen_df = rare_df.where(col("value").isNull()).drop("value")
    unseen_df = join_skewed(
        unseen_df, unseen_values(unseen_df.select("key").distinct()), "key"
    )
    rare_sums_df = (
        rare_df.where(col("value").isNotNull())
        .withColumn("unseen", lit(0))
        .unionByName(unseen_df.withColumn("unseen", lit(1)))
        .groupBy("row_no")
        .agg(F.sum("value").alias("rest"), F.sum("unseen").alias("n_unseen"))
    )
    return (
        partial_sums_df.join(rare_sums_df, "row_no", "left")
        .groupBy("document")
        .agg(
            F.max("n_keys").alias("n_keys"),
            F.max(coalesce("n_unseen", lit(0))).alias("n_unseen"),
            F.max(col("total") + coalesce("rest", lit(0.0))).alias("total"),
        )
    )


def _select_frequent_keys(table: DataFrame) -> DataFrame:
    """Select up to `BROADCAST_KEYS` most frequent keys, using a count histogram to avoid a sort."""
    count_bin = floor(8 * log2("count"))
    histogram = sorted(table.groupBy(count_bin).agg(count("*")).collect(), reverse=True)
    running_totals = accumulate(n_keys for _, n_keys in histogram)
    excluded_bins = [
        row[0]
        for row, total in zip(histogram, running_totals)
        if total > BROADCAST_KEYS
    ]
    return table.where(count_bin > max(excluded_bins, default=-1))


def _sum_frequent_keys(
    texts: pa.Array, read_keys: KeyReader, frequent_keys: pd.Index, values: np.ndarray
) -> pa.StructArray:
    n_keys = np.zeros(len(texts), np.int64)
    totals = np.zeros(len(texts))
    rare_blocks = []
    for keys, offsets in read_keys(texts):
        text_indices = offsets_to_parent_indices(offsets)
        value_indices = frequent_keys.get_indexer(keys)
        n_keys += np.diff(offsets)
        totals += np.bincount(text_indices, values[value_indices], len(texts))
        rare_indices = np.flatnonzero(value_indices < 0)
        rare_blocks.append((text_indices[rare_indices], keys[rare_indices]))
    text_indices, keys = map(np.concatenate, zip(*rare_blocks))
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(texts) + 1))
    return to_struct_array(
        n_keys=n_keys, total=totals, rare=to_list_array(keys[order], offsets)
    )
