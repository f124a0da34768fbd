"""Exact top-k search with threshold pruning over impact-ordered posting lists.

Each query has a threshold, a lower bound on its top `k` scores, taken from earlier shards or
estimated by probing the first entries of its posting lists. The lists are read in descending impact
order. A listing below a given depth in every list scores at most the sum of the weights at that
depth, so reading stops once that sum is well under the threshold. Only listings whose weights above
that depth close the gap are scored, and the result is exact (Fagin, Lotem and Naor, "Optimal
Aggregation Algorithms for Middleware", 2003).

Pruning runs within each tile, against its own shard, so candidates are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgelens.operators.cosine import find_query_matches
from lodgelens.operators.kernels import (
    TopKAccumulator,
    SparseRows,
    gathered,
    concat_ranges,
    float32_error_bound,
    spans,
    to_sparse_rows,
    nonzero_indices,
)
from lodgelens.operators.ranking import SCORE_DECIMALS

# Scoring pairs individually costs far more than scoring them in bulk, so cap a query's candidates
# at this fraction of the shard's listings. Queries over the cap fall back to exhaustive scoring.
CANDIDATE_SHARE = 0.01

# Skip pruning below this many query-listing pairs, as scoring them all takes less than a second.
FEWEST_PAIRS = 50_000_000

# Maximum number of listings scored per requested result to estimate a query's threshold.
_NUM_PROBES = 6

# The skipped tails of a query's posting lists contribute at most this fraction of its threshold. A
# higher value reads fewer postings but scores more candidates.
_SKIPPED_FRACTION = 0.5

_CANDIDATES_AT_ONCE = 1 << 18
_CACHED_CELLS = 1 << 20


def pruned_matches(queries: DataFrame, listings: DataFrame, pairs: int) -> DataFrame:
    """Run `find_query_matches` on listings with `scales`, pruning if the input is large enough.

    `pairs` is an upper bound on the number of query-listing pairs to score.
    """
    return find_query_matches(
        queries, listings, shortcut=settle if pairs >= FEWEST_PAIRS else None
    )


def settle(
    queries: pa.Table, listings: pa.Table, scales: np.ndarray, best: TopKAccumulator
) -> np.ndarray:
    """Resolve the queries that have few candidates in this shard, adding their matches to `best`.

    Returns a boolean mask of the resolved queries.
    """
    query_vecs, listing_vecs = to_sparse_rows(queries, listings)
    k = queries["k"].to_numpy().astype(np.int64)
    corpus = queries["corpus"].to_numpy()
    listing_nos = listings["listing_no"].to_numpy()
    limit = len(listing_vecs) * CANDIDATE_SHARE
    index = ImpactOrderedPostings(listing_vecs, np.nan_to_num(scales).max(axis=0))
    thresholds = best.bars()
    max_scores = index.ceilings(query_vecs)

    # A query with no terms in this shard scores 0 here, and ties go to the first listings.
    no_overlap = (query_vecs.lengths > 0) & (max_scores == 0) & (k <= limit)
    to_pad = np.flatnonzero(no_overlap & (thresholds < 0))
    for corpus_id in np.unique(corpus[to_pad]):
        idx = to_pad[corpus[to_pad] == corpus_id]
        members = listing_nos[~np.isnan(scales[corpus_id])]
        counts = np.minimum(k[idx], len(members))
        padding = members[concat_ranges(np.zeros_like(counts), counts)]
        best.add_cells(idx.repeat(counts), padding, np.zeros(len(padding)))

    to_probe = np.flatnonzero((thresholds <= 0) & (k <= limit) & ~no_overlap)
    for start, end in spans(k[to_probe] * _NUM_PROBES, _CANDIDATES_AT_ONCE):
        idx = to_probe[start:end]
        batch = query_vecs.take(idx)
        row, col = index.heads(batch, k[idx] * _NUM_PROBES)
        scores = index.products(batch, row, col) * np.nan_to_num(
            scales[corpus[idx[row]], col]
        )
        thresholds[idx] = (
            _kth_highest_score(row, scores, k[idx]) - 2 * 10.0**-SCORE_DECIMALS
        )

    is_resolved = (thresholds > 0) | no_overlap
    active = np.flatnonzero((thresholds > 0) & (max_scores >= thresholds))
    for pos, col, overflow in index.candidates(
        query_vecs.take(active), thresholds[active], limit
    ):
        row = active[pos]
        scores = index.products(query_vecs, row, col) * scales[corpus[row], col]
        is_match = scores >= thresholds[row]
        best.add_cells(row[is_match], listing_nos[col[is_match]], scores[is_match])
        is_resolved[active[overflow]] = False
    return is_resolved


class ImpactOrderedPostings:
    """A shard's posting lists, sorted by descending impact (term weight times listing scale).

    Query-listing pairs are represented as row and column indices, in ascending order.
    """

    def __init__(self, listings: SparseRows, scales: np.ndarray) -> None:
        rows = listings.rows()
        position_bits = len(rows).bit_length()
        impact_bits = min(31, 63 - position_bits - listings.width.bit_length())
        # Positive floats sort like their bit patterns. Round each impact up to its leading bits and
        # pack it into one int64 key with its term and position, as plain integers sort fastest.
        impacts = (listings.weights * scales[rows]).astype(np.float32).view(np.int32)
        impacts = (impacts >> 31 - impact_bits) + 1
        order = listings.columns.astype(np.int64)
        order <<= impact_bits
        order -= impacts
        order <<= position_bits
        order += np.arange(len(rows), dtype=np.int32)
        order.sort()
        order &= (1 << position_bits) - 1
        self._impacts = np.append(impacts[order] << 31 - impact_bits, np.int32(0)).view(
            np.float32
        )
        lengths = np.bincount(listings.columns, minlength=listings.width)
        self._lists = SparseRows(
            lengths, rows[order], listings.weights[order], len(listings)
        )

    def ceilings(self, queries: SparseRows) -> np.ndarray:
        """Return an upper bound on each query's score against any listing."""
        return queries.sums(queries.weights * self._impact_at(queries.columns, 0))

    def heads(
        self, queries: SparseRows, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `counts` pairs to probe per query, favoring its highest-impact terms."""
        lists, rows = self._lists, queries.rows()
        priority = (queries.weights * self._impact_at(queries.columns, 0)) ** 2
        priority *= np.minimum(lists.lengths[queries.columns], counts[rows])
        fractions = (
            priority / np.maximum(queries.sums(priority), np.finfo(float).tiny)[rows]
        )
        depths = np.minimum(
            (fractions * counts[rows]).astype(int), lists.lengths[queries.columns]
        )
        columns = lists.columns[concat_ranges(lists.starts[queries.columns], depths)]
        cells = rows.repeat(depths) * np.int64(lists.width) + columns
        return np.divmod(_sorted_unique(cells), lists.width)

    def candidates(
        self, queries: SparseRows, thresholds: np.ndarray, limit: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of the pairs that may reach their query's positive threshold.

        Each batch is (rows, columns, overflow). Queries with more than `limit` candidates produce
        no pairs; their row indices are reported in `overflow` instead.
        """
        batch, overflow, count = [], [], 0
        for start, end, cells in self._reaching(queries, thresholds):
            row = cells // self._lists.width
            exceeds_limit = np.bincount(row) > limit
            batch.append(start * self._lists.width + cells[~exceeds_limit[row]])
            overflow.append(start + np.flatnonzero(exceeds_limit))
            count += len(batch[-1])
            if count >= _CANDIDATES_AT_ONCE or end == len(queries):
                yield *np.divmod(
                    np.concatenate(batch), self._lists.width
                ), np.concatenate(overflow)
                batch, overflow, count = [], [], 0

    def products(
        self, queries: SparseRows, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute the exact dot product of each pair, densifying a few posting lists at a time."""
        lists = self._lists
        queries_by_term = queries.transposed()
        counts = np.bincount(rows, minlength=len(queries))
        starts = counts.cumsum() - counts
        lookups = queries_by_term.sums(counts[queries_by_term.columns])
        terms = np.flatnonzero(lookups * lists.lengths)

        products = np.zeros(len(rows))
        dense = np.zeros(_CACHED_CELLS + lists.width)
        for start, end in spans(lists.width + lookups[terms], _CACHED_CELLS):
            postings = lists.take(terms[start:end])
            query_block = queries_by_term.take(terms[start:end])
            cells = postings.rows() * np.int64(lists.width) + postings.columns
            dense[cells] = postings.weights
            lengths = counts[query_block.columns]
            pairs = concat_ranges(starts[query_block.columns], lengths)
            weights = dense.take(
                (query_block.rows() * lists.width).repeat(lengths) + columns.take(pairs)
            )
            np.add.at(products, pairs, weights * query_block.weights.repeat(lengths))
            dense[cells] = 0
        return products

    def _reaching(
        self, queries: SparseRows, thresholds: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield query ranges with the flat indices of the pairs that may reach their threshold."""
        lists = self._lists
        thresholds = np.where(thresholds > 0, thresholds, np.inf)
        depths = self._depths(queries, thresholds * _SKIPPED_FRACTION)
        tail_bounds = self._impact_at(queries.columns, depths)
        gaps = thresholds - queries.sums(queries.weights * tail_bounds)
        # Normalize gains by the gap, with a margin so rounding can't push a qualifying sum below 1.
        safe_gaps = gaps * (1 - float32_error_bound(queries.lengths))
        factors = (queries.weights / safe_gaps.repeat(queries.lengths)).astype(
            np.float32
        )
        starts = lists.starts[queries.columns]
        read_counts = queries.sums(depths)

        buffer = np.zeros(_CACHED_CELLS + lists.width, np.float32)
        for start, end in spans(lists.width + read_counts, _CACHED_CELLS):
            terms = slice(queries.starts[start], queries.starts[end])
            gains, columns = gathered(
                starts[terms], depths[terms], self._impacts, lists.columns
            )
            gains = gains - tail_bounds[terms].repeat(depths[terms])
            gains *= factors[terms].repeat(depths[terms])
            sums = buffer[: (end - start) * lists.width]
            cells = np.arange(0, len(sums), lists.width).repeat(read_counts[start:end])
            cells += columns
            np.add.at(sums, cells, gains)
            yield start, end, nonzero_indices(sums >= 1)
            sums.view(np.uint8).fill(0)

    def _depths(self, queries: SparseRows, limits: np.ndarray) -> np.ndarray:
        """Binary search for read depths that keep each query's skipped score within its limit."""
        rows = queries.rows()
        depths = np.zeros(len(queries), np.int64)
        for bit in reversed(range(self._lists.width.bit_length())):
            impacts = self._impact_at(queries.columns, depths[rows] + (1 << bit) - 1)
            depths[queries.sums(queries.weights * impacts) > limits] += 1 << bit
        return np.minimum(depths[rows], self._lists.lengths[queries.columns])

    def _impact_at(self, terms: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return the rounded-up impact at a depth of each posting list, or 0 past its end."""
        in_bounds = depths < self._lists.lengths[terms]
        return self._impacts[
            np.where(in_bounds, self._lists.starts[terms] + depths, -1)
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than the hash-based `np.unique`."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _kth_highest_score(
    rows: np.ndarray, scores: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return each row's `k[row]`-th highest score, rounded down, or 0 if it has too few scores."""
    rounded = np.nextafter(scores.astype(np.float32), 0)
    ordered = (
        np.sort(rows << 32 | rounded.view(np.uint32)).astype(np.uint32).view(np.float32)
    )
    counts = np.bincount(rows, minlength=len(k))
    kth_scores = np.zeros(len(k))
    kth_scores[counts >= k] = ordered[(counts.cumsum() - k)[counts >= k]]
    return kth_scores
