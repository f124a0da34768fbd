"""NumPy kernels for scoring a bounded-size block of vectors within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of scores and products processed at a time.
CHUNK_CELLS = 1 << 21

# With more blocks than this, each task processes several blocks sequentially.
MAX_TASKS = 100_000

# Approximate per-element speedup of matrix multiplication over traversing a posting list.
_MATRIX_SPEEDUP = 50
_MAX_MATRIX_CELLS = 1 << 22

# Approximate per-element speedup of adding a dense row of weights over traversing its posting list.
_ROW_SPEEDUP = 6

# The top-k search narrows down each row using the maxima of groups of this many columns.
_COLUMNS_PER_GROUP = 32

# This many posting list products fit in the CPU cache while they are summed.
_PRODUCTS_PER_CHUNK = 1 << 17

# Ranges longer than this are faster to copy as slices than element by element.
_LONG_RANGE_THRESHOLD = 80

# Up to this k, running argmax k times is faster than sorting.
_SMALL_COUNT_THRESHOLD = 64


class SparseRows:
    """A sparse matrix in CSR format, with the `columns` and `weights` stored row by row."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, weights: np.ndarray, width: int
    ) -> None:
        self.lengths = lengths
        self.columns = columns
        self.weights = weights
        self.width = width
        self.starts = np.concatenate(([0], lengths.cumsum()), dtype=np.int64)

    def __len__(self) -> int:
        return len(self.lengths)

    def rows(self) -> np.ndarray:
        """Return the row index of each stored weight."""
        return np.arange(len(self), dtype=np.int32).repeat(self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one value per stored weight."""
        sums = np.zeros(len(self), values.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(values, self.starts[:-1][is_nonempty])
        return sums

    def slice(self, start: int, end: int) -> "SparseRows":
        """Return a zero-copy view of a range of rows."""
        entries = slice(self.starts[start], self.starts[end])
        lengths = self.lengths[start:end]
        return SparseRows(
            lengths, self.columns[entries], self.weights[entries], self.width
        )

    def where(self, kept: np.ndarray) -> "SparseRows":
        """Return the same rows with only the weights selected by the boolean mask `kept`."""
        lengths = self.sums(kept.astype(np.int32))
        return SparseRows(lengths, self.columns[kept], self.weights[kept], self.width)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.lengths[rows]
        if lengths.sum() > _LONG_RANGE_THRESHOLD * len(lengths):
            entries = gathered(self.starts[rows], lengths, self.columns, self.weights)
            return SparseRows(lengths, *entries, self.width)
        entries = concat_ranges(self.starts[rows], lengths)
        return SparseRows(
            lengths, self.columns[entries], self.weights[entries], self.width
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose, which turns term vectors into posting lists."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        lengths = np.bincount(self.columns, minlength=self.width)
        return SparseRows(lengths, self.rows()[order], self.weights[order], len(self))

    def dense(self, slots: np.ndarray, width: int) -> np.ndarray:
        """Return a dense matrix with columns remapped to `slots`, dropping negative slots."""
        selected = self.where((slots >= 0)[self.columns])
        matrix = np.zeros((len(self), width))
        matrix[selected.rows(), slots[selected.columns]] = selected.weights
        return matrix

    def products(self, postings: "SparseRows") -> tuple[np.ndarray, np.ndarray]:
        """Return the flat output indices and values of the summands of a matrix product."""
        hits = postings.take(self.columns)
        indices = (np.arange(len(self)) * postings.width).repeat(
            np.diff(hits.starts[self.starts])
        )
        indices += hits.columns
        values = self.weights.repeat(hits.lengths)
        values *= hits.weights
        return indices, values


class PostingLists:
    """An inverted index of selected terms, storing listings and weights as bytes for fast gathers."""

    def __init__(self, vectors: SparseRows, is_indexed: np.ndarray) -> None:
        self._lengths = (
            np.bincount(vectors.columns, minlength=vectors.width) * is_indexed
        )
        self._listings, self._weights = np.full((2, vectors.width), b"", object)
        self._number_type = np.min_scalar_type(len(vectors))
        self._weight_type = np.result_type(vectors.weights, np.float32)
        for start, end in spans(self._lengths, CHUNK_CELLS / 4):
            terms = start + np.flatnonzero(self._lengths[start:end])
            in_chunk = np.bincount(terms, minlength=vectors.width) > 0
            postings = vectors.where(in_chunk[vectors.columns]).transposed()
            for buffers, values in (
                (self._listings, postings.columns.astype(self._number_type)),
                (self._weights, postings.weights.astype(self._weight_type, copy=False)),
            ):
                ranges = pairwise([0, *postings.starts[terms + 1].tolist()])
                serialized = (values[low:high].tobytes() for low, high in ranges)
                buffers[terms] = np.fromiter(serialized, object, len(terms))

    def add_products(self, queries: SparseRows, scores: np.ndarray) -> None:
        """Add each query's dot products to its row of `scores`. All query terms must be indexed."""
        lengths = self._lengths[queries.columns]
        listings = self._listings[queries.columns].tolist()
        weights = self._weights[queries.columns].tolist()
        for row_scores, (low, high) in zip(scores, pairwise(queries.starts.tolist())):
            if low < high:
                products = queries.weights[low:high].repeat(lengths[low:high])
                products *= np.frombuffer(
                    b"".join(weights[low:high]), self._weight_type
                )
                listing_indices = np.frombuffer(
                    b"".join(listings[low:high]), self._number_type
                )
                np.add.at(row_scores, listing_indices.astype(np.intp), products)


def to_sparse_rows(
    queries: pa.Table, listings: pa.Table
) -> tuple[SparseRows, SparseRows]:
    """Convert two tables of `terms` and `weights` to sparse matrices with a shared vocabulary.

    Out-of-vocabulary terms, which occur in no listing, all map to the last column.
    """
    vocabulary = pc.list_flatten(listings["terms"]).unique()

    def to_matrix(vectors: pa.Table) -> SparseRows:
        columns = pc.index_in(pc.list_flatten(vectors["terms"]), vocabulary)
        return SparseRows(
            pc.list_value_length(vectors["terms"]).to_numpy(),
            columns.fill_null(len(vocabulary)).to_numpy(),
            pc.list_flatten(vectors["weights"]).to_numpy(),
            len(vocabulary) + 1,
        )

    return to_matrix(queries), to_matrix(listings)


def collapse_common_terms(vectors: SparseRows, is_common: np.ndarray) -> pa.Table:
    """Return `terms` and `weights` with all common terms replaced by one holding their L2 norm.

    The dot product of two collapsed vectors is a cheaper upper bound on that of the originals.
    """
    common_mask = is_common[vectors.columns]
    rare = vectors.where(~common_mask)
    common_norms = np.sqrt(vectors.sums(vectors.weights**2 * common_mask))
    offsets = (rare.starts + np.arange(len(rare) + 1)).astype(np.int32)
    flat_columns = {
        "terms": np.insert(rare.columns, rare.starts[:-1], vectors.width),
        "weights": np.insert(rare.weights, rare.starts[:-1], common_norms),
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays(offsets, flat)
            for name, flat in flat_columns.items()
        }
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def gathered(
    starts: np.ndarray, lengths: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Gather the same ranges from each array into a read-only array.

    This is faster than indexing with `concat_ranges` unless the ranges are very short.
    """
    slices = list(map(slice, starts.tolist(), (starts + lengths).tolist()))
    return [
        np.frombuffer(b"".join(map(a.data.__getitem__, slices)), a.dtype)
        for a in arrays
    ]


def float32_error_bound(num_summands: np.ndarray) -> np.ndarray:
    """Return a bound on the relative error of summing `num_summands` positive float32 products."""
    return -np.expm1(-(num_summands + 4.0) * 2.0**-23)


def spans(costs: np.ndarray, budget: float) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges that cost at most `budget`, excluding their first item."""
    starts = np.flatnonzero(np.diff(np.cumsum(costs) // budget, prepend=-1))
    return pairwise([*starts.tolist(), len(costs)])


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric arrays to a matrix, one row per array."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def best_cells(
    scores: np.ndarray, k: np.ndarray, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k[row]` scores, excluding -inf.

    Scores are compared after rounding, and ties are broken by the lowest column index.
    """
    if cells := _top_k_candidate_cells(scores, k, np.full(len(k), -np.inf), decimals):
        order, remaining_slots = _rank_cells(*cells, scores[cells], k, decimals)
        return (
            cells[0][order[remaining_slots > 0]],
            cells[1][order[remaining_slots > 0]],
        )
    rounded = np.rint(scores * 10.0**decimals)
    max_k = min(int(k.max()), scores.shape[1])
    if max_k <= _SMALL_COUNT_THRESHOLD:
        top_columns = np.empty((len(scores), max_k), np.int64)
        for rank in range(max_k):
            top_columns[:, rank] = rounded.argmax(axis=1)
            rounded[np.arange(len(scores)), top_columns[:, rank]] = -np.inf
    else:
        top_columns = np.argsort(-rounded, axis=1, kind="stable")[:, :max_k]
    valid_counts = np.count_nonzero(scores > -np.inf, axis=1)
    rows, ranks = np.nonzero(np.arange(max_k) < np.minimum(k, valid_counts)[:, None])
    return rows, top_columns[rows, ranks]


def nonzero_cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns of true cells; much faster than `np.nonzero` on sparse masks."""
    order = "C" if mask.flags.c_contiguous else "F"
    return np.unravel_index(nonzero_indices(mask.ravel(order)), mask.shape, order)


def nonzero_indices(mask: np.ndarray) -> np.ndarray:
    """Return the true indices of a contiguous 1-D mask, skipping false values eight at a time."""
    aligned_end = len(mask) // 8 * 8
    words = mask[:aligned_end].view(np.uint64)
    nonzero_words = np.flatnonzero(words != 0)
    offsets = np.flatnonzero(words[nonzero_words].view(bool))
    return np.append(
        nonzero_words[offsets >> 3] * 8 + (offsets & 7),
        aligned_end + np.flatnonzero(mask[aligned_end:]),
    )


def _top_k_candidate_cells(
    scores: np.ndarray, k: np.ndarray, thresholds: np.ndarray, decimals: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Find, in one pass, a small superset of each row's top `k` cells above its threshold.

    A row has `k` scores at least as high as the `k`-th largest maximum of its column groups, so
    only groups that may reach that value after rounding are scanned. Returns row and column
    indices, or None if the rows are too short for this method.
    """
    max_k = int(k.max())
    num_groups = scores.shape[1] // _COLUMNS_PER_GROUP
    if not 0 < 4 * max_k <= num_groups or not scores.flags.c_contiguous:
        return None
    head_width = scores.shape[1] - (num_groups - max_k) * _COLUMNS_PER_GROUP
    head = scores[:, :head_width]
    body = scores[:, head_width:].reshape(len(scores), _COLUMNS_PER_GROUP, -1)
    maxima = np.fmax.reduce(body, axis=1)

    def kth_largest(values: np.ndarray) -> np.ndarray:
        negated_top = np.sort(np.partition(-values, max_k - 1)[:, :max_k])
        return -negated_top[np.arange(len(values)), k - 1]

    kth_max = kth_largest(maxima)
    thresholds = np.fmax(
        thresholds, kth_max - 2 * 10.0**-decimals * np.maximum(1, np.abs(kth_max))
    )
    head_rows, head_columns = nonzero_cells(head > thresholds[:, None])
    # Earlier columns win ties, so this threshold filters out the many zeros in the rest of a row.
    thresholds = np.fmax(thresholds, kth_largest(head))
    rows, groups = nonzero_cells(maxima > thresholds[:, None])
    matches, group_offsets = nonzero_cells(
        body[rows, :, groups] > thresholds[rows, None]
    )
    columns = head_width + group_offsets * body.shape[2] + groups[matches]
    return np.append(head_rows, rows[matches]), np.append(head_columns, columns)


def _rank_cells(
    rows: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: np.ndarray, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells' sort order by row and rank, and the top-k slots remaining before each."""
    order = np.lexsort((keys, -np.rint(scores * 10.0**decimals), rows))
    rows = rows[order]
    return order, k[rows] - (np.arange(len(rows)) - np.searchsorted(rows, rows))


class TopKAccumulator:
    """Track each row's top `k[row]` scores, ranked as in `best_cells` with ties broken by key."""

    def __init__(self, k: np.ndarray, decimals: int, keep_zeros: bool = True) -> None:
        self._k, self._decimals = k, decimals
        self._bars = np.full(len(k), -np.inf if keep_zeros else 0.0)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._uncut, self._places = 0, k.sum()

    def add(self, start_row: int, scores: np.ndarray, keys: np.ndarray) -> None:
        """Add a block of scores that begins at `start_row` and has ascending column `keys`.

        Scores of -inf and NaN are ignored.
        """
        rows = slice(start_row, start_row + len(scores))
        k, thresholds = self._k[rows], self._bars[rows]
        if cells := _top_k_candidate_cells(scores, k, thresholds, self._decimals):
            self.add_cells(start_row + cells[0], keys[cells[1]], scores[cells])
            return
        is_candidate = scores > thresholds[:, None]
        if np.count_nonzero(is_candidate) > 4 * k.sum():
            dense_rows = np.flatnonzero(
                is_candidate.sum(axis=1, dtype=np.int32) > 4 * k
            )
            candidate_scores = scores[dense_rows]
            np.putmask(candidate_scores, ~is_candidate[dense_rows], -np.inf)
            row, column = best_cells(candidate_scores, k[dense_rows], self._decimals)
            cells = (
                start_row + dense_rows[row],
                keys[column],
                candidate_scores[row, column],
            )
            self.add_cells(*self._cut(*cells))
            is_candidate[dense_rows] = False
        row, column = nonzero_cells(is_candidate)
        self.add_cells(start_row + row, keys[column], scores[row, column])

    def add_cells(self, rows: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Add individual scores, given as parallel arrays."""
        self._found.append((rows, keys, scores))
        self._uncut += len(rows)
        if self._uncut >= self._places:
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, keys and scores of the current top k."""
        if self._uncut:
            self._found, self._uncut = [
                self._cut(*map(np.concatenate, zip(*self._found)))
            ], 0
        return self._found[0]

    def bars(self) -> np.ndarray:
        """Return the threshold that a new score must exceed to enter each row's top k."""
        self.result()
        return self._bars.copy()

    def _cut(
        self, rows: np.ndarray, keys: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top k of the given cells per row, and raise the thresholds of full rows."""
        order, remaining_slots = _rank_cells(
            rows, keys, scores, self._k, self._decimals
        )
        kth_indices = order[remaining_slots == 1]
        top_indices = order[remaining_slots > 0]
        np.maximum.at(
            self._bars,
            rows[kth_indices],
            scores[kth_indices] - 2 * 10.0**-self._decimals,
        )
        return rows[top_indices], keys[top_indices], scores[top_indices]


def sparse_products(
    queries: pa.Table, listings: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute dot products of sparse vectors given as `terms` and `weights`, in chunks of queries.

    Yields each chunk's starting row and its scores, with one column per listing. Terms that are
    frequent on both sides use dense matrix multiplication. Terms frequent only in listings are
    added as dense rows, and the rest through posting lists, for the queries that contain them.
    """
    query_vectors, listing_vectors = to_sparse_rows(queries, listings)
    num_listings = len(listing_vectors)
    doc_freq, query_freq = (
        np.bincount(side.columns, minlength=listing_vectors.width)
        for side in (listing_vectors, query_vectors)
    )
    is_matmul_term = (
        np.minimum(doc_freq, num_listings / _ROW_SPEEDUP) * query_freq * _MATRIX_SPEEDUP
        > len(query_vectors) * num_listings
    )
    dense_terms = np.flatnonzero(
        is_matmul_term | ((doc_freq * _ROW_SPEEDUP > num_listings) & (query_freq > 0))
    )
    dense_terms = dense_terms[
        np.lexsort(
            (-(doc_freq * query_freq)[dense_terms], ~is_matmul_term[dense_terms])
        )
    ][: _MAX_MATRIX_CELLS // num_listings]
    num_matmul_terms = np.count_nonzero(is_matmul_term[dense_terms])
    slots = np.full(listing_vectors.width, -1)
    slots[dense_terms] = np.arange(len(dense_terms))
    is_indexed = (slots < 0) & (doc_freq * query_freq > 0)
    postings = PostingLists(listing_vectors, is_indexed)
    matrix = np.empty((len(dense_terms), num_listings))
    for start, end in spans(
        listing_vectors.lengths + len(dense_terms), _PRODUCTS_PER_CHUNK
    ):
        matrix[:, start:end] = (
            listing_vectors.slice(start, end).dense(slots, len(dense_terms)).T
        )

    for start, end in spans(
        query_vectors.lengths + num_listings + len(dense_terms), CHUNK_CELLS / 4
    ):
        chunk = query_vectors.slice(start, end)
        weights = chunk.dense(slots, len(dense_terms))
        scores = (
            weights[:, :num_matmul_terms] @ matrix[:num_matmul_terms]
            if num_matmul_terms
            else np.zeros((len(chunk), num_listings))
        )
        weights[:, :num_matmul_terms] = 0
        for row, slot in np.argwhere(weights).tolist():
            scores[row] += weights[row, slot] * matrix[slot]
        postings.add_products(chunk.where(is_indexed[chunk.columns]), scores)
        yield start, scores


def paired_dot_products(
    left: SparseRows, right: SparseRows, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs; fastest if `right` has the shorter rows."""
    products = np.empty(len(left_rows))
    order = np.argsort(left_rows)
    unique_rows, inverse = np.unique(left_rows[order], return_inverse=True)
    step = max(1, CHUNK_CELLS // left.width)
    lookup = np.zeros((min(step, len(unique_rows)), left.width))
    for start in range(0, len(unique_rows), step):
        chunk = left.take(unique_rows[start : start + step])
        lookup[chunk.rows(), chunk.columns] = chunk.weights
        pair_slice = slice(*np.searchsorted(inverse, [start, start + step]))
        pairs = order[pair_slice]
        offsets = (inverse[pair_slice] - start) * left.width
        for low, high in spans(right.lengths[right_rows[pairs]], _PRODUCTS_PER_CHUNK):
            right_chunk = right.take(right_rows[pairs[low:high]])
            indices = (
                offsets[low:high].repeat(right_chunk.lengths) + right_chunk.columns
            )
            products[pairs[low:high]] = right_chunk.sums(
                lookup.take(indices) * right_chunk.weights
            )
        lookup[chunk.rows(), chunk.columns] = 0
    return products
