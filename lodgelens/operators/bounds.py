"""Prune most pairs in a tile using upper bounds on their similarity scores.

The most frequent shared terms account for nearly all the work. They are projected into a few
buckets, each holding the L2 norm of a vector's weights in that bucket. By the Cauchy-Schwarz
inequality, the dot product of projected vectors is at least that of the original vectors. The
remaining terms stay sparse and are scored exactly.

When the two sides cover different topics, looser bounds are sufficient. In that case all terms are
projected, which leaves a single matrix multiplication.
"""

from collections.abc import Iterator

import numpy as np

from lodgelens.operators.kernels import (
    CHUNK_CELLS,
    PostingLists,
    SparseRows,
    float32_error_bound,
    spans,
    nonzero_cells,
)

# Fewer projected terms or more buckets give tighter bounds, which take longer to compute.
FOLDED_TERMS = 512
FOLDED_COLUMNS = 320

# Bucket counts to try when projecting all terms, and the approximate sample size per side.
WHOLE_FOLDS = (64, 128, 192, 256, 384)
_TRIAL_VECTORS = 512

# Costs of one bucket and of a bound with sparse terms, relative to computing an exact score.
_COLUMN_COST = 1 / 1500
_SPARSE_TERM_COST = 0.4

# Extra candidates allowed per column, so that early chunks don't exclude it prematurely.
_GRACE = 32

_PAIRS_AT_ONCE = 1 << 17


def iter_upper_bounds(
    left: SparseRows, right: SparseRows, buckets: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start row of each chunk of `left` and its score upper bounds against `right`.

    `buckets` maps each term to its projection bucket, or to -1 if it is not projected. By default,
    only the most frequent shared terms are projected.
    """
    pair_counts = np.multiply(
        *(np.bincount(s.columns, minlength=s.width) for s in (left, right))
    )
    if buckets is None:
        num_terms = min(FOLDED_TERMS, np.count_nonzero(pair_counts))
        buckets = np.full(right.width, -1, np.int32)
        # Assign terms in snake order, so that the most frequent ones get a dedicated bucket.
        snake_order = np.pad(np.arange(FOLDED_COLUMNS), (0, num_terms), "symmetric")
        buckets[np.argsort(-pair_counts, kind="stable")[:num_terms]] = snake_order[
            :num_terms
        ]
    is_sparse = (buckets < 0) & (pair_counts > 0)

    # Scale up the left side to compensate for the worst-case float32 rounding error.
    scale = 1 / (1 - float32_error_bound(left.lengths.max()))
    left_dense, left_sparse = _project_vectors(left, buckets, is_sparse, scale)
    right_dense, right_sparse = _project_vectors(right, buckets, is_sparse, 1.0)
    postings = PostingLists(right_sparse, is_sparse)
    for start, end in spans(left_sparse.lengths + len(right), 2 * CHUNK_CELLS):
        bounds = left_dense[start:end] @ right_dense.T
        postings.add_products(left_sparse.slice(start, end), bounds)
        yield start, bounds


def find_candidate_pairs(
    left: SparseRows, right: SparseRows, thresholds: list[np.ndarray], share: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column indices of pairs whose score may exceed either vector's threshold.

    A vector is excluded from the search if its candidates exceed a `share` of the other side: its
    threshold is set to infinity in place. If this happens to more than a third of the rows
    processed so far, all vectors are excluded and the search stops.
    """
    row_thresholds, col_thresholds = thresholds
    buffer, col_counts = [], np.zeros(len(right), np.int64)
    for start, bounds in iter_upper_bounds(
        left, right, _choose_full_projection(left, right, thresholds, share)
    ):
        end = start + len(bounds)
        chunk_thresholds = row_thresholds[start:end]
        mask = bounds > round_down_to_float32(chunk_thresholds)[:, None]
        mask |= bounds > round_down_to_float32(col_thresholds)
        row, col = nonzero_cells(mask)
        bounds = bounds[row, col]
        chunk_thresholds[
            np.bincount(
                row[bounds > chunk_thresholds[row]], minlength=len(chunk_thresholds)
            )
            > share * len(right)
        ] = np.inf
        col_counts += np.bincount(
            col[bounds > col_thresholds[col]], minlength=len(right)
        )
        col_thresholds[col_counts > share * end + _GRACE] = np.inf
        if 3 * np.count_nonzero(row_thresholds[:end] == np.inf) > end:
            row_thresholds[:] = col_thresholds[:] = np.inf
            return
        is_candidate = bounds > np.minimum(chunk_thresholds[row], col_thresholds[col])
        buffer.append((start + row[is_candidate], col[is_candidate]))
        if end == len(left) or sum(len(rows) for rows, _ in buffer) >= _PAIRS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []


def _choose_full_projection(
    left: SparseRows, right: SparseRows, thresholds: list[np.ndarray], share: float
) -> np.ndarray | None:
    """Return the bucket assignment for all shared terms with the lowest cost on a sample.

    Returns None if no assignment is estimated to be cheaper than the default partial projection.

    Terms with a similar left-to-right weight ratio share a bucket, so large weights on one side
    are only multiplied by small weights on the other. Every bucket gets an equal fraction of the
    overlap between the two sides.
    """
    sq_norms = [np.bincount(s.columns, s.weights**2, s.width) for s in (left, right)]
    shared = np.flatnonzero(sq_norms[0] * sq_norms[1])
    shared = shared[
        np.argsort(sq_norms[0][shared] / sq_norms[1][shared], kind="stable")
    ]
    overlaps = np.sqrt(sq_norms[0][shared] * sq_norms[1][shared])
    quantiles = (overlaps.cumsum() - overlaps) / overlaps.sum()

    sample_indices = [
        np.arange(0, len(s), max(1, len(s) // _TRIAL_VECTORS)) for s in (left, right)
    ]
    samples = (left.take(sample_indices[0]), right.take(sample_indices[1]))
    is_sparse = np.zeros(right.width, bool)
    best_buckets, best_cost = None, _SPARSE_TERM_COST
    for num_buckets in WHOLE_FOLDS:
        buckets = np.full(right.width, -1, np.int32)
        buckets[shared] = quantiles * num_buckets
        bounds = np.inner(
            *(
                _project_vectors(sample, buckets, is_sparse, 1.0)[0]
                for sample in samples
            )
        )
        cost = num_buckets * _COLUMN_COST
        for side_bounds, threshold, idx in zip(
            (bounds, bounds.T), thresholds, sample_indices
        ):
            cost += np.minimum(
                (side_bounds > threshold[idx, None]).mean(axis=1) / share, 1
            ).mean()
        if cost < best_cost:
            best_buckets, best_cost = buckets, cost
    return best_buckets


def _project_vectors(
    vectors: SparseRows, buckets: np.ndarray, is_sparse: np.ndarray, scale: float
) -> tuple[np.ndarray, SparseRows]:
    """Return the dense bucket norms and the sparse terms of the scaled vectors, as float32."""
    num_buckets = int(buckets.max(initial=0)) + 1
    dense = np.empty((len(vectors), num_buckets), np.float32)
    for start, end in spans(vectors.lengths + num_buckets, _PAIRS_AT_ONCE):
        chunk = vectors.slice(start, end)
        out = dense[start:end]
        chunk_buckets = buckets[chunk.columns]
        flat_indices = chunk.rows() * num_buckets + np.maximum(chunk_buckets, 0)
        sq_norms = np.bincount(
            flat_indices, chunk.weights**2 * (chunk_buckets >= 0), out.size
        )
        out[:] = scale * np.sqrt(sq_norms).reshape(out.shape)
    sparse = vectors.where(is_sparse[vectors.columns])
    sparse.weights = (scale * sparse.weights).astype(np.float32)
    return dense, sparse


def round_down_to_float32(values: np.ndarray) -> np.ndarray:
    """Convert values to float32, rounding toward negative infinity."""
    nearest = values.astype(np.float32)
    return np.where(nearest > values, np.nextafter(nearest, -np.inf), nearest)
