"""Cascaded upper bounds on dot products, tightened only as far as each pair of vectors requires.

A shard is partitioned into groups of related vectors, and the terms are folded into slots for each
pair of groups, as in `bounds`. A few dozen columns are enough to prune a vector with a high score
floor against a group on another topic; one with a low floor needs hundreds. The fold widths are
therefore tried from narrow to wide, and each handles the pairs whose vectors were both pruned well
at that width on a sample.

Groups on the same topic use the tighter bounds based on posting lists. Sampling and grouping only
affect the cost: every pair is bounded exactly once.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from lodgelens.operators.bounds import find_candidate_pairs, round_down_to_float32
from lodgelens.operators.kernels import SparseRows, float32_error_bound, spans

# Each width merges the columns of the next one pairwise. LAST_WIDTH handles the remaining vectors.
WIDTHS = (48, 96, 192, 384)
LAST_WIDTH = 1024

# Topic families below the minimum size share one group; those above the maximum are split.
SMALLEST_GROUP = 256
LARGEST_GROUP = 8192

_TRIAL_VECTORS = 512

# Each round drops the sampled vectors whose fraction of candidate pairs exceeds the next limit.
_PRUNING_FRACTIONS = (0.6, 0.3, 0.1, 0.03, 0.01)

# Scoring a single pair exactly costs as much as this many columns of its bound.
_COLUMNS_PER_SCORE = 150_000

# This many values, or a square tile of bounds with this edge length, fit in the CPU cache.
_CACHE_BLOCK_SIZE = 1 << 17
_EDGE = 448

_PAIRS_AT_ONCE = 1 << 17

Pairs = tuple[np.ndarray, np.ndarray]


class VectorGroup:
    """A subset of the `rows` of a `shard`, with the total weight of each term in those rows."""

    def __init__(self, shard: SparseRows, rows: np.ndarray) -> None:
        self.shard, self.rows = shard, rows
        vectors = shard.take(rows)
        self.sums = np.bincount(vectors.columns, vectors.weights, vectors.width)
        # Scale the weights up so that float32 rounding cannot make a bound too low.
        margin = 1 / (1 - float32_error_bound(2 * vectors.lengths.max()))
        squares = np.square(margin * vectors.weights).astype(np.float32)
        self._squares = SparseRows(
            vectors.lengths, vectors.columns, squares, vectors.width
        )

    def squares(self, slots: np.ndarray, width: int) -> np.ndarray:
        """Return each vector's squared L2 norm per slot, ignoring the weights in slot 0."""
        matrix = np.zeros((len(self.rows), width), np.float32)
        for start, end in spans(self._squares.lengths + width, _CACHE_BLOCK_SIZE):
            chunk = self._squares.slice(start, end)
            flat_view = matrix[start:end].ravel()
            indices = np.arange(0, len(flat_view), width).repeat(chunk.lengths)
            indices += slots.take(chunk.columns)
            np.add.at(flat_view, indices, chunk.weights)
            flat_view[::width] = 0
        return matrix

    def folded(self, slots: np.ndarray, width: int) -> np.ndarray:
        """Return each vector's L2 norm per slot, i.e. the square root of `squares`."""
        squares = self.squares(slots, width)
        return np.sqrt(squares, out=squares)

    def folds(self, slots: np.ndarray) -> list[np.ndarray]:
        """Return the `folded` vectors at all `WIDTHS`, merging adjacent `slots` of the widest."""
        columns = np.arange(WIDTHS[0])
        while len(columns) < WIDTHS[-1]:
            columns = np.stack([columns, columns + len(columns)], axis=1).ravel()
        squares = [self.squares(columns[slots], len(columns))]
        for width in WIDTHS[-2::-1]:
            squares.insert(0, squares[0][:, :width] + squares[0][:, width:])
        return [np.sqrt(matrix, out=matrix) for matrix in squares]


def group_by_topic_family(shard: SparseRows, families: np.ndarray) -> list[VectorGroup]:
    """Partition the vectors by topic family into groups of bounded size."""
    _, family_ids, sizes = np.unique(families, return_inverse=True, return_counts=True)
    family_ids[sizes[family_ids] < SMALLEST_GROUP] = -1
    members = (
        np.flatnonzero(family_ids == family_id) for family_id in np.unique(family_ids)
    )
    splits = (
        np.array_split(rows, math.ceil(len(rows) / LARGEST_GROUP)) for rows in members
    )
    return [
        VectorGroup(shard, rows) for family_splits in splits for rows in family_splits
    ]


def find_cascade_candidate_pairs(
    left: VectorGroup, right: VectorGroup, floors: list[np.ndarray], share: float
) -> Iterator[Pairs]:
    """Yield batches of candidate pairs for two groups, like `find_candidate_pairs`.

    The yielded row indices and the `floors` refer to the groups' full shards.
    """
    batch, pair_count = [], 0
    for row, column in _iter_cascade_candidates((left, right), floors, share):
        batch.append((left.rows[row], right.rows[column]))
        pair_count += len(row)
        if pair_count >= _PAIRS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*batch)))
            batch, pair_count = [], 0
    if pair_count:
        yield tuple(map(np.concatenate, zip(*batch)))


def _iter_cascade_candidates(
    groups: tuple[VectorGroup, VectorGroup], floors: list[np.ndarray], share: float
) -> Iterator[Pairs]:
    """Yield the candidate pairs of two groups as indices within each group."""
    slots, bars = _assign_term_slots(*groups, WIDTHS[-1]), _bars(groups, floors)
    processed = [np.zeros(len(group.rows), bool) for group in groups]
    for folded in zip(*(group.folds(slots) for group in groups)):
        pruned = _estimate_pruned_vectors(folded, bars, [~mask for mask in processed])
        for picks in _incremental_pair_blocks(processed, pruned):
            yield from _folded_cells(folded, bars, picks)
        processed = [mask | new_mask for mask, new_mask in zip(processed, pruned)]
        if all(mask.all() for mask in processed):
            return

    pending = [~mask for mask in processed]
    if all(mask.sum() > max(len(mask) / 3, SMALLEST_GROUP) for mask in pending):
        for picks in _incremental_pair_blocks(processed, pending):
            yield from _iter_sparse_bound_candidates(groups, floors, picks, share)
        return
    slots = _assign_term_slots(*groups, LAST_WIDTH)
    folded = [group.folded(slots, LAST_WIDTH) for group in groups]
    for side, other in ((0, 1), (1, 0)):
        bounds = (
            folded[side][pending[side]]
            @ folded[other][_sample_indices(len(folded[other]))].T
        )
        exceeds_share = (bounds > bars[side][pending[side], None]).mean(axis=1) > share
        floors[side][groups[side].rows[pending[side]][exceeds_share]] = np.inf
    for picks in _incremental_pair_blocks(processed, pending):
        yield from _folded_cells(folded, _bars(groups, floors), picks)


def _bars(
    groups: tuple[VectorGroup, VectorGroup], floors: list[np.ndarray]
) -> list[np.ndarray]:
    return [
        round_down_to_float32(floor[group.rows]) for floor, group in zip(floors, groups)
    ]


def _incremental_pair_blocks(
    processed: list[np.ndarray], added: list[np.ndarray]
) -> list[list[np.ndarray]]:
    """Return the rows and columns of the new pairs when `added` vectors extend `processed`."""
    blocks = ((processed[0], added[1]), (added[0], processed[1] | added[1]))
    return [
        list(map(np.flatnonzero, block)) for block in blocks if all(map(np.any, block))
    ]


def _assign_term_slots(left: VectorGroup, right: VectorGroup, width: int) -> np.ndarray:
    """Assign terms to slots in order of their left-to-right weight ratio.

    Terms that do not occur in both groups get slot 0.
    """
    shared = np.flatnonzero((left.sums > 0) & (right.sums > 0))
    shared = shared[np.argsort(left.sums[shared] / right.sums[shared], kind="stable")]
    term_weights = np.sqrt(left.sums[shared] * right.sums[shared])
    # Cap the weights, since a term cannot use more than one slot.
    term_weights = np.minimum(term_weights, term_weights.sum() / width)
    slots = np.zeros(len(left.sums), np.intp)
    quantiles = (term_weights.cumsum() - term_weights) / term_weights.sum()
    slots[shared] = np.minimum(1 + quantiles * (width - 1), width - 1)
    return slots


def _sample_indices(count: int) -> np.ndarray:
    return np.arange(0, count, math.ceil(count / _TRIAL_VECTORS))


def _estimate_pruned_vectors(
    folded: Sequence[np.ndarray], bars: list[np.ndarray], pending: list[np.ndarray]
) -> list[np.ndarray]:
    """Return masks of the `pending` vectors with too few candidate pairs to justify a wider fold.

    Each vector is tested against a sample of the other side, after removing the sampled vectors
    that prune poorly themselves.
    """

    def compute_candidate_mask(
        side: int, rows: np.ndarray, other_rows: np.ndarray
    ) -> np.ndarray:
        bounds = folded[side][rows] @ folded[1 - side][other_rows].T
        return (bounds > bars[side][rows, None]) | (bounds > bars[1 - side][other_rows])

    samples = [_sample_indices(len(matrix)) for matrix in folded]
    is_candidate = compute_candidate_mask(0, *samples)
    for max_fraction in _PRUNING_FRACTIONS:
        keep = [
            mask.sum(axis=1, dtype=np.int32) <= max_fraction * mask.shape[1]
            for mask in (is_candidate, is_candidate.T)
        ]
        is_candidate, samples = is_candidate[keep[0]][:, keep[1]], [
            sample[mask] for sample, mask in zip(samples, keep)
        ]

    pruned = [np.zeros(len(matrix), bool) for matrix in folded]
    for side, other_rows in enumerate(samples[::-1] if is_candidate.size else ()):
        rows = np.flatnonzero(pending[side])
        max_candidates = len(other_rows) * folded[side].shape[1] / _COLUMNS_PER_SCORE
        for chunk in np.split(rows, range(_EDGE, len(rows), _EDGE)):
            pruned[side][chunk] = (
                compute_candidate_mask(side, chunk, other_rows).sum(
                    axis=1, dtype=np.int32
                )
                <= max_candidates
            )
    return pruned


def _folded_cells(
    folded: Sequence[np.ndarray], bars: list[np.ndarray], picks: list[np.ndarray]
) -> Iterator[Pairs]:
    """Yield the pairs in `picks` whose folded dot product exceeds either threshold in `bars`."""
    right = folded[1][picks[1]]
    column_thresholds = bars[1][picks[1]]
    # Batch rows with similar thresholds and prefilter on the lowest one, which saves a pass.
    sorted_rows = picks[0][np.argsort(bars[0][picks[0]], kind="stable")]
    for rows in np.split(sorted_rows, range(_EDGE, len(sorted_rows), _EDGE)):
        left = folded[0][rows]
        row_thresholds = bars[0][rows]
        min_thresholds = np.minimum(column_thresholds, row_thresholds[0])
        step = _EDGE**2 // len(rows)
        for start in range(0, len(right), step):
            bounds = left @ right[start : start + step].T
            indices = np.flatnonzero(bounds > min_thresholds[start : start + step])
            row, column = np.divmod(indices, bounds.shape[1])
            is_candidate = bounds.take(indices) > np.minimum(
                row_thresholds[row], column_thresholds[start + column]
            )
            yield rows[row[is_candidate]], picks[1][start + column[is_candidate]]


def _iter_sparse_bound_candidates(
    groups: tuple[VectorGroup, VectorGroup],
    floors: list[np.ndarray],
    picks: list[np.ndarray],
    share: float,
) -> Iterator[Pairs]:
    """Yield pairs like `_folded_cells`, using bounds that may fold only the most common terms."""
    shard_rows = [group.rows[indices] for group, indices in zip(groups, picks)]
    subset_floors = [floor[rows] for floor, rows in zip(floors, shard_rows)]
    subsets = (group.shard.take(rows) for group, rows in zip(groups, shard_rows))
    for row, column in find_candidate_pairs(*subsets, subset_floors, share):
        yield picks[0][row], picks[1][column]
    for floor, rows, updated_floor in zip(floors, shard_rows, subset_floors):
        floor[rows[updated_floor == np.inf]] = np.inf
