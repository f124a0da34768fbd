"""One half of an ALS iteration: solve for one side's factors while the other side's are fixed.

Ratings are partitioned into bounded-size blocks by the ID being solved, and a hot ID's ratings are
split across as many blocks as needed. Each block receives a *message* for every factor vector its
ratings reference, and sends messages for its own IDs to the blocks that need them next. If all of
an ID's ratings are in one block, the message is the solved vector. For a hot ID it holds the
block's partial normal equations, which the receivers sum and solve. The result is exact either way.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgelens.operators.kernels import spans

# Floating-point sums are order-dependent, so a block's ratings are always processed in this order.
RATING_ORDER = [(name, "ascending") for name in ("own", "other", "rating")]

# Below this fraction of the trace, the penalty is lost to rounding and the system stays singular.
_MIN_PENALTY = 1e-13

# Equations are built and solved in chunks of about this many values.
_VALUES_PER_CHUNK = 1 << 19


def solve_block(
    ratings: pa.Table, messages: pa.Table, rank: int, reg_param: float
) -> pa.Table:
    """Return the outgoing messages (`block`, `id`, `factors`, `equations`) for a block of ratings.

    `ratings` must have the columns `own`, `own_ratings`, `other`, `other_block` and `rating`, and
    be sorted by `RATING_ORDER`.
    """
    return pa.concat_tables(solve_block_in_chunks(ratings, messages, rank, reg_param))


def solve_block_in_chunks(
    ratings: pa.Table, messages: pa.Table, rank: int, reg_param: float
) -> Iterator[pa.Table]:
    """Yield the messages of `solve_block` for one chunk of IDs at a time."""
    fixed_side = read_messages(messages, rank, reg_param)
    offsets = np.flatnonzero(np.diff(ratings["own"].to_numpy(), prepend=-1, append=-1))
    for start, end in spans(np.diff(offsets) * rank + rank**2, _VALUES_PER_CHUNK):
        yield _solve_ids(ratings[offsets[start] : offsets[end]], *fixed_side, reg_param)


def _solve_ids(
    ratings: pa.Table,
    other_ids: np.ndarray,
    other_vectors: np.ndarray,
    reg_param: float,
) -> pa.Table:
    """Build the messages for a chunk of IDs, given all their ratings in the block, sorted."""
    rank = other_vectors.shape[1]
    design = other_vectors.T[:, np.searchsorted(other_ids, ratings["other"].to_numpy())]
    design = design.astype(np.float64, order="C")
    ids, starts, inverse, counts = np.unique(
        ratings["own"].to_numpy(),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    pairs = [(design[i], design[j]) for i, j in zip(*np.triu_indices(rank))]
    pairs += [(factor, ratings["rating"].to_numpy()) for factor in design]
    equations = np.stack(
        [counts, *(np.add.reduceat(a * b, starts) for a, b in pairs)]
    ).T

    has_all_ratings = counts == ratings["own_ratings"].to_numpy()[starts]
    routes = np.sort(inverse.astype(np.int64) << 32 | ratings["other_block"].to_numpy())
    routes = routes[np.diff(routes, prepend=-1) != 0]
    source_indices = routes >> 32
    factors = _lists(solve_ridge(equations, rank, reg_param), has_all_ratings)
    return pa.table(
        {
            "block": routes.astype(np.int32),
            "id": ids[source_indices],
            "factors": factors.take(source_indices),
            "equations": _lists(equations, ~has_all_ratings).take(source_indices),
        }
    )


def read_messages(
    messages: pa.Table, rank: int, reg_param: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct IDs in a block's messages and their factor vectors."""
    ids = np.sort(messages["id"].to_numpy())
    ids = np.append(ids[:1], ids[1:][ids[1:] != ids[:-1]])
    vectors = np.empty((len(ids), rank), np.float32)
    unsolved = []
    for batch in messages.to_batches():
        indices = np.searchsorted(ids, batch["id"].to_numpy())
        is_solved = pc.is_valid(batch["factors"]).to_numpy(zero_copy_only=False)
        vectors[indices[is_solved]] = (
            pc.list_flatten(batch["factors"]).to_numpy().reshape(-1, rank)
        )
        unsolved.append(indices[~is_solved])
    if any(map(len, unsolved)):
        hot_indices, inverse = np.unique(np.concatenate(unsolved), return_inverse=True)
        partials = (
            pc.list_flatten(messages["equations"]).to_numpy().reshape(len(inverse), -1)
        )
        # Sum the partial equations in a deterministic order so every receiver gets the same vector.
        order = np.lexsort(partials.T)
        equations = np.zeros((len(hot_indices), partials.shape[1]))
        np.add.at(equations, inverse[order], partials[order])
        vectors[hot_indices] = solve_ridge(equations, rank, reg_param)
    return ids, vectors


def solve_ridge(equations: np.ndarray, rank: int, reg_param: float) -> np.ndarray:
    """Solve each row of normal equations for one vector, with an L2 penalty per rating.

    A row holds the rating count, the upper triangle of the Gram matrix, and the right-hand side.
    """
    vectors = np.empty((len(equations), rank), np.float32)
    step = max(1, _VALUES_PER_CHUNK // rank**2)
    for start in range(0, len(equations), step):
        chunk = slice(start, start + step)
        counts, gram, rhs = np.split(
            equations[chunk].T.astype(np.float64, "C"), [1, -rank]
        )
        rows = np.split(gram, np.arange(rank, 1, -1).cumsum())
        ridge = np.maximum(
            reg_param * counts[0], _MIN_PENALTY * sum(row[0] for row in rows)
        )
        for row in rows:
            row[0] += ridge
        vectors[chunk] = _solve_positive_definite(rows, rhs).T
    return np.nan_to_num(vectors)


def _solve_positive_definite(rows: list[np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve a batch of positive definite systems in place; the last axis indexes the systems.

    `rows` holds the rows of the upper triangle. Such systems need no pivoting, so Gaussian
    elimination is vectorized across the batch, which is much faster than solving them one by one.
    """
    for pivot, row in enumerate(rows):
        multipliers = row[1:] / row[0]
        rhs[pivot + 1 :] -= multipliers * rhs[pivot]
        for offset, multiplier in enumerate(multipliers, 1):
            rows[pivot + offset] -= multiplier * row[offset:]
    for pivot, row in reversed(list(enumerate(rows))):
        rhs[pivot] -= sum(row[1:] * rhs[pivot + 1 :])
        rhs[pivot] /= row[0]
    return rhs


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return _lists(matrix, np.ones(len(matrix), bool))


def _lists(matrix: np.ndarray, is_valid: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.cumsum(np.append(0, is_valid)) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix[is_valid].ravel(), mask=pa.array(~is_valid)
    )
