"""Helpers for running vectorized code over Arrow batches of text in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Target slice size. Vectorized code needs several times its input size as working memory.
SLICE_BYTES = 2 << 20


class _PickleByValue:
    """Pickles a value together with its class definition, which executors may not have."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all of its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each slice, with one Arrow array per argument."""

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    return apply_in_slices


def slice_by_size(column: pa.Array) -> list[slice]:
    """Split rows into slices of about `SLICE_BYTES`. An integer column is treated as row sizes."""
    if pa.types.is_list(column.type):
        column = pc.list_value_length(column)
    elif not pa.types.is_integer(column.type):
        column = pc.binary_length(column)
    slice_ids = np.cumsum(column.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    split_points = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return [slice(*bounds) for bounds in pairwise([0, *split_points, len(column)])]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent item, as defined by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_buffer(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data bytes and item offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return b"", np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_buffer(data: bytes, offsets: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Build a string or binary array from a `data` buffer and item `offsets`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat `values` and list `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()
