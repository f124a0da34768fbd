"""Serialize bounded blocks of rows as single binary values to avoid Spark's per-row overhead."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "block int, packed binary"

# Serialization copies rows twice, so buffered chunks are flushed once they reach this many bytes.
_BYTES_AT_ONCE = 1 << 22


def serialize_table(table: pa.Table) -> pa.Array:
    """Serialize `table` as an Arrow IPC stream in a single-element binary array."""

    def write_stream(sink: pa.NativeFile) -> pa.NativeFile:
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return sink

    # Preallocate the exact size, since a growing buffer would use several times the memory.
    buffer = pa.allocate_buffer(write_stream(pa.MockOutputStream()).size())
    write_stream(pa.FixedSizeBufferWriter(buffer))
    offsets = pa.py_buffer(np.array([0, buffer.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, buffer])


def serialize_by_block(table: pa.Table) -> pa.Table:
    """Serialize each `block` of `table` into one `PACKED_SCHEMA` row, preserving row order."""
    indices = np.argsort(table["block"].to_numpy(), kind="stable")
    block_ids, counts = np.unique(table["block"].to_numpy(), return_counts=True)
    table = table.drop_columns("block").combine_chunks()
    serialized = [
        serialize_table(table.take(indices[start:end]))
        for start, end in pairwise([0, *counts.cumsum()])
    ]
    return pa.table(
        {"block": block_ids, "packed": pa.chunked_array(serialized, pa.binary())}
    )


def serialize_chunks_by_block(chunks: Iterable[pa.Table]) -> pa.Table:
    """Apply `serialize_by_block` to `chunks` in batches; a block may span several output rows."""
    serialized, buffered = [], []
    for chunk in chunks:
        if sum(table.nbytes for table in buffered) >= _BYTES_AT_ONCE:
            serialized.append(serialize_by_block(pa.concat_tables(buffered)))
            buffered = []
        buffered.append(chunk)
    return pa.concat_tables(
        [*serialized, serialize_by_block(pa.concat_tables(buffered))]
    )


def deserialize_table(*values: pa.BinaryScalar) -> pa.Table:
    """Deserialize `values` and concatenate them, in order, into one table without copying."""
    # Release the memory that Arrow's pool retains from earlier blocks, as NumPy can't reuse it.
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(
        pa.ipc.open_stream(value.as_buffer()).read_all() for value in values
    )
