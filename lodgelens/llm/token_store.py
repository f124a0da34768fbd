"""Token ids in raw binary shards, with a minimal perfect hash index from keys to their locations.

A store is a directory with three kinds of files:

- `shard-*.ids`: raw little-endian token ids, with documents concatenated in key order.
  A trainer can memory-map them directly.
- `index-*.mph`: for one hash partition of the keys, the displacements of a minimal perfect hash
  function, followed by one `INDEX_ENTRY_DTYPE` record per slot. Keys aren't stored; unknown keys
  are detected by fingerprint.
- `manifest.json`: the token id dtype and the files that belong to the store. It is written last.

Every task attempt writes to unique file names, and the manifest lists only the files from
attempts that Spark accepted. Retried and speculative tasks therefore can't corrupt a store.
"""

import json
import math
import re
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from lodgelens.llm import perfect_hash
from lodgelens.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    share,
    slice_by_size,
    to_struct_array,
    to_buffer,
    to_list,
)
from lodgelens.llm.columns import unused_column_name, sanitize_text, with_struct_fields
from lodgelens.llm.perfect_hash import DISPLACEMENT_DTYPE
from lodgelens.llm.vocabularies import (
    PACKED_ID_DTYPE,
    JsonTokenizer,
    PieceCache,
    encode_pieces,
    pack,
)
from lodgelens.workspace import (
    resolve_hadoop_path,
    materialize,
    path_exists,
    working_space,
)

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
MANIFEST = "manifest.json"

# Requests within one block of ids go to the same task, which coalesces reads across small gaps.
_IDS_PER_BLOCK = 1 << 18
_MAX_READ_GAP = 1 << 10
# The seed used by Spark's `xxhash64`.
_SPARK_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A handle to a persisted token store.

    `shards` holds (file name, id count) per shard; `index` holds (file name, key count) per
    index partition.
    """

    folder: str
    id_type: str
    shards: list[tuple[str, int]]
    index: list[tuple[str | None, int]]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store in `folder`, which must be an absolute path or a URI."""
        with _open_input(folder, MANIFEST) as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is unknown.

        A lookup takes at most three small reads, regardless of the size of the store.
        """
        spark_hash = int.from_bytes(
            xxh64_digest(str(key).encode(), _SPARK_SEED), signed=True
        )
        file_name, n_keys = self.index[spark_hash % len(self.index)]
        if not n_keys:
            return None
        hashes = perfect_hash.hash_keys([str(key)])
        with _open_input(self.folder, file_name) as file:
            displacement = _read(
                file,
                DISPLACEMENT_DTYPE,
                perfect_hash.compute_buckets(hashes, n_keys)[0],
                1,
            )
            (slot,) = perfect_hash.compute_slots(hashes, displacement, n_keys)
            (entry,) = _read(
                file, INDEX_ENTRY_DTYPE, slot, 1, after=_entries_offset(n_keys)
            )
        if entry["fingerprint"] != hashes["fingerprint"][0]:
            return None
        with _open_input(self.folder, self.shards[entry["shard"]][0]) as file:
            return _read(
                file, np.dtype(self.id_type), entry["offset"], entry["n_tokens"]
            )

    def fetch(
        self, requests_df: DataFrame, key: str = "doc_id", packed: bool = False
    ) -> DataFrame:
        """Look up each row's `key` in the index and read its token ids from the shards.

        Adds `shard`, `offset` (within the shard), `start` (within the whole store), `n_tokens` and
        `ids`, replacing existing columns with those names. All are null for a null or unknown key.
        `ids` is an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
        Returns one row per request, including duplicates. Hot keys are split across tasks.
        """
        store_bc = share(requests_df.sparkSession, self)
        locate_udf = make_arrow_udf(
            lambda keys, partition_ids: store_bc.value._locate(keys, partition_ids),
            "shard long, offset long, start long, n_tokens long",
        )
        load_udf = make_arrow_udf(
            lambda *location_arrays: to_struct_array(
                ids=store_bc.value._load(*location_arrays, packed)
            ),
            f"ids {'binary' if packed else 'array<int>'}",
        )
        key_str = col(key).cast("string")
        partition_id = _index_partition_id(key_str, len(self.index))
        located_df = with_struct_fields(
            _repartition_and_sort(requests_df, partition_id, partition_id),
            locate_udf(key_str, partition_id),
        )
        sorted_df = _repartition_and_sort(
            located_df, floor(col("start") / _IDS_PER_BLOCK), col("start")
        )
        return with_struct_fields(sorted_df, load_udf("n_tokens", "shard", "offset"))

    def _locate(self, keys: pa.Array, partition_ids: pa.Array) -> pa.StructArray:
        hashes = perfect_hash.hash_keys(to_list(keys.fill_null("")))
        partition_ids = partition_ids.to_numpy()
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        for partition_id in np.unique(partition_ids):
            file_name, n_keys = self.index[partition_id]
            if not n_keys:
                continue
            with _open_input(self.folder, file_name) as file:
                displacements = _read(
                    file, DISPLACEMENT_DTYPE, 0, perfect_hash.bucket_count(n_keys)
                )
                stored_entries = _read(
                    file, INDEX_ENTRY_DTYPE, 0, n_keys, after=_entries_offset(n_keys)
                )
            lookup_hashes = hashes[partition_ids == partition_id]
            displacements = displacements[
                perfect_hash.compute_buckets(lookup_hashes, n_keys)
            ]
            entries[partition_ids == partition_id] = stored_entries[
                perfect_hash.compute_slots(lookup_hashes, displacements, n_keys)
            ]

        is_missing = entries["fingerprint"] != hashes["fingerprint"]
        is_missing |= keys.is_null().to_numpy(zero_copy_only=False)
        shard_starts = lengths_to_offsets([n_ids for _, n_ids in self.shards])
        fields = {
            "shard": entries["shard"],
            "offset": entries["offset"],
            "start": shard_starts[entries["shard"]]
            + entries["offset"].astype(np.int64),
            "n_tokens": entries["n_tokens"],
        }
        return to_struct_array(
            **{
                name: pa.array(values, pa.int64(), is_missing)
                for name, values in fields.items()
            }
        )

    def _load(
        self, lengths: pa.Array, shards: pa.Array, offsets: pa.Array, packed: bool
    ) -> pa.Array:
        ids = [None] * len(lengths)
        valid_rows = np.flatnonzero(lengths.is_valid().to_numpy(zero_copy_only=False))
        shards = shards.drop_null().to_numpy()
        starts = offsets.drop_null().to_numpy()
        ends = starts + lengths.drop_null().to_numpy()
        needs_new_read = (np.diff(shards) != 0) | (np.diff(starts) < 0)
        needs_new_read |= starts[1:] - ends[:-1] > _MAX_READ_GAP
        for group in filter(
            len,
            np.split(np.arange(len(valid_rows)), np.flatnonzero(needs_new_read) + 1),
        ):
            read_start = starts[group[0]]
            with _open_input(self.folder, self.shards[shards[group[0]]][0]) as file:
                chunk = _read(
                    file,
                    np.dtype(self.id_type),
                    read_start,
                    ends[group[-1]] - read_start,
                )
            chunk = chunk.astype(PACKED_ID_DTYPE if packed else np.int32)
            for row, start, end in zip(
                valid_rows[group], starts[group] - read_start, ends[group] - read_start
            ):
                ids[row] = chunk[start:end].tobytes() if packed else chunk[start:end]
        return pa.array(ids, pa.binary() if packed else pa.list_(pa.int32()))


class _ShardWriter:
    """Encodes a task's sorted documents with the tokenizers library and streams them to shards."""

    def __init__(
        self, folder: str, tokenizer_path: str, end_id: int, shard_ids: int
    ) -> None:
        self.folder = folder
        self.end_id = end_id
        self.shard_ids = shard_ids
        self.tokenizer = tokenizer = JsonTokenizer(tokenizer_path)
        self.memo = PieceCache(lambda pieces: list(map(pack, tokenizer.encode(pieces))))
        max_id = max(end_id, *tokenizer.tokenizer.get_vocab().values())
        self.id_type = "<u2" if max_id < 1 << 16 else "<u4"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write shards and yield each document's `key`, `file`, `offset` and `n_tokens`."""
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex[:12]
        n_shards, n_written = 0, self.shard_ids
        with ExitStack() as stack:
            for documents in (
                batch[rows]
                for batch in batches
                for rows in slice_by_size(batch["text"])
            ):
                if n_written >= self.shard_ids:
                    stack.close()
                    file_name = (
                        f"shard-{partition_id:07d}-{n_shards:06d}-{attempt_id}.ids"
                    )
                    file = stack.enter_context(_open_output(self.folder, file_name))
                    n_shards, n_written = n_shards + 1, 0
                ids = encode_pieces(self.tokenizer.cut(documents["text"]), self.memo)
                ids = pc.binary_join_element_wise(ids, pack([self.end_id]), b"")
                data, byte_offsets = to_buffer(ids)
                file.write(
                    np.frombuffer(data, PACKED_ID_DTYPE).astype(self.id_type).tobytes()
                )
                token_offsets = n_written + byte_offsets // PACKED_ID_DTYPE.itemsize
                n_written = token_offsets[-1]
                yield pa.record_batch(
                    [
                        documents["key"],
                        pa.repeat(file_name, len(ids)),
                        token_offsets[:-1],
                        np.diff(token_offsets),
                    ],
                    ["key", "file", "offset", "n_tokens"],
                )


@working_space()
def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    shard_ids: int = 1 << 29,
    keys_per_part: int = 1 << 19,
) -> TokenStore:
    """Encode each `text` in full, append `end_id`, and store the ids in ascending `key` order.

    Keys are integers or strings. A null or empty text is stored as just `end_id`. Shards roll over
    once they reach `shard_ids` ids, but a document is never split, regardless of its length.

    Every row is stored. Rows with a null key come first and aren't indexed. Rows with duplicate
    keys are ordered by text hash, and the index points to the first one. Other columns are ignored,
    and empty input produces an empty store. Raises FileExistsError if `folder` already has a store.
    """
    spark = documents.sparkSession
    if path_exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a token store.")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    folder = hadoop_path.toUri().toASCIIString()

    writer = _ShardWriter(folder, tokenizer_path, end_id, shard_ids)
    writer_bc = share(spark, writer)
    # Duplicate rows from different input splits may go to different tasks, which avoids skew.
    sort_cols = ["key", "text_hash", "split"]
    locations_df = materialize(
        documents.select(col(key).alias("key"), sanitize_text().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "split": spark_partition_id()})
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(col("key").cast("string"), "text")
        .mapInArrow(
            lambda batches: writer_bc.value.write(batches),
            "key string, file string, offset long, n_tokens long",
        )
    )
    shard_stats = sorted(
        locations_df.groupBy("file").agg(F.sum("n_tokens"), F.count("key")).collect()
    )
    shards = [(file_name, n_ids) for file_name, n_ids, _ in shard_stats]
    n_partitions = max(
        1, math.ceil(sum(n_keys for _, _, n_keys in shard_stats) / keys_per_part)
    )
    index = _write_index(locations_df, folder, shards, n_partitions)
    store = TokenStore(folder, writer.id_type, shards, index)

    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    with _open_output(folder, MANIFEST) as file:
        file.write(json.dumps(manifest).encode())
    return store


def _write_index(
    locations_df: DataFrame,
    folder: str,
    shards: list[tuple[str, int]],
    n_partitions: int,
) -> list[tuple[str | None, int]]:
    """Build and write one minimal perfect hash index per key partition, in parallel."""
    shard_names_bc = share(
        locations_df.sparkSession,
        pa.array([file_name for file_name, _ in shards], pa.string()),
    )

    def write_partition(group_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        hashes = perfect_hash.hash_keys(to_list(table["key"]))
        displacements = perfect_hash.find_displacements(hashes)
        key_displacements = displacements[
            perfect_hash.compute_buckets(hashes, len(table))
        ]
        slots = perfect_hash.compute_slots(hashes, key_displacements, len(table))
        entries = np.zeros(len(table), INDEX_ENTRY_DTYPE)
        entries["fingerprint"][slots] = hashes["fingerprint"]
        entries["offset"][slots] = table["offset"].to_numpy()
        entries["shard"][slots] = pc.index_in(
            table["file"], shard_names_bc.value
        ).to_numpy()
        entries["n_tokens"][slots] = table["n_tokens"].to_numpy()
        partition_id = group_key[0].as_py()
        file_name = f"index-{partition_id:07d}-{uuid4().hex[:12]}.mph"
        with _open_output(folder, file_name) as file:
            file.write(displacements.tobytes() + entries.tobytes())
        return pa.table(
            {"part": [partition_id], "file": [file_name], "n_keys": [len(table)]}
        )

    partitions_df = (
        locations_df.where(col("key").isNotNull())
        .groupBy("key")
        .agg(F.min(struct("file", "offset", "n_tokens")).alias("first"))
        .select(
            "key",
            "first.*",
            _index_partition_id(col("key"), n_partitions).alias("part"),
        )
        .groupBy("part")
        .applyInArrow(write_partition, "part long, file string, n_keys long")
    )
    index_files = {
        partition_id: (file_name, n_keys)
        for partition_id, file_name, n_keys in partitions_df.collect()
    }
    return [
        index_files.get(partition_id, (None, 0)) for partition_id in range(n_partitions)
    ]


def _index_partition_id(key_str: Column, n_partitions: int) -> Column:
    return pmod(xxhash64(key_str), lit(n_partitions))


def _repartition_and_sort(
    df: DataFrame, partition_key: Column, order: Column
) -> DataFrame:
    """Repartition by `partition_key`, splitting skewed partitions, and sort each by `order`."""
    temp_col = unused_column_name(df)
    rebalanced_df = df.withColumn(temp_col, partition_key).hint("rebalance", temp_col)
    return rebalanced_df.sortWithinPartitions(order).drop(temp_col)


def _entries_offset(n_keys: int) -> int:
    return perfect_hash.bucket_count(n_keys) * DISPLACEMENT_DTYPE.itemsize


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, after: int = 0
) -> np.ndarray:
    """Read `count` items from index `start` of an array that begins at byte offset `after`."""
    data = file.read_at(
        int(count) * dtype.itemsize, after + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, count)


def _resolve_filesystem(folder: str, file_name: str) -> tuple[FileSystem, str]:
    """Return a file's Arrow file system and path, mapping Hadoop's `s3a` scheme to Arrow's `s3`."""
    return FileSystem.from_uri(f"{re.sub('^s3a:', 's3:', folder)}/{file_name}")


def _open_input(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder, file_name)
    return file_system.open_input_file(path)


def _open_output(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder, file_name)
    return file_system.open_output_stream(path)
