"""Tests for blocks serialized as single values, including memory use and shuffled row counts."""

import numpy as np
import pyarrow as pa

from lodgelens.operators import cosine, factorization, packing
from lodgelens.operators.factorization import AlsSettings, TrainingSet
from tests.support import table


def test_batch_of_long_queries_is_much_smaller_than_shard():
    listing_stats = cosine._Load(1_000_000, 150_000_000)
    num_batches, num_shards = cosine._plan_tile_grid(
        listing_stats, listing_stats, cores=12
    )
    assert listing_stats.weights / num_shards <= cosine.MAX_WEIGHTS_PER_BLOCK
    assert listing_stats.weights / num_batches <= cosine.MAX_WEIGHTS_PER_BLOCK / 4


def test_block_spanning_many_arrow_batches_is_serialized_as_one_value(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [
        (n, [f"t{n}", f"u{n % 4}"][: n % 3], [0.6, 0.8][: n % 3]) for n in range(20)
    ]
    vectors = table(
        spark, "key long, terms array<string>, weights array<double>", rows[::-1]
    )
    ((_, serialized),) = cosine._packed(vectors, "key", 1).collect()
    (block,) = pa.ipc.open_stream(serialized)
    assert [
        (row["key"], row["terms"], row["weights"]) for row in block.to_pylist()
    ] == rows


def test_incremental_serialization_preserves_block_assignment_and_row_order(
    monkeypatch,
):
    monkeypatch.setattr(packing, "_BYTES_AT_ONCE", 300)
    rows = pa.table({"block": np.arange(100) % 3, "id": np.arange(100)})
    serialized = packing.serialize_chunks_by_block(
        rows[start : start + 10] for start in range(0, 100, 10)
    )
    assert len(serialized) == 5 * 3
    for block in range(3):
        payloads = serialized["packed"].filter(serialized["block"].to_numpy() == block)
        assert packing.deserialize_table(*payloads)["id"].to_pylist() == list(
            range(block, 100, 3)
        )


def test_als_iteration_shuffles_one_row_per_block_pair(spark, monkeypatch):
    monkeypatch.setattr(factorization, "RATINGS_PER_BLOCK", 200)
    rng = np.random.default_rng(1)
    rows = [
        (n, f"g{rng.integers(150)}", f"h{rng.integers(90)}", 8.0) for n in range(600)
    ]
    schema = "review_no long, guest_key string, hotel_id string, rating double"
    training = TrainingSet(table(spark, schema, rows))
    shuffled_dfs = []
    by_block = training._by_block
    monkeypatch.setattr(
        training, "_by_block", lambda df: shuffled_dfs.append(df) or by_block(df)
    )
    training.fit(AlsSettings(iterations=1))
    assert max(df.count() for df in shuffled_dfs) == 3 * 3
