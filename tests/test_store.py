from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lodgelens.concurrency import map_concurrently
from lodgelens.sources import store
from lodgelens.sources.store import StoredTable
from lodgelens.workspace import materialize, get_shared_folder, working_space
from tests.support import collect_tuples


def get_input_folders(df) -> set[Path]:
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_uncommitted_write_is_ignored_and_does_not_block_retry(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1), "first")
    (uncommitted_folder,) = get_input_folders(table.replace(spark.range(2), "second"))
    (uncommitted_folder / "_SUCCESS").unlink()

    assert (table.read().count(), table.holds("first"), table.holds("second")) == (
        1,
        True,
        False,
    )
    assert table.replace(spark.range(3), "second").count() == 3


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    snapshot = table.replace(spark.range(2))
    table.replace(snapshot.where("id = 1"))
    assert (collect_tuples(snapshot), collect_tuples(table.read())) == (
        [(0,), (1,)],
        [(1,)],
    )


def test_compaction_merges_deltas_and_preserves_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = StoredTable(
        spark, str(tmp_path), merge=lambda df: df.agg(F.sum("id").alias("id"))
    )
    for amount in (1, 2, 3, 4):
        table.add(spark.range(amount, amount + 1), f"batch{amount}")
    assert collect_tuples(table.read()) == [(10,)]
    assert len(get_input_folders(table.read())) == 2
    assert table.holds("batch1")


def test_appends_list_folder_once_and_compact_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    table = StoredTable(spark, str(tmp_path))
    table.add(spark.range(1), "batch0")
    monkeypatch.setattr(
        table, "_parts", lambda: pytest.fail("The folder was listed again.")
    )
    for batch_id in range(1, 10):
        table.add(spark.range(batch_id, batch_id + 1), f"batch{batch_id}")
        assert table.last_label() == f"batch{batch_id}"

    reader = StoredTable(spark, str(tmp_path))
    assert collect_tuples(reader.read()) == [(batch_id,) for batch_id in range(10)]
    assert len(get_input_folders(reader.read())) == 2
    assert reader.read("batch4").count() == 5


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1), "../elsewhere")


def test_working_space_cleans_up_only_its_own_temp_tables(spark):
    outer_df = materialize(spark.range(1))
    with working_space():
        inner_dfs = map_concurrently(spark, materialize, [outer_df, spark.range(2)])
    assert not any(
        folder.exists() for df in inner_dfs for folder in get_input_folders(df)
    )
    assert outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/work/"}
    )
    assert get_shared_folder(session) == "hdfs:/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
