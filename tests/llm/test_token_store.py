import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodgelens.llm import jobs, perfect_hash
from lodgelens.llm.token_store import TokenStore, write_token_store
from lodgelens.llm.vocabularies import pack, resolve_tokenizer_path
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    read_sample_texts,
)
from tests.support import table, collect_tuples

TOKENIZER_FILE = "word_bpe_49k.json"


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))


def stored_ids(text: str | None) -> list[int]:
    lines = (text or "").split("\n")
    ids_by_line = {
        line: library().encode(line, add_special_tokens=False).ids
        for line in set(lines)
    }
    return [*(token for line in lines for token in ids_by_line[line]), 2]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 100, 20_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    hashes = perfect_hash.hash_keys(map(str, range(n_keys)))
    displacements = perfect_hash.find_displacements(hashes)[
        perfect_hash.compute_buckets(hashes, n_keys)
    ]
    assert sorted(perfect_hash.compute_slots(hashes, displacements, n_keys)) == list(
        range(n_keys)
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_displacements(perfect_hash.hash_keys(["a", "b", "a"]))


def test_edge_case_rows_are_stored_in_order_and_retrievable_by_key(spark, tmp_path):
    texts = [LONG_TEXT, *EDGE_CASE_TEXTS]
    df = make_edge_case_documents(spark, texts, "key", "offset", "ids")
    store_dir = tmp_path / "a store"
    write_args = str(store_dir), resolve_tokenizer_path(TOKENIZER_FILE), 2
    written_store = write_token_store(
        df.repartition(5), *write_args, shard_ids=10, keys_per_part=2
    )
    # The store must ignore orphaned files from failed task attempts.
    (store_dir / "shard-0000000-000000-failed.ids").write_bytes(b"junk")

    store = TokenStore.open(written_store.folder)
    expected = list(map(stored_ids, texts))
    expected_in_order = [expected[-1], *expected, expected[-1], expected[-1]]
    raw_ids = np.concatenate(
        [np.fromfile(store_dir / name, "<u2") for name, _ in store.shards]
    )
    assert np.array_equal(raw_ids, np.concatenate(expected_in_order))
    assert [store.get(key).tolist() for key in range(len(texts))] == expected
    assert all(store.get(key) is None for key in range(len(texts), 200))

    start_offsets = np.cumsum(list(map(len, expected_in_order)))
    fetched_df = store.fetch(df.unionByName(table(spark, "doc_id long", [(99,)]), True))
    actual = collect_tuples(
        fetched_df.where("doc_id IS DISTINCT FROM 0"), "doc_id", "start", "ids"
    )
    hits = [(key, start_offsets[key], expected[key]) for key in range(1, len(texts))]
    assert actual == [(None, None, None), *hits, hits[-1], hits[-1], (99, None, None)]
    assert fetched_df.where("doc_id = 0").selectExpr("size(ids)").first()[0] == len(
        expected[0]
    )
    with pytest.raises(FileExistsError):
        write_token_store(df, *write_args)


def test_supports_string_keys_and_32_bit_token_ids(spark, tmp_path):
    df = table(
        spark, "url string, text string", [("b", "two"), ("", "one"), ("é", None)]
    )
    store = write_token_store(
        df, str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 70_000, key="url"
    )
    assert store.get("é").tolist() == [70_000]
    fetched_df = store.fetch(
        table(spark, "url string", [("",), ("b",), (None,)]), "url"
    )
    assert collect_tuples(fetched_df, "url", "start") == [
        (None, None),
        ("", 0),
        ("b", 2),
    ]


def test_empty_store_lookups_return_none(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 2
    )
    assert store.get(0) is None
    assert collect_tuples(store.fetch(documents(spark, ["a"])), "doc_id", "ids") == [
        (0, None)
    ]


def test_job_output_matches_reference_tokenizer(spark, sample_data):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_texts(sample_data / "sf0.001").items()):
        ids = stored_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack(ids))))
        start += len(ids)
    assert (
        collect_tuples(jobs.token_shards(spark, str(sample_data / "sf0.001")))
        == expected
    )
