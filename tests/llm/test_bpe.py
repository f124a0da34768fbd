import random
import weakref
from functools import cache
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgelens.llm import jobs, vocabularies
from lodgelens.llm.backtracking import BacktrackingEncoder
from lodgelens.llm.bpe import (
    TextDecoder,
    TextEncoder,
    decode_ids,
    encode_texts,
    round_trip_texts,
)
from lodgelens.llm.vocabularies import PieceCache, pack, resolve_tokenizer_path
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    get_physical_plan,
    read_sample_texts,
)
from tests.support import collect_dicts, table, collect_tuples

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\u00a0", "'s", "The", "ing", "7", ".", "\u0301"]
)


@cache
def codec(name: str) -> tuple[Tokenizer, TextEncoder, TextDecoder]:
    path = resolve_tokenizer_path(name)
    return Tokenizer.from_file(path), TextEncoder(path), TextDecoder(path)


def apply_merges_in_order(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_backtracking_matches_ordered_merges_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = list("ab" if seed % 2 else "abc")
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = BacktrackingEncoder({token: n for n, token in enumerate(tokens)}, merges)
    for _ in range(60):
        word = "".join(rng.choices(tokens, k=rng.randint(1, 6)))
        assert [tokens[n] for n in encoder.encode(word)] == apply_merges_in_order(
            word, merges
        )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=60, deadline=None)
@given(
    texts=st.lists(st.lists(st.text(max_size=5) | FRAGMENTS).map("".join), max_size=6)
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    reference, encoder, decoder = codec(name)
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(pack, expected))
    decoded = decoder.decode(ids).to_pylist()
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]
    assert name == WORD_BPE or decoded == texts


def test_very_long_word_matches_reference_tokenizer():
    reference, encoder, _ = codec(WORD_BPE)
    word = "".join(random.Random(1).choices("aeinst", k=30_000)) + "a" * 30_000
    assert encoder.encode(pa.array([word]))[0].as_py() == pack(
        reference.encode(word).ids
    )


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_PIECES", 10)
    piece_cache = PieceCache(lambda pieces: [piece.upper() for piece in pieces])
    for start in range(0, 100, 4):
        pieces = [f"w{i}" for i in range(start, start + 8)]
        assert piece_cache(pieces) == [piece.upper() for piece in pieces]
        assert len(piece_cache.known) <= 18


def test_edge_case_rows_round_trip_without_shuffle(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    df = make_edge_case_documents(
        spark, [LONG_TEXT, *EDGE_CASE_TEXTS], "IDS", "n_tokens", "decoded"
    )
    result_df = decode_ids(encode_texts(df, path), path)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_dicts(
        result_df.selectExpr(
            "text", "decoded", "size(ids) = n_tokens AS counted", "`a.b`"
        )
    )
    assert len(actual) == len(EDGE_CASE_TEXTS) + 4
    assert all(
        row["decoded"] == (row["text"] or "") and row["counted"] for row in actual
    )
    assert decode_ids(encode_texts(df.limit(0), path), path).collect() == []


def test_single_pass_round_trip_matches_encode_then_decode(spark):
    path = resolve_tokenizer_path(WORD_BPE)
    df = make_edge_case_documents(
        spark, [LONG_TEXT, *EDGE_CASE_TEXTS], "IDS", "n_tokens", "decoded"
    )
    result_df = round_trip_texts(df, path)
    expected_df = decode_ids(encode_texts(df, path, packed=True), path)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert result_df.dtypes == expected_df.dtypes
    assert result_df.collect() == expected_df.collect()
    assert round_trip_texts(df.limit(0), path).collect() == []


def test_deleting_encoder_frees_cache_without_cyclic_gc():
    encoder = TextEncoder(resolve_tokenizer_path(WORD_BPE))
    encoder.encode(pa.array(["some words"]))
    cache_ref = weakref.ref(encoder.memo)
    del encoder
    assert cache_ref() is None


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(0, None), (1, []), (2, [None, 64, -1, 10**9, 65]), (3, [127])]
    decoded_df = decode_ids(
        table(spark, "n long, ids array<int>", rows), resolve_tokenizer_path(BYTE_BPE)
    )
    assert collect_tuples(decoded_df, "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "ab"),
        (3, "�"),
    ]


def test_bpe_digests_job_matches_reference_tokenizer(spark, sample_data):
    reference = codec(WORD_BPE)[0]
    expected = []
    for doc_id, text in read_sample_texts(sample_data / "sf0.001").items():
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        digests = sha256(pack(ids)).hexdigest(), sha256(decoded).hexdigest()
        expected.append((doc_id, len(ids), *digests))
    assert collect_tuples(
        jobs.bpe_digests(spark, str(sample_data / "sf0.001"))
    ) == sorted(expected)
