import json
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgelens.llm import jobs
from lodgelens.llm.token_counts import TokenCounter, count_tokens
from lodgelens.llm.vocabularies import get_safe_delimiters, resolve_tokenizer_path
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    get_physical_plan,
    read_sample_texts,
)
from tests.support import collect_dicts, collect_tuples

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = st.sampled_from(
    ["7", ";", " ", "  ", "▁", "\n", "\r", "\u00a0", "the", " the", ".", ",", "<s>"]
)


@cache
def counters(name: str) -> tuple[TokenCounter, Callable[[str], int]]:
    path = resolve_tokenizer_path(name)
    tokenizer = (
        SentencePieceProcessor(path)
        if name == SENTENCEPIECE_MODEL
        else Tokenizer.from_file(path)
    )
    return TokenCounter(path), lambda text: len(tokenizer.encode(text))


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "word_bpe_49k.json", "byte_bpe_50k.json"]
)
@settings(max_examples=60, deadline=None)
@given(
    texts=st.lists(st.lists(st.text(max_size=5) | FRAGMENTS).map("".join), max_size=6)
)
def test_counts_match_reference_tokenizer_for_any_text(name, texts):
    counter, reference_count = counters(name)
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    assert counter.count(pa.array(texts)).field("n_tokens").to_pylist() == list(
        map(reference_count, texts)
    )


def test_only_verified_single_tokens_skip_bpe_merges():
    counter = TokenCounter(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    whole_tokens = set(counter.whole.to_pylist())
    assert " the" in whole_tokens and not {"<s>", "<unk>", "<0x41>"} & whole_tokens
    (counts,) = counter.count(pa.array(["the house zzqxj of the"])).to_pylist()
    assert counts["n_whole_tokens"] == 4
    assert list(counter.merged_lengths.known) == [" zzqxj"]


def test_no_safe_delimiters_when_tokenizer_may_cross_whitespace():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    assert get_safe_delimiters(config)
    assert not get_safe_delimiters(config | {"pre_tokenizer": None})
    assert not get_safe_delimiters(
        config | {"normalizer": {"type": "Prepend", "prepend": "x"}}
    )


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    reference_count = counters(SENTENCEPIECE_MODEL)[1]
    df = make_edge_case_documents(
        spark, [LONG_TEXT, *EDGE_CASE_TEXTS], "n_tokens", "OVER_LIMIT"
    )
    limit = reference_count("Two  WORDS")
    counts_df = count_tokens(df, resolve_tokenizer_path(SENTENCEPIECE_MODEL), limit)
    assert "Exchange" not in get_physical_plan(counts_df)
    actual = collect_dicts(counts_df)
    assert len(actual) == len(EDGE_CASE_TEXTS) + 4
    for row in actual:
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (
            len(text.encode()),
            reference_count(text),
        )
        assert (
            row["over_limit"] == (row["n_tokens"] > limit) and row["_spare"] == "mine"
        )
    assert (
        count_tokens(df.limit(0), resolve_tokenizer_path(SENTENCEPIECE_MODEL)).collect()
        == []
    )


def test_job_counts_match_reference_tokenizer(spark, sample_data):
    reference_count = counters(SENTENCEPIECE_MODEL)[1]
    counts = {
        doc_id: reference_count(text)
        for doc_id, text in read_sample_texts(sample_data / "sf0.001").items()
    }
    result_df = jobs.token_counts(spark, str(sample_data / "sf0.001"))
    expected = [
        (doc_id, count, count > 4096) for doc_id, count in sorted(counts.items())
    ]
    assert collect_tuples(result_df, "doc_id", "n_tokens", "over_limit") == expected
