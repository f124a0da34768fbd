import random

import pyarrow as pa
import pytest

from lodgelens.llm import jobs, sql
from lodgelens.llm.decontamination import BenchmarkMatcher, decontaminate
from lodgelens.llm.suffix_automaton import SuffixAutomaton
from lodgelens.llm.words import WHITE_SPACE, split_words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    run_reference_sql,
    documents,
    get_physical_plan,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_dicts, table, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def random_strings(rng: random.Random, alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length))) for _ in range(6)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_brute_force_window_search(seed):
    rng = random.Random(seed)
    items = random_strings(rng, "abc", 12)
    texts = random_strings(rng, "aabbccd", 60)
    automaton = SuffixAutomaton(item.encode() for item in items)
    matcher = BenchmarkMatcher(list("012345"), pa.array(map(" ".join, items)), 4)
    spans = list(
        matcher.spans(split_words(pa.array(map(" ".join, texts)), WHITE_SPACE))
    )
    for text_idx, text in enumerate(texts):
        assert [length for _, length in automaton.longest_matches(text.encode())] == [
            max(
                n
                for n in range(min(end, 12) + 1)
                if any(text[end - n : end] in i for i in items)
            )
            for end in range(1, len(text) + 1)
        ]
        hits = {
            (word_idx, str(item_id))
            for item_id, item in enumerate(items)
            for width in [min(4, len(item))]
            for start in range(len(text) - width + 1)
            if text[start : start + width] in item
            for word_idx in range(start, start + width)
        }
        text_spans = [
            span for span_text_idx, span in spans if span_text_idx == text_idx
        ]
        covered = [
            word_idx
            for span in text_spans
            for word_idx in range(span["start"], span["end"])
        ]
        assert covered == sorted({word_idx for word_idx, _ in hits})
        assert {item for span in text_spans for item in span["item_ids"]} == {
            item for _, item in hits
        }


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 80])
def test_removes_spans_from_edge_case_rows_regardless_of_benchmark_sharding(
    spark, automaton_bytes
):
    item_words = random_text(1, 20).split()
    items = [
        (10, " ".join(item_words[:15])),
        (9, " ".join(item_words[5:])),
        (None, "No id"),
    ]
    benchmark_df = table(spark, ITEM_SCHEMA, [*items, items[0], (3, None), (4, "?")])
    texts = [
        f"Ünï, {'-'.join(item_words).upper()}! After",
        f"{LONG_TEXT} {' '.join(item_words[:13])}",
        " ".join(item_words[:12]),
        f"no ID {random_text(2, 38)}",
        f"no ID {random_text(2, 39)}",
    ]
    df = make_edge_case_documents(
        spark, [*EDGE_CASE_TEXTS, *texts], "spans", "n_hit", "clean_text"
    )
    result_df = decontaminate(df, benchmark_df, automaton_bytes=automaton_bytes)
    assert automaton_bytes == 80 or "Exchange" not in get_physical_plan(result_df)
    actual = collect_tuples(
        result_df, "doc_id", "n_hit", "item_ids", "contaminated", "clean_text"
    )
    expected_last = (2, [], False, f" {random_text(2, 39)}")
    assert [row[1:] for row in actual] == [
        expected_last,
        *((0, [], False, text) for text in EDGE_CASE_TEXTS),
        (20, ["10", "9"], True, "Ünï, ! After"),
        (13, ["10"], False, f"{LONG_TEXT} "),
        (0, [], False, texts[2]),
        (2, [], True, f" {random_text(2, 38)}"),
        *[expected_last] * 3,
    ]


def test_handles_empty_tables(spark):
    result_df = decontaminate(documents(spark, ["a b"]), table(spark, ITEM_SCHEMA, []))
    assert collect_tuples(result_df, "n_hit") == [(0,)]
    assert (
        decontaminate(
            documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_data, tmp_path):
    benchmark_df = table(spark, ITEM_SCHEMA, list(enumerate(EDGE_CASE_TEXTS)))
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(EDGE_CASE_TEXTS[1:]),
        " ".join(EDGE_CASE_TEXTS[1:]).lower(),
    ]
    edge_case_dir = write_corpus(
        tmp_path, documents=documents(spark, texts), benchmark=benchmark_df
    )
    for data_dir in (str(sample_data / "sf0.01"), edge_case_dir):
        expected = run_reference_sql(sql.BENCHMARK_OVERLAP, data_dir)
        assert any(row["contaminated"] for row in expected)
        assert_same_rows(
            collect_dicts(jobs.benchmark_overlap(spark, data_dir)), expected
        )
