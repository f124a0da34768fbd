import pytest

from lodgelens.llm import jobs, line_frequency, sql
from lodgelens.llm.line_frequency import QualityRules, apply_quality_rules
from lodgelens.llm.text_signals import with_text_signals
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


@pytest.fixture(params=["looked up", "joined"])
def either_plan(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(line_frequency, "BROADCAST_LINES", -1)


def test_text_signals_match_hand_computed_values(spark):
    texts = ["a b c\n \na b c\n \né#<", "x x x x", "c a b", None]
    assert collect_tuples(
        with_text_signals(documents(spark, texts)).drop("text", "source")
    ) == [
        (0, 7, 9, 2, 1, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 3, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]


def test_removes_lines_exceeding_distinct_document_limit_per_host(spark, either_plan):
    unique_lines = [random_text(seed, 12) for seed in range(8)]
    rows = [
        (0, f"Page 1 of 20\n{unique_lines[0]}\n", "a"),
        (1, f"{unique_lines[1]}\n page  7\tOF 9\r", "a"),
        (2, "page 3 of 3\nPage 3 of 3\nleft over", "a"),
        # Two distinct documents are within the limit; duplicate documents and repeated lines count once.
        (3, f"page 1 of 2\npage 1 of 2\n{unique_lines[3]}", "b"),
        *((doc_id, f"page 1 of 2\n{unique_lines[4]}", "b") for doc_id in (4, 5, 6)),
        *((doc_id, f"menu\n{unique_lines[doc_id - 2]}", None) for doc_id in (7, 8, 9)),
    ]
    df = table(spark, "doc_id long, text string, host string", rows)
    rules = QualityRules(line_documents=2, min_words=2, repeat_share=1)
    result_df = apply_quality_rules(df, "host", rules)
    assert collect_tuples(
        result_df, "doc_id", "clean_text", "removed_lines", "kept"
    ) == [
        (0, f"{unique_lines[0]}\n", [0], True),
        (1, unique_lines[1], [1], True),
        (2, "left over", [0, 1], False),
        *((doc_id, text, [], True) for doc_id, text, _ in rows[3:7]),
        *((doc_id, unique_lines[doc_id - 2], [0], True) for doc_id in (7, 8, 9)),
    ]
    lenient_df = apply_quality_rules(df, "host", rules._replace(line_share=1.0))
    assert lenient_df.where("removed_chars > 0").count() == 0


def test_returns_one_result_per_edge_case_row(spark, either_plan):
    texts = [LONG_TEXT, *EDGE_CASE_TEXTS, random_text(1, 49), random_text(2, 50)]
    df = make_edge_case_documents(
        spark, texts, "kept", "line", "removed_lines", "n_words", "host"
    )
    actual = collect_tuples(
        apply_quality_rules(df), "doc_id", "kept", "n_dup_lines", "line", "document"
    )
    assert [doc_id for doc_id, kept, *_ in actual if kept] == [
        None,
        *[len(texts) - 1] * 3,
    ]
    assert len(actual) == len(texts) + 3 and actual[1] == (0, False, 14, "mine", "mine")
    assert apply_quality_rules(df.limit(0)).collect() == []


def test_cleans_texts_in_one_pass_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = documents(spark, [f"menu\n{random_text(seed, 60)}" for seed in range(12)])
    plan = get_physical_plan(apply_quality_rules(df).where("kept").select("clean_text"))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_processes_text_with_many_lines_without_truncation(spark, either_plan):
    texts = ["menu\nword\n" * 100_000 + "end", "menu\none", "menu\ntwo"]
    result_df = apply_quality_rules(
        documents(spark, texts), rules=QualityRules(line_documents=2)
    )
    assert collect_tuples(result_df, "doc_id", "removed_chars", "clean_text") == [
        (0, 400_000, "word\n" * 100_000 + "end"),
        (1, 4, "one"),
        (2, 4, "two"),
    ]


def test_job_matches_reference_sql(spark, sample_data, tmp_path, either_plan):
    boilerplate_texts = [
        f"{text}\n{random_text(seed, 60)}"
        for seed in range(11)
        for text in EDGE_CASE_TEXTS[4:7]
    ]
    edge_case_dir = write_corpus(
        tmp_path, documents=documents(spark, [*EDGE_CASE_TEXTS, *boilerplate_texts])
    )
    for data_dir in (str(sample_data / "sf0.01"), edge_case_dir):
        expected = run_reference_sql(sql.QUALITY_VERDICTS, data_dir)
        assert_same_rows(
            collect_dicts(jobs.quality_verdicts(spark, data_dir)), expected
        )
    assert sum(row["n_removed_lines"] for row in expected) == 36
