import re

import pytest

from lodgelens.llm import jobs
from lodgelens.llm.licence_templates import BASE_PHRASES, NOTICES, LicenceTemplate
from lodgelens.llm.licences import LicenceIndex
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    get_physical_plan,
    read_sample_texts,
    write_corpus,
)
from tests.support import collect_tuples

LICENCE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_findings(doc_id: int, text: str) -> tuple:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.encode().split(), label)
            for phrase, label in LICENCE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_index_finds_all_base_phrase_occurrences(spark, sample_data, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY-NC cc by nc cc by cc by nc",
        "mit license, Under\nthe (MIT) license; apache license version 2.0",
        "under the mit licenses, éunder the mit license, under the mİt license, apache license",
        "under a mit license, apache license version 22, nc by cc",
        *read_sample_texts(sample_data / "sf0.001").values(),
    ]
    data_dir = write_corpus(tmp_path, documents=documents(spark, texts))
    actual = collect_tuples(jobs.licence_findings(spark, data_dir))
    expected = [
        reference_findings(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert [row[:6] for row in actual] == expected
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_templates_match_own_text_among_edge_case_rows_without_python_udf_or_shuffle(
    spark,
):
    templates = BASE_PHRASES + NOTICES
    texts = [
        *(f"x {template.text}" for template in templates),
        f"{LONG_TEXT} CC0 1.0",
        *EDGE_CASE_TEXTS,
    ]
    df = make_edge_case_documents(spark, texts, "matches", "score", "labels")
    scanned_df = LicenceIndex.build(df).scan(df)
    assert not re.search("Exchange|Python", get_physical_plan(scanned_df))
    actual = collect_tuples(scanned_df, "doc_id", "labels", "score")[1:]
    for template, (_, labels, score) in zip(templates, actual):
        assert (labels, score) == ([template.label], 1.0)
    assert actual[len(templates)][1] == ["cc0"]
    assert [row[1:] for row in actual[len(templates) + 1 :]] == [([], 0.0)] * (
        len(EDGE_CASE_TEXTS) + 2
    )
    assert LicenceIndex.build(df.limit(0)).scan(df.limit(0)).collect() == []


def test_indexes_templates_by_rare_words_and_requires_key_phrases(spark):
    # Synthetic licence text.
    text = "you may share the quux of this work freely but no resale at all"
    template = LicenceTemplate(
        "quux", text, ("share the quux of this work", "no resale")
    )
    texts = [
        text,
        "you might share the quux of this work, even very freely, but no resale",
        text.replace("no resale", "resale"),
        text.replace("the quux", "a quux"),
        text.replace("work", "wor\N{KELVIN SIGN}"),
        *["the of this"] * 5,
    ]
    df = documents(spark, texts)
    index = LicenceIndex.build(df, [template])
    assert set(index.postings) == {"share", "quux", "work"}
    scores = [score for _, score in collect_tuples(index.scan(df), "doc_id", "score")]
    assert scores[0] == 1 and 0.5 < scores[1] < 1 and not any(scores[2:])
    with pytest.raises(ValueError, match="key phrases"):
        LicenceIndex([LicenceTemplate("quux", "a b", ("b a",))], {"a": 1, "b": 1})
