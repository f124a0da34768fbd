import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from lodgelens.llm.jobs import ENCODING_TOKENIZER
from lodgelens.llm.vocabularies import pack, resolve_tokenizer_path
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    random_text,
    write_corpus,
)
from tests.support import table, collect_tuples

BENCHMARK_ITEM = random_text(900, 15)
CLEAN_TEXTS = [random_text(seed, 80) for seed in range(60)]
LONG_DOCUMENT = random_text(100, 2000)
TEXTS = [
    *(f"{text}\nSubscribe to our letter" for text in CLEAN_TEXTS),
    # "grobnik" is a made-up insult used as test data.
    *(f"{random_text(seed, 80)} grobnik" for seed in range(60, 80)),
    "too short",
    f"{LONG_DOCUMENT} {BENCHMARK_ITEM}",
    f"{LONG_DOCUMENT.upper()} {BENCHMARK_ITEM} again",
    f"{random_text(101, 60)} {BENCHMARK_ITEM}",
    None,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    labels = [(doc_id, 1, int(doc_id >= 60)) for doc_id in range(5, 75)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, TEXTS),
        labels=table(spark, "doc_id long, quality int, toxic int", labels),
        benchmark=table(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]),
    )


def test_pipeline_removes_only_injected_bad_data(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(ENCODING_TOKENIZER))
    expected = [
        (n, pack(tokenizer.encode(text).ids))
        for n, text in [*enumerate(CLEAN_TEXTS), (81, LONG_DOCUMENT)]
    ]
    assert (
        collect_tuples(corpus_pipeline.run(spark, corpus), "doc_id", "ids") == expected
    )


@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [
        ("toxicity", 0),
        ("quality_rules", len(EDGE_CASE_TEXTS) + 1),
        ("near_duplicates", 5),
        ("decontamination", 0),
        ("bpe_encoding", 0),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, name, n_dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [LONG_TEXT, *EDGE_CASE_TEXTS, f"{LONG_DOCUMENT} {BENCHMARK_ITEM}"]
    df = make_edge_case_documents(
        spark, texts, "kept", "original", "clean_text", "contaminated", "ids"
    )
    df = df.withColumn("n_chars", length("text").cast("long"))
    result_df = stage(spark, df, corpus)
    actual = result_df.collect()
    assert len(actual) == len(texts) + 3 - n_dropped
    if name != "bpe_encoding":
        assert result_df.dtypes == df.dtypes
        assert all(
            row.kept == row.clean_text == row.original == "mine" for row in actual
        )
        assert all(row.text is None or row.n_chars == len(row.text) for row in actual)
    assert stage(spark, df.limit(0), corpus).collect() == []
