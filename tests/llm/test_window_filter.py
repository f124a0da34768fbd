import pytest

from lodgelens.llm import window_filter
from lodgelens.llm.columns import sanitize_text
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, random_text

BENCHMARK_ITEMS = [
    *(random_text(seed, 30) for seed in range(100)),
    "The very END",
    "alone",
    "",
]
CONTAMINATED_TEXTS = [
    *(
        f"{random_text(500 + n, 40)}, {' '.join(BENCHMARK_ITEMS[n].split()[n : n + 13]).upper()}"
        for n in range(18)
    ),
    "Alone!",
    LONG_TEXT,
]
CLEAN_TEXTS = [
    *(random_text(seed, 200) for seed in range(200, 500)),
    *(" ".join(item.split()[:12]) for item in BENCHMARK_ITEMS[:100]),
    "the very",
    "end",
    *EDGE_CASE_TEXTS,
]


def get_passing_doc_ids(spark, items: list[str]) -> set[int]:
    n_bytes = sum(map(len, items))
    predicate = window_filter.might_contain_window(
        sanitize_text(), documents(spark, items), n_bytes, 13
    )
    return {
        row.doc_id
        for row in documents(spark, CONTAMINATED_TEXTS + CLEAN_TEXTS)
        .where(predicate)
        .collect()
    }


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    passing_ids = get_passing_doc_ids(spark, BENCHMARK_ITEMS)
    assert passing_ids >= set(range(len(CONTAMINATED_TEXTS)))
    assert len(passing_ids) - len(CONTAMINATED_TEXTS) <= len(CLEAN_TEXTS) / 100


@pytest.mark.parametrize("cells", [1, 50])
def test_saturated_filter_has_no_false_negatives(spark, monkeypatch, cells):
    monkeypatch.setattr(window_filter, "MOST_CELLS", cells)
    assert get_passing_doc_ids(spark, BENCHMARK_ITEMS) >= set(
        range(len(CONTAMINATED_TEXTS))
    )


@pytest.mark.parametrize("items", [[], ["", "..."]])
def test_filter_rejects_all_documents_when_benchmark_has_no_windows(spark, items):
    assert get_passing_doc_ids(spark, items) == set()
