from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lodgelens.functions.reviews import HIGH_LEVEL
from lodgelens.operators import search
from lodgelens.operators.analyzers import PlainAnalyzer
from lodgelens.operators.tfidf import SMOOTH, Index, build_index
from lodgelens.plans.search import search_smooth
from lodgelens.plans.streams import stream_search
from lodgelens.schemas import RAW_TABLE_SCHEMAS
from lodgelens.sources.store import StoredTable
from lodgelens.streaming.inbox import backfill, read_inbox
from lodgelens.streaming.live_table import LiveTable
from lodgelens.streaming.requests import SearchAnswersTable
from lodgelens.streaming.reviews import (
    TopReviewsTable,
    MonthlyTrendTable,
    TopWordsTable,
    TypedReviewsTable,
)
from tests.support import (
    assert_same_rows,
    make_listing,
    make_raw_table,
    review,
    table,
    collect_tuples,
    words,
    write_raw_tables,
)


def ingest_batch(
    live_table: LiveTable, *rows: dict, name: str = "hotel_reviews"
) -> None:
    """Append rows to the table's inbox and run its stream until all input is processed."""
    make_raw_table(live_table.spark, name, list(rows)).write.mode("append").parquet(
        live_table.inbox
    )
    live_table.catch_up(
        read_inbox(live_table.spark, live_table.inbox, RAW_TABLE_SCHEMAS[name])
    )


def ingest_batch_and_crash(
    live_table: LiveTable, *rows: dict, half_written: bool
) -> None:
    """Like `ingest_batch`, but fail after the write and before Spark commits the micro-batch."""
    original_add = StoredTable.add

    def add_then_fail(stored_table: StoredTable, changes_df, label: str) -> None:
        original_add(stored_table, changes_df, label)
        if half_written:
            next(Path(stored_table.path).glob(f"*-{label}/_SUCCESS")).unlink()
        raise OSError("a crash made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "add", add_then_fail)
        ingest_batch(live_table, *rows)


@pytest.mark.parametrize("half_written", [False, True])
def test_stateful_counts_are_exactly_once_after_crash(spark, tmp_path, half_written):
    open_table = partial(MonthlyTrendTable, spark, str(tmp_path))
    ingest_batch(open_table(), review(1, score="1"))
    ingest_batch_and_crash(
        open_table(), review(2, score="2"), half_written=half_written
    )
    ingest_batch(
        open_table(),
        review(3, score="6"),
        review(4, review_date="1 tháng 1 1999", score=None),
    )
    assert collect_tuples(open_table().read()) == [
        ("h1", date(1999, 1, 31), 1, None),
        ("h1", date(2024, 3, 31), 3, 3.0),
    ]


@pytest.mark.parametrize("half_written", [False, True])
def test_word_count_is_retained_outside_top_ten(spark, tmp_path, half_written):
    open_table = partial(
        TopWordsTable, spark, str(tmp_path), PlainAnalyzer(words(spark))
    )
    high_review = partial(review, score_level=HIGH_LEVEL)
    ingest_batch(
        open_table(),
        high_review(1, body="late " + " ".join(f"w{n} w{n}" for n in range(10))),
    )
    ingest_batch_and_crash(
        open_table(), high_review(2, body="late"), half_written=half_written
    )
    ingest_batch(open_table(), high_review(3, body="late"))
    ranked = collect_tuples(open_table().read(), "rank", "word", "occurrences")
    assert ranked == [(1, "late", 3), *((n + 2, f"w{n}", 2) for n in range(9))]


def test_running_stream_evicts_lower_ranked_reviews(spark, tmp_path):
    top_reviews = TopReviewsTable(spark, str(tmp_path))
    ingest_batch(
        top_reviews,
        *(review(n, score=score) for n, score in enumerate(["5", None, "5"])),
    )
    query = top_reviews.start(
        read_inbox(spark, top_reviews.inbox, RAW_TABLE_SCHEMAS["hotel_reviews"])
    )
    try:
        make_raw_table(spark, "hotel_reviews", [review(9)]).write.mode(
            "append"
        ).parquet(top_reviews.inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(top_reviews.read(), "rank", "review_no") == [
        (1, 9),
        (2, 0),
        (3, 2),
    ]


def test_requests_are_deduplicated_across_restarts(spark, tmp_path):
    analyzer = PlainAnalyzer(words(spark))
    index_path = str(tmp_path / "index")
    texts = table(spark, "listing_no long, text string", [(1, "aa"), (2, "bb")])
    build_index(texts, analyzer, SMOOTH).save(index_path)
    request = {"request_id": 1, "query_text": "bb", "num_results": 1}
    for batch in ([request, request], [request, {"request_id": 2}]):
        index = Index.load(spark, index_path)
        answers = SearchAnswersTable(spark, str(tmp_path / "answers"), index, analyzer)
        ingest_batch(answers, *batch, name="search_requests")
    assert collect_tuples(answers.read()) == [
        (1, 1, 2, 1.0),
        (2, 1, 1, 0.0),
        (2, 2, 2, 0.0),
    ]


def test_index_vectors_are_built_once_across_micro_batches(
    spark, tmp_path, monkeypatch
):
    hotels = [make_listing(n, hotel_description=f"w{n} v{n % 3}") for n in range(8)]
    requests = [{"request_id": n, "query_text": f"w{2 * n} v{n}"} for n in range(6)]
    data_dir = write_raw_tables(tmp_path, hotels=hotels, search_requests=requests)
    expected = collect_tuples(search_smooth(spark, data_dir).drop("hotel_id"))
    group_keys, with_vectors = [], search.with_vectors
    monkeypatch.setattr(search, "NAMED_TERMS", 0)
    monkeypatch.setattr(
        search,
        "with_vectors",
        lambda *args: group_keys.append(args[2]) or with_vectors(*args),
    )
    assert_same_rows(collect_tuples(stream_search(spark, data_dir)), expected)
    assert len(expected) == 30
    assert group_keys.count("listing_no") == 1


def test_backfill_can_be_rerun_on_longer_history(spark, tmp_path):
    for num_reviews in (4, 6):
        history = make_raw_table(
            spark, "hotel_reviews", [review(n) for n in range(num_reviews)]
        )
        typed_reviews = backfill(
            history, "review_no", partial(TypedReviewsTable, spark, str(tmp_path)), 2
        )
        assert collect_tuples(typed_reviews, "review_no") == [
            (n,) for n in range(num_reviews)
        ]
