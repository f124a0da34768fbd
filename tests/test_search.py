import math
import random

import pyarrow.parquet as pq
import pytest

from lodgelens.operators import search, telling_terms
from lodgelens.operators.analyzers import PlainAnalyzer
from lodgelens.operators.catalogue import build_imputed_listings
from lodgelens.operators.tfidf import LOG2, SMOOTH, build_index
from tests.support import (
    assert_same_rows,
    track_scored_pairs,
    make_listing,
    make_raw_table,
    table,
    collect_tuples,
    words,
)


@pytest.fixture
def analyzer(spark):
    return PlainAnalyzer(words(spark, "và"))


def make_index(spark, analyzer, scheme, *texts):
    texts_df = table(spark, "listing_no long, text string", enumerate(texts))
    return build_index(texts_df, analyzer, scheme)


def test_smooth_idf_counts_documents_without_terms(spark, analyzer):
    index = make_index(spark, analyzer, SMOOTH, "aa bb bb", "aa", "và")
    aa = math.log(4 / 3) + 1
    bb = 2 * (math.log(4 / 2) + 1)
    assert_same_rows(
        collect_tuples(index.weights, "listing_no", "term", "weight"),
        [
            (0, "aa", aa / math.hypot(aa, bb)),
            (0, "bb", bb / math.hypot(aa, bb)),
            (1, "aa", 1.0),
        ],
    )


def test_term_in_every_document_has_no_log2_weight(spark, analyzer):
    index = make_index(spark, analyzer, LOG2, "aa bb", "aa", "và")
    assert collect_tuples(index.weights, "listing_no", "term", "weight") == [
        (0, "bb", 1.0)
    ]
    assert collect_tuples(index.vocabulary, "term", "idf") == [("aa", 0.0), ("bb", 1.0)]


def test_results_are_padded_with_zero_score_listings_in_order(spark, analyzer):
    index = make_index(spark, analyzer, LOG2, "aa", "aa cc", "aa dd", "aa bb")
    requests = table(
        spark,
        "request_id long, query_text string, k int, corpus int",
        [(1, "BB unknown", 3, 0), (2, "BB unknown", 1, 0), (3, None, 2, 0)],
    )
    assert collect_tuples(search.search(requests, index, analyzer)) == [
        (1, 1, 3, 1.0),
        (1, 2, 0, 0.0),
        (1, 3, 1, 0.0),
        (2, 1, 3, 1.0),
        (3, 1, 0, 0.0),
        (3, 2, 1, 0.0),
    ]


def test_small_query_batch_pushes_term_filter_down_to_saved_index(
    spark, analyzer, tmp_path, monkeypatch, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    index = make_index(spark, analyzer, SMOOTH, "dd aa", "cc aa", "bb dd", "ee").save(
        str(tmp_path)
    )
    for file in index.weights.inputFiles():
        terms = pq.read_table(file)["term"].to_pylist()
        assert terms == sorted(terms)

    requests = table(spark, "request_id long, query_text string, k int", [(1, "dd", 3)])
    materialize = search.materialize
    monkeypatch.setattr(
        search, "materialize", lambda df: df.explain() or materialize(df)
    )
    pushdown_results = collect_tuples(search.search(requests, index, analyzer))
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "EqualTo(term,dd)" in line
    ]
    assert all(
        any(f"/{name}/" in scan for scan in scans) for name in ("weights", "vocabulary")
    )
    assert [row[2] for row in pushdown_results] == [0, 2, 1]

    monkeypatch.setattr(search, "NAMED_TERMS", 0)
    assert_same_rows(
        collect_tuples(search.search(requests, index, analyzer)), pushdown_results
    )


def test_multi_pass_threshold_search_matches_single_pass(spark, analyzer, monkeypatch):
    rows = [
        make_listing(n, f"aa b{n % 2} c{n % 3}", comments_count=n) for n in range(8)
    ]
    listings = build_imputed_listings(make_raw_table(spark, "hotels", rows))
    request_rows = [
        {"request_id": n, "query_text": "b1 c2", "min_comments": n}
        for n in (0, 2, 4, 6)
    ]
    requests = make_raw_table(spark, "search_requests", request_rows)

    single_pass = collect_tuples(
        search.search_with_settings(requests, listings, lambda _: analyzer)
    )
    monkeypatch.setattr(search, "THRESHOLDS_PER_PASS", 2)
    multi_pass = collect_tuples(
        search.search_with_settings(requests, listings, lambda _: analyzer)
    )

    assert len(single_pass) == 5 + 5 + 3 + 1
    assert_same_rows(multi_pass, single_pass)


def test_many_thresholds_share_one_tokenization_pass_and_postings_table(
    spark, analyzer, monkeypatch
):
    rows = [
        make_listing(n, f"aa b{n % 2} c{n % 3}", comments_count=n + 1)
        for n in range(100)
    ]
    request_rows = [
        {"request_id": n, "query_text": "b1 c2", "min_comments": n} for n in range(100)
    ]
    analyzed_dfs, scored_dfs = [], []
    postings = analyzer.postings
    pruned_matches = search.pruned_matches
    monkeypatch.setattr(
        analyzer,
        "postings",
        lambda texts, **kwargs: analyzed_dfs.append(texts) or postings(texts, **kwargs),
    )
    monkeypatch.setattr(
        search,
        "pruned_matches",
        lambda *args: scored_dfs.append(args[1]) or pruned_matches(*args),
    )
    results = search.search_with_settings(
        make_raw_table(spark, "search_requests", request_rows),
        build_imputed_listings(make_raw_table(spark, "hotels", rows)),
        lambda _: analyzer,
    )
    assert results.count() == 96 * 5 + 4 + 3 + 2 + 1
    assert sum("listing_no" in texts.columns for texts in analyzed_dfs) == 1
    assert [vectors.count() for vectors in scored_dfs] == [100]


def test_rare_term_pruning_skips_most_pairs_without_changing_results(
    spark, analyzer, monkeypatch
):
    rng = random.Random(2)
    texts = [
        f"aa rare{n % 20} " + " ".join(f"w{rng.randrange(6)}" for _ in range(4))
        for n in range(200)
    ]
    rows = [
        make_listing(n, text, comments_count=10 + n % 7) for n, text in enumerate(texts)
    ]
    listings = build_imputed_listings(make_raw_table(spark, "hotels", rows))
    queries = [
        *(f"rare{n % 20} w{n % 6}" for n in range(40)),
        "w1 w2",
        "w1 " * 30 + "rare1",
        "",
    ]
    request_rows = [
        {"request_id": n, "query_text": text, "min_comments": 9 + n % 3}
        for n, text in enumerate(queries)
    ]
    requests = make_raw_table(spark, "search_requests", request_rows)
    expected = collect_tuples(
        search.search_with_settings(requests, listings, lambda _: analyzer)
    )

    monkeypatch.setattr(telling_terms, "FEWEST_PAIRS", 0)
    monkeypatch.setattr(telling_terms, "CANDIDATE_SHARE", 0.05)
    scored_pairs = track_scored_pairs(spark, monkeypatch)
    actual = collect_tuples(
        search.search_with_settings(requests, listings, lambda _: analyzer)
    )
    assert_same_rows(actual, expected)
    assert 0 < scored_pairs.value <= 0.2 * len(queries) * len(texts)
