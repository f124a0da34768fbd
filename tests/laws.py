"""Invariant checks for jobs with no SQL reference, using brute force and holdout accuracy."""

import csv
import hashlib
import io
import math
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean

import numpy as np
import pytest

from lodgelens.functions.reviews import HIGH_LEVEL, LOW_LEVEL
from lodgelens.operators.segmentation import cut_pieces
from lodgelens.sources.csv_files import HOTEL_EXPORT, REVIEW_EXPORT, ExportFormat
from tests.support import Definitions, assert_same_rows

SIDE_BY_SCORE_LEVEL = {HIGH_LEVEL: "high", LOW_LEVEL: "low"}


@dataclass
class Outcome:
    """A job's output rows and stored tables. `learnable` is true if the data has real signal."""

    rows: list[dict]
    stored: Callable[[str], list[dict]]
    expected: Definitions
    learnable: bool

    def share(self, split: str) -> list[dict]:
        return [row for row in self.expected["rating_split"] if row["split"] == split]

    @cached_property
    def guests(self) -> dict[str, np.ndarray]:
        return self._vectors("guest")

    @cached_property
    def hotels(self) -> dict[str, np.ndarray]:
        return self._vectors("hotel")

    def _vectors(self, kind: str) -> dict[str, np.ndarray]:
        rows = group_rows_by(self.stored("rating_model"), "kind")[kind]
        return {row["entity_key"]: np.array(row["factors"]) for row in rows}

    def predictions(self, split: str) -> list[dict]:
        rows = []
        for row in self.share(split):
            if row["guest_key"] in self.guests and row["hotel_id"] in self.hotels:
                dot_product = (
                    self.guests[row["guest_key"]] @ self.hotels[row["hotel_id"]]
                )
                row.pop("split")
                rows.append(row | {"prediction": float(np.clip(dot_product, 0, 10))})
        return rows


INVARIANT_CHECKS: dict[str, Callable[[Outcome], None]] = {}


def law(check: Callable[[Outcome], None]) -> Callable[[Outcome], None]:
    """Register `check` as the invariant check for the job with the same name."""
    INVARIANT_CHECKS[check.__name__] = check
    return check


def group_rows_by(rows: list[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.get("rank", 0)):
        groups[row[column]].append(row)
    return groups


def rmse(rows: list[dict], baseline: float | None = None) -> float | None:
    errors = [
        (row["prediction"] if baseline is None else baseline) - row["rating"]
        for row in rows
    ]
    return math.sqrt(fmean(error**2 for error in errors)) if errors else None


def parse_export(content: str | None, export_format: ExportFormat) -> list[dict] | None:
    """Parse one file with Python's CSV reader, or return None if its header is invalid."""
    header, _, body = (content or "").removeprefix("\N{BOM}").partition("\n")
    if header.removesuffix("\r") != export_format.header:
        return None
    body = body.replace("\r\n", "\n") if header.endswith("\r") else body
    records = []
    for fields in filter(None, csv.reader(io.StringIO(body, newline=""))):
        raw_record = dict(zip(export_format.columns, fields))
        record = {
            c: raw_record.get(c) or None
            for c in export_format.columns
            if c not in export_format.unused
        }
        records.append(
            record | {"well_formed": len(fields) == len(export_format.columns)}
        )
    return records


def _check_ingest(
    outcome: Outcome, table_name: str, export_format: ExportFormat
) -> None:
    parsed = {
        f["file_no"]: parse_export(f["content"], export_format)
        for f in outcome.expected[table_name]
    }
    records = [
        {"file_no": file_no} | record
        for file_no, rows in parsed.items()
        for record in rows or []
    ]
    assert_same_rows(outcome.rows, records)
    rejected = [row["file_no"] for row in outcome.stored(f"{table_name}_refused")]
    assert sorted(rejected) == sorted(
        file_no for file_no, rows in parsed.items() if rows is None
    )


@law
def hotel_files_ingest(outcome: Outcome) -> None:
    _check_ingest(outcome, "hotel_files", HOTEL_EXPORT)


@law
def review_files_ingest(outcome: Outcome) -> None:
    _check_ingest(outcome, "review_files", REVIEW_EXPORT)


def solve_ridge_vector(
    ratings: list[dict], fixed_factors: dict, key: str = "hotel_id"
) -> np.ndarray:
    """Solve the ridge regression for one guest or hotel, holding the other side's factors fixed."""
    design = np.array([fixed_factors[row[key]] for row in ratings])
    penalty = 0.5 * len(ratings) * np.eye(design.shape[1])
    return np.linalg.solve(
        design.T @ design + penalty, design.T @ [r["rating"] for r in ratings]
    )


def _check_top_k(
    rows: list[dict], column: str, vector: np.ndarray, candidates: dict, k: int
) -> None:
    """Assert that `rows` are distinct candidates with the `k` highest dot products, in order."""
    top_scores = sorted(
        (vector @ candidate for candidate in candidates.values()), reverse=True
    )[:k]
    assert [row["rank"] for row in rows] == list(range(1, len(top_scores) + 1))
    assert len({row[column] for row in rows}) == len(rows)
    assert [vector @ candidates[row[column]] for row in rows] == pytest.approx(
        top_scores, abs=1e-8
    )
    assert [row["predicted_rating"] for row in rows] == [
        round(score, 1) for score in top_scores
    ]


def _check_all_top_k(
    rows: list[dict],
    queries: dict,
    candidates: dict,
    query_col: str,
    candidate_col: str,
) -> None:
    rows_by_query = group_rows_by(rows, query_col)
    assert rows_by_query.keys() == queries.keys()
    for key, vector in queries.items():
        _check_top_k(rows_by_query[key], candidate_col, vector, candidates, 5)


@law
def als_factors(outcome: Outcome) -> None:
    train_rows = outcome.share("train")
    counts = Counter(("guest", row["guest_key"]) for row in train_rows)
    counts += Counter(("hotel", row["hotel_id"]) for row in train_rows)
    actual = [
        (row["kind"], row["entity_key"], row["train_ratings"]) for row in outcome.rows
    ]
    assert_same_rows(actual, [(*key, count) for key, count in counts.items()])
    assert all(np.isfinite(row["factors"]).sum() == 10 for row in outcome.rows)
    for guest, ratings in group_rows_by(train_rows, "guest_key").items():
        expected_vector = solve_ridge_vector(ratings, outcome.hotels)
        assert outcome.guests[guest] == pytest.approx(expected_vector, abs=1e-3)
    if outcome.learnable:
        mean = fmean(row["rating"] for row in train_rows)
        assert rmse(outcome.predictions("train")) < rmse(train_rows, mean)


@law
def als_holdout_predictions(outcome: Outcome) -> None:
    assert_same_rows(outcome.rows, outcome.predictions("test"))


@law
def als_holdout_error(outcome: Outcome) -> None:
    train_rows = outcome.share("train")
    scored = outcome.predictions("test")
    expected = {
        "train_ratings": len(train_rows),
        "test_ratings": len(outcome.share("test")),
        "scored_ratings": len(scored),
        "baseline_rmse": (
            rmse(scored, fmean(row["rating"] for row in train_rows)) if scored else None
        ),
        "rmse": rmse(scored),
        "mae": (
            fmean(abs(row["prediction"] - row["rating"]) for row in scored)
            if scored
            else None
        ),
    }
    assert_same_rows(outcome.rows, [expected])
    assert_same_rows(outcome.stored("als_holdout_predictions"), scored)
    if outcome.learnable:
        assert expected["rmse"] < expected["baseline_rmse"]


@law
def als_parameter_search(outcome: Outcome) -> None:
    rows = sorted(
        outcome.rows,
        key=lambda row: (row["rmse"] or 0, row["factor_count"], row["regularisation"]),
    )
    scored = outcome.predictions("test")
    param_grid = {(row["factor_count"], str(row["regularisation"])) for row in rows}
    assert param_grid == {
        (rank, reg_param) for rank in (5, 10) for reg_param in ("0.1", "0.5", "1.0")
    }
    assert [row["best"] for row in rows] == [True] + [False] * 5
    assert {row["scored_ratings"] for row in rows} == {len(scored)}
    assert rows[0]["rmse"] == pytest.approx(rmse(scored))
    if outcome.learnable:
        assert rows[0]["rmse"] < rmse(
            scored, fmean(r["rating"] for r in outcome.share("train"))
        )


def _check_above_average(outcome: Outcome, column: str) -> None:
    """Assert that the top-ranked hotels or guests have an above-average mean training rating."""
    if outcome.learnable:
        groups = group_rows_by(outcome.share("train"), column)
        means = {
            key: fmean(row["rating"] for row in rows) for key, rows in groups.items()
        }
        top_ranked_means = [
            means[row[column]] for row in outcome.rows if row["rank"] == 1
        ]
        assert fmean(top_ranked_means) > fmean(means.values())


@law
def als_top_hotels(outcome: Outcome) -> None:
    _check_all_top_k(
        outcome.rows, outcome.guests, outcome.hotels, "guest_key", "hotel_id"
    )
    _check_above_average(outcome, "hotel_id")


@law
def als_top_guests(outcome: Outcome) -> None:
    _check_all_top_k(
        outcome.rows, outcome.hotels, outcome.guests, "hotel_id", "guest_key"
    )
    _check_above_average(outcome, "guest_key")


@law
def als_top_unseen_hotels(outcome: Outcome) -> None:
    recommendations = group_rows_by(outcome.rows, "guest_key")
    ratings_by_guest = group_rows_by(outcome.expected["rating_triples"], "guest_key")
    assert recommendations.keys() <= outcome.guests.keys()
    for guest, vector in outcome.guests.items():
        seen = {row["hotel_id"] for row in ratings_by_guest[guest]}
        unseen = {hotel: v for hotel, v in outcome.hotels.items() if hotel not in seen}
        _check_top_k(recommendations[guest], "hotel_id", vector, unseen, 5)


@law
def als_top_hotels_approx(outcome: Outcome) -> None:
    recommendations = group_rows_by(outcome.rows, "guest_key")
    assert recommendations.keys() == outcome.guests.keys()
    num_within_tolerance = 0
    for guest, rows in recommendations.items():
        scores = {
            hotel: outcome.guests[guest] @ v for hotel, v in outcome.hotels.items()
        }
        actual = [row["predicted_rating"] for row in rows]
        assert (
            len({row["hotel_id"] for row in rows}) == len(rows) == min(5, len(scores))
        )
        assert actual == pytest.approx(
            [scores[row["hotel_id"]] for row in rows], abs=1e-8
        )
        assert actual == sorted(actual, reverse=True)
        num_within_tolerance += (
            fmean(actual) >= fmean(sorted(scores.values())[-5:]) - 0.1
        )
    assert num_within_tolerance == len(recommendations)
    _check_above_average(outcome, "hotel_id")


@law
def als_fold_in_guests(outcome: Outcome) -> None:
    usable_ratings = [
        row for row in outcome.share("test") if row["hotel_id"] in outcome.hotels
    ]
    new_guests = {
        g: rows
        for g, rows in group_rows_by(usable_ratings, "guest_key").items()
        if g not in outcome.guests
    }
    vectors = {
        r["guest_key"]: np.array(r["factors"])
        for r in outcome.stored("new_guest_vectors")
    }
    assert vectors.keys() == new_guests.keys()
    for guest, ratings in new_guests.items():
        assert vectors[guest] == pytest.approx(
            solve_ridge_vector(ratings, outcome.hotels), abs=1e-5
        )
    assert all(
        row["ratings_used"] == len(new_guests[row["guest_key"]]) for row in outcome.rows
    )
    _check_all_top_k(outcome.rows, vectors, outcome.hotels, "guest_key", "hotel_id")


@law
def als_ranking_quality(outcome: Outcome) -> None:
    relevant_by_guest = group_rows_by(
        [r for r in outcome.predictions("test") if r["rating"] >= 8], "guest_key"
    )
    expected = []
    for guest, rows in relevant_by_guest.items():
        relevant = {row["hotel_id"] for row in rows}
        recommended = [hotel for hotel, _ in _rank_hotels_for_guest(outcome, guest)[:5]]
        hits = [rank for rank, hotel in enumerate(recommended, 1) if hotel in relevant]
        metrics = (
            len(hits) / 5,
            len(hits) / len(relevant),
            1 / hits[0] if hits else 0.0,
        )
        expected.append((guest, len(relevant), recommended, len(hits), *metrics))
    assert_same_rows([tuple(row.values()) for row in outcome.rows], expected)


def _rank_hotels_for_guest(outcome: Outcome, guest: str) -> list[tuple[str, float]]:
    scores = (
        (hotel, float(outcome.guests[guest] @ v)) for hotel, v in outcome.hotels.items()
    )
    return sorted(scores, key=lambda pair: (-round(pair[1], 9), pair[0]))


def _expected_request_answers(outcome: Outcome) -> list[tuple]:
    responses = []
    requests = {
        row["request_id"]: row for row in outcome.expected["recommend_requests"]
    }
    for request_id, request in requests.items():
        key_parts = [
            request[name] for name in ("reviewer_name", "nationality", "group_name")
        ]
        guest = "_".join(
            part.lower().strip(" ") for part in key_parts if part is not None
        )
        limit = 5 if request["num_results"] is None else max(request["num_results"], 0)
        if key_parts[0] is not None and guest in outcome.guests:
            ranked = enumerate(_rank_hotels_for_guest(outcome, guest)[:limit], 1)
            responses += [
                (request_id, guest, rank, hotel, round(score, 1))
                for rank, (hotel, score) in ranked
            ]
    return responses


@law
def stream_recommendations(outcome: Outcome) -> None:
    assert_same_rows(
        [tuple(row.values()) for row in outcome.rows],
        _expected_request_answers(outcome),
    )


@law
def guest_recommendations(outcome: Outcome) -> None:
    latest_first = sorted(
        outcome.expected["catalogue_strict"], key=lambda row: -row["listing_no"]
    )
    hotel_details = {
        row["hotel_id"]: (row["hotel_name"], row["hotel_rank"], row["total_score"])
        for row in latest_first
        if row["hotel_name"] is not None
    }
    expected = [
        row + hotel_details[row[3]]
        for row in _expected_request_answers(outcome)
        if row[3] in hotel_details
    ]
    assert_same_rows([tuple(row.values()) for row in outcome.rows], expected)
    assert_same_rows(
        outcome.stored("als_holdout_predictions"), outcome.predictions("test")
    )


def _build_listing_matrix(
    outcome: Outcome, table_name: str
) -> tuple[dict[int, int], np.ndarray]:
    """Return the row index of each listing in a reference table and the dense TF-IDF matrix."""
    weights = outcome.expected["tfidf_smooth"]
    row_index = {
        listing_no: i
        for i, listing_no in enumerate(
            group_rows_by(outcome.expected[table_name], "listing_no")
        )
    }
    column_index = {term: i for i, term in enumerate(group_rows_by(weights, "term"))}
    matrix = np.zeros((len(row_index), len(column_index)))
    for entry in weights:
        matrix[row_index[entry["listing_no"]], column_index[entry["term"]]] = entry[
            "weight"
        ]
    return row_index, matrix


@law
def similar_hotels_approx(outcome: Outcome) -> None:
    row_index, matrix = _build_listing_matrix(outcome, "catalogue_lenient")
    exact = outcome.expected["similar_hotels"]
    actual = group_rows_by(outcome.rows, "listing_no")
    assert len(outcome.rows) == len(exact)
    for listing_no, rows in actual.items():
        neighbours = [row["similar_listing_no"] for row in rows]
        cosines = (
            matrix[[row_index[neighbour] for neighbour in neighbours]]
            @ matrix[row_index[listing_no]]
        )
        assert len({listing_no, *neighbours}) == len(rows) + 1
        assert [row["similarity"] for row in rows] == pytest.approx(cosines)
        assert neighbours == [
            neighbour for _, neighbour in sorted(zip(-cosines.round(6), neighbours))
        ]
    assert sum(r["similarity"] for r in outcome.rows) >= 0.85 * sum(
        r["similarity"] for r in exact
    )
    near_duplicates = {row["listing_no"] for row in exact if row["similarity"] >= 0.8}
    assert sum(
        actual[listing_no][0]["similarity"] >= 0.8 for listing_no in near_duplicates
    ) >= 0.9 * len(near_duplicates)


@law
def hotel_clusters(outcome: Outcome) -> None:
    row_index, matrix = _build_listing_matrix(outcome, "tfidf_smooth")
    assert sorted(row["listing_no"] for row in outcome.rows) == sorted(row_index)
    centroids, cluster_by_vector = [], {}
    for cluster_no, members in group_rows_by(outcome.rows, "cluster_no").items():
        vectors = matrix[[row_index[row["listing_no"]] for row in members]]
        centroids.append(vectors.sum(axis=0) / np.linalg.norm(vectors.sum(axis=0)))
        assert cluster_no == min(row["listing_no"] for row in members)
        assert {row["cluster_size"] for row in members} == {len(members)}
        assert [row["similarity"] for row in members] == pytest.approx(
            vectors @ centroids[-1]
        )
        for vector in vectors.round(9):
            assert (
                cluster_by_vector.setdefault(vector.tobytes(), cluster_no) == cluster_no
            )
    assert (5 if len(cluster_by_vector) >= 10 else 0) <= len(centroids) <= 10
    if outcome.learnable:
        max_similarity = (matrix @ np.array(centroids).T).max(axis=1)
        in_nearest_cluster = (
            r["similarity"] >= max_similarity[row_index[r["listing_no"]]] - 1e-9
            for r in outcome.rows
        )
        assert fmean(in_nearest_cluster) >= 0.85
        single_cluster_similarity = np.linalg.norm(matrix.mean(axis=0))
        assert (
            fmean(row["similarity"] for row in outcome.rows)
            >= 1.2 * single_cluster_similarity
        )


@law
def review_level_classifier(outcome: Outcome) -> None:
    held_out = [
        (row["review_no"], SIDE_BY_SCORE_LEVEL[row["score_level"]])
        for row in outcome.expected["hotel_reviews"]
        if row["body"] is not None and row["score_level"] in SIDE_BY_SCORE_LEVEL
        if int(hashlib.md5(f"{row['review_no']}:42".encode()).hexdigest()[:8], 16) % 100
        >= 80
    ]
    assert_same_rows(
        [(row["review_no"], row["side"]) for row in outcome.rows], held_out
    )
    texts = {
        row["review_no"]: row["clean_text"]
        for row in outcome.expected["review_clean_text"]
    }
    p_high_by_text = {}
    for row in outcome.rows:
        assert 0 <= row["p_high"] <= 1
        assert row["predicted_side"] == ("high" if row["p_high"] >= 0.5 else "low")
        assert (
            p_high_by_text.setdefault(texts[row["review_no"]], row["p_high"])
            == row["p_high"]
        )
    if outcome.learnable:
        by_side = group_rows_by(outcome.rows, "side")
        high, low = (
            np.array([row["p_high"] for row in by_side[side]])
            for side in SIDE_BY_SCORE_LEVEL.values()
        )
        assert (np.sign(high[:, None] - low).mean() + 1) / 2 >= 0.75


def _group_by_hotel_and_overall(rows: list[dict]) -> dict[str | None, list[dict]]:
    rows = [row for row in rows if row["hotel_id"] is not None]
    return {**group_rows_by(rows, "hotel_id"), None: rows}


@law
def distinct_guests_approx(outcome: Outcome) -> None:
    review_nos_with_body = {
        r["review_no"]
        for r in outcome.expected["hotel_reviews"]
        if r["body"] is not None
    }
    reviews_with_guest = [
        row for row in outcome.expected["reviews_typed"] if row["guest_key"] is not None
    ]
    groups = _group_by_hotel_and_overall(
        [row for row in reviews_with_guest if row["review_no"] in review_nos_with_body]
    )
    sizes = [(hotel, len(rows)) for hotel, rows in groups.items()]
    assert_same_rows([(row["hotel_id"], row["reviews"]) for row in outcome.rows], sizes)
    for row in outcome.rows:
        exact_count = len({review["guest_key"] for review in groups[row["hotel_id"]]})
        assert row["guests"] == pytest.approx(exact_count, rel=0.05, abs=2)


@law
def score_quartiles_approx(outcome: Outcome) -> None:
    scored = [
        row for row in outcome.expected["reviews_typed"] if row["score"] is not None
    ]
    groups = _group_by_hotel_and_overall(scored)
    sizes = [(hotel, len(rows)) for hotel, rows in groups.items() if rows]
    assert_same_rows([(row["hotel_id"], row["scores"]) for row in outcome.rows], sizes)
    for row in outcome.rows:
        scores = sorted(review["score"] for review in groups[row["hotel_id"]])
        tolerance = 0.01 * len(scores) + 1
        for column, quantile in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            min_rank = bisect_left(scores, row[column]) + 1
            max_rank = bisect_right(scores, row[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(scores)
                <= max_rank + tolerance
            )


@law
def unlisted_words(outcome: Outcome) -> None:
    words = [row["word"] for row in outcome.rows]
    assert len(words) == len(set(words))
    assert not set(words) & {row["word"] for row in outcome.expected["compound_words"]}
    assert all(
        "_" in row["word"] and 0.5 <= row["probability"] <= 1 for row in outcome.rows
    )
    assert words or not outcome.learnable


@law
def statistical_word_segmentation(outcome: Outcome) -> None:
    def strip_separators(text: str) -> str:
        return "".join(unicodedata.normalize("NFC", text).replace("_", " ").split())

    texts = [
        ("review", r["review_no"], r["body"]) for r in outcome.expected["hotel_reviews"]
    ]
    for row in outcome.expected["hotels"]:
        texts.append(("description", row["listing_no"], row["hotel_description"]))
    assert_same_rows(
        [
            (row["source"], row["text_no"], strip_separators(row["segmented"]))
            for row in outcome.rows
        ],
        [
            (source, text_no, strip_separators(text))
            for source, text_no, text in texts
            if text is not None
        ],
    )
    token_counts = Counter(
        token for row in outcome.rows for token in row["segmented"].lower().split(" ")
    )
    learned_words = outcome.stored("unlisted_words")
    assert all(
        token_counts[row["word"]] == row["occurrences"] > 0 for row in learned_words
    )
    assert learned_words or not outcome.learnable


@law
def segmenter_holdout_recall(outcome: Outcome) -> None:
    def is_held_out(word: str) -> bool:
        return int(hashlib.md5(f"{word}:42".encode()).hexdigest()[:8], 16) % 100 >= 80

    def tokenize_with_offsets(segmented: str) -> set[tuple[int, str]]:
        return {(token.start(), token[0]) for token in re.finditer("[^ ]+", segmented)}

    held_out = {
        row["word"]
        for row in outcome.expected["compound_words"]
        if is_held_out(row["word"])
    }
    reference = {
        row["review_no"]: row["segmented"]
        for row in outcome.expected["segment_compounds"]
    }
    hits_by_word = defaultdict(list)
    for row in outcome.stored("holdout_segmentation"):
        compounds = tokenize_with_offsets(
            reference[row["review_no"]]
        ) - tokenize_with_offsets(" ".join(cut_pieces(row["text"])))
        for start, token in compounds:
            if token.lower() in held_out:
                hits_by_word[token.lower()].append(
                    (start, token) in tokenize_with_offsets(row["learned"])
                )
    expected = [
        (word, len(hits), sum(hits), fmean(hits)) for word, hits in hits_by_word.items()
    ]
    assert_same_rows([tuple(row.values()) for row in outcome.rows], expected)
    if outcome.learnable:
        assert fmean(recall for _, count, _, recall in expected if count >= 20) >= 0.75
