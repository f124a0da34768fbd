import math
import random
from statistics import fmean

import pytest
from pyspark.errors import PySparkException

from lodgelens.operators import components, factorization
from lodgelens.operators.factorization import (
    RatingModel,
    TrainingSet,
    solve_guest_factors,
)
from lodgelens.operators.ratings import assign_ids, find_rating_components
from tests.laws import solve_ridge_vector, group_rows_by, rmse
from tests.support import collect_dicts, table, collect_tuples

RATINGS_SCHEMA = "review_no long, guest_key string, hotel_id string, rating double"


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rank-1 train and test ratings.

    The data is skewed: one guest and one hotel each account for about a third of the rows.
    """
    rng = random.Random(5)
    guest_factors, hotel_factors = (
        [rng.uniform(2, 3.1) for _ in range(40)] for _ in range(2)
    )
    rows = []
    for review_no in range(2400):
        guest, hotel = (
            0 if rng.random() < 1 / 3 else rng.randrange(40) for _ in range(2)
        )
        rows.append(
            (
                review_no,
                f"g{guest}",
                f"h{hotel}",
                guest_factors[guest] * hotel_factors[hotel],
            )
        )
    return table(spark, RATINGS_SCHEMA, rows[:2000]), table(
        spark, RATINGS_SCHEMA, rows[2000:]
    )


def test_saved_model_predicts_held_out_ratings_regardless_of_partitioning(
    spark, planted, tmp_path
):
    training, held_out = planted
    TrainingSet(training).fit().save(str(tmp_path))
    predictions = RatingModel.load(spark, str(tmp_path)).predict(held_out)
    refit_predictions = TrainingSet(training.repartition(3)).fit().predict(held_out)

    rows = collect_dicts(predictions)
    assert rmse(rows) < 0.6 * rmse(rows, fmean(row["rating"] for row in rows))
    first, second = (
        dict(collect_tuples(p, "review_no", "prediction"))
        for p in (predictions, refit_predictions)
    )
    assert first == pytest.approx(second, abs=1e-4)


def test_skewed_ids_are_split_across_blocks_and_fit_matches_reference_als(
    planted, monkeypatch
):
    monkeypatch.setattr(factorization, "RATINGS_PER_BLOCK", 400)
    training = TrainingSet(planted[0])
    rows = collect_dicts(planted[0])
    for sides in (("guest", "hotel"), ("hotel", "guest")):
        group_sizes = collect_tuples(
            training.blocks(*sides).groupBy("block", "own").count(), "count"
        )
        assert max(group_sizes)[0] < 250

    by_guest = group_rows_by(rows, "guest_key")
    by_hotel = group_rows_by(rows, "hotel_id")
    initial_factors = dict(collect_tuples(training.starting_guests(), "id", "factors"))
    guests = {
        guest: initial_factors[guest_id]
        for guest_id, guest in enumerate(sorted(by_guest))
    }
    for _ in range(10):
        hotels = {
            key: solve_ridge_vector(group, guests, "guest_key")
            for key, group in by_hotel.items()
        }
        guests = {
            key: solve_ridge_vector(group, hotels) for key, group in by_guest.items()
        }

    fitted = dict(collect_tuples(training.fit().vectors, "entity_key", "factors"))
    assert fitted.keys() == (guests | hotels).keys()
    for key, vector in (guests | hotels).items():
        assert fitted[key] == pytest.approx(vector, abs=1e-5)


def test_outlier_rating_is_not_clipped_in_fit_or_fold_in(spark, planted, tmp_path):
    ratings = planted[0].union(
        table(spark, RATINGS_SCHEMA, [(-1, "g1", "h1", 200_000.0)])
    )
    model = TrainingSet(ratings).fit().save(str(tmp_path))
    hotels = dict(collect_tuples(model.hotels))
    fitted = dict(collect_tuples(model.guests))
    folded_in = dict(
        collect_tuples(
            solve_guest_factors(ratings, model.hotels), "guest_key", "factors"
        )
    )
    for guest, guest_ratings in group_rows_by(
        collect_dicts(ratings), "guest_key"
    ).items():
        assert fitted[guest] == pytest.approx(
            solve_ridge_vector(guest_ratings, hotels), abs=1e-3
        )
        assert folded_in[guest] == pytest.approx(fitted[guest], abs=1e-3)


def test_factors_stay_finite_with_extreme_ratings(spark, planted):
    outliers = table(
        spark, RATINGS_SCHEMA, [(-1, "g1", "h1", 1e12), (-2, "new", "new", 1e40)]
    )
    vectors = collect_dicts(TrainingSet(planted[0].union(outliers)).fit().vectors)
    assert all(math.isfinite(factor) for row in vectors for factor in row["factors"])


def test_assign_ids_raises_on_int32_overflow(spark):
    near_max_id_row = ("g", "a", 2**31 - 2)
    existing = table(
        spark, "kind string, entity_key string, entity_id int", [near_max_id_row]
    )
    keys = table(spark, "kind string, entity_key string", [("g", "b"), ("g", "c")])
    with pytest.raises(PySparkException, match="more keys than 32-bit ids"):
        assign_ids(keys, existing).collect()


@pytest.mark.parametrize("remaining_edges", [components.REMAINING_EDGES, 40])
def test_connected_components_handles_long_chains_and_stars(
    spark, monkeypatch, remaining_edges
):
    monkeypatch.setattr(components, "REMAINING_EDGES", remaining_edges)
    chain = [(n + 1, n) for n in range(300)]
    star = [(1100, n) for n in range(1000, 1200)]
    edges = table(spark, "a long, b long", chain + star + star + [(5000, 5000)])
    expected = [(n, 0) for n in range(301)] + [(n, 1000) for n in range(1000, 1200)]
    assert collect_tuples(components.connected_components(edges)) == [
        *expected,
        (5000, 5000),
    ]


def test_guest_and_hotel_with_same_key_are_distinct_nodes(spark):
    edges = [("b", "a"), ("b", "a"), ("x", "b"), ("x", "c"), ("y", "c")]
    components_df = find_rating_components(
        table(spark, "guest_key string, hotel_id string", edges)
    )
    assert collect_tuples(components_df) == [
        ("a", "a", 1, 1),
        ("b", "b", 2, 2),
        ("c", "b", 2, 2),
    ]
