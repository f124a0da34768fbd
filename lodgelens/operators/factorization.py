"""Collaborative filtering: guest and hotel factors fitted by alternating least squares (ALS)."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    xxhash64,
    zip_with,
)

from lodgelens.functions.scores import clamp_score
from lodgelens.operators.joins import join_skewed
from lodgelens.operators.kernels import MAX_TASKS, as_matrix
from lodgelens.operators.least_squares import (
    RATING_ORDER,
    matrix_to_list_array,
    read_messages,
    solve_block_in_chunks,
    solve_ridge,
)
from lodgelens.operators.packing import (
    PACKED_SCHEMA,
    serialize_by_block,
    serialize_chunks_by_block,
    deserialize_table,
)
from lodgelens.operators.ratings import (
    ENTITY_KEYS,
    assign_ids,
    count_ratings_by_entity,
    filter_by_kind,
)
from lodgelens.sources.store import StoredTable
from lodgelens.workspace import materialize

# A task holds one block of ratings. Blocks shrink to use more cores, down to the minimum size.
RATINGS_PER_BLOCK = 500_000
MIN_BLOCK_SIZE = 25_000

# An id fills at most about this fraction of a block; hotter ids are salted across several blocks.
_BLOCK_FRACTION = 1 / 4
_ITERATIONS_PER_PLAN = 4


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. The regularisation penalty scales with the number of ratings."""

    factor_count: int = 10
    iterations: int = 10
    regularisation: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class RatingModel:
    """A fitted model: a table of `kind`, `entity_key`, `entity_id`, `train_ratings` and `factors`.

    Factors and id mappings share one table, so a saved model can't get out of sync with its ids.
    """

    vectors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load the model most recently saved at `path`."""
        return cls(StoredTable(spark, path).read())

    def save(self, path: str) -> "RatingModel":
        """Save the model to `path` and return a model backed by the saved table."""
        return RatingModel(
            StoredTable(self.vectors.sparkSession, path).replace(self.vectors)
        )

    @property
    def guests(self) -> DataFrame:
        """The guest vectors, with columns `guest_key` and `factors`."""
        return filter_by_kind(self.vectors, "guest").select("guest_key", "factors")

    @property
    def hotels(self) -> DataFrame:
        """The hotel vectors, with columns `hotel_id` and `factors`."""
        return filter_by_kind(self.vectors, "hotel").select("hotel_id", "factors")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` clamped to the rating scale, dropping unknown guests and hotels."""
        products = zip_with("of_guest", "of_hotel", lambda a, b: a.cast("double") * b)
        prediction = aggregate(products, lit(0.0), lambda acc, x: acc + x, clamp_score)
        with_guest = join_skewed(
            pairs, self.guests.toDF("guest_key", "of_guest"), "guest_key"
        )
        with_both = join_skewed(
            with_guest, self.hotels.toDF("hotel_id", "of_hotel"), "hotel_id"
        )
        return with_both.select(*pairs.columns, prediction.alias("prediction"))


class TrainingSet:
    """Materialized ratings, partitioned into blocks once and reused across fits.

    Every rating is used as is, with the same exact solver at any data size; see `least_squares`.
    Each block's ratings are sorted and serialized once, and messages between blocks are serialized
    too, so an iteration shuffles a few rows per pair of blocks rather than one per rating.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self._ids = assign_ids(count_ratings_by_entity(ratings))
        self._size = ratings.count()
        cores = ratings.sparkSession.sparkContext.defaultParallelism
        target_parallelism = min(cores, self._size / MIN_BLOCK_SIZE)
        self._blocks = math.ceil(
            max(1, target_parallelism, self._size / RATINGS_PER_BLOCK)
        )
        ratings_per_salt = max(1, self._size / self._blocks * _BLOCK_FRACTION)

        rows = ratings.select("review_no", "rating", *ENTITY_KEYS.values())
        for kind, key in ENTITY_KEYS.items():
            id_col = f"{kind}_no"
            count_col = f"{kind}_ratings"
            ids = filter_by_kind(self._ids, kind).select(key, "entity_id", "ratings")
            salt = pmod(
                xxhash64("review_no", lit(kind)),
                ceil(col(count_col) / ratings_per_salt),
            )
            block = ((col(id_col) + salt) % self._blocks).cast("int")
            rows = join_skewed(rows, ids.toDF(key, id_col, count_col), key)
            rows = rows.withColumn(f"{kind}_block", block).drop(key)
        self._ratings = materialize(rows.drop("review_no"))
        self._packed = {
            own: materialize(
                self._by_block(self.blocks(own, other)).applyInArrow(
                    lambda block: serialize_by_block(block.sort_by(RATING_ORDER)),
                    PACKED_SCHEMA,
                )
            )
            for own, other in permutations(ENTITY_KEYS)
        }

    def fit(self, settings: AlsSettings = AlsSettings()) -> RatingModel:
        """Alternately solve for hotel and guest factors. Save the model before reusing it."""
        ids = self._ids.withColumnRenamed("ratings", "train_ratings")
        if not self._size:
            return RatingModel(
                ids.withColumn("factors", lit(None).cast("array<float>"))
            )
        solve_hotels = self._solver("hotel", settings)
        solve_guests = self._solver("guest", settings)
        initial_guests = self.starting_guests(settings).sortWithinPartitions("block")
        guests = initial_guests.mapInArrow(_pack_factor_messages, PACKED_SCHEMA)
        for iteration in range(1, settings.iterations):
            guests = solve_guests(solve_hotels(guests))
            if iteration % _ITERATIONS_PER_PLAN == 0:
                guests = materialize(guests)
        hotels = materialize(solve_hotels(guests))
        sides = (("hotel", hotels), ("guest", solve_guests(hotels)))
        vectors = DataFrame.union(*(self._vectors(*side, settings) for side in sides))
        join_keys = ["kind", "entity_id"]
        return RatingModel(ids.join(vectors.dropDuplicates(join_keys), join_keys))

    def starting_guests(self, settings: AlsSettings = AlsSettings()) -> DataFrame:
        """Return random initial factors for each hotel block's guests, scaled to their ratings."""
        guests = self._ratings.groupBy(col("guest_no").alias("id")).agg(
            sqrt(avg(F.abs("rating")) / settings.factor_count).alias("scale"),
            collect_set("hotel_block").alias("blocks"),
        )
        draws = (
            xxhash64("id", lit(settings.seed + n)) for n in range(settings.factor_count)
        )
        factors = array(*(col("scale") * (1 + draw / 2.0**63) for draw in draws))
        return guests.select(
            explode("blocks").alias("block"),
            "id",
            factors.cast("array<float>").alias("factors"),
        )

    def blocks(self, own: str, other: str) -> DataFrame:
        """Return the ratings with their `block` assignment for solving the entity kind `own`."""
        return self._ratings.select(
            f"{own}_block",
            f"{own}_no",
            f"{own}_ratings",
            f"{other}_no",
            f"{other}_block",
            "rating",
        ).toDF("block", "own", "own_ratings", "other", "other_block", "rating")

    def _solver(
        self, own: str, settings: AlsSettings
    ) -> Callable[[DataFrame], DataFrame]:
        factor_count = settings.factor_count
        regularisation = settings.regularisation

        def solve_packed(ratings: pa.Table, received: pa.Table) -> pa.Table:
            sides = (deserialize_table(*side["packed"]) for side in (ratings, received))
            return serialize_chunks_by_block(
                solve_block_in_chunks(*sides, factor_count, regularisation)
            )

        def solve(messages: DataFrame) -> DataFrame:
            cogrouped = self._by_block(self._packed[own]).cogroup(
                self._by_block(messages)
            )
            return cogrouped.applyInArrow(solve_packed, PACKED_SCHEMA)

        return solve

    def _vectors(
        self, kind: str, messages: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        """Decode messages into `entity_id`, `factors` and `kind`, repeated per receiving block."""
        factor_count = settings.factor_count
        regularisation = settings.regularisation

        def decode_messages(received: pa.Table) -> pa.Table:
            ids, vectors = read_messages(
                deserialize_table(*received["packed"]), factor_count, regularisation
            )
            return pa.table(
                {"entity_id": ids, "factors": matrix_to_list_array(vectors)}
            )

        vectors = self._by_block(messages).applyInArrow(
            decode_messages, "entity_id int, factors array<float>"
        )
        return vectors.withColumn("kind", lit(kind))

    def _by_block(self, df: DataFrame) -> GroupedData:
        block = col("block")
        return df.repartitionById(min(self._blocks, MAX_TASKS), block).groupBy(block)


def _pack_factor_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize factor vectors (`block`, `id`, `factors`) into packed messages."""
    for batch in batches:
        messages = batch.append_column(
            "equations", pa.nulls(len(batch), pa.list_(pa.float64()))
        )
        yield from serialize_by_block(pa.table(messages)).to_batches()


def solve_guest_factors(
    ratings: DataFrame, hotels: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Return each guest's optimal `factors` for fixed hotel vectors, and a `ratings_used` count.

    The normal equations are plain sums, so they are partially aggregated on the map side.
    """
    factor_count = settings.factor_count
    upper_triangle = zip(*np.triu_indices(factor_count))
    gram = ", ".join(
        f"sum(double(factors[{i}]) * factors[{j}])" for i, j in upper_triangle
    )
    moments = ", ".join(f"sum(rating * factors[{i}])" for i in range(factor_count))
    equations = (
        join_skewed(ratings, hotels, "hotel_id")
        .groupBy("guest_key")
        .agg(
            count("*").alias("ratings_used"),
            expr(f"array(double(count(*)), {gram}, {moments})").alias("equations"),
        )
    )

    @arrow_udf("array<float>")
    def solve(systems: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            solve_ridge(as_matrix(systems), factor_count, settings.regularisation)
        )

    return equations.select(
        "guest_key", "ratings_used", solve("equations").alias("factors")
    )
