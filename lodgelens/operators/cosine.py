"""Exact cosine similarity search over sparse unit vectors, using an index sharded by listing.

Joining two weight tables on `term` would shuffle one row per vector pair and shared term, and a
frequent term would skew a single task. Instead, listings are hash-partitioned into shards and
queries into batches, both of bounded size. Each unit of work, called a tile, builds the posting
lists of one shard, scores one batch against them and emits only the matches that can be in the
result. Hot terms and groups of duplicates are spread evenly across tiles. In a self-join, each
pair of shards is processed only once, and each score is used for both of its listings.

Each shard and batch is serialized into one row, and the tiles are the cross join of these rows, so
a vector is written to disk a fixed number of times regardless of how many tiles read it. A search
task holds its batch and streams the shards one at a time. Its output therefore doesn't grow with
the number of shards, and the matches found so far prune work on later shards.

Large self-joins are sharded by topic instead, so that each listing finds good matches in its own
shard and has little overlap with most other shards. Only pairs whose upper bound exceeds the
scores of the matches found so far are scored; see `graded_bounds`.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, combinations, groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    map_values,
    map_zip_with,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from lodgelens.operators.graded_bounds import (
    VectorGroup,
    find_cascade_candidate_pairs,
    group_by_topic_family,
)
from lodgelens.operators.kernels import (
    MAX_TASKS,
    TopKAccumulator,
    SparseRows,
    as_matrix,
    paired_dot_products,
    sparse_products,
    to_sparse_rows,
    collapse_common_terms,
    nonzero_cells,
)
from lodgelens.operators.packing import (
    PACKED_SCHEMA,
    serialize_table,
    deserialize_table,
)
from lodgelens.operators.ranking import SCORE_DECIMALS, round_score, top_variable_k
from lodgelens.operators.topics import fit_topics, assign_topic

# Size limits for a shard or batch. A full block serializes to about 36 MB.
BLOCK_VECTORS = 50_000
MAX_WEIGHTS_PER_BLOCK = 3_000_000

# Maximum size of a query batch as a fraction of a shard's weights; larger ones save little work.
_QUERY_BATCH_FRACTION = 1 / 4

# A task scores its shard in strips of at most this many listings. Each strip has a fixed overhead
# per query, which short queries need to amortize. Longer queries use narrower strips to save memory.
STRIP_LISTINGS = 65_536
_NARROW_STRIP_WIDTH = 4096
_SHORT_QUERY_TERMS = 16

# Work is split further to use all cores, but not into tiles with fewer pairs than this.
MIN_PAIRS_PER_TILE = 500_000

# Small blocks share a task to amortize its startup cost.
BLOCKS_PER_TASK = 100

# A task that buffers more matches than this flushes them before moving on to the next shard.
HELD_MATCHES = 1_000_000

# Scoring one pair individually costs as much as scoring this many pairs as part of a strip.
_SINGLE_PAIR_COST = 30

# Below this many listings, a self-join is faster without upper-bound pruning.
BOUNDED_FROM = 80_000

# Sampling this many vectors per block estimates the block's size to within a few percent.
_WEIGHED_PER_BLOCK = 2000

# Takes a tile's queries, listings and scales, adds the top matches of the queries it can answer
# cheaply to the accumulator, and returns a mask of those queries.
FastPath = Callable[[pa.Table, pa.Table, np.ndarray, TopKAccumulator], np.ndarray]

_VECTOR_COLUMNS = ("listing_no", "terms", "weights")
_MATCH_SCHEMA = "query {}, k int, listing_no long, similarity double"


class _Load(NamedTuple):
    """The vector count and total number of weights in a vector table."""

    vectors: int
    weights: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "_Load":
        return cls(*vectors.agg(count("*"), zeroifnull(F.sum(size("weights")))).first())

    @property
    def blocks(self) -> int:
        return math.ceil(
            max(1, self.vectors / BLOCK_VECTORS, self.weights / MAX_WEIGHTS_PER_BLOCK)
        )


def pack_vectors(weights: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return one row per key, with parallel `terms` and `weights` arrays and any aggregates.

    A row with a null term and weight is a placeholder for a vector that may be empty.
    """
    return weights.groupBy(key).agg(
        collect_list("term").alias("terms"),
        collect_list("weight").alias("weights"),
        *aggregates,
    )


def with_vectors(
    rows: DataFrame, weights: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Left-join `pack_vectors` onto `rows`; unmatched rows get empty arrays and null aggregates."""
    joined = rows.join(pack_vectors(weights, key, *aggregates), key, "left")
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("terms", "weights")}
    )


def dot_product(left: Column, right: Column, scale: Column | float = 1.0) -> Column:
    """Compute the cosine of two term-to-weight maps, normalized to unit length by `scale`."""
    products = map_values(map_zip_with(left, right, lambda _, a, b: zeroifnull(a * b)))
    return least(
        scale * aggregate(products, lit(0.0), lambda acc, x: acc + x), lit(1.0)
    )


def find_query_matches(
    queries: DataFrame,
    listings: DataFrame,
    keep_zeros: bool = True,
    shortcut: FastPath | None = None,
) -> DataFrame:
    """Return unranked matches (`query`, `k`, `listing_no`, `similarity`) including each top `k`.

    Both inputs are materialized, packed vectors. Each query has a unique key `query` and requests
    `k` results. With `keep_zeros`, listings that share no term with the query are also eligible.

    Listings may have `scales`, one factor for each corpus 0, 1, ... that they belong to. Each query
    then specifies a `corpus` and only matches its listings, with scores scaled by that factor.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    num_batches, num_shards = _plan_tile_grid(
        _Load.of(queries), _Load.of(listings), cores
    )
    # The cross join streams its left side and buffers its right side, which is a single batch here.
    shards = _packed(
        listings,
        "listing_no",
        num_shards,
        _count_tasks_per_batch(num_batches, num_shards, cores),
    )
    tiles = _cross_join_blocks(shards, _packed(queries, "query", num_batches)).select(
        "right_no", "right", "left"
    )

    def score_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_rows = chain.from_iterable(
            zip(*record_batch.columns) for record_batch in rows
        )
        for _, batch_tiles in groupby(tile_rows, lambda tile: tile[0].as_py()):
            unpacked_tiles = (
                _unpack_tile(batch, shard) for _, batch, shard in batch_tiles
            )
            for matches in _top_k_for_queries(
                *next(unpacked_tiles), keep_zeros, shortcut, unpacked_tiles
            ):
                yield from matches.to_batches()

    key_type = queries.schema["query"].dataType.simpleString()
    return tiles.mapInArrow(score_partition, _MATCH_SCHEMA.format(key_type))


def find_pairwise_matches(
    vectors: DataFrame, k: int, keep_zeros: bool = True
) -> DataFrame:
    """Return unranked matches including each listing's top `k` neighbors; `query` is its number."""
    load = _Load.of(vectors)
    if load.vectors < BOUNDED_FROM:
        tiles = _build_self_join_tiles(vectors, load)
        return _score_tiles(
            tiles, lambda *sides: _top_k_for_both_sides(sides, k, keep_zeros)
        )
    num_shards = _choose_shard_count(vectors, load)
    shards = _pack_blocks(
        _assign_blocks_by_topic(
            vectors.select(*_VECTOR_COLUMNS), num_shards, load.vectors // num_shards
        ),
        "listing_no",
        num_shards,
        prepare=lambda shard: _with_intra_shard_matches(shard, k, keep_zeros),
    )
    return _score_tiles(
        _cross_pair_shards(shards),
        lambda *sides: _top_k_above_thresholds(sides, k, keep_zeros),
    )


def find_matches_within_blocks(
    vectors: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Return unranked matches including each listing's top `k` neighbors within its `block`."""

    def score_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("listing_no").combine_chunks()
        return pa.concat_tables(
            _top_k_for_both_sides((block, block), k, keep_zeros=True)
        )

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_blocks, max(cores, num_blocks // BLOCKS_PER_TASK), MAX_TASKS)
    return (
        vectors.select(col("block").cast("int"), "listing_no", "terms", "weights")
        .repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(score_block, _MATCH_SCHEMA.format("long"))
    )


def rank_matches(matches: DataFrame, max_k: int) -> DataFrame:
    """Rank each query's matches and keep the top `k`, breaking ties by lowest `listing_no`."""
    ranked = top_variable_k(
        matches, "query", [round_score("similarity").desc(), "listing_no"], max_k
    )
    return ranked.select("query", "rank", "listing_no", "similarity")


def find_matches_above_threshold(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs `listing_no` < `other_listing_no` with `similarity` >= `threshold`."""
    return _score_tiles(
        _build_self_join_tiles(vectors),
        lambda *sides: _iter_pairs_above_threshold(*sides, threshold),
    ).select(
        least("query", "listing_no").alias("listing_no"),
        greatest("query", "listing_no").alias("other_listing_no"),
        "similarity",
    )


def _plan_tile_grid(
    query_load: _Load, listing_load: _Load, cores: int
) -> tuple[int, int]:
    """Choose batch and shard counts that bound memory use and keep all cores busy."""
    num_batches = max(
        query_load.blocks,
        math.ceil(query_load.weights / (MAX_WEIGHTS_PER_BLOCK * _QUERY_BATCH_FRACTION)),
    )
    num_shards = listing_load.blocks
    target_tiles = min(
        cores, query_load.vectors * listing_load.vectors / MIN_PAIRS_PER_TILE
    )
    while num_batches * num_shards < target_tiles:
        if query_load.weights / num_batches >= listing_load.weights / num_shards:
            num_batches *= 2
        else:
            num_shards *= 2
    if (
        num_tasks := num_batches
        * (tasks_per_batch := _count_tasks_per_batch(num_batches, num_shards, cores))
    ) > cores or tasks_per_batch < num_shards:
        # Fill the last wave of tasks: a mostly idle wave would take as long as a full one.
        num_batches = math.ceil(num_tasks / cores) * cores // tasks_per_batch
    return num_batches, num_shards


def _count_tasks_per_batch(num_batches: int, num_shards: int, cores: int) -> int:
    """Return how many tasks each batch's shards are split across: one, unless cores would idle."""
    return max(1, min(num_shards, cores // num_batches))


def _build_self_join_tiles(vectors: DataFrame, load: _Load | None = None) -> DataFrame:
    """Hash-partition the listings into shards and pair them with `_cross_pair_shards`."""
    num_shards = _choose_shard_count(vectors, load or _Load.of(vectors))
    return _cross_pair_shards(
        _packed(vectors.select(*_VECTOR_COLUMNS), "listing_no", num_shards)
    )


def _choose_shard_count(vectors: DataFrame, load: _Load) -> int:
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return max(
        load.blocks,
        math.isqrt(min(2 * cores - 1, load.vectors**2 // MIN_PAIRS_PER_TILE)),
    )


def _cross_pair_shards(shards: DataFrame) -> DataFrame:
    """Return one tile per unordered pair of shards; `right` is null for a self-pair."""
    left_no = col("left_no")
    right_no = col("right_no")
    tiles = _cross_join_blocks(shards, shards).where(left_no <= right_no)
    return tiles.withColumn("right", when(left_no < right_no, col("right")))


def _assign_blocks_by_topic(
    vectors: DataFrame, num_blocks: int, vectors_per_block: int = 0
) -> DataFrame:
    """Add `family` and `block` columns, range-partitioning by topic into roughly equal blocks.

    When `vectors_per_block` is large, topic sizes are estimated from a sample.
    """
    topics = fit_topics(
        vectors.where(pmod(xxhash64("listing_no"), lit(3 * num_blocks)) == 0)
    )
    with_topic = vectors.withColumn("kind", assign_topic(topics))
    block_fraction = greatest(
        size("weights") / MAX_WEIGHTS_PER_BLOCK, lit(1 / BLOCK_VECTORS)
    )
    sample_modulus = max(1, vectors_per_block // _WEIGHED_PER_BLOCK)
    sample = with_topic.where(
        pmod(xxhash64(lit(num_blocks), "listing_no"), lit(sample_modulus)) == 0
    )
    sampled_sizes = (
        sample.groupBy("kind").agg(F.sum(block_fraction).alias("room")).toArrow()
    )
    families = topics.families()
    topic_sizes = np.bincount(
        sampled_sizes["kind"].to_numpy(),
        sampled_sizes["room"].to_numpy(),
        len(families),
    )
    span = topic_sizes * num_blocks / topic_sizes.sum()
    topic_ranges = pa.table(
        [np.arange(len(span), dtype=np.int32), families, span.cumsum() - span, span],
        ["kind", "family", "start", "span"],
    )
    relative_offset = pmod(xxhash64("listing_no"), lit(1 << 30)) / (1 << 30)
    block = least(
        floor(col("start") + col("span") * relative_offset), lit(num_blocks - 1)
    )
    # An inner join would make the planner compute the topics twice, once for an inferred filter.
    with_range = with_topic.join(
        broadcast(vectors.sparkSession.createDataFrame(topic_ranges)), "kind", "left"
    )
    return with_range.select(
        *vectors.columns, "family", block.cast("int").alias("block")
    )


def _packed(
    vectors: DataFrame, key: str, num_blocks: int, max_partitions: int = MAX_TASKS
) -> DataFrame:
    """Hash-partition vectors into blocks by `key` and serialize them with `_pack_blocks`."""
    hashed = vectors.withColumn(
        "block", pmod(xxhash64(key), lit(num_blocks)).cast("int")
    )
    return _pack_blocks(hashed, key, num_blocks, max_partitions)


def _pack_blocks(
    vectors: DataFrame,
    key: str,
    num_blocks: int,
    max_partitions: int = MAX_TASKS,
    prepare: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Serialize each `block`, sorted by `key`, into one row, in its own partition if possible."""

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(
            map(_dictionary_encode_terms, batches)
        ).combine_chunks()
        block_no = block["block"].chunk(0)[:1]
        block = block.drop_columns("block").sort_by(key)
        packed = serialize_table(prepare(block) if prepare else block)
        yield pa.record_batch({"block": block_no, "packed": packed})

    num_tasks = min(num_blocks, MAX_TASKS)
    return (
        vectors.repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, PACKED_SCHEMA)
        .repartitionById(min(num_tasks, max_partitions), "block")
    )


def _dictionary_encode_terms(vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode `terms` so that each distinct term is stored only once."""
    terms = vectors["terms"]
    encoded = pa.ListArray.from_arrays(terms.offsets, terms.values.dictionary_encode())
    return vectors.drop_columns("terms").append_column("terms", encoded)


def _cross_join_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two tables of packed blocks without broadcasting either side."""
    right = right.toDF("right_no", "right").hint("shuffle_replicate_nl")
    return left.toDF("left_no", "left").crossJoin(right)


def _unpack_tile(
    left: pa.BinaryScalar, right: pa.BinaryScalar
) -> tuple[pa.Table, pa.Table]:
    """Deserialize a tile's blocks with shared term ids; a self-pair returns the same table twice."""
    return _align_term_ids(
        *(deserialize_table(side) for side in (left, right) if side.is_valid)
    )


def _align_term_ids(*blocks: pa.Table) -> tuple[pa.Table, pa.Table]:
    vocabulary = blocks[-1]["terms"].chunk(0).values.dictionary

    def encode_terms(block: pa.Table) -> pa.Table:
        terms = block["terms"].chunk(0)
        term_ids = pc.index_in(terms.values.dictionary, vocabulary).fill_null(
            len(vocabulary)
        )
        terms = pa.ListArray.from_arrays(
            terms.offsets, term_ids.take(terms.values.indices)
        )
        return block.drop_columns("terms").append_column("terms", terms)

    blocks = [encode_terms(block) for block in blocks]
    return blocks[0], blocks[-1]


def _score_tiles(
    tiles: DataFrame, select_matches: Callable[[pa.Table, pa.Table], Iterator[pa.Table]]
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                for matches in select_matches(*_unpack_tile(left, right)):
                    yield from matches.to_batches()

    return tiles.select("left", "right").mapInArrow(
        score_partition, _MATCH_SCHEMA.format("long")
    )


def _top_k_for_queries(
    queries: pa.Table,
    listings: pa.Table,
    keep_zeros: bool,
    shortcut: FastPath | None,
    remaining_tiles: Iterable[tuple[pa.Table, pa.Table]] = (),
) -> Iterator[pa.Table]:
    """Yield the top matches across a tile and the `remaining_tiles` of the same query batch."""
    keys, k = _sort_for_scoring(queries.drop_columns(["terms", "weights"])).select(
        ["query", "k"]
    )
    k = k.to_numpy().astype(np.int64)
    remaining_tiles = iter(remaining_tiles)
    top_k = TopKAccumulator(k, SCORE_DECIMALS, keep_zeros)
    while listings is not None:
        _accumulate_tile_matches(
            _sort_for_scoring(queries), listings, keep_zeros, shortcut, top_k
        )
        queries, listings = next(remaining_tiles, (None, None))
        rows, match_nos, scores = top_k.result()
        if listings is None or len(rows) > HELD_MATCHES:
            yield _build_match_table(keys.take(rows), k[rows], match_nos, scores)
            top_k = TopKAccumulator(k, SCORE_DECIMALS, keep_zeros)


def _sort_for_scoring(queries: pa.Table) -> pa.Table:
    if "corpus" not in queries.column_names:
        return queries
    return queries.sort_by([("corpus", "ascending"), ("k", "ascending")])


def _accumulate_tile_matches(
    queries: pa.Table,
    listings: pa.Table,
    keep_zeros: bool,
    shortcut: FastPath | None,
    running_top_k: TopKAccumulator,
) -> None:
    scales = (
        _build_scale_matrix(listings, queries)
        if "scales" in listings.column_names
        else None
    )
    pending_rows = np.arange(len(queries))
    listing_nos = listings["listing_no"].to_numpy()
    if shortcut:
        pending_rows = pending_rows[~shortcut(queries, listings, scales, running_top_k)]
        queries = queries.take(pending_rows)

    k = np.minimum(queries["k"].to_numpy(), len(listing_nos))
    tile_top_k = TopKAccumulator(k, SCORE_DECIMALS, keep_zeros)
    is_scaled = scales is not None and (scales != 1).any()
    strip_width = _choose_strip_width(queries)
    for start in range(0, len(listing_nos) if queries else 0, strip_width):
        for query_start, scores in sparse_products(
            queries, listings.slice(start, strip_width)
        ):
            if is_scaled:
                corpora = queries["corpus"].slice(query_start, len(scores)).to_numpy()
                for corpus in np.unique(corpora):
                    corpus_rows = slice(*np.searchsorted(corpora, [corpus, corpus + 1]))
                    scores[corpus_rows] *= scales[corpus, start : start + strip_width]
            tile_top_k.add(query_start, scores, listing_nos[start:])
    rows, match_nos, scores = tile_top_k.result()
    running_top_k.add_cells(pending_rows[rows], match_nos, scores)


def _choose_strip_width(queries: pa.Table) -> int:
    """Return the number of listings to score these queries against at a time."""
    mean_terms = pc.mean(pc.list_value_length(queries["weights"])).as_py() or 1
    return min(
        STRIP_LISTINGS,
        max(_NARROW_STRIP_WIDTH, int(STRIP_LISTINGS * _SHORT_QUERY_TERMS / mean_terms)),
    )


def _build_scale_matrix(listings: pa.Table, queries: pa.Table) -> np.ndarray:
    """Build a corpus-by-listing matrix of scales for the queried corpora; non-members are NaN."""
    num_corpora = pc.max(queries["corpus"]).as_py() + 1
    scale_lists = listings["scales"].cast(pa.list_(pa.float64()))
    padded = pc.list_slice(scale_lists, 0, num_corpora, return_fixed_size_list=True)
    return np.ascontiguousarray(as_matrix(padded).T)


def _top_k_for_both_sides(
    sides: tuple[pa.Table, ...], k: int, keep_zeros: bool
) -> Iterator[pa.Table]:
    listing_nos = [side["listing_no"].to_numpy() for side in sides]
    top_k = [
        TopKAccumulator(np.full(len(keys), k), SCORE_DECIMALS, keep_zeros)
        for keys in listing_nos
    ]
    for right_start, left_start, scores in _iter_pair_scores(*sides):
        top_k[0].add(left_start, scores, listing_nos[1][right_start:])
        top_k[1].add(right_start, scores.T, listing_nos[0][left_start:])
    for keys, (rows, match_nos, scores) in zip(
        listing_nos, map(TopKAccumulator.result, top_k)
    ):
        yield _build_match_table(keys[rows], k, match_nos, scores)


def _with_intra_shard_matches(shard: pa.Table, k: int, keep_zeros: bool) -> pa.Table:
    """Add each listing's top in-shard `partners`, their `scores`, and the threshold `floor`."""
    listings, _ = _align_term_ids(shard)
    groups = _split_shard_into_groups(
        listings, to_sparse_rows(listings[:0], listings)[1]
    )
    listing_nos = shard["listing_no"].to_numpy()
    top_k = TopKAccumulator(np.full(len(listing_nos), k), SCORE_DECIMALS, keep_zeros)
    for group in groups:
        members = listings.take(group.rows)
        for cells in _brute_force_top_k(
            members, group.rows, members, k + 1, keep_zeros
        ):
            top_k.add_cells(
                *(values[listing_nos[cells[0]] != cells[1]] for values in cells)
            )
    for group_pair in combinations(groups, 2):
        _score_group_pair(
            (listings, listings),
            group_pair,
            [top_k.bars(), top_k.bars()],
            [top_k, top_k],
            k,
        )
    rows, match_nos, scores = top_k.result()
    offsets = np.searchsorted(rows, np.arange(len(listing_nos) + 1)).astype(np.int32)
    for name, values in (("partners", match_nos), ("scores", scores)):
        shard = shard.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return shard.append_column("floor", pa.array(top_k.bars()))


def _top_k_above_thresholds(
    sides: tuple[pa.Table, ...], k: int, keep_zeros: bool
) -> Iterator[pa.Table]:
    """Yield the top matches above each listing's `floor`, or the in-shard ones for a self-pair."""
    left, right = sides
    if left is right:
        keys = left["listing_no"].take(pc.list_parent_indices(left["partners"]))
        yield _build_match_table(
            keys, k, *(pc.list_flatten(left[name]) for name in ("partners", "scores"))
        )
        return
    top_k = [TopKAccumulator(np.full(len(side), k), SCORE_DECIMALS) for side in sides]
    for group_pair in product(
        *map(_split_shard_into_groups, sides, to_sparse_rows(left, right))
    ):
        thresholds = [
            np.maximum(sides[i]["floor"].to_numpy(), top_k[i].bars()) for i in (0, 1)
        ]
        _score_group_pair(sides, group_pair, thresholds, top_k, k)
    for side, (rows, match_nos, scores) in zip(
        sides, map(TopKAccumulator.result, top_k)
    ):
        matches = _build_match_table(
            side["listing_no"].take(rows), k, match_nos, scores
        )
        yield matches if keep_zeros else matches.filter(scores > 0)


def _split_shard_into_groups(shard: pa.Table, vectors: SparseRows) -> list[VectorGroup]:
    has_families = "family" in shard.column_names
    return group_by_topic_family(
        vectors, shard["family"].to_numpy() if has_families else np.zeros(len(shard))
    )


def _score_group_pair(
    sides: tuple[pa.Table, ...],
    groups: tuple[VectorGroup, ...],
    thresholds: list[np.ndarray],
    top_k: list[TopKAccumulator],
    k: int,
) -> None:
    """Score two groups against each other and add the matches above `thresholds` to `top_k`."""
    listing_nos = [side["listing_no"].to_numpy() for side in sides]
    running_thresholds = [threshold.copy() for threshold in thresholds]
    local_top_k = [
        TopKAccumulator(np.full(len(side), k), SCORE_DECIMALS) for side in sides
    ]
    for pairs in find_cascade_candidate_pairs(
        *groups, running_thresholds, 1 / _SINGLE_PAIR_COST
    ):
        scores = paired_dot_products(groups[0].shard, groups[1].shard, *pairs)
        for own, other in ((0, 1), (1, 0)):
            is_above = scores > running_thresholds[own][pairs[own]]
            local_top_k[own].add_cells(
                pairs[own][is_above],
                listing_nos[other][pairs[other][is_above]],
                scores[is_above],
            )
            np.maximum(
                running_thresholds[own],
                local_top_k[own].bars(),
                out=running_thresholds[own],
            )

    for own, other in ((0, 1), (1, 0)):
        needs_brute_force, cells = (
            running_thresholds[own] == np.inf,
            local_top_k[own].result(),
        )
        top_k[own].add_cells(
            *(values[~needs_brute_force[cells[0]]] for values in cells)
        )
        if needs_brute_force.any():
            rows = np.flatnonzero(needs_brute_force)
            candidates = sides[other].take(groups[other].rows)
            for cells in _brute_force_top_k(
                sides[own].take(rows), rows, candidates, k, keep_zeros=True
            ):
                top_k[own].add_cells(
                    *(values[cells[2] > thresholds[own][cells[0]]] for values in cells)
                )


def _brute_force_top_k(
    listings: pa.Table, rows: np.ndarray, candidates: pa.Table, k: int, keep_zeros: bool
) -> Iterator[list[np.ndarray]]:
    """Yield the `rows`, matched listing numbers and scores of the top matches, without pruning."""
    queries = listings.select(["terms", "weights"]).append_column(
        "query", pa.array(rows)
    )
    queries = queries.append_column("k", pa.array(np.full(len(rows), k)))
    for matches in _top_k_for_queries(queries, candidates, keep_zeros, None):
        yield [
            matches[name].to_numpy() for name in ("query", "listing_no", "similarity")
        ]


def _iter_pairs_above_threshold(
    left: pa.Table, right: pa.Table, threshold: float
) -> Iterator[pa.Table]:
    strip_width = min(STRIP_LISTINGS, _NARROW_STRIP_WIDTH)
    for right_start in range(0, right.num_rows, strip_width):
        strip = right.slice(right_start, strip_width)
        for left_start in range(
            0, right_start if left is right else left.num_rows, strip_width
        ):
            yield from _score_strips_above_threshold(
                left.slice(left_start, strip_width), strip, threshold
            )
        if left is right:
            yield from _score_strips_above_threshold(strip, strip, threshold)


def _score_strips_above_threshold(
    left: pa.Table, right: pa.Table, threshold: float
) -> Iterator[pa.Table]:
    """Score the pairs whose rare-term score plus common-term upper bound reaches `threshold`."""

    def iter_qualifying_cells(
        *sides: pa.Table,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, left_start, scores in _iter_pair_scores(*sides):
            row, column = nonzero_cells(scores >= threshold)
            yield left_start + row, column, scores[row, column]

    left_vectors, right_vectors = to_sparse_rows(left, right)
    terms_by_frequency = np.argsort(
        -np.bincount(right_vectors.columns, minlength=right_vectors.width)
    )
    mean_squares = np.bincount(
        right_vectors.columns, right_vectors.weights**2, right_vectors.width
    ) / len(right_vectors)
    is_common = np.zeros(right_vectors.width, bool)
    is_common[terms_by_frequency] = (
        mean_squares[terms_by_frequency].cumsum() <= threshold / 2
    )
    right_collapsed = collapse_common_terms(right_vectors, is_common)

    candidates = []
    candidate_budget = len(left_vectors) * len(right_vectors) / _SINGLE_PAIR_COST
    for row, column, _ in iter_qualifying_cells(
        (
            right_collapsed
            if left is right
            else collapse_common_terms(left_vectors, is_common)
        ),
        right_collapsed,
    ):
        candidates.append((row, column))
        candidate_budget -= len(row)
        if candidate_budget < 0:
            scored = iter_qualifying_cells(left, right)
            break
    else:
        row, column = map(np.concatenate, zip(*candidates))
        scored = [
            (row, column, paired_dot_products(left_vectors, right_vectors, row, column))
        ]
    for row, column, scores in scored:
        pairs = _build_match_table(
            left["listing_no"].take(row), 1, right["listing_no"].take(column), scores
        )
        yield pairs.filter(scores >= threshold)


def _iter_pair_scores(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield chunks of (`right` offset, `left` offset, scores), covering each pair once."""
    strip_width = _choose_strip_width(left)
    for right_start in range(0, right.num_rows if left else 0, strip_width):
        strip = right.slice(right_start, strip_width)
        left_rows = left.slice(0, right_start + strip_width) if left is right else left
        for left_start, scores in sparse_products(left_rows, strip):
            if left is right and left_start + len(scores) > right_start:
                scores[np.tri(*scores.shape, left_start - right_start, dtype=bool)] = (
                    -np.inf
                )
            yield right_start, left_start, scores


def _build_match_table(
    query_keys, k: np.ndarray | int, listing_nos, scores: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "query": query_keys,
            "k": np.full(len(scores), k, np.int32),
            "listing_no": listing_nos,
            "similarity": np.minimum(scores, 1.0),
        }
    )
