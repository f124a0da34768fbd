"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-hash neighbour. This shrinks any graph by a
constant factor, so even long chains need only a logarithmic number of iterations (Bögeholz,
Brand and Todor, "In-database Connected Component Analysis", 2020).
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lodgelens.operators.joins import join_skewed
from lodgelens.workspace import materialize

# Switch to single-task union-find once the contracted graph has at most this many edges.
REMAINING_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with the smallest node in its `component`."""
    roots_df = materialize(_find_roots(edges, 0))
    component_ids_df = roots_df.groupBy("root").agg(F.min("node").alias("component"))
    return join_skewed(roots_df, component_ids_df, "root").select("node", "component")


def _find_roots(edges: DataFrame, depth: int) -> DataFrame:
    """Map each `node` to a `root`, such that nodes share a root only when they are connected.

    All nodes in a connected component get the same root.
    """

    def hash_node(column: str) -> Column:
        return struct(
            xxhash64(column, lit(depth)).alias("hash"), col(column).alias("node")
        )

    endpoints = explode(array("a", "b"))
    min_hash_node = least(hash_node("a"), hash_node("b"))
    leaders_df = materialize(
        edges.select(endpoints.alias("node"), min_hash_node.alias("choice"))
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("leader"))
    )
    for endpoint in ("a", "b"):
        edges = join_skewed(
            edges, leaders_df.toDF(endpoint, f"of_{endpoint}"), endpoint
        )
    contracted_df = materialize(
        edges.where(col("of_a") != col("of_b"))
        .select(least("of_a", "of_b").alias("a"), greatest("of_a", "of_b").alias("b"))
        .distinct()
    )
    if contracted_df.count() > REMAINING_EDGES:
        leader_roots_df = _find_roots(contracted_df, depth + 1)
    else:
        leader_roots_df = contracted_df.coalesce(1).mapInArrow(
            _union_find, contracted_df.schema
        )
    return leaders_df.join(
        leader_roots_df.toDF("leader", "root"), "leader", "left"
    ).select("node", coalesce("root", "leader").alias("root"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the edges and yield a batch with one (node, root) row per node."""
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        nodes = list(parent)
        yield pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )
