"""Iterative graph algorithms on edge tables. Each iteration materializes its result."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import bucket_start
from clicksieve.operators.events import is_click
from clicksieve.operators.screening import with_possible_match
from clicksieve.operators.skew import join_back
from clicksieve.session import COMPACT_WRITE_OPTIONS, materialize
from clicksieve.settings import DEFAULTS

Side = tuple[Sequence[str], int]

# A task holds about this many edges in memory at a time.
PEEL_CHUNK_ROWS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge table to `root`, the smallest node in its component.

    Root nodes get no row of their own. This is the large-star/small-star algorithm of Kiveris et
    al., "Connected components in MapReduce and beyond" (2014). It never increases the edge count,
    and even a long chain converges in about log2(length) iterations.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    edges = edges.filter("node != other")
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        large_star_edges = materialize(
            _with_smallest_neighbour(
                symmetric_edges.filter("other > node"), symmetric_edges
            )
            .select(
                F.col("other").alias("node"), F.least("node", "smallest").alias("other")
            )
            .distinct(),
            "edges",
        )
        relinked_node = F.when(
            F.col("other") == F.col("smallest"), F.col("node")
        ).otherwise(F.col("other"))
        edges = materialize(
            _with_smallest_neighbour(large_star_edges, large_star_edges)
            .select(relinked_node.alias("node"), F.col("smallest").alias("other"))
            .distinct(),
            "edges",
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _with_smallest_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    smallest_neighbours = neighbours.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )
    return join_back(edges, smallest_neighbours, ["node"], "degree")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("other", F.lit(False))
    )
    is_unconverged = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each `left`/`right` pair using a task-local union-find.

    `roots` maps each element to the smallest element of its set and is updated in place.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def bipartite_core(edges: DataFrame, *sides: Side) -> DataFrame:
    """Return the largest subset of distinct `edges` in which every node meets its minimum degree.

    Each side is a pair of node key columns and a minimum degree. Nodes below the minimum are
    peeled until none remain, and each iteration reads only the remaining edges. Within an
    iteration every task peels its own edges to a local fixed point, so cascading removals do not
    cost one iteration per step. Edges are partitioned by the first column of the first side.

    Only the edges of *at-risk* nodes, whose degree is less than twice the minimum, are shuffled
    for peeling. Other edges are not shuffled until one of their endpoints is at risk.
    """
    node_columns = [node for node, _ in sides]
    slack_columns = [f"_spare_{index}" for index in range(len(sides))]
    peel = partial(_peel_in_chunks, nodes=node_columns, columns=edges.columns)
    union_all = partial(
        reduce, lambda acc, df: acc.unionByName(df, allowMissingColumns=True)
    )
    edges = edges.dropna(subset=[name for node in node_columns for name in node])
    while True:
        slack_by_side = (
            edges.groupBy(*node).agg((F.count("*") - min_degree).alias(slack_column))
            for (node, min_degree), slack_column in zip(sides, slack_columns)
        )
        nodes = materialize(union_all(slack_by_side), "degrees")
        if nodes.filter(F.coalesce(*slack_columns) < 0).isEmpty():
            return edges

        flagged_edges = edges.withColumn("_at_risk", F.lit(False))
        for (node, min_degree), slack_column in zip(sides, slack_columns):
            at_risk_nodes = nodes.filter(F.col(slack_column) < min_degree).select(*node)
            flagged_edges = with_possible_match(
                flagged_edges, at_risk_nodes, "_frail"
            ).select(*edges.columns, F.expr("_at_risk OR _frail AS _at_risk"))
        at_risk_edges = flagged_edges.filter("_at_risk").drop("_at_risk")
        for node, slack_column in zip(node_columns, slack_columns):
            at_risk_edges = join_back(
                at_risk_edges,
                nodes.select(*node, slack_column).dropna(),
                node,
                slack_column,
            )
        retained_edges = at_risk_edges.hint("rebalance", node_columns[0][0]).mapInArrow(
            peel, edges.schema
        )
        safe_edges = flagged_edges.filter("NOT _at_risk").drop("_at_risk")
        edges = materialize(
            safe_edges.union(retained_edges), "core", COMPACT_WRITE_OPTIONS
        )


def _peel_in_chunks(
    batches: Iterator[pa.RecordBatch],
    nodes: Sequence[Sequence[str]],
    columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += batch.num_rows
        if row_count >= PEEL_CHUNK_ROWS:
            yield from _peel(pa.Table.from_batches(chunk), nodes).select(
                columns
            ).to_batches()
            chunk, row_count = [], 0
    if row_count:
        yield from _peel(pa.Table.from_batches(chunk), nodes).select(
            columns
        ).to_batches()


def _peel(edges: pa.Table, nodes: Sequence[Sequence[str]]) -> pa.Table:
    """Repeatedly drop the edges in this chunk whose nodes fall below their minimum degree."""
    sides = [
        _ChunkSide(edges, node, f"_spare_{index}") for index, node in enumerate(nodes)
    ]
    keep_mask = np.ones(edges.num_rows, dtype=bool)
    to_remove = np.unique(np.concatenate([side.weak_edges() for side in sides]))
    while to_remove.size:
        keep_mask[to_remove] = False
        to_remove = np.unique(
            np.concatenate([side.remove(to_remove) for side in sides])
        )
        to_remove = to_remove[keep_mask[to_remove]]
    return edges.filter(keep_mask)


class _ChunkSide:
    """Track the slack (degree minus minimum degree) of one side's nodes in a chunk of edges.

    Edges and nodes are identified by index.
    """

    def __init__(self, edges: pa.Table, node: Sequence[str], slack_column: str) -> None:
        indexed_edges = edges.append_column(
            "_edge", pa.array(np.arange(edges.num_rows))
        )
        nodes = indexed_edges.group_by(
            [*node, slack_column], use_threads=False
        ).aggregate([("_edge", "list")])
        self._edges_of = nodes["_edge_list"].combine_chunks()
        self._spare = nodes[slack_column].to_numpy().copy()
        self._node_of = np.empty(edges.num_rows, dtype=np.int64)
        self._node_of[self._edges_of.flatten()] = self._edges_of.value_parent_indices()

    def weak_edges(self) -> np.ndarray:
        return np.flatnonzero(self._spare[self._node_of] < 0)

    def remove(self, edges: np.ndarray) -> np.ndarray:
        """Remove `edges` and return all edges of the nodes that newly fall below their minimum degree."""
        nodes, removed_counts = np.unique(self._node_of[edges], return_counts=True)
        slack = self._spare[nodes]
        self._spare[nodes] = slack - removed_counts
        return (
            self._edges_of.take(nodes[(slack >= 0) & (slack < removed_counts)])
            .flatten()
            .to_numpy()
        )


def find_click_core(
    events: DataFrame,
    min_targets: int = 5,
    min_ips: int = 3,
    minutes: int = DEFAULTS.bucket_minutes,
) -> DataFrame:
    """Find addresses that click the same targets, where a target is a category in a time bucket.

    In the core, each address has at least `min_targets` targets and each target at least `min_ips`
    addresses. `core_targets` and `all_targets` count an address's targets in the core and overall.
    """
    bucket = bucket_start("unix_time", minutes).alias("bucket_start")
    edges = materialize(
        events.filter(is_click()).select("ip", "category_id", bucket).distinct(),
        "targets",
    )
    core = bipartite_core(
        edges, (["bucket_start", "category_id"], min_ips), (["ip"], min_targets)
    )
    core_counts = core.groupBy("ip").agg(F.count("*").alias("core_targets"))
    return core_counts.join(
        edges.groupBy("ip").agg(F.count("*").alias("all_targets")), "ip"
    )
