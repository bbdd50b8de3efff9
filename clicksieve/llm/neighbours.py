"""Approximate maximum inner product search using a small number of random projections.

The method is that of Sun et al., "SRS: solving c-approximate nearest neighbor queries in high
dimensional Euclidean space with a tiny index" (2014). Under m Gaussian projections, a squared
distance is multiplied by a chi-square variable with m degrees of freedom. Each query retrieves
candidates from a kd-tree over the projections, in shells of increasing radius, and rescores them
on the original vectors. It stops once any point that beats its k-th best would have been found
with the target probability. An extra coordinate gives all candidates the same norm, so that the
largest inner product corresponds to the smallest distance.

Vectors are partitioned into shards and queries into blocks, and each task searches one (shard,
block) tile. Task memory therefore does not grow with the table, and nothing is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicksieve.llm.blocks import (
    build_list_array,
    to_matrix,
    concat_ranges,
    find_run_starts,
)
from clicksieve.llm.kd_tree import KdTree
from clicksieve.operators.skew import spread, top_n_per_key

_QUERIES_AT_ONCE = 4096
_PAIRS_AT_ONCE = 1024
_HELD_PAIRS = 1 << 19

# Shells overlap by this much, so that rounding cannot lose a point between two of them.
_OVERLAP = 1e-9

_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "best": pa.list_(pa.struct({"id": pa.int64(), "score": pa.float64()})),
    }
)


@dataclass(frozen=True)
class ProjectedSearchSettings:
    """`confidence` is the minimum probability of finding each true neighbour; 1 is exact search."""

    confidence: float = 0.97
    projections: int = 12
    seed: int = 0
    leaf_size: int = 128
    # Approximate total number of vector components per shard and per query block.
    tile_components: int = 4_000_000
    min_shards: int = 4


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""
    if probability >= 1:
        return math.inf

    def cdf(value: float) -> float:
        half = value / 2
        shapes = (degrees / 2 + step for step in range(100 + 2 * math.ceil(value)))
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ProjectedSearchSettings = ProjectedSearchSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top `k` vectors per query: `query_id`, 1-based `rank`, id and `score`.

    `score` is the inner product of the input vectors in double precision, and ties go to the
    smaller id. A query's candidates are all vectors with the same dimension and a different id;
    all are returned if there are at most `k`. Rows are ignored if their id is null or their
    vector is null, zero or has a null or non-finite component. Each id must identify one vector,
    and duplicate rows count once. If either input is empty, so is the result.
    """
    vectors, queries = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    n_shards = max(settings.min_shards, _parts(vectors, settings))
    n_blocks = _parts(queries, settings)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replicated_df = df.selectExpr(
            "*",
            f"pmod(xxhash64(id), {n_buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
        ).selectExpr(
            "id",
            "vector",
            f"block * {n_shards} + shard AS tile",
            "size(vector) AS width",
        )
        return spread(replicated_df, "tile", "width").groupBy("tile", "width")

    def search_tile(shard, block):
        return _search_tile(shard, block, k, settings)

    candidates_df = (
        group_by_tile(vectors, "shard", n_shards, "block", n_blocks)
        .cogroup(group_by_tile(queries, "block", n_blocks, "shard", n_shards))
        .applyInArrow(search_tile, from_arrow_schema(_FOUND))
        .select("query_id", F.inline("best"))
    )
    return top_n_per_key(
        candidates_df, ["query_id"], [F.desc("score"), "id"], k
    ).select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias(id_col), "score"
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    renamed_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    return renamed_df.where(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('Infinity'))"
    )


def _parts(df: DataFrame, settings: ProjectedSearchSettings) -> int:
    (n_components,) = df.agg(F.sum(F.size("vector"))).first()
    return math.ceil((n_components or 1) / settings.tile_components)


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first_idx = np.unique(table["id"].to_numpy(), return_index=True)
    return ids, to_matrix(table["vector"], len(table["vector"][0]))[first_idx].astype(
        np.float64
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, settings: ProjectedSearchSettings
) -> pa.Table:
    results = [_FOUND.empty_table()]
    if len(shard) and len(block):
        index = ProjectedIndex(*_deduplicate_vectors(shard), settings)
        query_ids, queries = _deduplicate_vectors(block)
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            top_k = index.nearest(query_ids[batch], queries[batch], k)
            offsets = find_run_starts(top_k.query)
            hits = pa.StructArray.from_arrays(
                [index.ids[top_k.point], top_k.score], ["id", "score"]
            )
            columns = [
                query_ids[batch][top_k.query[offsets]],
                build_list_array(hits, [*offsets, len(hits)]),
            ]
            results.append(pa.table(columns, schema=_FOUND))
    return pa.concat_tables(results)


class _TopK:
    """Track each query's top k (`query`, `point`, `score`) entries and its `kth` best score."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.query, self.point = np.zeros((2, 0), np.int64)
        self.score = np.zeros(0)
        self.kth = np.full(n_queries, -np.inf)
        self.verified = 0
        self._k = k
        self._offers: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._offered = 0

    def offer(self, query: np.ndarray, point: np.ndarray, score: np.ndarray) -> None:
        self.verified += len(score)
        accepted = np.flatnonzero(score >= self.kth[query])
        self._offers.append((query[accepted], point[accepted], score[accepted]))
        self._offered += len(accepted)
        if self._offered >= _HELD_PAIRS:
            self.settle()

    def settle(self) -> None:
        buffers = zip((self.query, self.point, self.score), *self._offers)
        query, point, score = map(np.concatenate, buffers)
        order = np.lexsort((point, -score, query))
        order = order[find_run_starts(query[order] << 32 | point[order])]
        starts = find_run_starts(query[order])
        counts = np.minimum(np.diff(starts, append=len(order)), self._k)
        top_idx = order[concat_ranges(starts, counts)]
        kth_idx = order[(starts + counts - 1)[counts == self._k]]
        self.query, self.point, self.score = (
            query[top_idx],
            point[top_idx],
            score[top_idx],
        )
        self.kth[query[kth_idx]] = score[kth_idx]
        self._offers, self._offered = [], 0


class ProjectedIndex:
    """A kd-tree over random projections of `points`, which must be sorted by their `ids`."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, settings: ProjectedSearchSettings
    ) -> None:
        self.ids, self._points = ids, points
        norms = _lengths(points)
        self._longest = norms.max()
        padding = np.sqrt(1 - (norms / self._longest) ** 2)
        augmented = np.column_stack([points / self._longest, padding])
        rng = np.random.default_rng(settings.seed)
        self._directions = rng.normal(size=(augmented.shape[1], settings.projections))
        self._tree = KdTree(augmented @ self._directions, settings.leaf_size)
        self._quantile = chi_square_quantile(settings.confidence, settings.projections)
        # All vectors now have unit norm, so this is an upper bound on squared projected distance.
        self._farthest = 4 * np.linalg.norm(self._directions, 2) ** 2

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> _TopK:
        """Score candidates in expanding shells until each query meets its stopping criterion."""
        norms = _lengths(queries)
        projected = (queries / norms[:, None]) @ self._directions[:-1]
        top_k = _TopK(len(queries), k)
        active = np.arange(len(queries))
        inner = np.zeros(len(queries))
        outer = np.full(len(queries), projected.shape[1] / 8)
        while len(active):
            candidates = self._tree.shell(
                projected, inner - _OVERLAP, outer + _OVERLAP, active
            )
            for query, point in candidates:
                not_self = query_ids[query] != self.ids[point]
                query, point = query[not_self], point[not_self]
                top_k.offer(
                    query, point, _inner_products(queries, query, self._points, point)
                )
            top_k.settle()
            kth_distance = np.maximum(
                2 - 2 * top_k.kth / norms / self._longest, _OVERLAP
            )
            stop_threshold = np.minimum(self._quantile * kth_distance, self._farthest)
            active = active[outer[active] < stop_threshold[active]]
            inner = outer
            outer = np.minimum(2 * outer, stop_threshold)
        return top_k


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, avoiding the overflow or underflow caused by squaring."""
    return np.hypot.reduce(np.abs(vectors), axis=1)


def _inner_products(
    queries: np.ndarray, query: np.ndarray, points: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Compute inner products for (`query`, `point`) index pairs, batched to fit the CPU cache."""
    products = np.empty(len(query))
    for start in range(0, len(query), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        left = queries.take(query[batch], axis=0)
        right = points.take(point[batch], axis=0)
        np.einsum("ij,ij->i", left, right, out=products[batch])
    return products
