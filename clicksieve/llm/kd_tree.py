"""A kd-tree for batched neighbour searches between a minimum and a maximum distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree that recursively splits each bounding box at the median of its widest dimension."""

    def __init__(
        self, points: np.ndarray, leaf_size: int, indices: np.ndarray | None = None
    ):
        self._members = np.arange(len(points)) if indices is None else indices
        node_points = points[self._members]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._halves: list[KdTree] = []
        if len(node_points) > leaf_size:
            order = np.argsort(
                node_points[:, np.argmax(self._high - self._low)], kind="stable"
            )
            partitions = np.array_split(self._members[order], 2)
            self._halves = [
                KdTree(points, leaf_size, partition) for partition in partitions
            ]
        else:
            self._points = node_points
            self._squares = (node_points**2).sum(axis=1)

    def shell(
        self,
        queries: np.ndarray,
        min_sq_dist: np.ndarray,
        max_sq_dist: np.ndarray,
        active_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, point) index pairs, one leaf at a time, for the queries in `active_idx`.

        A pair matches if its squared distance is in [`min_sq_dist[query]`, `max_sq_dist[query]`].
        Subtrees whose bounding box is beyond a query's maximum distance are pruned.
        """
        query_points = queries[active_idx]
        axis_dists = np.maximum(
            np.maximum(self._low - query_points, query_points - self._high), 0
        )
        intersects = (
            np.einsum("ij,ij->i", axis_dists, axis_dists) <= max_sq_dist[active_idx]
        )
        active_idx = active_idx[intersects]
        query_points = query_points[intersects]
        if not len(active_idx):
            return
        for child in self._halves:
            yield from child.shell(queries, min_sq_dist, max_sq_dist, active_idx)
        if not self._halves:
            sq_norms = (query_points**2).sum(axis=1)
            partial_dists = self._squares - 2 * query_points @ self._points.T
            lower = (min_sq_dist[active_idx] - sq_norms)[:, None]
            upper = (max_sq_dist[active_idx] - sq_norms)[:, None]
            query_idx, point_idx = np.nonzero(
                (partial_dists >= lower) & (partial_dists <= upper)
            )
            yield active_idx[query_idx], self._members[point_idx]
