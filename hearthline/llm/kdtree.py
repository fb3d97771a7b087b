"""A KD-tree over one shard of vectors, with best-first search for a batch of queries.

Based on Friedman, Bentley and Finkel, "An Algorithm for Finding Best Matches in Logarithmic
Expected Time" (1977), with the priority search of Arya and Mount (1993). The search always
minimises a distance, so inner products are negated. Distance ties are broken in favour of the
smaller id.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_COMPONENTS_PER_BATCH = 1 << 18


class Metric(NamedTuple):
    """A distance function: pairwise query-to-point distances and a lower bound per query-box pair."""

    to_points: Callable[[np.ndarray, np.ndarray], np.ndarray]
    to_boxes: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)


NEGATIVE_INNER_PRODUCT = Metric(
    lambda queries, points: -queries @ points.T,
    lambda queries, lows, highs: -np.maximum(queries * lows, queries * highs).sum(
        axis=1
    ),
)
SQUARED_EUCLIDEAN = Metric(
    lambda queries, points: _squared_norms(queries)[:, None]
    - 2 * queries @ points.T
    + _squared_norms(points),
    lambda queries, lows, highs: _squared_norms(queries - queries.clip(lows, highs)),
)


class KDTree(NamedTuple):
    """A complete binary tree in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    For each node, ``lows`` and ``highs`` are the corners of its minimum bounding box and
    ``first_ids`` is its smallest point id. ``ids`` and ``points`` hold one array per leaf.
    """

    lows: np.ndarray
    highs: np.ndarray
    first_ids: np.ndarray
    ids: list[np.ndarray]
    points: list[np.ndarray]


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KDTree:
    """Split each node at the median of its widest dimension until no leaf exceeds ``leaf_size``.

    Ties are broken by id, so the tree stays balanced even with many duplicate points.
    """
    n_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
    node_rows, lows, highs = [np.arange(len(ids))], [], []
    for node in range(2 * n_leaves - 1):
        rows = node_rows[node]
        lows.append(points[rows].min(axis=0))
        highs.append(points[rows].max(axis=0))
        if node < n_leaves - 1:
            split_dim = np.subtract(highs[node], lows[node], dtype=float).argmax()
            node_rows += np.array_split(
                rows[np.lexsort((ids[rows], points[rows, split_dim]))], 2
            )
    min_ids = np.array([ids[rows].min() for rows in node_rows])
    leaves = node_rows[n_leaves - 1 :]
    leaf_ids = [ids[rows] for rows in leaves]
    leaf_points = [points[rows] for rows in leaves]
    return KDTree(np.array(lows), np.array(highs), min_ids, leaf_ids, leaf_points)


class TopKNeighbours:
    """The ``k`` smallest (distance, id) pairs seen so far for each query, in ascending order.

    All ``k`` slots are initialised to the query's upper bound: its kth neighbour from other shards.
    """

    def __init__(self, bound_distances: np.ndarray, bound_ids: np.ndarray, k: int):
        self._limits = bound_distances[:, None], bound_ids[:, None]
        self.distances, self.ids = (bound.repeat(k, axis=1) for bound in self._limits)
        self.n_leaves_scanned = 0

    def admits(
        self, query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that rank ahead of their query's current kth neighbour."""
        return _precedes(
            distances, ids, self.distances[query_idx, -1], self.ids[query_idx, -1]
        )

    def add(
        self, query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k of the queries given by ``query_idx``."""
        k = self.ids.shape[1]
        unique_queries = np.unique(query_idx)
        query_idx = np.concatenate([unique_queries.repeat(k), query_idx])
        distances = np.concatenate([self.distances[unique_queries].ravel(), distances])
        ids = np.concatenate([self.ids[unique_queries].ravel(), ids])
        order = np.lexsort((ids, distances, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], unique_queries)[:, None] + np.arange(k)
        ]
        self.distances[unique_queries], self.ids[unique_queries] = (
            distances[top_k],
            ids[top_k],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, distance and id of each neighbour that beats the initial bound."""
        is_valid = _precedes(self.distances, self.ids, *self._limits)
        return is_valid.nonzero()[0], self.distances[is_valid], self.ids[is_valid]


def search_tree(
    tree: KDTree,
    metric: Metric,
    queries: np.ndarray,
    exclude_ids: np.ndarray | None,
    top_k: TopKNeighbours,
    integer_valued: bool = False,
) -> None:
    """Search the tree and update ``top_k`` in place, skipping each query's id in ``exclude_ids``.

    Each query has its own frontier of nodes, and all queries advance in lockstep. A query expands
    its nearest bounding box and stops once that box is farther away than its kth neighbour.

    Leaves are scanned with a matrix product, which is exact for ``integer_valued`` vectors.
    Otherwise its rounding error can exceed the gaps between neighbours, so it is only used to prune
    points that are certainly too far. The remaining distances are recomputed elementwise, like the
    box bounds, so they do not depend on which leaf holds the point.
    """
    first_leaf = len(tree.ids) - 1
    frontier = np.full((len(queries), len(tree.lows)), np.inf, queries.dtype)

    def push(rows: np.ndarray, nodes: np.ndarray) -> None:
        frontier[rows, nodes] = metric.to_boxes(
            queries[rows], tree.lows[nodes], tree.highs[nodes]
        )

    def scan_leaf(
        rows: np.ndarray, leaf: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        batch = queries[rows]
        points = tree.points[leaf]
        kth_distances = top_k.distances[rows, -1:]
        distances = metric.to_points(batch, points)
        if integer_valued:
            row, col = (distances <= kth_distances).nonzero()
            return rows[row], distances[row, col], tree.ids[leaf][col]
        row, col = (
            ~(distances > kth_distances + _rounding_error_bound(batch, points))
        ).nonzero()
        return (
            rows[row],
            _elementwise_distances(metric, batch, row, points, col),
            tree.ids[leaf][col],
        )

    active = np.arange(len(queries))
    push(active, np.zeros_like(active))
    while len(active):
        nodes = frontier[active].argmin(axis=1)
        lower_bounds = frontier[active, nodes]
        frontier[active, nodes] = np.inf
        still_active = (lower_bounds <= top_k.distances[active, -1]) & (
            lower_bounds < np.inf
        )
        should_visit = still_active & top_k.admits(
            active, lower_bounds, tree.first_ids[nodes]
        )
        visit_internal = should_visit & (nodes < first_leaf)
        visit_leaf = should_visit & (nodes >= first_leaf)
        for child in (1, 2):
            push(active[visit_internal], 2 * nodes[visit_internal] + child)
        if visit_leaf.any():
            rows, leaves = active[visit_leaf], nodes[visit_leaf] - first_leaf
            candidates = [
                scan_leaf(rows[leaves == leaf], leaf) for leaf in np.unique(leaves)
            ]
            query_idx, distances, ids = map(np.concatenate, zip(*candidates))
            is_closer = top_k.admits(query_idx, distances, ids)
            if exclude_ids is not None:
                is_closer &= ids != exclude_ids[query_idx]
            top_k.add(query_idx[is_closer], distances[is_closer], ids[is_closer])
            top_k.n_leaves_scanned += len(rows)
        active = active[still_active]


def _rounding_error_bound(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return a per-query bound on the difference between matrix-product and elementwise distances."""
    relative_error = 4 * (queries.shape[1] + 3) * np.finfo(queries.dtype).eps
    return relative_error * (
        _squared_norms(queries)[:, None] + _squared_norms(points).max()
    )


def _elementwise_distances(
    metric: Metric,
    queries: np.ndarray,
    query_idx: np.ndarray,
    points: np.ndarray,
    point_idx: np.ndarray,
) -> np.ndarray:
    """Compute the distance for each (query, point) pair, treating the point as a zero-size box."""
    distances = np.empty(len(query_idx), queries.dtype)
    batch_size = 1 + _COMPONENTS_PER_BATCH // points.shape[1]
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_idx), batch_size)
    ):
        batch_points = points[point_idx[batch]]
        distances[batch] = metric.to_boxes(
            queries[query_idx[batch]], batch_points, batch_points
        )
    return distances


def _precedes(
    distances: np.ndarray,
    ids: np.ndarray,
    other_distances: np.ndarray,
    other_ids: np.ndarray,
) -> np.ndarray:
    return (distances < other_distances) | (
        (distances == other_distances) & (ids < other_ids)
    )
