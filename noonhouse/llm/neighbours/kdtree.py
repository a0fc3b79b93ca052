"""A balanced kd-tree with incremental nearest-neighbour search over an expanding radius."""

import math

import numpy as np

LEAF_ROWS = 256


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector along the last axis."""
    return np.einsum("...d,...d->...", vectors, vectors)


class KdTree:
    """A kd-tree split at the median of the widest axis. Node ``n`` has children ``2n``, ``2n + 1``.

    Leaves are padded to equal size with row indices beyond the last point.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.size = len(points)
        self.first_leaf = 1 << (math.ceil(self.size / leaf_rows) - 1).bit_length()
        rows = np.arange(math.ceil(self.size / self.first_leaf) * self.first_leaf)[None]
        self.low, self.high = np.zeros(
            (2, 2 * self.first_leaf, points.shape[1]), points.dtype
        )
        while True:
            node_points = points[rows % self.size]
            nodes = slice(len(rows), 2 * len(rows))
            self.low[nodes], self.high[nodes] = node_points.min(
                axis=1
            ), node_points.max(axis=1)
            if len(rows) == self.first_leaf:
                break
            split_axes = (self.high[nodes] - self.low[nodes]).argmax(axis=1)
            order = node_points[np.arange(len(rows)), :, split_axes].argsort(
                axis=1, kind="stable"
            )
            rows = np.take_along_axis(rows, order, axis=1).reshape(2 * len(rows), -1)
        self.leaf_rows = rows
        # Append each point's squared norm so that distances to a query take one matrix product.
        self.leaf_points = np.dstack([node_points, squared_norms(node_points)])


class IncrementalSearch:
    """An incremental search around a query point that expands nodes as the radius reaches them.

    All distances are squared.
    """

    def __init__(self, tree: KdTree, query: np.ndarray):
        self._tree, self._centre = tree, query
        self._factors = np.append(-2 * query, 1).astype(query.dtype)
        self._nodes = np.array([1])
        self._node_distances = np.zeros(1)
        self._rows = np.zeros(0, int)
        self._row_distances = np.zeros(0, query.dtype)

    def distance_of(self, count: int) -> float:
        """Return a distance covering at least ``count`` more points, or infinity if fewer remain."""
        while len(self._rows) < count and len(self._nodes):
            self._open(np.arange(len(self._nodes)) == self._nearest_node())
        if len(self._rows) < count:
            return math.inf
        return np.partition(self._row_distances, count - 1)[count - 1]

    def advance(self, max_distance: float) -> np.ndarray:
        """Return the row indices within ``max_distance`` that have not been returned yet."""
        while (in_range := self._node_distances <= max_distance).any():
            self._open(in_range)
        is_near = self._row_distances <= max_distance
        neighbours = self._rows.take(np.flatnonzero(is_near))
        remaining = np.flatnonzero(~is_near)
        self._rows, self._row_distances = self._rows.take(
            remaining
        ), self._row_distances.take(remaining)
        return neighbours

    def _nearest_node(self) -> int:
        """Return the nearest frontier node's index. Ties go to the last added (deepest) node."""
        return len(self._nodes) - 1 - self._node_distances[::-1].argmin()

    def _open(self, node_mask: np.ndarray) -> None:
        tree, nodes = self._tree, self._nodes[node_mask]
        leaves = nodes[nodes >= tree.first_leaf]
        internal_nodes = nodes[nodes < tree.first_leaf]
        if len(leaves):
            rows = tree.leaf_rows.take(leaves - tree.first_leaf, axis=0).ravel()
            points = tree.leaf_points.take(leaves - tree.first_leaf, axis=0).reshape(
                len(rows), -1
            )
            distances = points @ self._factors + self._centre @ self._centre
            is_valid = rows < tree.size
            self._rows = np.concatenate([self._rows, rows[is_valid]])
            self._row_distances = np.concatenate(
                [self._row_distances, distances[is_valid]]
            )
        children = np.concatenate([2 * internal_nodes, 2 * internal_nodes + 1])
        nearest_in_box = np.minimum(
            np.maximum(self._centre, tree.low[children]), tree.high[children]
        )
        self._nodes = np.concatenate([self._nodes[~node_mask], children])
        self._node_distances = np.concatenate(
            [
                self._node_distances[~node_mask],
                squared_norms(nearest_in_box - self._centre),
            ]
        )
