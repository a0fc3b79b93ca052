"""Nearest neighbour search in one shard using Gaussian random projections (Sun et al., "SRS", 2014).

Gaussian projections are 2-stable: the ratio of a pair's projected squared distance to its true
squared distance is chi-square distributed. Once the squared search radius exceeds a high quantile
of that distribution times the k-th result's squared distance, a closer vector is unlikely to remain.
"""

import math

import numpy as np

from noonhouse.llm.neighbours.kdtree import IncrementalSearch, KdTree, squared_norms

_GROWTH_FACTOR = 3.0
_VERIFY_BATCH_SIZE = 1024
# The tree and the initial candidate scoring use single precision. This tolerance covers the
# rounding error, so a vector that beats or ties the k-th result in double precision is not dropped.
_TOLERANCE = 1e-4


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) by bisection, or infinity for probability 1."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        mid = (low + high) / 2
        shapes = degrees / 2 + np.arange(int(high) + 100)
        log_terms = (
            shape * math.log(mid / 2) - mid / 2 - math.lgamma(shape + 1)
            for shape in shapes
        )
        low, high = (
            (mid, high) if sum(map(math.exp, log_terms)) < probability else (low, mid)
        )
    return high


class ProjectedIndex:
    """A kd-tree index over random projections of non-zero vectors.

    Vectors are scaled into the unit ball and augmented with one coordinate to give them unit norm.
    This reduces maximum inner product search to nearest neighbour search for the normalised query.
    """

    def __init__(self, vectors: np.ndarray, dimensions: int, seed: int):
        self._vectors = vectors
        self._scale = math.sqrt(squared_norms(vectors).max())
        scaled = vectors / self._scale
        augmented = np.column_stack(
            [scaled, np.sqrt((1 - squared_norms(scaled)).clip(0))]
        )
        self._projection = np.random.default_rng(seed).normal(
            size=(augmented.shape[1], dimensions)
        )
        self._scaled = scaled.astype(np.float32)
        self._tree = KdTree((augmented @ self._projection).astype(np.float32))

    def search(
        self,
        query: np.ndarray,
        count: int,
        quantile: float,
        min_score: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and inner products of the top ``count`` vectors found.

        Results are sorted by descending score, then by row index. Scores below ``min_score`` are
        excluded, so a higher threshold lets the search terminate earlier.
        """
        query_norm = math.sqrt(squared_norms(query))
        threshold = max(-1.0, min_score / query_norm / self._scale)
        if threshold >= 1 + _TOLERANCE:
            return np.zeros(0, int), np.zeros(0)
        unit_query = (query / query_norm).astype(np.float32)
        tree_search = IncrementalSearch(
            self._tree, (unit_query @ self._projection[:-1]).astype(np.float32)
        )
        rows = np.zeros(0, int)
        similarities = np.zeros(0)
        sq_radius = 0.0
        while sq_radius < (
            max_sq_radius := quantile * 2 * (1 - threshold + _TOLERANCE)
        ):
            sq_radius = min(
                max_sq_radius,
                max(_GROWTH_FACTOR * sq_radius, float(tree_search.distance_of(count))),
            )
            candidates = tree_search.advance(sq_radius)
            batches = np.array_split(
                candidates, 1 + len(candidates) // _VERIFY_BATCH_SIZE
            )
            batch_scores = [
                self._scaled.take(batch, axis=0) @ unit_query for batch in batches
            ]
            rows = np.concatenate([rows, candidates])
            similarities = np.concatenate([similarities, *batch_scores])
            if len(rows) >= count:
                threshold = max(threshold, np.partition(similarities, -count)[-count])
            top_indices = np.flatnonzero(similarities >= threshold - _TOLERANCE)
            rows = rows[top_indices]
            similarities = similarities[top_indices]
        # Unlike a matrix product, vecdot gives equal vectors equal scores regardless of position.
        scores = np.vecdot(self._vectors[rows], query)
        order = np.lexsort((rows, -scores))[
            : min(count, np.count_nonzero(scores >= min_score))
        ]
        return rows[order], scores[order]
