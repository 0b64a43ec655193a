"""A kd-tree over a few Gaussian random projections of vectors, and nearest neighbour search within one shard.

See Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with
a Tiny Index". The squared distance between two points after m projections is their true squared distance times a
chi-square variable with m degrees of freedom. The search can therefore stop at the projected distance where that
variable would have to be improbably large for an unseen point to beat the current k-th nearest neighbour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_LEAF_POINTS = 128

# Approximate number of vector components per batch when computing exact scores for candidates.
_VERIFIED_COMPONENTS = 2**16


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    if value <= 0:
        return 0.0
    shapes = (dof / 2 + i for i in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class KdTree:
    """A complete kd-tree, indexed from 1. Node n routes points above its split value to child 2n + 1, others to 2n."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> KdTree:
        """Split at the median of the highest-variance axis until there are at least ``min_leaves`` leaves."""
        size = 2 ** math.ceil(math.log2(max(min_leaves, 1)))
        axes = np.zeros(size, np.int64)
        splits = np.zeros(size)
        points_by_node = {1: points}
        for node in range(1, size):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                splits[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, splits)

    def leaves_within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs for all leaves within each point's squared search radius.

        The leaves containing the points come first, in input order.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_dists = np.zeros_like(points)
        for _ in range(len(self.axes).bit_length() - 1):
            offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(rows)), self.axes[nodes]] = offsets**2
            near_child = 2 * nodes + (offsets > 0)
            visit_far = far_sq_dists.sum(axis=1) <= sq_radii[rows]
            rows = np.append(rows, rows[visit_far])
            nodes = np.append(near_child, near_child[visit_far] ^ 1)
            sq_dists = np.vstack([sq_dists, far_sq_dists[visit_far]])
        return rows, nodes - len(self.axes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        return self.leaves_within(points, np.full(len(points), -1.0))[1]


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, rescaling first to avoid overflow and underflow."""
    scale = np.abs(vectors).max(axis=1)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


@dataclass(frozen=True)
class Projection:
    """Randomly projects queries, and vectors with a norm of at most ``radius``, to ``dimensions`` dimensions.

    An extra component pads all vectors to the same norm, which reduces maximum inner product search to Euclidean
    nearest neighbour search. ``stretch`` is the chi-square quantile used by the stopping test.
    """

    dimensions: int
    radius: float
    stretch: float
    seed: int = 0

    def _directions(self, input_dim: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (1 + input_dim, self.dimensions)
        )

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        padding = np.sqrt(
            (1 - np.square(_compute_norms(vectors) / self.radius)).clip(0)
        )
        return np.column_stack([padding, vectors / self.radius]) @ self._directions(
            vectors.shape[1]
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries
            / _compute_norms(queries)[:, None]
            @ self._directions(queries.shape[1])[1:]
        )

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return each query's squared projected distance beyond which a vector is unlikely to attain its score."""
        return (
            self.stretch
            * (2 - 2 * scores / _compute_norms(queries) / self.radius).clip(0)
            + 1e-9
        )


class ProjectionIndex:
    """Index for maximum inner product search. Vectors must be sorted by id, and ids must be unique."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: Projection
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.projection = projection
        self.points = projection.of_vectors(vectors)
        leaf_ids = KdTree.fit(self.points, len(ids) / _LEAF_POINTS).leaf_of(self.points)
        order = leaf_ids.argsort(kind="stable")
        # The tree cannot separate duplicate points, so split oversized leaves into chunks.
        groups = np.split(order, np.flatnonzero(np.diff(leaf_ids[order])) + 1)
        self.leaves = [
            chunk
            for rows in groups
            for chunk in np.array_split(rows, math.ceil(len(rows) / _LEAF_POINTS))
        ]

    def _leaf_distances(self, query_points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each projected query to each leaf's bounding box."""
        boxes = (
            (self.points[rows].min(axis=0), self.points[rows].max(axis=0))
            for rows in self.leaves
        )
        return np.column_stack(
            [
                np.square(query_points - query_points.clip(low, high)).sum(axis=1)
                for low, high in boxes
            ]
        )

    def _inner_products(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows))
        batch_size = max(1, _VERIFIED_COMPONENTS // queries.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self.vectors[rows[batch]]
            )
        return scores

    def search(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        count: int,
        floors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Find up to ``count`` neighbours per query, ignoring scores below the query's entry in ``floors``.

        Each query visits leaves nearest first, in rounds of doubling size so that many queries can be batched
        per leaf. Points within the search radius are scored exactly, the radius shrinks as better neighbours
        are found, and the search ends when no leaves remain within it.

        Returns the query indices, neighbour ids and inner products, and the number of candidates scored.
        """
        query_points = self.projection.of_queries(queries)
        distances = self._leaf_distances(query_points)
        rounds = np.log2(
            distances.argsort(axis=1, kind="stable").argsort(axis=1) + 1
        ).astype(np.int8)
        top_k = _TopKBuffer(len(queries), count)
        sq_radii = self.projection.reach(queries, floors)
        num_scored = 0
        for round_idx in range(rounds.max() + 1):
            for leaf, rows in enumerate(self.leaves):
                active_idx = np.flatnonzero(
                    (rounds[:, leaf] == round_idx) & (distances[:, leaf] <= sq_radii)
                )
                if not len(active_idx):
                    continue
                points = self.points[rows]
                active_queries = query_points[active_idx]
                sq_dists = (
                    np.square(active_queries).sum(axis=1)[:, None]
                    - 2 * active_queries @ points.T
                    + np.square(points).sum(axis=1)
                )
                is_candidate = sq_dists <= sq_radii[active_idx, None]
                if excluded_ids is not None:
                    is_candidate &= excluded_ids[active_idx, None] != self.ids[rows]
                query_idx, candidates = is_candidate.nonzero()
                query_idx = active_idx[query_idx]
                candidates = rows[candidates]
                scores = self._inner_products(queries, query_idx, candidates)
                num_scored = num_scored + len(candidates)
                meets_floor = scores >= floors[query_idx]
                updated = top_k.offer(
                    query_idx[meets_floor], candidates[meets_floor], scores[meets_floor]
                )
                min_scores = np.maximum(top_k.scores[updated, -1], floors[updated])
                sq_radii[updated] = self.projection.reach(queries[updated], min_scores)
        query_idx, rank = (top_k.rows >= 0).nonzero()
        return (
            query_idx,
            self.ids[top_k.rows[query_idx, rank]],
            top_k.scores[query_idx, rank],
            num_scored,
        )


class _TopKBuffer:
    """The top-k rows per query, ordered by descending score, then ascending row index. Empty slots hold row -1."""

    def __init__(self, num_queries: int, count: int) -> None:
        self.scores = np.full((num_queries, count), -np.inf)
        self.rows = np.full((num_queries, count), -1)

    def offer(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Insert rows that outrank their query's k-th result, and return the indices of the updated queries."""
        kth_scores = self.scores[query_idx, -1]
        count = self.scores.shape[1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (rows < self.rows[query_idx, -1])
        )
        updated = np.unique(query_idx[is_better])
        merged_query_idx = np.concatenate([updated.repeat(count), query_idx[is_better]])
        rows = np.concatenate([self.rows[updated].ravel(), rows[is_better]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[is_better]])
        order = np.lexsort((rows, -scores, merged_query_idx))
        top_k_idx = order[
            merged_query_idx[order].searchsorted(updated)[:, None] + np.arange(count)
        ]
        self.rows[updated], self.scores[updated] = rows[top_k_idx], scores[top_k_idx]
        return updated
