"""Geometry helpers for a Voronoi k-nearest-neighbour join (Lu, Shen, Chen and Ooi, 2012).

Maximum inner product search is reduced to nearest-neighbour search on the unit sphere: data vectors
are divided by the maximum norm and padded to unit length with an extra component, and queries are
normalised. The nearest vector then has the highest inner product, and the triangle inequality
bounds the distance to the entire cell around each pivot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Slack for the pruning bounds: distances near 0 lose half their precision in the square root.
_DISTANCE_TOLERANCE = 1e-5
_LLOYD_STEPS = 4


@dataclass(frozen=True)
class SphereProjection:
    """Unit sphere projection, defined by the maximum dimension and the maximum data vector norm."""

    dimensions: int
    longest: float

    def matrix(
        self, vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
    ) -> np.ndarray:
        """Stack vectors as matrix rows, zero-padding the shorter ones."""
        sizes = pc.list_value_length(vectors).to_numpy()
        rows = np.zeros((len(sizes), self.dimensions), dtype)
        rows[np.arange(self.dimensions) < sizes[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return rows

    def points(
        self, vectors: pa.Array | pa.ChunkedArray, as_queries: bool
    ) -> np.ndarray:
        rows = self.matrix(vectors)
        if as_queries:
            norms = np.linalg.norm(rows, axis=1, keepdims=True)
            return np.pad(rows / np.where(norms > 0, norms, 1), ((0, 0), (0, 1)))
        rows /= self.longest or 1
        return np.column_stack(
            [rows, np.sqrt(np.maximum(1 - (rows**2).sum(axis=1), 0))]
        )


def compute_pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` pivots with a few k-means steps. Any choice gives exact joins."""
    pivots = np.unique(sample[:max_pivots], axis=0)
    for _ in range(_LLOYD_STEPS):
        cells = compute_pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def compute_pruning_bounds(
    pivot_distances: np.ndarray,
    radii: np.ndarray,
    cells: np.ndarray,
    nearest_distances: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the minimum distance from a candidate to its pivot, per query cell and data cell.

    ``pivot_distances`` holds the distances between pivots, and ``radii`` the distance from each
    pivot to its farthest query. ``cells`` and ``nearest_distances`` describe the data vectors
    closest to their pivots. These give an upper bound on the distance from any query in a cell to
    its ``k``-th nearest neighbour, so vectors beyond it can be pruned.
    """
    if len(nearest_distances) < k:
        return np.full_like(pivot_distances, -np.inf)
    pivot_knn_bounds = [
        np.partition(row[cells] + nearest_distances, k - 1)[k - 1]
        for row in pivot_distances
    ]
    query_knn_bounds = radii + np.array(pivot_knn_bounds)
    return pivot_distances - (radii + query_knn_bounds)[:, None] - _DISTANCE_TOLERANCE


def pack_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Group nearby cells, up to ``capacity`` queries each. An oversized cell gets its own group."""
    remaining = np.flatnonzero(query_counts)
    groups = []
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(query_counts[remaining]), capacity, "right")
        )
        groups.append(remaining[:group_size])
        remaining = remaining[group_size:]
    return groups


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores; ties go to earlier columns."""
    k = min(k, scores.shape[1])
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores >= kth_scores
    excess_ties = np.count_nonzero(is_selected, axis=1) - k
    for row in np.flatnonzero(excess_ties):
        is_selected[
            row, np.flatnonzero(scores[row] == kth_scores[row])[-excess_ties[row] :]
        ] = False
    return np.divmod(np.flatnonzero(is_selected), scores.shape[1])
