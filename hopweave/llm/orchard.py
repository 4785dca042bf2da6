"""The nearest centroid by Orchard's search ("A fast nearest-neighbor search algorithm", 1991), on whole numbers.

A centroid more than twice as far from the best one so far as the point is can't be nearer to the point, or even tie.
So a search walks the best centroid's neighbours, nearest first, and moves to the list of any that is better.
"""

from typing import NamedTuple

import numpy as np

_MAX_DISTANCE = np.iinfo(np.int64).max


class NearestCentroids(NamedTuple):
    """The nearest centroid and squared distance for each point, plus the total number of distance computations."""

    clusters: np.ndarray
    distances: np.ndarray
    comparisons: int


class Orchard(NamedTuple):
    """Precomputed index for nearest-centroid search.

    Row c of `neighbours` lists the other centroids by distance from c, followed by c itself as a sentinel.
    `thresholds` holds the minimum squared distance between a point and c at which each neighbour must be checked.
    `ladder` holds the centroid indices sorted along `axis`, the dimension with the highest variance, and is used to
    pick each point's initial centroid.
    """

    centroids: np.ndarray
    neighbours: np.ndarray
    thresholds: np.ndarray
    axis: int
    ladder: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "Orchard":
        thresholds = np.stack(
            [-(-_squared_distances(centroids, centroid) // 4) for centroid in centroids]
        )
        np.fill_diagonal(thresholds, _MAX_DISTANCE)
        neighbours = np.argsort(thresholds, axis=1, kind="stable").astype(np.int32)
        axis = int(centroids.var(axis=0).argmax())
        return cls(
            centroids,
            neighbours,
            np.sort(thresholds, axis=1),
            axis,
            np.argsort(centroids[:, axis]),
        )

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Find each point's nearest centroid with a vectorized search. Ties go to the lowest centroid index."""
        axis_values = self.centroids[self.ladder, self.axis]
        best = self.ladder[
            np.searchsorted(
                (axis_values[:-1] + axis_values[1:]) // 2, points[:, self.axis]
            )
        ]
        distances = _squared_distances(points, self.centroids[best])
        active_idx = np.arange(len(points))
        cursors = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[active_idx, best] = True
        while True:
            active_idx = active_idx[
                self.thresholds[best[active_idx], cursors[active_idx]]
                <= distances[active_idx]
            ]
            if not len(active_idx):
                return NearestCentroids(best, distances, int(visited.sum()))
            candidates = self.neighbours[best[active_idx], cursors[active_idx]]
            cursors[active_idx] += 1
            unvisited = ~visited[active_idx, candidates]
            eval_idx = active_idx[unvisited]
            candidates = candidates[unvisited]
            visited[eval_idx, candidates] = True
            new_dists = _squared_distances(points[eval_idx], self.centroids[candidates])
            is_better = (new_dists < distances[eval_idx]) | (
                (new_dists == distances[eval_idx]) & (candidates < best[eval_idx])
            )
            update_idx = eval_idx[is_better]
            best[update_idx], distances[update_idx], cursors[update_idx] = (
                candidates[is_better],
                new_dists[is_better],
                0,
            )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)
