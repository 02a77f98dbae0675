"""The in-memory part of a posting-list index: balanced centroids and a proximity graph for searching them."""

from dataclasses import dataclass

import numpy as np

from scoregap.llm.batches import chunk_by_size


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator, n_iter: int = 8
) -> np.ndarray:
    """Fit centroids of `n_clusters` equal-sized clusters by recursive bisection, keeping neighbours close together."""
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(n_iter):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = (low, n_clusters // 2), (high, n_clusters - n_clusters // 2)
    return np.vstack([fit_balanced_centroids(*half, rng, n_iter) for half in halves])


def _paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances. An epsilon keeps them nonzero so that their ratios are defined."""
    differences = left - right
    return np.sqrt(np.einsum("...d,...d->...", differences, differences) + 1e-12)


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph over centroids, queried by beam search with width `beam`."""

    centroids: np.ndarray
    links: np.ndarray
    beam: int

    @classmethod
    def of(
        cls, centroids: np.ndarray, degree: int = 24, beam: int = 8
    ) -> "CentroidGraph":
        """Link each centroid to its `degree` nearest, and to those at power-of-two offsets to ensure connectivity."""
        count = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        nearest = [
            np.argpartition(
                squared_norms - 2 * centroids[chunk] @ centroids.T,
                min(degree, count - 1),
            )[:, : degree + 1].copy()
            for chunk in chunk_by_size(np.full(count, 4 * count))
        ]
        skip_links = (
            np.arange(count)[:, None] + 2 ** np.arange(count.bit_length())
        ) % count
        return cls(
            centroids, np.hstack([np.vstack(nearest), skip_links]), min(beam, count)
        )

    def search(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Return each point's distances to the centroids, with infinity for those the search did not visit.

        The search expands every centroid that is in the beam or within `ratio` times the minimum distance.
        """
        distances = np.full((len(points), len(self.centroids)), np.inf, np.float32)
        expanded, discovered = np.zeros((2, *distances.shape), bool)
        discovered[:, :: -(-len(self.centroids) // self.beam)] = True
        while (frontier := discovered & np.isinf(distances)).any():
            rows, centroid_ids = np.nonzero(frontier)
            distances[rows, centroid_ids] = _paired_distances(
                points[rows], self.centroids[centroid_ids]
            )
            rows, centroid_ids = np.nonzero(self.near(distances, ratio) & ~expanded)
            expanded[rows, centroid_ids] = True
            discovered[rows[:, None], self.links[centroid_ids]] = True
        return distances

    def near(self, distances: np.ndarray, ratio: float) -> np.ndarray:
        """Return a mask of the centroids among a point's `beam` nearest or within `ratio` times the minimum distance."""
        beam_distances = np.partition(distances, self.beam - 1)[:, : self.beam]
        return (
            distances
            <= np.maximum(beam_distances.min(axis=1) * ratio, beam_distances[:, -1])[
                :, None
            ]
        )

    def homes(
        self, points: np.ndarray, ratio: float, max_replicas: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, posting list) assignments: the nearest list, or up to `max_replicas` for a boundary point.

        Additional lists must be within `ratio` times the minimum distance. A list is skipped if it is four times
        closer to an already selected list than to the point, since a query that probes one also probes the other.
        """
        distances = self.search(points, 1.0)
        list_ids = np.argsort(distances, kind="stable")[:, :max_replicas]
        list_distances = np.take_along_axis(distances, list_ids, axis=1)
        selected = list_distances <= list_distances[:, :1] * ratio
        for rank in range(1, list_ids.shape[1]):
            centroid_distances = _paired_distances(
                self.centroids[list_ids[:, :rank]],
                self.centroids[list_ids[:, rank, None]],
            )
            selected[:, rank] &= ~(
                selected[:, :rank]
                & (4 * centroid_distances < list_distances[:, rank, None])
            ).any(axis=1)
        return np.nonzero(selected)[0], list_ids[selected]
