"""Reproducible k-means centroid initialisation from a bounded summary of the points."""

import numpy as np

_NUM_RESTARTS = 16
_MAX_ITERATIONS = 50


def init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return up to ``k`` centroids from the lowest-cost of several weighted k-means++ runs."""
    rng = np.random.default_rng(seed)
    runs = (_weighted_k_means(points, weights, k, rng) for _ in range(_NUM_RESTARTS))
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    labels = None
    for _ in range(_MAX_ITERATIONS):
        previous_labels = labels
        labels = squared_distances(centroids).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for cluster in np.unique(labels):
            members = labels == cluster
            centroids[cluster] = np.average(
                points[members], axis=0, weights=weights[members]
            )
    return weights @ squared_distances(centroids).min(axis=1), centroids
