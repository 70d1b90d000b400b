"""Naive reference implementations for testing algorithms that cannot be expressed in SQL."""

import math
from statistics import NormalDist

import numpy as np


def _loess_estimate(values: np.ndarray, x: int, span: int) -> float:
    """Estimate the value at ``x`` by local linear regression with tricube weights."""
    neighbors = np.argsort(np.abs(np.arange(len(values)) - x), kind="stable")[:span]
    distance = np.abs(neighbors - x)
    bandwidth = distance.max() + max(span - len(values), 0) // 2
    weights = (1 - (distance / bandwidth) ** 3) ** 3
    return np.polyfit(neighbors - x, values[neighbors], 1, w=np.sqrt(weights))[1]


def reference_stl(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return STL trend and seasonal components (period 24; spans 7, 47 and 25; five iterations)."""
    n, trend = len(values), np.zeros(len(values))
    for _ in range(5):
        detrended = values - trend
        cycles = [
            _loess_estimate(detrended[t % 24 :: 24], t // 24, 7)
            for t in range(-24, n + 24)
        ]
        smoothed = cycles
        for window in (24, 24, 3):
            smoothed = [
                np.mean(smoothed[t : t + window])
                for t in range(len(smoothed) - window + 1)
            ]
        low_pass = [_loess_estimate(np.array(smoothed), t, 25) for t in range(n)]
        seasonal = np.array(cycles[24:-24]) - low_pass
        trend = np.array([_loess_estimate(values - seasonal, t, 47) for t in range(n)])
    return trend, seasonal


def reference_shapiro_w(values: np.ndarray) -> float:
    """Return Shapiro-Wilk W: the squared correlation of sorted values and the full weight vector."""
    n, u = len(values), 1 / math.sqrt(len(values))
    scores = np.array(
        [NormalDist().inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)]
    )
    weights = scores / np.linalg.norm(scores)
    # Published polynomial corrections for the outermost weights, highest degree first.
    corrections = [
        np.polyval([-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], u),
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u),
    ][: (n > 3) + (n > 5)]
    for index, correction in enumerate(corrections):
        weights[index] -= correction
        weights[-1 - index] += correction
    inner = slice(len(corrections), n - len(corrections))
    inner_sum_squares = 1 - 2 * np.sum(weights[: len(corrections)] ** 2)
    weights[inner] *= math.sqrt(inner_sum_squares) / np.linalg.norm(weights[inner])
    return np.corrcoef(weights, np.sort(values))[0, 1] ** 2


def reference_bootstrap(
    sample_a, sample_b, statistic, num_replicates: int
) -> np.ndarray:
    """Resample both inputs and return the statistic of their differences for each replicate."""
    rng = np.random.default_rng(0)
    shape = (num_replicates, max(len(sample_a), len(sample_b)))
    return statistic(rng.choice(sample_a, shape) - rng.choice(sample_b, shape), axis=1)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def assign_nearest_centroid(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    return cluster_ids[((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)]


def best_kmeans_inertia(points: np.ndarray, k: int, starts: int = 40) -> float:
    """Return the lowest inertia of standard k-means over ``starts`` random initializations."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(starts):
        initial_centroids = rng.choice(points, k, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(40):
            labels = assign_nearest_centroid(points, labels)
        best_inertia = min(best_inertia, within_cluster_sum_of_squares(points, labels))
    return best_inertia
