"""Deterministic k-means for a small number of standardized features.

MLlib's k-means initializes from a sample that depends on the partitioning, so reruns can converge
to different and sometimes poor clusterings. Here Spark first aggregates all rows into a coarse,
fixed-size grid. The best of many restarts on that grid initializes Lloyd's algorithm, which runs
one aggregation over the full table per iteration and usually converges in two or three.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GRID_CELLS = 4096
# Grid extent in standard deviations from the mean; rows outside it go into the boundary cells.
GRID_REACH = 4.0
NUM_RESTARTS = 24
MAX_ITERATIONS = 100
# The fit has converged once another iteration would reassign at most this fraction of the rows.
SETTLED_SHARE = 0.005
# Centers are rounded so that they do not depend on Spark's floating-point summation order.
_CENTER_DIGITS = 12
_SAME_POINT_TOLERANCE = 1e-22


@dataclass(frozen=True)
class Clusters:
    """One row per cluster: the center used for assignment, and its members' mean and count."""

    centers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def _squared_distances(features: Sequence[str], centers: np.ndarray) -> Column:
    def squared_distance(center: np.ndarray) -> Column:
        diffs = (
            F.col(name) - x for name, x in zip(features, center.tolist(), strict=True)
        )
        return sum((diff * diff for diff in diffs), F.lit(0.0))

    return F.array(*map(squared_distance, centers)).cast("array<double>")


def nearest_center(features: Sequence[str], centers: np.ndarray) -> Column:
    """Return the 1-based index of the nearest center, breaking ties by lowest index."""
    distances = _squared_distances(features, centers)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_clusters(df: DataFrame, features: Sequence[str], k: int, seed: int) -> Clusters:
    """Fit ``k`` clusters, or one per distinct point if there are fewer than ``k``.

    ``df`` is scanned once per iteration, so it should be a stored or materialized table. Raises
    ``RuntimeError`` if the fit does not converge.
    """
    cells, weights = _aggregate_to_grid(df, features)
    if not len(cells):
        return Clusters(cells, cells, weights)
    rng = np.random.default_rng(seed)
    fits = (
        _fit_grid(cells, weights, min(k, len(cells)), rng) for _ in range(NUM_RESTARTS)
    )
    centers, _ = min(fits, key=lambda fit: fit[1])

    clusters, _ = _lloyd_step(
        df, features, _fill_missing_centers(df, features, centers, k)
    )
    for _ in range(MAX_ITERATIONS):
        centers = _fill_missing_centers(df, features, clusters.means, k)
        updated, reassigned = _lloyd_step(df, features, centers, clusters.centers)
        if (
            len(updated.sizes) <= len(clusters.sizes)
            and reassigned <= SETTLED_SHARE * weights.sum()
        ):
            return clusters
        clusters = updated
    raise RuntimeError(f"the clusters have not settled after {MAX_ITERATIONS} steps")


def _lloyd_step(
    df: DataFrame,
    features: Sequence[str],
    centers: np.ndarray,
    prev_centers: np.ndarray | None = None,
) -> tuple[Clusters, int]:
    """Run one Lloyd iteration and return the clusters and the number of reassigned rows."""
    cluster = F.col("_cluster")
    prev_cluster = (
        cluster if prev_centers is None else nearest_center(features, prev_centers)
    )
    stats = (
        df.withColumn("_cluster", nearest_center(features, centers))
        .groupBy(cluster)
        .agg(
            F.count("*"),
            F.count_if(cluster != prev_cluster),
            F.array(*map(F.avg, features)),
        )
    )
    labels, sizes, reassigned, means = map(
        np.array, zip(*sorted(stats.collect()), strict=True)
    )
    return Clusters(centers[labels - 1], means.round(_CENTER_DIGITS), sizes), int(
        reassigned.sum()
    )


def _fill_missing_centers(
    df: DataFrame, features: Sequence[str], centers: np.ndarray, k: int
) -> np.ndarray:
    """Fill up to ``k`` centers by repeatedly adding the point farthest from the existing ones."""
    while len(centers) < k:
        min_distance = F.array_min(_squared_distances(features, centers))
        distance, *point = df.agg(F.max(F.struct(min_distance, *features))).first()[0]
        if distance <= _SAME_POINT_TOLERANCE:
            break
        centers = np.vstack([centers, point])
    return centers


def _aggregate_to_grid(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and row count of each non-empty cell (at most ``MAX_GRID_CELLS`` cells)."""
    num_buckets = max(int(MAX_GRID_CELLS ** (1 / len(features)) + 1e-9) - 2, 1)
    bounds = F.lit(-GRID_REACH), F.lit(GRID_REACH)
    cell_keys = [F.width_bucket(name, *bounds, num_buckets) for name in features]
    summary = F.array(*map(F.avg, features), F.count("*")).alias("summary")
    rows = df.groupBy(*cell_keys).agg(summary).select("summary").collect()
    cell_stats = (
        np.array(rows, dtype=float).reshape(-1, len(features) + 1).round(_CENTER_DIGITS)
    )
    cell_stats = cell_stats[np.lexsort(cell_stats.T)]
    return cell_stats[:, :-1], cell_stats[:, -1]


def _fit_grid(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run weighted k-means++ once on the grid; return the centers and sum of squared distances."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)

    centers, sampling_weights = np.empty((0, cells.shape[1])), weights
    while len(centers) < k and sampling_weights.any():
        centers = np.vstack(
            [centers, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centers).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        member_weights = (
            np.eye(len(centers))[squared_distances(centers).argmin(axis=1)].T * weights
        )
        member_weights = member_weights[member_weights.any(axis=1)]
        means = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(means, centers):
            break
        centers = means
    return centers, float(weights @ squared_distances(centers).min(axis=1))
