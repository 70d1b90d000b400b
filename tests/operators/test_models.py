from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.operators import clustering
from metricmill.operators.regression import fit_least_squares
from tests.brute_force import (
    best_kmeans_inertia,
    assign_nearest_centroid,
    within_cluster_sum_of_squares,
)

FEATURES = ["x", "y", "z"]


@pytest.fixture
def points_frame(frame):
    return lambda points: frame(
        map(tuple, points.tolist()), "x double, y double, z double"
    )


@pytest.fixture
def labels_of(points_frame):
    def fit_predict(points: np.ndarray) -> np.ndarray:
        df = points_frame(points)
        model = clustering.fit_clusters(df, FEATURES, k=4, seed=1)
        return np.ravel(
            df.select(clustering.nearest_center(FEATURES, model.centers)).collect()
        )

    return fit_predict


@pytest.mark.parametrize("second", ["independent", "collinear", "constant"])
def test_fitted_values_match_numpy_lstsq(points_frame, second):
    x, independent_feature, noise = np.random.default_rng(0).normal(size=(3, 200))
    y = {
        "independent": independent_feature,
        "collinear": 3 * x + 1,
        "constant": np.full(200, 0.1),
    }[second]
    z = 2 + x - y + noise
    df = points_frame(np.column_stack([x, y, z]))
    predictors = {"x": F.col("x"), "y": F.col("y")}

    model = fit_least_squares(df.repartition(3), F.col("z"), predictors)

    design_matrix = np.column_stack([np.ones(200), x, y])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, z)[0]
    np.testing.assert_allclose(
        np.ravel(df.select(model.predict(predictors)).collect()), expected
    )
    assert model.r_squared == pytest.approx(expected.var() / z.var())


def test_kmeans_finds_global_optimum_for_small_input(labels_of):
    points = np.random.default_rng(1).normal(size=(7, 3))
    assignments = (np.array((0, *rest)) for rest in product(range(4), repeat=6))
    min_inertia = min(
        within_cluster_sum_of_squares(points, assignment) for assignment in assignments
    )
    assert within_cluster_sum_of_squares(points, labels_of(points)) == pytest.approx(
        min_inertia
    )


def test_grid_initialization_converges_to_near_optimal_inertia(labels_of):
    points = np.random.default_rng(2).lognormal(0, 0.6, size=(5000, 3))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = labels_of(points)
    assert within_cluster_sum_of_squares(points, labels) <= 1.01 * best_kmeans_inertia(
        points, 4, starts=8
    )
    assert (
        np.mean(assign_nearest_centroid(points, labels) == labels)
        >= 1 - clustering.SETTLED_SHARE
    )


def test_no_empty_clusters_when_grid_has_too_few_cells(labels_of, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_GRID_CELLS", 27)
    points = np.repeat([[0.1, 0, 0], [0.2, 0, 0], [0.4, 0, 0], [0.8, 0, 0]], 10, axis=0)
    labels = labels_of(points)
    assert len(set(labels)) == 4
    assert within_cluster_sum_of_squares(points, labels) == pytest.approx(0)


def test_cluster_count_is_capped_by_distinct_points(labels_of):
    labels = labels_of(np.array([[1 / 3, 0, 0]] * 5 + [[2 / 3, 0, 0]] * 2))
    assert sorted(np.bincount(labels)[1:]) == [2, 5]


def test_kmeans_raises_on_non_convergence(frame, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(clustering, "SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.fit_clusters(frame([(0.0,), (1.0,)], "x double"), ["x"], 2, seed=1)
