import numpy as np
import pandas as pd
import pytest

from metricmill.operators import stl
from tests.brute_force import reference_stl


@pytest.fixture
def decomposed(frame):
    def decompose_series(values) -> pd.DataFrame:
        hours = pd.date_range("2024-03-08", periods=len(values), freq="h")
        df = frame(
            zip(hours, map(float, values), strict=True), "t timestamp_ntz, v double"
        )
        return (
            stl.decompose(df, [], "t", "v")
            .toPandas()
            .sort_values("t", ignore_index=True)
        )

    return decompose_series


def test_recovers_linear_trend_and_daily_seasonality(decomposed):
    hour = np.arange(24 * 12 + 5)
    trend = 100 + 0.3 * hour
    seasonal = 20 * np.sin(2 * np.pi * hour / 24)
    components = decomposed(trend + seasonal)
    np.testing.assert_allclose(components.trend, trend, atol=1e-8)
    np.testing.assert_allclose(components.seasonal, seasonal, atol=1e-8)
    np.testing.assert_allclose(components.residual, 0, atol=1e-8)


@pytest.mark.parametrize("length", [48, 61, 130, 250])
def test_fit_matches_reference_stl(decomposed, length):
    values = np.random.default_rng(length).poisson(20, length)
    trend, seasonal = reference_stl(values)
    components = decomposed(values)
    np.testing.assert_allclose(components.trend, trend, atol=1e-8)
    np.testing.assert_allclose(components.seasonal, seasonal, atol=1e-8)


def test_blockwise_fit_matches_full_series_fit(decomposed, monkeypatch):
    values = np.random.default_rng(0).lognormal(5, 2, 3000)
    expected = decomposed(values)
    monkeypatch.setattr(stl, "POINTS_PER_BLOCK", 499)
    pd.testing.assert_frame_equal(decomposed(values), expected, rtol=0, atol=1e-9)


def test_components_are_null_with_fewer_than_two_periods(decomposed):
    components = decomposed(range(47))
    assert len(components) == 47
    assert components[["trend", "seasonal", "residual"]].isna().all(axis=None)
