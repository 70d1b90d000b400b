from datetime import date

import numpy as np
import pandas as pd
import pytest

from metricmill.functions.dates import HOUR
from metricmill.operators import series
from metricmill.operators.bands import SigmaRule, with_bands
from metricmill.operators.forecast import with_forecast
from tests.support import at, collect_sorted_rows


@pytest.fixture
def banded(frame):
    def compute_bands(values, **options) -> pd.DataFrame:
        df = frame(
            [("s", t, int(v)) for t, v in enumerate(values)],
            "key string, t int, v long",
        )
        return with_bands(df, ["key"], "t", "v", **options).toPandas().sort_values("t")

    return compute_bands


def test_spike_outside_band_triggers_alert(banded):
    bands = banded([10, 12, 11, 13, 12, 11, 12, 13, 11, 40])
    last = bands.iloc[-1]
    assert (last.lower_bound, last.upper_bound) == (9.14, 14.51)
    assert last.drop_ratio == pytest.approx(1 - 40 / 11)
    assert bands.is_alert.tolist() == [False] * 9 + [True]
    assert bands.upper_bound.isna().tolist() == [True] * 6 + [False] * 4


def test_value_equal_to_bound_does_not_trigger_alert(banded):
    assert banded([5] * 7 + [6]).is_alert.tolist() == [False] * 7 + [True]


@pytest.mark.parametrize("periods", [4, 5, 6])
def test_centered_bands_match_reference(banded, periods):
    values = np.random.default_rng(periods).poisson(30, 60)
    trailing_windows = {t: values[t - periods : t] for t in range(periods, len(values))}
    raw_bounds = {
        t: window.mean().round(1) + 2 * window.std(ddof=1).round(2)
        for t, window in trailing_windows.items()
    }
    centered_windows = (
        range(t - periods // 2, t - periods // 2 + periods) for t in range(len(values))
    )
    expected = [
        np.mean([raw_bounds[t] for t in window if t in raw_bounds] or [np.nan])
        for window in centered_windows
    ]
    bands = banded(values, rule=SigmaRule(periods, 2), centered=True)
    np.testing.assert_allclose(bands.upper_bound, expected, atol=5.1e-5)


def test_default_bands_have_no_lookahead(banded):
    values = np.random.default_rng(1).poisson(30, 30).tolist()
    prefix_bands = banded(values[:20])
    full_bands = banded(values)
    pd.testing.assert_frame_equal(prefix_bands, full_bands.head(20))


def test_fill_gaps_covers_global_time_range(frame):
    hours = [at(f"2024-03-10 0{hour}:00") for hour in (1, 2, 3)]
    rows = [("a", hours[1], 4), (None, hours[0], 9), ("x", hours[2], 9)]
    counts = frame(rows, "k string, t timestamp_ntz, n long")
    filled = series.fill_gaps(counts, "t", HOUR, {"k": ["a", "b"]})
    assert collect_sorted_rows(filled) == [
        (key, hour, 4 if (key, hour) == ("a", hours[1]) else 0)
        for key in "ab"
        for hour in hours
    ]


def test_period_changes_lag_by_calendar_days_not_rows(frame):
    values = {1: 10.0, 2: 0.0, 3: 5.0, 8: 15.0, 9: 30.0}
    rows = [("m", date(2024, 1, day), value) for day, value in values.items()]
    changes = series.add_period_changes(
        frame(rows, "k string, day date, v double"), ["k"], "day", "v"
    )
    assert [row[1:] for row in collect_sorted_rows(changes, "day", "dod", "wow")] == [
        (None, None),
        (-1, None),
        (None, None),
        (None, 0.5),
        (1, None),
    ]


@pytest.mark.parametrize("burst", [0, 10**7])
def test_forecast_extrapolates_trend_with_daily_and_weekly_seasonality(frame, burst):
    hours = pd.date_range("2024-01-01", periods=11 * 168, freq="h")
    days = np.arange(len(hours)) // 24
    expected = (
        1000 * 1.01**days * np.where(hours.weekday < 5, 1, 1.3) * (1 + hours.hour / 12)
    )
    is_future = hours >= "2024-03-11"
    observed = np.where(is_future, 0, expected) + burst * (hours == "2024-02-27 09:00")
    rows = [("k", hour, value) for hour, value in zip(hours, observed, strict=True)]
    df = frame(rows, "k string, t timestamp_ntz, v double")
    forecast = (
        with_forecast(df, ["k"], "t", "v", date(2024, 3, 11))
        .toPandas()
        .sort_values("t")
    )
    np.testing.assert_allclose(
        forecast.forecast[is_future], expected[is_future], rtol=0.03
    )
