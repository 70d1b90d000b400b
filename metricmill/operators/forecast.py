"""Forecasts of hourly counts as growth trend x weekday level x hour-of-day factor."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio

# Half-life of the exponential decay weights used to estimate the level.
HALF_LIFE_DAYS = 21
# Half-life for slowly changing estimates: the growth rate and the hourly spike threshold.
SLOW_HALF_LIFE_DAYS = 90
# Daily growth or decline is clamped to this rate; more is treated as noise from a short history.
MAX_DAILY_GROWTH = 0.03
# Growth is not compounded over more days than this, which keeps it finite for any history.
MAX_GROWTH_DAYS = 365


def with_forecast(
    df: DataFrame, keys: Sequence[str], time: str, value: str, origin: date
) -> DataFrame:
    """Add a ``forecast`` to hourly series of whole days, fitted only on data before ``origin``.

    Each weekday has its own level, a detrended, recency-weighted mean, and daily totals are split
    by the historical hourly profile. Spikes are capped first and all estimates average over weeks,
    so isolated incidents have little effect. Days with no activity, such as those before launch,
    are excluded from the fit. The forecast is 0 for a series with no history.
    """

    def window_by(*extra_keys: Column) -> WindowSpec:
        return Window.partitionBy(*keys, *extra_keys)

    day = F.col("_day")
    observed = F.col("_seen")
    trend = F.col("_trend")
    is_history = F.col("_is_history")
    clamped_day = F.greatest(day, F.lit(-MAX_GROWTH_DAYS))
    hour_window = window_by(F.hour(time))
    weekday_window = window_by(F.dayofweek(time))
    history = (
        df.repartition(*keys)
        .withColumn("_day", F.datediff(F.to_date(time), F.lit(origin)))
        .withColumn("_is_history", (day < 0) & (F.sum(value).over(window_by(day)) > 0))
        .withColumn(
            "_age",
            F.when(is_history, F.max(F.when(is_history, day)).over(window_by()) - day),
        )
        .withColumn("_seen", _cap_spikes(F.when(is_history, F.col(value)), hour_window))
        .withColumn("_day_total", F.sum(observed).over(window_by(day)))
        .withColumn(
            "_trend",
            F.exp(_daily_growth(F.col("_day_total"), window_by()) * clamped_day),
        )
    )

    def level(window: WindowSpec) -> Column:
        weight = _recency_weight(HALF_LIFE_DAYS)
        return ratio(
            F.sum(weight * observed).over(window), F.sum(weight * trend).over(window)
        )

    hour_factor = ratio(
        F.avg(observed).over(hour_window), F.avg(observed).over(window_by())
    )
    forecast = F.zeroifnull(
        trend * F.coalesce(level(weekday_window), level(window_by())) * hour_factor
    )
    # Round so that reruns match exactly, regardless of Spark's floating-point summation order.
    return history.select(*df.columns, F.round(forecast, 6).alias("forecast"))


def _recency_weight(half_life: int) -> Column:
    """Return the exponential decay weight, which is 1 for the latest day of history."""
    return F.pow(0.5, F.col("_age") / half_life)


def _cap_spikes(count: Column, hour_window: WindowSpec) -> Column:
    """Replace counts above ``2 * p90 + 3`` with p90, the hour's recency-weighted 90th percentile."""
    weight = F.zeroifnull(F.round(_recency_weight(SLOW_HALF_LIFE_DAYS) * 1000)).cast(
        "long"
    )
    p90 = F.percentile(count, 0.9, weight).over(hour_window)
    return F.when(count > p90 * 2 + 3, p90).otherwise(count)


def _daily_growth(day_total: Column, series_window: WindowSpec) -> Column:
    """Estimate the slope of the log daily totals, down-weighting old and low-volume days."""
    weight = _recency_weight(SLOW_HALF_LIFE_DAYS) * day_total

    def mean(expr: Column) -> Column:
        return ratio(
            F.sum(weight * expr).over(series_window), F.sum(weight).over(series_window)
        )

    x = -F.col("_age").cast("double")
    y = F.log(day_total)
    slope = F.zeroifnull(
        ratio(mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) ** 2)
    )
    return F.greatest(F.least(slope, F.lit(MAX_DAILY_GROWTH)), F.lit(-MAX_DAILY_GROWTH))
