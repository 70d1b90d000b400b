"""Hourly activity: aggregation, seasonal decomposition and forecasting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.dates import HOUR, WEEK, floor_time, timestamp_literal
from metricmill.operators.forecast import with_forecast
from metricmill.operators.series import fill_gaps
from metricmill.operators.stl import decompose
from metricmill.plans import events


def _hour_start(time_col: str = "event_time") -> Column:
    return floor_time(time_col, HOUR).alias("hour_start")


def _count_actions() -> Column:
    return F.count("action").alias("actions")


def count_actions_per_hour(feed: DataFrame) -> DataFrame:
    """Count ``actions`` of any type per hourly bucket, omitting hours with no rows."""
    return feed.groupBy(_hour_start()).agg(_count_actions())


def count_posts_per_hour(posts: DataFrame) -> DataFrame:
    """Count new ``posts`` per hourly bucket, omitting hours with no new posts."""
    return posts.groupBy(_hour_start("published_at")).agg(F.count("*").alias("posts"))


def aggregate_by_hour_of_day(
    hourly_counts: DataFrame, value_col: str, *, count_silence: bool = False
) -> DataFrame:
    """Compute the sum and mean of an hourly count by hour of day.

    Missing hours are excluded from the mean unless ``count_silence`` is set, which zero-fills them.
    """
    if count_silence:
        hourly_counts = fill_gaps(hourly_counts, "hour_start", HOUR)
    return hourly_counts.groupBy(F.hour("hour_start").alias("hour_of_day")).agg(
        F.count("*").alias("hours_observed"),
        F.sum(value_col).alias(value_col),
        F.avg(value_col).alias(f"mean_{value_col}"),
    )


def decompose_activity(hourly_actions: DataFrame) -> DataFrame:
    """Decompose zero-filled hourly actions into trend, daily seasonality and residual."""
    return decompose(
        fill_gaps(hourly_actions, "hour_start", HOUR), [], "hour_start", "actions"
    )


def segment_parts(activity: DataFrame) -> DataFrame:
    """Decompose hourly actions per metric, platform and source; see :func:`decompose_activity`."""
    series = events.build_segment_series(activity, "hour_start", HOUR)
    return decompose(series, list(events.SEGMENT_KEY_VALUES), "hour_start", "actions")


def compute_component_strengths(components: DataFrame) -> DataFrame:
    """Compute total actions and the standard deviation of each STL component per segment."""
    component_names = ("trend", "seasonal", "residual")
    std_exprs = (F.stddev_pop(name).alias(f"{name}_std") for name in component_names)
    return components.groupBy(*events.SEGMENT_KEY_VALUES).agg(
        F.sum("actions").alias("actions"), *std_exprs
    )


def forecast_week(feed: DataFrame, origin: date) -> DataFrame:
    """Forecast each platform's hourly actions for the week from ``origin``, using earlier data.

    The result includes ``actual`` and the seasonal naive baseline ``week_before`` for comparison.
    """
    end = timestamp_literal(origin + WEEK)
    feed_before_end = feed.filter(F.col("event_time") < end)
    series = fill_gaps(
        events.build_count_series(
            feed_before_end,
            events.PLATFORM_KEY_VALUES,
            "hour_start",
            HOUR,
            _count_actions(),
        ),
        "hour_start",
        HOUR,
        events.PLATFORM_KEY_VALUES,
        start=F.least(F.min("hour_start"), timestamp_literal(origin)),
        end=end - F.lit(HOUR),
        reach=2 * WEEK // HOUR,
    )
    platform_window = Window.partitionBy("os").orderBy("hour_start")
    return (
        with_forecast(series, ["os"], "hour_start", "actions", origin)
        .withColumn(
            "week_before", F.lag("actions", WEEK // HOUR, 0).over(platform_window)
        )
        .filter(F.col("hour_start") >= timestamp_literal(origin))
        .select(
            "os",
            "hour_start",
            F.col("actions").alias("actual"),
            "week_before",
            "forecast",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the naive baseline per platform."""
    mae_exprs = (
        F.avg(F.abs(F.col(prediction_col) - F.col("actual"))).alias(
            f"{prediction_col}_error"
        )
        for prediction_col in ("forecast", "week_before")
    )
    return forecast.groupBy("os").agg(*mae_exprs)
