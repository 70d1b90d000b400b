"""Detect anomalies the message alert misses: outages, per-post outliers and seasonal deviations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.dates import HOUR, QUARTER_HOUR, floor_time
from metricmill.operators.bands import THREE_SIGMA, SigmaRule, with_bands
from metricmill.operators.series import fill_gaps
from metricmill.operators.stl import decompose
from metricmill.plans import events

# A residual standard deviation below this is floating-point noise from a perfect fit.
_SPREAD_TOLERANCE = 1e-6


def detect_segment_anomalies(
    activity: DataFrame, rule: SigmaRule = THREE_SIGMA
) -> DataFrame:
    """Return anomalous 15-minute buckets per metric, platform and source, zero-filling gaps."""
    keys = list(events.SEGMENT_KEY_VALUES)
    # A zero preceded only by zeros never alerts, so long gaps need not be filled completely.
    series = events.build_segment_series(
        activity, "bucket_start", QUARTER_HOUR, rule.memory + 1
    )
    direction = F.when(F.col("actions") < F.col("lower_bound"), "drop").otherwise(
        "spike"
    )
    return (
        with_bands(series, keys, "bucket_start", "actions", rule)
        .filter("is_alert")
        .select(
            *series.columns, "lower_bound", "upper_bound", direction.alias("direction")
        )
    )


def detect_post_anomalies(feed: DataFrame, rule: SigmaRule = THREE_SIGMA) -> DataFrame:
    """Return the hours in which a post's view count falls outside its trailing band.

    Each band is computed from the post's earlier hours, skipping those without views.
    """
    hourly_views = (
        feed.dropna(subset=["post_id", "user_id"])
        .filter(F.col("action") == events.VIEW)
        .groupBy("post_id", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("views"))
    )
    return (
        with_bands(hourly_views, ["post_id"], "hour_start", "views", rule)
        .filter("is_alert")
        .select(*hourly_views.columns, "lower_bound", "upper_bound")
    )


def detect_residual_anomalies(messages: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compare hourly message counts per platform with the STL trend plus daily seasonality.

    An hour is flagged if its residual is more than ``sigmas`` standard deviations from the
    series' mean residual.
    """
    count_agg = F.count("user_id").alias("messages")
    counts = events.build_count_series(
        messages, events.PLATFORM_KEY_VALUES, "hour_start", HOUR, count_agg
    )
    series = fill_gaps(counts, "hour_start", HOUR, events.PLATFORM_KEY_VALUES)

    platform_window = Window.partitionBy("os")
    residual_std = F.stddev_pop("residual").over(platform_window)
    deviation = F.abs(F.col("residual") - F.avg("residual").over(platform_window))
    is_alert = (residual_std >= _SPREAD_TOLERANCE) & (deviation > residual_std * sigmas)
    return decompose(series, ["os"], "hour_start", "messages").select(
        *series.columns,
        (F.col("trend") + F.col("seasonal")).alias("expected"),
        F.coalesce(is_alert, F.lit(False)).alias("is_alert"),
    )
