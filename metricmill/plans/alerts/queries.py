"""Anomaly alert queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.dates import format_time_of_day
from metricmill.plans.alerts import detectors, incidents, monitor, replay
from metricmill.plans.defaults import NOW
from metricmill.plans.events import read_activity, read_feed, read_messages


def all_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-platform message counts for every non-empty 15-minute bucket."""
    return monitor.count_messages_per_bucket(read_messages(spark, data_dir))


def watched_buckets(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return message counts for the closed 15-minute buckets since the start of yesterday."""
    return monitor.count_messages_per_bucket(
        monitor.filter_to_monitoring_window(read_messages(spark, data_dir), now)
    )


def message_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Run the 15-minute alert check and return the alert status of each platform."""
    return monitor.run_alert_check(read_messages(spark, data_dir), now, output_dir)


def message_buckets(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the monitored series with date and time-of-day labels."""
    return watched_buckets(spark, data_dir, now).select(
        "bucket_start",
        F.to_date("bucket_start").alias("event_date"),
        format_time_of_day("bucket_start").alias("hm"),
        *monitor.COUNT_COLUMNS,
    )


def anomaly_bands(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the monitored series with the centered bands shown in the alert chart."""
    bands = monitor.compute_message_bands(
        watched_buckets(spark, data_dir, now), centered=True
    )
    return bands.select(
        "metric",
        "bucket_start",
        "messages",
        "rolling_mean",
        "rolling_std",
        "lower_bound",
        "upper_bound",
    )


def alert_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert rule, evaluating each historical bucket against the preceding ones."""
    bands = monitor.compute_message_bands(all_buckets(spark, data_dir))
    return bands.select(*monitor.BAND_COLUMNS, "is_alert")


def alert_incident_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group historical alerts into incidents, each with its sender count and top sender."""
    return incidents.summarize_incidents(read_messages(spark, data_dir))


def alert_polls_as_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's point-in-time count and alert status, along with the final count."""
    return replay.replay_polls(read_messages(spark, data_dir))


def alert_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = (4, 6, 12),
    sigmas: Sequence[float] = (2, 3, 4),
) -> DataFrame:
    """Return the alert rate for each combination of lookback length and sigma threshold."""
    return replay.run_parameter_sweep(read_messages(spark, data_dir), periods, sigmas)


def outage_aware_segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops and spikes in views, likes and messages per platform and source."""
    return detectors.detect_segment_anomalies(read_activity(spark, data_dir))


def post_view_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each post's hourly views."""
    return detectors.detect_post_anomalies(read_feed(spark, data_dir))


def seasonal_residual_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly messages per platform, flagging deviations from trend and daily seasonality."""
    return detectors.detect_residual_anomalies(read_messages(spark, data_dir))
