"""Drill-down queries for each step of the alert pipeline, from counts to notification."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from metricmill.functions.dates import format_time_of_day
from metricmill.operators.bands import THREE_SIGMA, moving_average, trailing_aggregate
from metricmill.operators.ranking import get_top_n_per_group
from metricmill.plans import events
from metricmill.plans.alerts import monitor
from metricmill.plans.alerts.queries import all_buckets, watched_buckets
from metricmill.plans.defaults import NOW
from metricmill.sources.outbox import post_messages, read_outbox
from metricmill.sources.sinks import OutputFolder

# Date formats for chart axes and headings.
DAY_LABEL_FORMATS = {
    "short_day": "MM-dd",
    "long_day": "MMMM dd, yyyy",
    "heading": "yyyy, MMMM dd",
}


def watched_rows(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the messages in the monitoring window as of ``now``."""
    return monitor.filter_to_monitoring_window(
        events.read_messages(spark, data_dir), now
    )


def feed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per 15-minute bucket, for comparison with message volume."""
    feed = events.read_feed(spark, data_dir)
    return feed.groupBy(monitor.bucket_start()).agg(*events.count_views_and_likes())


def bucket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's counts with date and time labels for charting."""
    day = F.to_date("bucket_start")
    labels = {name: F.date_format(day, fmt) for name, fmt in DAY_LABEL_FORMATS.items()}
    return all_buckets(spark, data_dir).withColumns(
        {"hm": format_time_of_day("bucket_start"), **labels}
    )


def _load_series_with_window_column(
    spark: SparkSession,
    data_dir: str,
    output_col: str,
    window_func: Callable[[WindowSpec], Column],
) -> DataFrame:
    window = Window.partitionBy("metric").orderBy("bucket_start")
    return monitor.unpivot_counts(all_buckets(spark, data_dir)).withColumn(
        output_col, window_func(window)
    )


def previous_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count with the previous one, which an alert's percentage compares it against."""
    return _load_series_with_window_column(
        spark, data_dir, "previous", F.lag("messages").over
    )


def newest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous count per metric, even if the latest bucket is still open."""
    counts = previous_counts(spark, data_dir)
    return get_top_n_per_group(
        counts, ["metric"], [F.desc("bucket_start")], places=1
    ).drop("place")


def trailing_means(
    spark: SparkSession, data_dir: str, periods: int = THREE_SIGMA.periods
) -> DataFrame:
    """Return each count with the trailing mean, which sets the center of its band."""
    return _load_series_with_window_column(
        spark,
        data_dir,
        "mean",
        lambda w: trailing_aggregate(F.avg, "messages", w, periods),
    )


def trailing_deviations(
    spark: SparkSession, data_dir: str, periods: int = THREE_SIGMA.periods
) -> DataFrame:
    """Return each count with the trailing standard deviation, which sets the width of its band."""
    return _load_series_with_window_column(
        spark,
        data_dir,
        "std",
        lambda w: trailing_aggregate(F.std, "messages", w, periods),
    )


def smoothed_counts(
    spark: SparkSession, data_dir: str, periods: int = THREE_SIGMA.periods
) -> DataFrame:
    """Return each count with its centered moving average, the smoothing used for chart bounds."""
    messages = F.col("messages")
    return _load_series_with_window_column(
        spark,
        data_dir,
        "smoothed",
        lambda w: moving_average(messages, w, periods, centered=True),
    )


def band_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded rolling mean and standard deviation used for each historical band."""
    bands = monitor.compute_message_bands(all_buckets(spark, data_dir))
    return bands.select("metric", "bucket_start", "rolling_mean", "rolling_std")


def alert_dry_run(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return each metric's alert status as of ``now``, without writing or posting anything."""
    return monitor.get_latest_alert_status(
        monitor.compute_message_bands(watched_buckets(spark, data_dir, now))
    )


def past_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox message for each historical alert."""
    bands = monitor.compute_message_bands(all_buckets(spark, data_dir))
    return monitor.build_outbox_messages(bands.filter("is_alert"))


def replay_to_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post all historical alerts with kind ``replay`` to test a relay, and return the outbox."""
    output = OutputFolder.at(spark, output_dir)
    post_messages(
        output, past_alert_messages(spark, data_dir), kind="replay", run="history"
    )
    return read_outbox(output)
