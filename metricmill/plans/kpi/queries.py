"""Daily KPI queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.dates import DAY
from metricmill.operators.fanout import task_count
from metricmill.plans.defaults import TODAY
from metricmill.plans.events import (
    read_activity,
    read_feed,
    read_messages,
    filter_trailing_days,
)
from metricmill.plans.kpi import audience, daily, refresh
from metricmill.sources.sinks import OutputFolder

# An initial load, two daily batches, and a final batch of rows received since midnight.
RECENT_BATCH_CUTOFFS = (TODAY - 2 * DAY, TODAY - DAY, TODAY, None)


def _overwrite_date_partitions(
    df: DataFrame, table: str, output_dir: str | None
) -> DataFrame:
    """Overwrite the date partitions in ``df`` with one file each, assuming few rows per day."""
    output = OutputFolder.at(df.sparkSession, output_dir)
    repartitioned = df.repartition(task_count(output.spark), "event_date")
    return output.replace_partitions(table, repartitioned, "event_date")


def recent_activity(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return feed and messenger events in the eight-day report window."""
    return filter_trailing_days(
        read_activity(spark, data_dir), today, daily.REPORT_DAYS
    )


def dau_by_platform(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return total, iOS and Android daily active users across both products."""
    return daily.compute_daily_usage(recent_activity(spark, data_dir, today)).select(
        "event_date",
        F.col("dau").alias("users"),
        F.col("dau_ios").alias("users_ios"),
        F.col("dau_android").alias("users_android"),
    )


def feed_daily(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return daily feed users, views, likes and click-through rate."""
    usage = daily.compute_daily_usage(
        recent_activity(spark, data_dir, today).filter(F.col("in_feed"))
    )
    return usage.select(
        "event_date", F.col("dau").alias("users"), "views", "likes", "ctr"
    )


def messenger_daily(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily senders, messages and messages per sender."""
    usage = daily.compute_daily_usage(
        recent_activity(spark, data_dir, today).filter(~F.col("in_feed"))
    )
    return usage.select(
        "event_date", F.col("dau").alias("users"), "messages", "messages_per_user"
    )


def new_users_by_source(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily new-user counts: total, ads and organic."""
    return daily.compute_daily_new_users(read_activity(spark, data_dir), today)


def kpi_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill ``kpi_history`` with daily metrics and changes, overwriting matching partitions."""
    history = daily.compute_metric_changes(
        daily.compute_metric_history(read_activity(spark, data_dir))
    )
    return _overwrite_date_partitions(history, "kpi_history", output_dir)


def kpi_changes_by_segment(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return yesterday's metrics and changes per platform and source."""
    return daily.compute_segment_changes(read_activity(spark, data_dir), today)


def kpi_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date | None] = RECENT_BATCH_CUTOFFS,
) -> DataFrame:
    """Merge one batch per cutoff, in order, and return the updated daily metrics table."""
    output = OutputFolder.at(spark, output_dir)
    refresh.catch_up(read_activity(spark, data_dir), cutoffs, output)
    return refresh.read_daily_metrics(output)


def product_overlap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both products."""
    return audience.compute_product_overlap(read_activity(spark, data_dir))


def new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-N retention for each daily cohort of new users."""
    return audience.compute_retention(read_activity(spark, data_dir))


def weekly_user_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of active, first-time, retained, returned and churned users."""
    return audience.compute_weekly_flows(read_activity(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches to ``user_sketches`` and estimate 1-, 7- and 90-day users from them."""
    sketches = audience.build_daily_sketches(read_activity(spark, data_dir))
    return audience.estimate_reach(
        _overwrite_date_partitions(sketches, "user_sketches", output_dir)
    )
