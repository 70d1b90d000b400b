"""Read-only drill-down queries that expose the KPI report's intermediate results for validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.series import lag_by_days, add_period_changes
from metricmill.plans.defaults import TODAY
from metricmill.plans.events import SOURCES, filter_known_users, read_activity
from metricmill.plans.kpi import daily, report
from metricmill.plans.kpi.queries import recent_activity


def kpi_changes(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return yesterday's 13 metrics with their day-over-day and week-over-week changes."""
    daily_metrics = daily.compute_report_metrics(read_activity(spark, data_dir), today)
    return daily.filter_to_yesterday(daily.compute_metric_changes(daily_metrics), today)


def report_preview(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build the report message without posting it."""
    lines = report.with_report_line(kpi_changes(spark, data_dir, today))
    return report.compose_message(lines, today)


def report_charts(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the data points for the report's charts."""
    daily_metrics = daily.compute_report_metrics(read_activity(spark, data_dir), today)
    return report.chart_series(daily.compute_metric_changes(daily_metrics))


def past_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted report line for every metric and historical date."""
    history = daily.compute_metric_changes(
        daily.compute_metric_history(read_activity(spark, data_dir))
    )
    return report.with_report_line(history).select(
        "event_date", "metric", "report_line"
    )


def platform_visits(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the distinct (date, user, platform) rows underlying the DAU counts."""
    visits = filter_known_users(recent_activity(spark, data_dir, today))
    return visits.select("event_date", "user_id", "os").distinct()


def user_activity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last active date."""
    by_user = filter_known_users(read_activity(spark, data_dir)).groupBy("user_id")
    return by_user.agg(
        F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day")
    )


def monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of active users in each calendar month."""
    by_month = read_activity(spark, data_dir).groupBy(
        F.trunc("event_date", "month").alias("month")
    )
    return by_month.agg(F.count_distinct("user_id").alias("users"))


def weekly_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users by source and week (Monday start); a user can count in both sources."""
    return (
        filter_known_users(read_activity(spark, data_dir))
        .groupBy(F.trunc("event_date", "week").alias("week"), "user_id")
        .agg(
            *(F.bool_or(F.col("source") == source).alias(source) for source in SOURCES)
        )
        .groupBy("week")
        .agg(*(F.count_if(source).alias(f"users_{source}") for source in SOURCES))
    )


def event_counts_by_arrival_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by event date and received date to show late data that a report missed."""
    received_date = F.to_date("received_at").alias("received_date")
    by_dates = read_activity(spark, data_dir).groupBy("event_date", received_date)
    return by_dates.agg(F.count("*").alias("events"))


def reports_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date with late-arriving events and the three report dates that depend on it."""
    return (
        event_counts_by_arrival_date(spark, data_dir)
        .filter(F.col("received_date") > F.col("event_date"))
        .groupBy("event_date")
        .agg(F.sum("events").alias("late_events"))
        .withColumns(
            {
                "reported_on": F.date_add("event_date", 1),
                "dod_base_on": F.date_add("event_date", 2),
                "wow_base_on": F.date_add("event_date", daily.REPORT_DAYS),
            }
        )
    )


def daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click-through rate and messages per sender for every day with events."""
    usage = daily.compute_daily_usage(read_activity(spark, data_dir))
    return usage.select("event_date", *daily.RATIO_METRICS)


def _count_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    by_product_date = read_activity(spark, data_dir).groupBy("in_feed", "event_date")
    return by_product_date.agg(F.count("*").alias("events"))


def traffic_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts per product with the counts from one and seven days earlier."""
    return _count_daily_events(spark, data_dir).withColumns(
        {
            "day_before": lag_by_days("events", 1, ["in_feed"], "event_date"),
            "week_before": lag_by_days("events", 7, ["in_feed"], "event_date"),
        }
    )


def traffic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts and changes per product, to tell logging gaps from real shifts."""
    return add_period_changes(
        _count_daily_events(spark, data_dir), ["in_feed"], "event_date", "events"
    )
