"""The 13 daily metrics and their day-over-day and week-over-week changes.

Events are pre-aggregated to one row per user and day, which turns each distinct count into a
conditional count. All metrics then share one shuffle of user-days, and partial aggregation
before the shuffle limits skew from users with many events.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio
from metricmill.functions.dates import DAY, WEEK
from metricmill.operators.reshape import fill_missing_keys, melt
from metricmill.operators.series import fill_gaps, add_period_changes
from metricmill.plans import events

# Eight days cover yesterday and its week-over-week baseline.
REPORT_DAYS = 8
# A user is new for a source on their first day with it within this lookback window.
NEW_USER_LOOKBACK_DAYS = 90

NEW_USER_METRICS = ("new_users", "new_ads", "new_organic")
METRICS = (
    "dau",
    "dau_ios",
    "dau_android",
    *NEW_USER_METRICS,
    "feed_dau",
    "views",
    "likes",
    "ctr",
    "messenger_dau",
    "messages",
    "messages_per_user",
)
RATIO_METRICS = ("ctr", "messages_per_user")
COUNT_METRICS = tuple(metric for metric in METRICS if metric not in RATIO_METRICS)
SEGMENT_METRICS = ("dau", "views", "likes", "ctr", "messages", "messages_per_user")


def aggregate_user_days(
    activity: DataFrame, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Count events per user and day. Anonymous events produce a row of zeros for their day."""
    return activity.groupBy("event_date", "user_id", *segment_cols).agg(
        events.count_where(F.col("os") == events.IOS).alias("ios_rows"),
        events.count_where(F.col("os") == events.ANDROID).alias("android_rows"),
        events.count_where(F.col("in_feed")).alias("feed_rows"),
        *events.count_views_and_likes(),
        events.count_where(~F.col("in_feed")).alias("messages"),
    )


def compute_daily_usage(
    activity: DataFrame, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics except new-user counts for each day that has events."""
    by_date = aggregate_user_days(activity, segment_cols).groupBy(
        "event_date", *segment_cols
    )
    messages_per_user = ratio("messages", "messenger_dau").alias("messages_per_user")
    return by_date.agg(
        F.count("user_id").alias("dau"),
        F.count_if(F.col("ios_rows") > 0).alias("dau_ios"),
        F.count_if(F.col("android_rows") > 0).alias("dau_android"),
        F.count_if(F.col("feed_rows") > 0).alias("feed_dau"),
        F.count_if(F.col("messages") > 0).alias("messenger_dau"),
        *(F.sum(name).alias(name) for name in ("views", "likes", "messages")),
    ).select("*", events.click_through_rate(), messages_per_user)


def _count_new_users(first_visits: DataFrame) -> DataFrame:
    """Count daily new users, given one row per user, source and date on which they are new."""
    return first_visits.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("new_users"),
        F.count_if(F.col("source") == events.ADS).alias("new_ads"),
        F.count_if(F.col("source") == events.ORGANIC).alias("new_organic"),
    )


def compute_daily_new_users(
    activity: DataFrame, today: date, lookback_days: int = NEW_USER_LOOKBACK_DAYS
) -> DataFrame:
    """Count new users per report day, using the ``lookback_days`` before today as history.

    A user is new once per source, so an organic user who returns through an ad counts again.
    """
    first_visits = (
        events.filter_known_users(
            events.filter_trailing_days(activity, today, lookback_days)
        )
        .groupBy("user_id", "source")
        .agg(F.min("event_date").alias("event_date"))
    )
    return _count_new_users(
        first_visits.filter(F.col("event_date") >= today - REPORT_DAYS * DAY)
    )


def compute_new_user_history(activity: DataFrame) -> DataFrame:
    """Count daily new users over the full history, using a 90-day window ending on each day.

    Visits are grouped into fixed 90-day buckets. Visits in a bucket are less than 90 days apart,
    so only the first can be new, and that depends only on the previous bucket's last visit.
    """
    date_bucket = F.floor(F.unix_date("event_date") / NEW_USER_LOOKBACK_DAYS)
    bucketed_visits = (
        events.filter_known_users(activity)
        .groupBy("user_id", "source", date_bucket)
        .agg(
            F.min("event_date").alias("event_date"),
            F.max("event_date").alias("last_visit"),
        )
    )
    user_source_window = Window.partitionBy("user_id", "source").orderBy("event_date")
    gap_days = F.datediff("event_date", F.lag("last_visit").over(user_source_window))
    is_new = F.coalesce(gap_days >= NEW_USER_LOOKBACK_DAYS, F.lit(True))
    return _count_new_users(
        bucketed_visits.withColumn("is_new", is_new).filter("is_new")
    )


def compute_report_metrics(
    activity: DataFrame, today: date, lookback_days: int = NEW_USER_LOOKBACK_DAYS
) -> DataFrame:
    """Compute all metrics for the eight days before today, zero-filling missing counts."""
    usage = compute_daily_usage(
        events.filter_trailing_days(activity, today, REPORT_DAYS)
    )
    daily_metrics = usage.join(
        compute_daily_new_users(activity, today, lookback_days), "event_date", "left"
    )
    report_dates = [today - days_ago * DAY for days_ago in range(REPORT_DAYS, 0, -1)]
    return fill_missing_keys(
        daily_metrics, {"event_date": report_dates}, zero=COUNT_METRICS
    )


def compute_metric_history(activity: DataFrame) -> DataFrame:
    """Compute all metrics for every historical date, as the next morning's report would."""
    usage = compute_daily_usage(events.filter_known_users(activity))
    daily_metrics = usage.join(compute_new_user_history(activity), "event_date", "left")
    return fill_gaps(daily_metrics, "event_date", DAY, zero=COUNT_METRICS)


def compute_metric_changes(
    daily_metrics: DataFrame,
    metrics: Sequence[str] = METRICS,
    segment_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per day and ``metric``, with ``metric_value``, ``dod`` and ``wow``."""
    series = melt(
        daily_metrics, metrics, [*segment_cols, "event_date"]
    ).withColumnsRenamed({"measure": "metric", "value": "metric_value"})
    return add_period_changes(
        series, [*segment_cols, "metric"], "event_date", "metric_value"
    )


def filter_to_yesterday(changes: DataFrame, today: date) -> DataFrame:
    """Filter the output of :func:`compute_metric_changes` to yesterday and drop the date."""
    return changes.filter(F.col("event_date") == today - DAY).drop("event_date")


def compute_segment_changes(activity: DataFrame, today: date) -> DataFrame:
    """Compute yesterday's metrics and changes by platform and source, including empty segments."""
    segments = {"os": events.PLATFORMS, "source": events.SOURCES}
    expected_keys = {
        **segments,
        "event_date": [today - DAY, today - 2 * DAY, today - DAY - WEEK],
    }
    filtered_activity = events.filter_known_users(
        events.filter_trailing_days(activity, today, REPORT_DAYS)
    )
    for column, values in expected_keys.items():
        filtered_activity = filtered_activity.filter(F.col(column).isin(*values))
    count_metrics = [metric for metric in SEGMENT_METRICS if metric in COUNT_METRICS]
    daily_metrics = fill_missing_keys(
        compute_daily_usage(filtered_activity, list(segments)),
        expected_keys,
        zero=count_metrics,
    )
    return filter_to_yesterday(
        compute_metric_changes(daily_metrics, SEGMENT_METRICS, list(segments)), today
    )
