"""Constants and helpers for the two event tables, shared by the report, alerts and feed study."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio
from metricmill.functions.dates import floor_time, timestamp_literal
from metricmill.operators.reshape import KeyValues, union_by_name
from metricmill.operators.series import fill_gaps
from metricmill.sources.tables import read_table

# Values must match exactly. Anything else, including case or whitespace variants, is "other".
IOS, ANDROID = PLATFORMS = ("iOS", "Android")
ADS, ORGANIC = SOURCES = ("ads", "organic")
VIEW, LIKE = "view", "like"

PLATFORM_KEY_VALUES = {"os": PLATFORMS}
SEGMENT_KEY_VALUES = {
    "metric": ("views", "likes", "messages"),
    "os": PLATFORMS,
    "source": SOURCES,
}


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions")


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed actions and messages as one table."""
    return union_feed_and_messages(
        read_feed(spark, data_dir), read_messages(spark, data_dir)
    )


def union_feed_and_messages(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union feed actions and messages into the activity table, adding an ``in_feed`` flag."""
    return union_by_name(
        add_event_date(events).withColumn("in_feed", F.lit(in_feed))
        for events, in_feed in ((feed, True), (messages, False))
    )


def add_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, unless the table already has it as a partition column."""
    return (
        events if "event_date" in events.columns else events.select("*", event_date())
    )


def filter_known_users(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id``."""
    return events.filter(F.col("user_id").isNotNull())


def filter_time_range(events: DataFrame, start: date, end: date) -> DataFrame:
    """Keep events from ``start`` (inclusive) to ``end`` (exclusive).

    The filter is pushed down to the scan, and also prunes any ``event_date`` partitions.
    """
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    if "event_date" in events.columns:
        last_ts = end_ts - F.lit(timedelta(microseconds=1))
        events = events.filter(
            F.col("event_date").between(start_ts.cast("date"), last_ts.cast("date"))
        )
    return events.filter(
        (F.col("event_time") >= start_ts) & (F.col("event_time") < end_ts)
    )


def filter_trailing_days(events: DataFrame, today: date, days: int) -> DataFrame:
    """Keep events from the last ``days`` complete days, excluding ``today``."""
    return filter_time_range(events, today - timedelta(days=days), today)


def event_date() -> Column:
    return F.to_date("event_time").alias("event_date")


def count_where(condition: Column, non_null_col: str = "user_id") -> Column:
    """Return an aggregate counting rows where ``condition`` holds and ``non_null_col`` is not null."""
    return F.count(F.when(condition, F.col(non_null_col)))


def count_views_and_likes(non_null_col: str = "user_id") -> list[Column]:
    """Return the ``views`` and ``likes`` aggregate expressions."""
    return [
        count_where(F.col("action") == VIEW, non_null_col).alias("views"),
        count_where(F.col("action") == LIKE, non_null_col).alias("likes"),
    ]


def click_through_rate() -> Column:
    """Return the ``ctr`` column: likes per view, or null when there are no views."""
    return ratio("likes", "views").alias("ctr")


def build_count_series(
    events: DataFrame,
    key_values: KeyValues,
    time_col: str,
    step: timedelta,
    count_expr: Column,
) -> DataFrame:
    """Aggregate ``count_expr`` per time bucket and key, grouping unlisted key values under null.

    Key values are encoded as their index in ``key_values`` before grouping. This is faster than
    grouping by strings, and bounds the key cardinality regardless of what the columns contain.
    """

    def encode_key(column: str) -> Column:
        matches = (
            F.when(F.col(column) == value, i)
            for i, value in enumerate(key_values[column])
        )
        return F.coalesce(*matches).alias(column)

    grouped = events.groupBy(
        *map(encode_key, key_values), floor_time("event_time", step).alias(time_col)
    )
    decoded_keys = {
        column: F.get(F.lit(list(values)), column)
        for column, values in key_values.items()
    }
    return grouped.agg(count_expr).withColumns(decoded_keys)


def build_segment_series(
    activity: DataFrame, time_col: str, step: timedelta, reach: int | None = None
) -> DataFrame:
    """Count ``actions`` per time bucket, metric, platform and source over the full history.

    All twelve series span the time range of the activity table; see ``fill_gaps`` for ``reach``.
    """
    metric = (
        F.when(~F.col("in_feed"), "messages")
        .when(F.col("action") == VIEW, "views")
        .when(F.col("action") == LIKE, "likes")
    )
    labelled = activity.withColumn("metric", metric)
    count_expr = F.count("user_id").alias("actions")
    counts = build_count_series(
        labelled, SEGMENT_KEY_VALUES, time_col, step, count_expr
    )
    return fill_gaps(counts, time_col, step, SEGMENT_KEY_VALUES, reach=reach)
