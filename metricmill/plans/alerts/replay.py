"""Backtesting for the alert rule: point-in-time replay and parameter sweeps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio
from metricmill.functions.dates import DAY, QUARTER_HOUR
from metricmill.operators.bands import THREE_SIGMA, SigmaRule, with_bands
from metricmill.operators.fanout import task_count
from metricmill.operators.reshape import (
    fill_missing_keys,
    cross_join_keys,
    union_with_tag,
)
from metricmill.plans.alerts import monitor
from metricmill.sources.scratch import materialize

# A poll looks back to the start of yesterday, so rows delayed by more polls are never read.
_POLLS_PER_BUCKET = 2 * DAY // QUARTER_HOUR
# Each poll has its own series. Including the day in the key lets all steps reuse one partitioning.
_POLL_SERIES_KEYS = ("poll_day", "metric", "poll_time")


def _count_arrivals(messages: DataFrame) -> DataFrame:
    """Count messages per metric, bucket and ``first_poll``.

    ``first_poll`` is the first poll at which the bucket has closed and the rows have arrived.
    """
    lag_seconds = (F.col("received_at") - F.col("bucket_start")).cast("long")
    missed_polls = F.greatest(
        F.floor(lag_seconds / QUARTER_HOUR.total_seconds()), F.lit(0)
    )
    delay = F.lit(QUARTER_HOUR) * (F.least(missed_polls, F.lit(_POLLS_PER_BUCKET)) + 1)
    return monitor.unpivot_counts(
        messages.select("*", monitor.bucket_start())
        .groupBy("bucket_start", (F.col("bucket_start") + delay).alias("first_poll"))
        .agg(*monitor.build_platform_count_aggs())
    )


def _build_point_in_time_series(arrivals: DataFrame, rule: SigmaRule) -> DataFrame:
    """Return the buckets needed to evaluate each poll, with their counts as of ``poll_time``.

    A poll is reported if the bucket that just closed already has a row, and that bucket is also
    visible to every later poll. A bucket therefore leaves the lookback window after
    ``rule.memory`` more reported polls, so it is replicated only to those polls rather than to
    every poll that can read it.
    """
    bucket_end = F.col("bucket_start") + F.lit(QUARTER_HOUR)
    day = F.to_date("bucket_start")
    by_poll_day = arrivals.withColumn(
        "poll_day", F.explode(F.array(day, F.date_add(day, 1)))
    )
    is_reported = (F.col("first_poll") == bucket_end) & (
        F.to_date(bucket_end) == F.col("poll_day")
    )
    desc_window = Window.partitionBy("poll_day", "metric").orderBy(
        F.desc("bucket_start")
    )
    later_polls = F.collect_list(F.when(is_reported, bucket_end)).over(desc_window)
    visible_count = F.when(F.col("first_poll") <= F.col("poll_time"), F.col("messages"))
    return (
        by_poll_day.repartition(task_count(arrivals.sparkSession), "poll_day")
        .withColumn("polls", F.slice(F.reverse(later_polls), 1, rule.memory + 1))
        .withColumn("poll_time", F.explode("polls"))
        .groupBy(*_POLL_SERIES_KEYS, "bucket_start")
        .agg(
            F.sum(visible_count).alias("messages_seen"),
            F.sum("messages").alias("messages_final"),
        )
        .dropna(subset=["messages_seen"])
    )


def replay_polls(messages: DataFrame, rule: SigmaRule = THREE_SIGMA) -> DataFrame:
    """Replay each 15-minute poll using only the rows that had arrived by its poll time.

    Compare ``messages_seen`` with ``messages_final`` to find alerts caused by late-arriving data.
    """
    series = _build_point_in_time_series(_count_arrivals(messages), rule)
    bands = with_bands(series, _POLL_SERIES_KEYS, "bucket_start", "messages_seen", rule)
    return bands.filter(
        F.col("poll_time") == F.col("bucket_start") + F.lit(QUARTER_HOUR)
    ).select(
        "metric",
        "poll_time",
        "messages_seen",
        "messages_final",
        "lower_bound",
        "upper_bound",
        "is_alert",
    )


def run_parameter_sweep(
    messages: DataFrame, periods: Sequence[int], sigmas: Sequence[float]
) -> DataFrame:
    """Compute the alert rate for each combination of lookback length and sigma threshold."""
    keys = ["metric", "sigmas"]
    num_partitions = task_count(messages.sparkSession)
    series = monitor.unpivot_counts(
        materialize(monitor.count_messages_per_bucket(messages))
    )
    replicated = cross_join_keys(series, {"sigmas": sigmas}).repartition(
        num_partitions, *keys
    )

    def compute_bands(lookback: int) -> DataFrame:
        rule = SigmaRule(lookback, F.col("sigmas"))
        return with_bands(replicated, keys, "bucket_start", "messages", rule)

    # A window frame cannot depend on a column, so each lookback length needs its own union branch.
    bands = union_with_tag(
        {lookback: compute_bands(lookback) for lookback in periods}, "periods"
    )
    param_grid = {"metric": list(monitor.METRICS), "periods": periods, "sigmas": sigmas}
    alert_counts = bands.groupBy(*param_grid).agg(
        F.count("upper_bound").alias("tested"),
        F.count_if(F.col("messages") > F.col("upper_bound")).alias("spikes"),
        F.count_if(F.col("messages") < F.col("lower_bound")).alias("drops"),
    )
    return fill_missing_keys(
        alert_counts, param_grid, zero=["tested", "spikes", "drops"]
    ).withColumn("alert_rate", ratio(F.col("spikes") + F.col("drops"), "tested"))
