"""Streaming alerts: evaluate each 15-minute bucket once, when it closes."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricmill.functions.dates import QUARTER_HOUR, timestamp_literal
from metricmill.operators.bands import THREE_SIGMA, SigmaRule
from metricmill.plans.alerts import monitor
from metricmill.sources.merged_table import MergedTable
from metricmill.sources.outbox import post_messages
from metricmill.sources.sinks import OutputFolder
from metricmill.streaming.buckets import bucket_table, upsert_running_counts

log = logging.getLogger(__name__)

# Allowed lateness: how long after its end a bucket still accepts messages.
GRACE = timedelta(minutes=10)


def run_alert_stream(
    messages: DataFrame,
    output: OutputFolder,
    trigger_interval: str | None = None,
    rule: SigmaRule = THREE_SIGMA,
    grace_period: timedelta = GRACE,
) -> DataFrame:
    """Detect anomalies in a message stream ordered by ``received_at``, and return all alerts.

    A bucket closes ``grace_period`` after its end. Stream time is the latest ``received_at``, not
    processing time, so results are independent of batch boundaries and restarts.

    ``watched_buckets`` stores the per-bucket counts, which also serve as history for the bands.
    Alerts are written to ``alerts`` and published once each to the outbox. ``stream_status``
    reports the stream time and the number of late rows, which are excluded from message counts.
    """
    closes_at = F.col("bucket_start") + F.lit(QUARTER_HOUR + grace_period)
    counts = _aggregate_running_counts(
        messages, timely=F.col("received_at") < closes_at
    )
    counts_table = bucket_table(output, "watched_buckets", counts)
    alerts_table = _alert_table(output)

    def evaluate_alerts(batch_id: int) -> None:
        buckets = counts_table.read(range(batch_id + 1))
        stream_time = _report_status(buckets, output)
        prev_stream_time = (
            counts_table.read_unmerged(range(batch_id))
            .agg(F.max("last_received"))
            .first()[0]
        )

        closed_buckets = buckets.filter(
            (F.col("timely_rows") > 0) & (closes_at <= timestamp_literal(stream_time))
        )
        is_evaluated = (closes_at <= timestamp_literal(prev_stream_time)).eqNullSafe(
            True
        )
        alerts_table.upsert(
            _detect_new_alerts(closed_buckets, is_evaluated, rule), batch_id
        )
        new_alerts = alerts_table.read_delivery(batch_id)
        if not new_alerts.isEmpty():
            post_messages(
                output,
                monitor.build_outbox_messages(new_alerts),
                kind="stream_alert",
                run=str(batch_id),
            )

    upsert_running_counts(counts, counts_table, trigger_interval, then=evaluate_alerts)
    return alerts_table.read().select(alerts_table.schema.names)


def _aggregate_running_counts(messages: DataFrame, timely: Column) -> DataFrame:
    grouped = messages.select("*", monitor.bucket_start()).groupBy("bucket_start")
    return grouped.agg(
        *monitor.build_platform_count_aggs(among=timely),
        F.count_if(timely).alias("timely_rows"),
        F.count_if(~timely).alias("late_rows"),
        F.max("received_at").alias("last_received"),
    )


def _alert_table(output: OutputFolder) -> MergedTable:
    schema = StructType.fromDDL(
        "metric string, bucket_start timestamp_ntz, messages long, "
        "lower_bound double, upper_bound double, drop_ratio double"
    )
    merge_rules = dict.fromkeys(
        ["messages", "lower_bound", "upper_bound", "drop_ratio"], "newest"
    )
    return MergedTable(output, "alerts", schema, merge_rules)


def _report_status(buckets: DataFrame, output: OutputFolder) -> datetime | None:
    """Write and log the stream time and cumulative late row count, and return the stream time."""
    status = buckets.agg(
        F.max("last_received").alias("clock"),
        F.zeroifnull(F.sum("late_rows")).alias("late_rows"),
    )
    stream_time, late_rows = output.replace_partition(
        "stream_status", status, "stream", "alerts"
    ).first()
    log.info("received through %s; %s late rows so far", stream_time, late_rows)
    return stream_time


def _detect_new_alerts(
    closed_buckets: DataFrame, is_evaluated: Column, rule: SigmaRule
) -> DataFrame:
    """Return alerts for buckets not yet evaluated, using only the history the bands require."""
    history = (
        closed_buckets.filter(is_evaluated)
        .orderBy(F.desc("bucket_start"))
        .limit(rule.memory)
    )
    series = history.unionByName(closed_buckets.filter(~is_evaluated))
    bands = monitor.compute_message_bands(
        series.select("bucket_start", *monitor.COUNT_COLUMNS), rule
    )
    return bands.filter(F.col("is_alert") & ~is_evaluated)
