"""Streaming message counts in 15-minute buckets."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricmill.functions.dates import (
    QUARTER_HOUR,
    epoch_micros,
    timestamp_literal,
    micros_to_truncated_timestamp,
)
from metricmill.operators.reshape import union_by_name
from metricmill.plans.alerts import monitor
from metricmill.sources.merged_table import MergedTable
from metricmill.sources.scratch import materialize, scratch_scope
from metricmill.sources.sinks import OutputFolder
from metricmill.streaming.runner import TIME_STATE_PARTITIONS, run_stream, upsert_batch

log = logging.getLogger(__name__)


def bucket_table(output: OutputFolder, name: str, counts: DataFrame) -> MergedTable:
    """Return a table of running counts that keeps the latest row for each bucket."""
    merge_rules = {
        column: "newest" for column in counts.columns if column != "bucket_start"
    }
    return MergedTable(output, name, counts.schema, merge_rules)


def upsert_running_counts(
    counts: DataFrame,
    table: MergedTable,
    trigger_interval: str | None,
    then: Callable[[int], None] | None = None,
) -> None:
    """Run a streaming aggregation, calling ``then`` after upserting each batch's changes."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(table, batch_df, batch_id)
        if then is not None:
            then(batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(
        writer, table.output, table.name, trigger_interval, TIME_STATE_PARTITIONS
    )


def follow_buckets(
    messages: DataFrame, output: OutputFolder, trigger_interval: str | None = None
) -> DataFrame:
    """Update ``message_buckets`` and return the buckets closed as of the latest event time.

    No watermark is applied, so a late message always counts toward its event-time bucket.
    """
    counts = messages.groupBy(monitor.bucket_start()).agg(
        *monitor.build_platform_count_aggs(), F.max("event_time").alias("last_event")
    )
    table = bucket_table(output, "message_buckets", counts)
    upsert_running_counts(counts, table, trigger_interval)

    max_event_time = table.read_unmerged().agg(F.max("last_event")).scalar()
    closed_buckets = table.read().filter(
        F.col("bucket_start") + F.lit(QUARTER_HOUR) <= max_event_time
    )
    return closed_buckets.select("bucket_start", *monitor.COUNT_COLUMNS)


def append_final_buckets(
    messages: DataFrame,
    output: OutputFolder,
    watermark_delay: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append each bucket to ``final_buckets`` once, and return that table.

    Intended for consumers that cannot handle updates. A bucket is emitted and its state evicted
    once event time reaches ``watermark_delay`` past its end. Messages that arrive later are
    dropped; their cumulative count is logged and stored in ``dropped_messages``.
    """
    # Watermarks require timezone-aware timestamps, so treat wall-clock times as UTC to aggregate.
    event_time_utc = F.timestamp_micros(epoch_micros(F.col("event_time")))
    counts = (
        messages.withColumn("instant", event_time_utc)
        .withWatermark("instant", watermark_delay)
        .groupBy(F.window("instant", f"{QUARTER_HOUR.seconds} seconds"))
        .agg(*monitor.build_platform_count_aggs())
        .withColumn(
            "bucket_start", micros_to_truncated_timestamp(F.unix_micros("window.start"))
        )
        .select("bucket_start", *monitor.COUNT_COLUMNS)
    )
    final_table = bucket_table(output, "final_buckets", counts)
    schema = StructType.fromDDL("stream string, late_rows long, newest timestamp_ntz")
    dropped_table = MergedTable(
        output, "dropped_messages", schema, {"late_rows": "sum", "newest": "max"}
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucket_stats = materialize(
            batch_df.groupBy("bucket_start").agg(
                *(F.max(column).alias(column) for column in monitor.COUNT_COLUMNS),
                F.count("event_time").alias("arrivals"),
                F.max("event_time").alias("newest"),
            )
        )
        final_table.upsert(bucket_stats.select(counts.columns).dropna(), batch_id)
        dropped_table.upsert(
            _count_late_rows(bucket_stats, dropped_table, batch_id, watermark_delay),
            batch_id,
        )
        log.info(
            "%s messages came too late so far", dropped_table.read().first().late_rows
        )

    # Spark only counts dropped partial aggregates, so include the raw events to count late rows.
    counts_and_events = union_by_name(
        [counts, messages.select(monitor.bucket_start(), "event_time")]
    )
    writer = counts_and_events.writeStream.foreachBatch(process_batch)
    run_stream(
        writer, output, final_table.name, trigger_interval, TIME_STATE_PARTITIONS
    )
    return final_table.read_unmerged().select(counts.columns)


def _count_late_rows(
    bucket_stats: DataFrame,
    dropped_table: MergedTable,
    batch_id: int,
    watermark_delay: str,
) -> DataFrame:
    """Count late rows using the previous batch's watermark, set by the batches before that one."""
    max_event_time = (
        dropped_table.read_unmerged(range(batch_id - 1)).agg(F.max("newest")).first()[0]
    )
    watermark = timestamp_literal(max_event_time) - F.expr(
        f"INTERVAL {watermark_delay}"
    )
    is_late = F.col("bucket_start") + F.lit(QUARTER_HOUR) <= watermark
    return bucket_stats.agg(
        F.lit("final_buckets").alias("stream"),
        F.zeroifnull(F.sum(F.when(is_late, F.col("arrivals")))).alias("late_rows"),
        F.max("newest").alias("newest"),
    )
