"""Alert job that checks per-platform message counts every 15 minutes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.dates import (
    DAY,
    QUARTER_HOUR,
    floor_datetime,
    floor_time,
    timestamp_literal,
)
from metricmill.functions.formatting import format_percent
from metricmill.operators.bands import THREE_SIGMA, SigmaRule, with_bands
from metricmill.operators.ranking import get_top_n_per_group
from metricmill.operators.series import fill_gaps
from metricmill.plans import events
from metricmill.sources.outbox import post_messages
from metricmill.sources.scratch import materialize, scratch_scope
from metricmill.sources.sinks import OutputFolder

# Maps each monitored metric to its platform. Column names are the lowercased metric names.
METRICS = {"sent_from_Android": events.ANDROID, "sent_from_iOS": events.IOS}
COUNT_COLUMNS = tuple(metric.lower() for metric in METRICS)
BAND_COLUMNS = ("metric", "bucket_start", "messages", "lower_bound", "upper_bound")


def bucket_start() -> Column:
    return floor_time("event_time", QUARTER_HOUR).alias("bucket_start")


def build_platform_count_aggs(among: Column | bool = True) -> list[Column]:
    """Build one aggregate per metric that counts its platform's messages with a known sender."""
    return [
        events.count_where((F.col("os") == platform) & among).alias(metric.lower())
        for metric, platform in METRICS.items()
    ]


def count_messages_per_bucket(messages: DataFrame) -> DataFrame:
    """Count messages per non-empty 15-minute bucket, with one column per metric."""
    return messages.groupBy(bucket_start()).agg(*build_platform_count_aggs())


def _get_monitoring_window(now: datetime) -> tuple[datetime, datetime]:
    return floor_datetime(now, DAY) - DAY, floor_datetime(now, QUARTER_HOUR)


def filter_to_monitoring_window(messages: DataFrame, now: datetime) -> DataFrame:
    """Keep messages since the start of yesterday, up to but excluding the current open bucket."""
    return events.filter_time_range(messages, *_get_monitoring_window(now))


def unpivot_counts(buckets: DataFrame) -> DataFrame:
    """Unpivot the count columns into rows of ``metric`` and ``messages``."""
    id_cols = [name for name in buckets.columns if name not in COUNT_COLUMNS]
    value_cols = [F.col(metric.lower()).alias(metric) for metric in METRICS]
    return buckets.unpivot(id_cols, value_cols, "metric", "messages")


def compute_message_bands(
    buckets: DataFrame, rule: SigmaRule = THREE_SIGMA, *, centered: bool = False
) -> DataFrame:
    """Compute the band and alert flag for each metric and bucket."""
    series = unpivot_counts(buckets)
    return with_bands(
        series, ["metric"], "bucket_start", "messages", rule, centered=centered
    )


def format_alert_text() -> Column:
    """Format a bucket's alert text, e.g. ``Messages sent_from_iOS: 40 (-263.64%)``."""
    pct_change = format_percent(F.col("drop_ratio"))
    return F.format_string("Messages %s: %d (%s)", "metric", "messages", pct_change)


def build_outbox_messages(alerts: DataFrame) -> DataFrame:
    """Build outbox rows for evaluated buckets, keyed by metric and bucket start."""
    key = F.concat_ws("@", "metric", F.col("bucket_start").cast("string"))
    return alerts.select(key.alias("key"), format_alert_text().alias("text"))


def get_latest_alert_status(bands: DataFrame) -> DataFrame:
    """Return the status of each metric's latest bucket, with ``alert_text`` set only for alerts."""
    text = F.when(F.col("is_alert"), format_alert_text()).alias("alert_text")
    latest = get_top_n_per_group(bands, ["metric"], [F.desc("bucket_start")], places=1)
    return latest.select(*BAND_COLUMNS, "is_alert", "drop_ratio", text)


@scratch_scope()
def run_alert_check(
    messages: DataFrame,
    now: datetime,
    output_dir: str | None,
    rule: SigmaRule = THREE_SIGMA,
    *,
    always_notify: bool = False,
    count_silence: bool = False,
) -> DataFrame:
    """Evaluate the latest closed bucket of each metric and return the alert statuses.

    For each alerting metric (or every metric if ``always_notify`` is set), write its chart data
    to ``alert_charts`` and its text to the outbox. All runs within a 15-minute interval evaluate
    the same bucket and overwrite the same partition, so reruns do not duplicate messages.

    Empty buckets are skipped by default, which masks a total outage. Set ``count_silence`` to
    zero-fill and evaluate them instead.
    """
    output = OutputFolder.at(messages.sparkSession, output_dir)
    run_id = f"{floor_datetime(now, QUARTER_HOUR):%Y%m%dT%H%M}"
    buckets = count_messages_per_bucket(filter_to_monitoring_window(messages, now))
    if count_silence:
        start, end = _get_monitoring_window(now)
        first = timestamp_literal(start)
        last = timestamp_literal(end - QUARTER_HOUR)
        buckets = fill_gaps(
            buckets, "bucket_start", QUARTER_HOUR, start=first, end=last
        )
    # The latest bucket has no following rows, so its centered band equals its trailing band.
    bands = materialize(compute_message_bands(buckets, rule, centered=True))
    statuses = output.replace_partition(
        "alert_verdicts", get_latest_alert_status(bands), "run", run_id
    )

    to_notify = statuses.filter(F.col("is_alert") | always_notify)
    chart_data = bands.join(to_notify, "metric", "left_semi").select(*BAND_COLUMNS)
    output.replace_partition("alert_charts", chart_data, "run", run_id)
    post_messages(output, build_outbox_messages(to_notify), kind="alert", run=run_id)
    return statuses
