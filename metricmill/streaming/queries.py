"""Entry points for streaming jobs that read from a directory of input tables.

Each job processes the available files and returns its result. Rerunning with the same
``output_dir`` processes only new files. Set ``every`` to a trigger interval to run continuously.
"""

from pyspark.sql import DataFrame, SparkSession

from metricmill.plans.events import union_feed_and_messages
from metricmill.plans.experiment.dataset import Experiment, union_arms
from metricmill.sources.sinks import OutputFolder
from metricmill.sources.tables import stream_table
from metricmill.streaming import alerting, buckets, registers


def _stream_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = stream_table(spark, data_dir, "feed_actions")
    return union_feed_and_messages(
        feed, stream_table(spark, data_dir, "message_actions")
    )


def stream_message_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return message counts for closed 15-minute buckets, including all late messages."""
    messages = stream_table(spark, data_dir, "message_actions")
    return buckets.follow_buckets(messages, OutputFolder.at(spark, output_dir), every)


def stream_bucket_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    watermark_delay: str = "10 minutes",
) -> DataFrame:
    """Return message counts for 15-minute buckets behind the watermark, each written once."""
    messages = stream_table(spark, data_dir, "message_actions", whole_backlog=True)
    output = OutputFolder.at(spark, output_dir)
    return buckets.append_final_buckets(messages, output, watermark_delay, every)


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return alerts for 15-minute buckets that were outside their band when they closed."""
    messages = stream_table(spark, data_dir, "message_actions", whole_backlog=True)
    return alerting.run_alert_stream(
        messages, OutputFolder.at(spark, output_dir), every
    )


def stream_daily_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return exact daily active users across feed and messaging, in total and per platform."""
    output = OutputFolder.at(spark, output_dir)
    return registers.stream_daily_users(
        _stream_activity(spark, data_dir), output, every
    )


def stream_first_seen_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return first-seen and last-seen timestamps per user and source."""
    output = OutputFolder.at(spark, output_dir)
    return registers.stream_first_seen(_stream_activity(spark, data_dir), output, every)


def stream_post_ctr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return views, likes, click-through rate and active days per post."""
    feed = stream_table(spark, data_dir, "feed_actions")
    return registers.stream_post_stats(feed, OutputFolder.at(spark, output_dir), every)


def stream_experiment_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return payments, buyers and revenue per experiment arm and region."""
    transactions = union_arms(
        lambda name: stream_table(spark, data_dir, name), "transactions"
    )
    output = OutputFolder.at(spark, output_dir)
    return registers.stream_arm_revenue(
        Experiment.read(spark, data_dir), transactions, output, every
    )
