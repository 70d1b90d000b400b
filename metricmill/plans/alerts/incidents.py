"""Group consecutive alerts into incidents and attribute them to senders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.dates import QUARTER_HOUR
from metricmill.operators.bands import THREE_SIGMA, SigmaRule
from metricmill.operators.joins import join_lookup
from metricmill.plans import events
from metricmill.plans.alerts import monitor
from metricmill.sources.scratch import materialize

INCIDENT_KEYS = ["metric", "started_at"]


def summarize_incidents(
    messages: DataFrame, rule: SigmaRule = THREE_SIGMA
) -> DataFrame:
    """Return one row per incident, defined as a metric's consecutive alerts in one direction.

    Compare ``senders`` and ``top_sender_messages`` to distinguish widespread activity from a
    single automated sender. Empty 15-minute buckets do not end an incident.
    """
    alerts = materialize(_assign_alerts_to_incidents(messages, rule))
    incidents = alerts.groupBy(*INCIDENT_KEYS).agg(
        (F.max("bucket_start") + F.lit(QUARTER_HOUR)).alias("ended_at"),
        F.max("direction").alias("direction"),
        F.count("*").alias("buckets"),
        F.sum("messages").alias("messages"),
    )
    enriched = incidents.join(
        _aggregate_incident_senders(messages, alerts), INCIDENT_KEYS, "left"
    )
    return enriched.fillna(0, ["senders", "top_sender_messages"])


def _assign_alerts_to_incidents(messages: DataFrame, rule: SigmaRule) -> DataFrame:
    window = Window.partitionBy("metric").orderBy("bucket_start")
    direction = F.when(F.col("messages") > F.col("upper_bound"), "spike").otherwise(
        "drop"
    )
    direction_changed = ~F.col("direction").eqNullSafe(F.lag("direction").over(window))
    return (
        monitor.compute_message_bands(monitor.count_messages_per_bucket(messages), rule)
        .withColumn("direction", F.when(F.col("is_alert"), direction))
        .withColumn("turned_at", F.when(direction_changed, F.col("bucket_start")))
        .withColumn("started_at", F.max("turned_at").over(window))
        .filter("is_alert")
        .select(*INCIDENT_KEYS, "bucket_start", "direction", "messages")
    )


def _aggregate_incident_senders(messages: DataFrame, alerts: DataFrame) -> DataFrame:
    metric = F.coalesce(
        *(F.when(F.col("os") == os, name) for name, os in monitor.METRICS.items())
    )
    user_messages = events.filter_known_users(messages).select(
        metric.alias("metric"), monitor.bucket_start(), "user_id"
    )
    top_sender = F.min(F.struct((-F.col("count")).alias("fewer"), "user_id"))
    return (
        join_lookup(user_messages, alerts, ["metric", "bucket_start"])
        .groupBy(*INCIDENT_KEYS, "user_id")
        .count()
        .groupBy(*INCIDENT_KEYS)
        .agg(
            F.count("*").alias("senders"),
            top_sender["user_id"].alias("top_sender"),
            F.max("count").alias("top_sender_messages"),
        )
    )
