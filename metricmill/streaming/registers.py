"""Exact running figures per day, user, post and experiment arm, in which nothing ever expires.

Each function follows its stream into a stored table and returns that table. Rows count however
late they are, and neither their order, the split into batches nor a restart changes the result.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.reshape import union_by_name
from metricmill.operators.running_totals import RunningTotals
from metricmill.plans import events
from metricmill.plans.engagement.posts import filter_known_posts
from metricmill.plans.experiment.dataset import Experiment
from metricmill.sources.merged_table import MergedTable
from metricmill.sources.sinks import OutputFolder
from metricmill.streaming.runner import run_stream, upsert_batch


def _run_upsert_stream(
    stream: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    merges: Mapping[str, str],
    output: OutputFolder,
    name: str,
    every: str | None,
) -> DataFrame:
    """Upsert every batch, reduced to one row per key, into a stored table."""
    schema = reduce(stream).schema
    table = MergedTable(output, name, schema, merges)

    def store(rows: DataFrame, batch: int) -> None:
        upsert_batch(table, reduce(rows), batch)

    run_stream(
        stream.writeStream.outputMode("update").foreachBatch(store), output, name, every
    )
    return table.read().select(schema.names)


def stream_daily_users(
    activity: DataFrame, output: OutputFolder, every: str | None = None
) -> DataFrame:
    """``daily_users``: the distinct users of each day, in total and per platform."""
    visits = events.filter_known_users(activity).select("event_date", "user_id", "os")
    distinct = {
        "users": F.lit(True),
        "users_ios": F.col("os") == events.IOS,
        "users_android": F.col("os") == events.ANDROID,
    }
    totals = RunningTotals(
        output, "daily_users", visits, ["event_date"], "user_id", distinct, {}
    )
    run_stream(
        visits.writeStream.foreachBatch(totals.add), output, "daily_users", every
    )
    return totals.table.read().select("event_date", *distinct)


def stream_first_seen(
    activity: DataFrame, output: OutputFolder, every: str | None = None
) -> DataFrame:
    """``user_register``: when each user was first and last seen with each source."""

    def sightings(batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id", "source").agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )

    visits = activity.select("user_id", "source", "event_time").dropna()
    merges = {"first_seen": "min", "last_seen": "max"}
    return _run_upsert_stream(visits, sightings, merges, output, "user_register", every)


def stream_post_stats(
    feed: DataFrame, output: OutputFolder, every: str | None = None
) -> DataFrame:
    """``post_register``: every post's views, likes, active days and latest action."""

    def post_totals(batch: DataFrame) -> DataFrame:
        days = batch.groupBy("post_id", events.event_date()).agg(
            *events.count_views_and_likes(), F.max("event_time").alias("last_action_at")
        )
        return days.groupBy("post_id").agg(
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.collect_list("event_date").alias("active_days"),
            F.max("last_action_at").alias("last_action_at"),
        )

    actions = filter_known_posts(feed).select(
        "post_id", "user_id", "action", "event_time"
    )
    merges = {
        "views": "sum",
        "likes": "sum",
        "active_days": "union",
        "last_action_at": "max",
    }
    return _run_upsert_stream(
        actions, post_totals, merges, output, "post_register", every
    ).select(
        "post_id",
        "views",
        "likes",
        events.click_through_rate(),
        F.array_size("active_days").cast("long").alias("num_days"),
        "last_action_at",
    )


def stream_arm_revenue(
    experiment: Experiment,
    transactions: DataFrame,
    output: OutputFolder,
    every: str | None = None,
) -> DataFrame:
    """``arm_revenue``: payments, buyers and revenue per arm and region.

    The stream of ``transactions`` takes the place of the experiment's own. Its profiles, and so
    its outliers, are taken as they are at the start.

    Buyers have no date by which a stored table could be narrowed down, so the stream's own keyed
    state remembers them, and a batch touches only its own.
    """
    payments = experiment.with_region(experiment.payments_among(transactions))
    keys = ["arm", "region"]
    counts = ["payments", "buyers", "revenue"]
    # In a stream this is the time of the batch, which stays the same if the batch is repeated.
    batch_time = F.current_timestamp()
    is_new = (F.min("batch_time") == F.max("batch_time")).cast("long").alias("buyers")
    sightings = (
        payments.withColumn("batch_time", batch_time).groupBy(*keys, "uid").agg(is_new)
    )
    changes = union_by_name(
        [sightings, payments.select(*keys, "revenue", F.lit(1).alias("payments"))]
    )

    def add_up(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(
            *(F.sum(count).alias(count) for count in counts)
        )

    totals = _run_upsert_stream(
        changes, add_up, dict.fromkeys(counts, "sum"), output, "arm_revenue", every
    )
    return totals.withColumn("revenue_per_buyer", F.col("revenue") / F.col("buyers"))
