"""Incremental refresh of the daily metrics table, where late-arriving events update past dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.running_totals import RunningTotals
from metricmill.plans import events
from metricmill.sources.deliveries import DeliveryLog, pending_deliveries
from metricmill.sources.merged_table import MergedTable, count_committed_batches
from metricmill.sources.scratch import scratch_scope
from metricmill.sources.sinks import OutputFolder

TABLE = "daily_metrics"


def upsert_daily_metrics(
    batch_df: DataFrame, batch_id: int, output: OutputFolder
) -> None:
    """Upsert metrics for the dates in a batch of new events; batch 0 creates the table.

    A committed batch is skipped without being read, and an interrupted batch is completed.
    """
    in_feed = F.col("in_feed")
    action = F.col("action")
    totals = RunningTotals(
        output,
        TABLE,
        like=batch_df,
        keys=["event_date"],
        member="user_id",
        distinct={"dau": F.lit(True), "feed_dau": in_feed, "messenger_dau": ~in_feed},
        sums={
            "views": F.count_if(action == events.VIEW),
            "likes": F.count_if(action == events.LIKE),
            "messages": F.count_if(~in_feed),
        },
    )
    totals.add(events.filter_known_users(batch_df), batch_id)


@scratch_scope()
def catch_up(
    activity: DataFrame, cutoffs: Sequence[date | None], output: OutputFolder
) -> None:
    """Merge the rows received before each of the ascending cutoffs, one batch per cutoff.

    Use this when new and historical rows share a source table. A daily run passes a single cutoff:
    today, or ``None`` for all rows received so far. Tables partitioned by ``received_date`` are
    scanned only from the last batch onward. See :func:`pending_deliveries` for details.
    """
    input_cols = {
        "event_date",
        "user_id",
        "in_feed",
        "action",
        "received_at",
        "received_date",
    }
    input_df = activity.select(
        [column for column in activity.columns if column in input_cols]
    )
    log = DeliveryLog(output, TABLE)
    committed_count = count_committed_batches(output, TABLE)
    for batch in pending_deliveries(
        input_df, "received_at", "received_date", cutoffs, log, committed_count
    ):
        upsert_daily_metrics(*batch, output)


def read_daily_metrics(output: OutputFolder) -> DataFrame:
    """Read the daily metrics table; ``last_delivery`` is the last batch that updated each row."""
    daily_metrics = MergedTable.open(output, TABLE).read().drop("first_delivery")
    return daily_metrics.withColumn("last_delivery", F.col("last_delivery").cast("int"))
