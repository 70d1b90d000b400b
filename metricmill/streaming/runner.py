"""Helpers for running checkpointed streaming queries that can stop and resume at any time."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metricmill.sources.merged_table import MergedTable
from metricmill.sources.sinks import OutputFolder

# State keyed only by time is pre-aggregated to a few rows per task, regardless of data volume.
TIME_STATE_PARTITIONS = 4

_settings_lock = Lock()


def _start_with_state_partitions(
    writer: DataStreamWriter, spark: SparkSession, num_partitions: int
) -> StreamingQuery:
    """Start a query with the given number of state store partitions.

    A query copies the session config at startup and partitions its state by
    ``spark.sql.shuffle.partitions``, so a temporary override is enough.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with _settings_lock:
        original_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, num_partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(conf_key, original_value)


def upsert_batch(table: MergedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch. Replayed batches are still computed so Spark commits their state."""
    if table.holds(batch_id):
        batch_df.write.format("noop").mode("overwrite").save()
    table.upsert(batch_df, batch_id)


def run_stream(
    writer: DataStreamWriter,
    output: OutputFolder,
    name: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process available data and return, or keep running at an interval such as ``"1 minute"``.

    The checkpoint is stored next to the job's tables in ``_progress/<name>``, so a later call with
    the same output directory resumes from it. An interrupted micro-batch is replayed with the same
    batch ID, which the output tables use to keep writes idempotent.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    checkpoint_path = output.path(f"_progress/{name}")
    writer = writer.trigger(**trigger).option("checkpointLocation", checkpoint_path)
    if state_partitions is None:
        query = writer.start()
    else:
        query = _start_with_state_partitions(writer, output.spark, state_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()
