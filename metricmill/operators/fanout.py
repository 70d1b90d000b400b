"""Parallelism helpers for fan-out stages, where a small input generates a lot of work."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000
SMALL_FANOUT_THRESHOLD = 16


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a small but compute-heavy stage that Spark would coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        # With dynamic allocation, the current core count does not show how far the stage can scale.
        return max(cores, shuffle_partitions)
    return max(cores, min(shuffle_partitions, 4 * cores))


def repeat_rows(
    rows: DataFrame, num_copies: Column, index_col: str, at_most: int | None = None
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``index_col``.

    The copies are split into chunks and repartitioned first, so even a row repeated a billion
    times is expanded across the whole cluster. The shuffle is skipped if ``at_most``, a known
    upper bound on ``num_copies``, does not exceed ``SMALL_FANOUT_THRESHOLD``.
    """
    num_copies = num_copies.cast("long")
    chunk_starts = F.sequence(F.lit(1), num_copies, F.lit(COPIES_PER_CHUNK))
    chunks = rows.filter(num_copies > 0).withColumn("_first", F.explode(chunk_starts))
    if at_most is None or at_most > SMALL_FANOUT_THRESHOLD:
        chunks = chunks.repartition(task_count(rows.sparkSession))
    chunk_end = F.least(F.col("_first") + (COPIES_PER_CHUNK - 1), num_copies)
    return chunks.withColumn(
        index_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first")
