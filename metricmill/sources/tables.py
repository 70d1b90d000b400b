"""Readers for input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from metricmill.sources.schemas import TABLES

# Process a backlog in micro-batches of this size to limit the work lost when a stream stops.
BYTES_PER_BATCH = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, plus any partition columns."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, whole_backlog: bool = False
) -> DataFrame:
    """Read a table as a file stream, oldest files first, picking up new files as they arrive.

    Jobs that depend on batch order should set ``whole_backlog`` to read all existing files in one
    micro-batch, because those files may have been written in any order.
    """
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", True)
    if not whole_backlog:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
