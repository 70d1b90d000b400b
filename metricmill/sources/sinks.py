"""Parquet sinks for result tables under a job's output directory."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricmill.sources.filesystem import glob_paths, resolve_path
from metricmill.sources.scratch import new_scratch_path

CONCURRENT_WRITES = 8


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory, with one subdirectory per table.

    Tables are never overwritten in full, which guards against data loss from a wrong path.
    Recurring jobs overwrite individual partitions instead. Every write returns a DataFrame backed
    by the stored files, so downstream steps avoid recomputation.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "OutputFolder":
        """Return an output folder at ``root``, defaulting to a new shared scratch path."""
        return cls(spark, root or new_scratch_path(spark, "output"))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def find(self, pattern: str) -> list[str]:
        """Return the paths under the output directory that match a glob pattern."""
        return glob_paths(self.spark, self.path(pattern))

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file."""
        fs, hadoop_path = resolve_path(self.spark, self.path(name))
        fs.createNewFile(hadoop_path)

    def read(self, table: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(schema.names)
        )

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a new table, failing if it already exists."""
        df.write.mode("errorifexists").parquet(self.path(table))
        return self.read(table, df.schema)

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, so small jobs keep the cluster busy."""

        def build_and_write(table: str) -> DataFrame:
            return self.write(table, builders[table]())

        # Each thread inherits the caller's job properties and scratch scope.
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            futures = {
                table: pool.submit(
                    copy_context().run,
                    inheritable_thread_target(self.spark)(build_and_write),
                    table,
                )
                for table in builders
            }
        return {table: future.result() for table, future in futures.items()}

    def append(self, table: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Append rows to a partitioned table."""
        df.write.partitionBy(*partition_cols).mode("append").parquet(self.path(table))
        return self.read(table, df.schema)

    def replace_partition(
        self, table: str, df: DataFrame, partition_col: str, value: object
    ) -> DataFrame:
        """Overwrite a single partition with ``df`` and return that partition.

        An empty ``df`` clears the partition, so a rerun never leaves stale rows behind.
        """
        partition = f"{table}/{partition_col}={quote(str(value), safe='')}"
        df.write.mode("overwrite").parquet(self.path(partition))
        return self.read(partition, df.schema)

    def replace_partitions(
        self, table: str, df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path(table))
        return self.read(table, df.schema)
