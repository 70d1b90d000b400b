"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from metricmill.sources.filesystem import get_directory_size, resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass
class ScratchScope:
    """Tracks the intermediate tables written by a job."""

    outer: "ScratchScope | None"
    tables: dict[str, SparkSession] = field(default_factory=dict)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and transfer it to the parent scope so that it outlives this one."""
        materialized_df = materialize(df)
        path = _materialized_paths[materialized_df]
        if self.tables.pop(path, None) and self.outer:
            self.outer.tables[path] = materialized_df.sparkSession
        return materialized_df


_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint directory.

    A checkpoint directory is required except in local mode, which falls back to a temporary
    directory in the session's warehouse that is deleted when the application exits.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return f"{checkpoint_dir}/{sc.applicationId}"
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    fallback_dir = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch-{sc.applicationId}"
    )
    fs, hadoop_path = resolve_path(spark, fallback_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return fallback_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory for task files, cleaned up like a materialized table; return its URI."""
    path = new_scratch_path(spark, "intermediate")
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if scope := _current_scope.get():
        scope.tables[path] = spark
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the tables written by :func:`materialize` when the block or decorated function exits.

    Results used outside the scope must not depend on those tables: either read them from an
    output table or pass them through :meth:`ScratchScope.keep`.
    """
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for path, spark in scope.tables.items():
            fs, hadoop_path = resolve_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if
    there is none. Unlike a checkpoint, it supports column pruning and gives the optimizer accurate
    size statistics. An already materialized DataFrame is returned unchanged, so operators can call
    this unconditionally. ``codec`` overrides the session's Parquet compression.
    """
    if df in _materialized_paths:
        return df
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    if scope := _current_scope.get():
        scope.tables[path] = spark
    df.write.mode("errorifexists").parquet(path, compression=codec)
    fs, hadoop_path = resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def get_materialized_size(materialized_df: DataFrame) -> int:
    """Return the on-disk size of a DataFrame returned by :func:`materialize`."""
    return get_directory_size(
        materialized_df.sparkSession, _materialized_paths[materialized_df]
    )
