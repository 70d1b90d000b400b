from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from metricmill.sources import scratch
from tests.support import collect_sorted_rows, read_output_table


def test_write_does_not_overwrite_existing_table(output, frame):
    output.write("table", frame([(1,)], "x int"))
    with pytest.raises(AnalysisException, match="already exists"):
        output.write("table", frame([(2,)], "x int"))
    assert collect_sorted_rows(read_output_table(output, "table")) == [(1,)]


def test_replace_partition_with_empty_dataframe_clears_partition(output, frame):
    output.replace_partition("table", frame([(1,)], "x int"), "run", "a/..")
    output.replace_partition("table", frame([(2,)], "x int"), "run", "b")
    assert output.replace_partition("table", frame([], "x int"), "run", "b").isEmpty()
    assert collect_sorted_rows(read_output_table(output, "table")) == [(1, "a/..")]


def test_replace_partitions_overwrites_only_partitions_in_input(output, frame):
    output.replace_partitions(
        "table", frame([(1, "old"), (2, "old")], "day int, x string"), "day"
    )
    result_df = output.replace_partitions(
        "table", frame([(2, "new")], "day int, x string"), "day"
    )
    assert collect_sorted_rows(result_df) == [(1, "old"), (2, "new")]


def test_write_all_raises_if_any_write_fails(output, spark):
    with pytest.raises(ZeroDivisionError):
        output.write_all({"fine": lambda: spark.range(1), "broken": lambda: 1 / 0})


def test_materialized_dataframe_is_computed_once(spark):
    materialized_df = scratch.materialize(
        spark.range(5).select(F.uuid().alias("token"))
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.repartition(2)
    )
    assert scratch.materialize(materialized_df) is materialized_df


def make_cluster_session_stub(conf: dict[str, str]) -> SimpleNamespace:
    """Build a SparkSession stub with only the attributes used to resolve scratch paths."""
    sc = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_scratch_path_on_cluster_requires_shared_storage():
    session = make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.new_scratch_path(session, "x").startswith("hdfs:///shared/app/x-")

    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_scratch_path(make_cluster_session_stub({}), "x")
