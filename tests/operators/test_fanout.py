from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from metricmill.operators import fanout
from tests.support import collect_sorted_rows


def test_high_fanout_row_is_split_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(fanout, "COPIES_PER_CHUNK", 10)
    repeat_counts = frame(
        [("many", 95), ("one", 1), ("none", 0)], "name string, times long"
    )
    copies = fanout.repeat_rows(repeat_counts, F.col("times"), "copy")
    assert collect_sorted_rows(copies, "name", "copy") == [
        *(("many", i) for i in range(1, 96)),
        ("one", 1),
    ]
    assert copies.select(F.spark_partition_id()).distinct().count() > 2


@pytest.mark.parametrize(
    ("cores", "dynamic", "tasks"),
    [(2, "false", 8), (2, "true", 2000), (4000, "false", 4000)],
)
def test_task_count_depends_on_cores_and_dynamic_allocation(cores, dynamic, tasks):
    conf = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.dynamicAllocation.enabled": dynamic,
    }
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(defaultParallelism=cores)
    )
    assert fanout.task_count(session) == tasks
