"""Tests for recurring jobs that process growing input and consume each other's output."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricmill.plans.ingest import layouts, loading
from metricmill.plans.ingest.lines import read_lines
from metricmill.plans.kpi import queries as kpi
from metricmill.plans.kpi import sql as kpi_sql
from metricmill.plans.rfm import queries as rfm
from metricmill.plans.rfm import sql as rfm_sql
from tests.support import (
    assert_matches_sql,
    at,
    make_event,
    collect_sorted_rows,
    read_output_table,
    write_tables,
)

EVENT_TABLES = ("feed_actions", "message_actions")
HEADER = "user_id,post_id,action,event_time,os,source"


def corrupt_files(directory: Path, pattern: str) -> None:
    """Overwrite matching table files with invalid bytes so that reading any of them fails."""
    files = list(directory.glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"must not be read")


def write_export_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


def read_reported_values(output, metric: str) -> list[float]:
    df = read_output_table(output, "report_metrics").filter(F.col("metric") == metric)
    return [
        value for _, value in collect_sorted_rows(df, "report_date", "metric_value")
    ]


def test_kpi_incremental_refresh_handles_appended_rows(
    spark, sample_dir, tmp_path, output
):
    days = [date(2024, 3, day) for day in (12, 13, 15)]
    runs = {
        "12 10:00": [days[0], None],
        "13 10:00": [*days[:2], None],
        "15": [None, days[2]],
    }
    expected = f"SELECT * EXCLUDE last_delivery FROM ({kpi_sql.STORED_DAILY_METRICS})"
    for run_index, (now, cutoffs) in enumerate(runs.items()):
        filters = [("received_at", "<", at(f"2024-03-{now}"))]
        tables = {
            name: pq.read_table(
                f"{sample_dir}/{name}.parquet", filters=filters
            ).to_pylist()
            for name in EVENT_TABLES
        }
        input_dir = write_tables(tmp_path / str(run_index), **tables)
        refreshed = kpi.kpi_incremental_refresh(spark, input_dir, output.root, cutoffs)
        assert_matches_sql(refreshed.drop("last_delivery"), expected, input_dir)

    with pytest.raises(ValueError, match="inside a delivery"):
        kpi.kpi_incremental_refresh(spark, input_dir, output.root, [date(2024, 3, 14)])


def test_rfm_incremental_refresh_handles_appended_rows(
    spark, sample_dir, tmp_path, output
):
    invoices = pq.read_table(f"{sample_dir}/invoices.parquet").to_pylist()
    expected = f"SELECT * EXCLUDE merge_result FROM ({rfm_sql.REFRESHED_SEGMENTS})"
    for since, until in ((1, 5), (5, 10), (10, 20)):
        snapshot = [
            row for row in invoices if row["invoice_date"].date() < date(2024, 3, until)
        ]
        input_dir = write_tables(tmp_path / str(until), invoices=snapshot)
        segments = rfm.rfm_incremental_refresh(
            spark, input_dir, output.root, date(2024, 3, since)
        )
        assert_matches_sql(segments.drop("merge_result"), expected, input_dir)

    with pytest.raises(ValueError, match="inside a delivery"):
        rfm.rfm_incremental_refresh(spark, input_dir, output.root, date(2024, 3, 3))
    backdated_dir = write_tables(tmp_path / "late", invoices=[*invoices, invoices[0]])
    with pytest.raises(ValueError, match="1 new rows are older"):
        rfm.rfm_incremental_refresh(spark, backdated_dir, output.root)


def test_incremental_batch_reads_only_new_partitions(spark, table, tmp_path, output):
    def append_partition(day: int) -> None:
        rows = [make_event("2024-03-01", day, received_at=at(f"2024-03-0{day} 09:00"))]
        for name in EVENT_TABLES:
            df = table(name, rows).withColumn("received_date", F.to_date("received_at"))
            df.write.partitionBy("received_date").parquet(
                f"{tmp_path}/{name}.parquet", "append"
            )

    append_partition(1)
    kpi.kpi_incremental_refresh(spark, str(tmp_path), output.root, [date(2024, 3, 2)])
    corrupt_files(tmp_path, "*.parquet/received_date=2024-03-01/*.parquet")
    append_partition(2)
    daily_metrics = kpi.kpi_incremental_refresh(
        spark, str(tmp_path), output.root, [None]
    )
    assert collect_sorted_rows(daily_metrics, "dau", "views", "last_delivery") == [
        (2, 2, 1)
    ]


def test_different_file_with_same_name_is_not_silently_skipped(spark, tmp_path, output):
    files = [
        write_export_file(
            tmp_path / str(day) / "feed.csv", f"7,1,view,2024-03-{day} 10:00:00,iOS,ads"
        )
        for day in (12, 13)
    ]
    with pytest.raises(ValueError, match="several files are named feed.csv"):
        read_lines(spark, files, "feed")
    loading.load_export(read_lines(spark, files[0], "feed"), layouts.FEED, output)
    with pytest.raises(ValueError, match="line 2 of feed.csv"):
        loading.load_export(read_lines(spark, files[1], "feed"), layouts.FEED, output)
    lines = read_lines(spark, files, "feed", folders=1).filter("line_no = 2")
    assert collect_sorted_rows(lines, "file_name") == [
        ("12/feed.csv",),
        ("13/feed.csv",),
    ]
