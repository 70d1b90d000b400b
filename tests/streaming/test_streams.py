import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from metricmill.sources import merged_table, tables
from metricmill.sources.merged_table import MergedTable
from metricmill.sources.schemas import TABLES
from metricmill.streaming import queries, sql
from tests.crashes import inject_crash_before_write
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_event,
    collect_sorted_rows,
    parametrize_sql_cases,
)

STREAMED_TABLES = [
    "feed_actions",
    "message_actions",
    *(f"transactions_{arm}" for arm in ("a1", "a2", "b")),
]
NUM_BATCHES = 3


def write_input_batch(
    source_dir: str, input_dir: Path, batch_id: int, sort_col: str | None = None
) -> str:
    """Write one batch of each streamed table; static tables are written in full with batch 0."""
    for name in TABLES:
        arrow_table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in STREAMED_TABLES:
            arrow_table = (
                arrow_table.sort_by(sort_col)
                if sort_col in arrow_table.column_names
                else arrow_table
            )
            batch_size = len(arrow_table) // NUM_BATCHES + 1
            # Streams ignore hidden files, so writing to one and renaming it prevents partial reads.
            pq.write_table(
                arrow_table.slice(batch_id * batch_size, batch_size),
                table_dir / ".landing",
            )
            (table_dir / ".landing").rename(table_dir / f"{batch_id}.parquet")
        elif batch_id == 0:
            pq.write_table(arrow_table, table_dir / "all.parquet")
    return str(input_dir)


@pytest.fixture
def run_with_a_crash(spark, tmp_path, output, monkeypatch):
    """Return a runner that restarts a job per batch and crashes it once on the second batch's write."""

    def run(query, source_dir: str, crash_table: str, sort_col: str | None = None):
        for batch_id in range(NUM_BATCHES):
            input_dir = write_input_batch(
                source_dir, tmp_path / "inbox", batch_id, sort_col
            )
            if batch_id == 1:
                inject_crash_before_write(monkeypatch, crash_table, delivery=1)
                with pytest.raises(StreamingQueryException):
                    query(spark, input_dir, output.root)
            result_df = query(spark, input_dir, output.root)
        return result_df

    monkeypatch.setattr(merged_table, "FOLDERS_PER_MERGE", 2)
    return run


@parametrize_sql_cases(
    (queries.stream_message_buckets, sql.CLOSED_BUCKETS),
    (queries.stream_anomaly_alerts, sql.ALERTS_AT_BUCKET_CLOSE),
    (queries.stream_daily_active_users, sql.DAILY_USERS),
    (queries.stream_first_seen_users, sql.USER_REGISTER),
    (queries.stream_post_ctr, sql.POST_REGISTER),
    (queries.stream_experiment_revenue, sql.ARM_REVENUE),
    (queries.stream_bucket_counts, sql.BUCKETS_BEHIND_WATERMARK),
)
def test_query_matches_reference_sql(spark, sample_dir, query, expected):
    assert_matches_sql(query(spark, sample_dir), expected, sample_dir)


@pytest.mark.parametrize(
    ("query", "table", "expected"),
    [
        (queries.stream_message_buckets, "message_buckets", sql.CLOSED_BUCKETS),
        (queries.stream_daily_active_users, "daily_users", sql.DAILY_USERS),
        (queries.stream_first_seen_users, "user_register", sql.USER_REGISTER),
        (queries.stream_post_ctr, "post_register", sql.POST_REGISTER),
        (queries.stream_experiment_revenue, "arm_revenue", sql.ARM_REVENUE),
    ],
    ids=["buckets", "daily users", "first seen", "posts", "revenue"],
)
def test_results_are_unaffected_by_out_of_order_events_restarts_and_crash(
    run_with_a_crash, awkward_dir, query, table, expected
):
    assert_matches_sql(
        run_with_a_crash(query, awkward_dir, table), expected, awkward_dir
    )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    for batch_id in range(NUM_BATCHES):
        input_dir = write_input_batch(awkward_dir, tmp_path / "inbox", batch_id)
    daily_users_df = queries.stream_daily_active_users(spark, input_dir, output.root)
    assert_matches_sql(daily_users_df, sql.DAILY_USERS, awkward_dir)
    assert len(output.find("daily_users/deliveries=*")) == NUM_BATCHES


def test_active_stream_ingests_new_files_and_output_is_readable(
    spark, awkward_dir, tmp_path, output
):
    input_dir = write_input_batch(awkward_dir, tmp_path / "inbox", 0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            queries.stream_first_seen_users, spark, input_dir, output.root, "1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (active_query,) = spark.streams.active
        try:
            for batch_id in range(1, NUM_BATCHES):
                write_input_batch(awkward_dir, tmp_path / "inbox", batch_id)
                active_query.processAllAvailable()
            # Wait again: the last call may have used a listing started before the files arrived.
            active_query.processAllAvailable()
            users_table = MergedTable.open(output, "user_register")
            users_df = users_table.read().select(users_table.schema.names)
            assert_matches_sql(users_df, sql.USER_REGISTER, awkward_dir)
        finally:
            active_query.stop()
        future.result()


def test_late_events_do_not_update_finalized_bucket(spark, tmp_path, output):
    table_dir = tmp_path / "message_actions.parquet"
    table_dir.mkdir()
    for batch_id, minutes in enumerate([("00", "16", "26"), ("01", "02", "17", "40")]):
        messages = [make_event(f"2024-03-10 02:{minute}") for minute in minutes]
        pq.write_table(
            make_arrow_table("message_actions", messages),
            table_dir / f"{batch_id}.parquet",
        )
        buckets_df = queries.stream_bucket_counts(spark, str(tmp_path), output.root)
    assert collect_sorted_rows(buckets_df) == [
        (at("2024-03-10 02:00"), 0, 1),
        (at("2024-03-10 02:15"), 0, 3),
    ]
    assert MergedTable.open(output, "dropped_messages").read().first().late_rows == 2
