from datetime import date

import pytest
from pyspark.sql import functions as F
from metricmill.plans.ingest import layouts, loading, queries, sql
from metricmill.plans.ingest.lines import read_lines
from metricmill.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    parametrize_sql_cases,
)

# Synthetic export; lines 3 to 5 are intentionally malformed.
FEED_EXPORT = [
    "user_id,post_id,action,event_time,os,source",
    '7.0,1,view,2024-03-10 02:30:00,iOS,"ads, ""paid"""',
    "user_id,post_id,action,event_time,os,source",
    "8,1,view",
    "",
    ",,,,,",
]


@parametrize_sql_cases(
    (queries.feed_csv_ingest, sql.FEED_LINES),
    (queries.invoice_csv_ingest, sql.INVOICE_LINES),
    (queries.profile_csv_ingest, sql.PROFILE_LINES),
    (queries.transaction_csv_ingest, sql.TRANSACTION_LINES),
    (queries.csv_type_inference, sql.INFERRED_COLUMN_TYPES),
    (queries.input_column_profile, sql.COLUMN_PROFILES),
)
def test_query_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_load_accepts_valid_rows_and_quarantines_malformed_rows(
    spark, tmp_path, output
):
    csv_path = tmp_path / "feed-1.csv"
    csv_path.write_text("\n".join(FEED_EXPORT))
    for _ in range(2):
        loading.load_export(
            read_lines(spark, str(csv_path), "feed"), layouts.FEED, output
        )

    assert collect_sorted_rows(loading.read_accepted(layouts.FEED, output)) == [
        (7, 1, "view", at("2024-03-10 02:30"), "iOS", 'ads, "paid"', date(2024, 3, 10)),
        (None,) * 7,
    ]
    assert collect_sorted_rows(loading.read_quarantine(layouts.FEED, output)) == [
        ("feed", "feed-1.csv", 3, FEED_EXPORT[2], "bad_value"),
        ("feed", "feed-1.csv", 4, FEED_EXPORT[3], "bad_shape"),
        ("feed", "feed-1.csv", 5, "", "bad_shape"),
    ]
    assert output.find("feed/outcome=accepted/event_date=2024-03-10/*.parquet")


def test_reload_after_partial_load_adds_only_missing_rows(spark, awkward_dir, output):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    loading.load_export(
        lines_df.filter(F.col("line_no") < 40), layouts.TRANSACTIONS, output
    )
    for _ in range(2):
        loaded_df = queries.transaction_csv_ingest(spark, awkward_dir, output.root)
        assert_matches_sql(loaded_df, sql.TRANSACTION_LINES, awkward_dir)


@pytest.mark.usefixtures("many_partitions")
def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 3001)]
    (tmp_path / "big.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        rows = collect_sorted_rows(
            read_lines(spark, str(tmp_path), "feed"), "line_no", "line_text"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == list(enumerate(lines, start=1))
