from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from metricmill.sources import schemas
from metricmill.sources.csv_files import (
    SEMICOLON_DELIMITED,
    CsvFormat,
    read_csv,
    read_csv_inferred,
    write_csv,
)
from metricmill.sources.tables import read_table
from tests.support import assert_matches_sql, at, collect_sorted_rows


@pytest.fixture
def file_with(tmp_path):
    def write_lines(*lines: str) -> str:
        path = tmp_path / "input.csv"
        path.write_text("\n".join(lines) + "\n")
        return str(path)

    return write_lines


@pytest.mark.parametrize(
    ("name", "separator"), [("feed_actions", ","), ("invoices", ","), ("users_b", ";")]
)
def test_round_trip_preserves_edge_case_rows(
    spark, awkward_dir, tmp_path, name, separator
):
    csv_format = CsvFormat(separator, multiline=True)
    export_dir = str(tmp_path / "export")
    write_csv(read_table(spark, awkward_dir, name), export_dir, csv_format)
    result_df = read_csv(spark, export_dir, schemas.TABLES[name], csv_format)
    assert_matches_sql(result_df, f"SELECT * FROM {name}", awkward_dir)


def test_large_multiline_partition_is_read_back_by_multiple_tasks(spark, tmp_path):
    csv_format = CsvFormat(multiline=True)
    export_dir = str(tmp_path / "export")
    note = 'a,\n"b"'
    df = spark.range(1_000_000, 2_100_000, numPartitions=1).withColumn(
        "note", F.lit(note)
    )
    write_csv(df, export_dir, csv_format)
    by_partition = read_csv(spark, export_dir, df.schema, csv_format).groupBy(
        F.spark_partition_id(), "note"
    )
    partition_stats = by_partition.agg(
        F.count("*").alias("n"), F.sum("id").alias("total")
    ).collect()
    assert max(row.n for row in partition_stats) <= 600_000
    assert sum(row.n for row in partition_stats) == 1_100_000
    assert sum(row.total for row in partition_stats) == sum(range(1_000_000, 2_100_000))
    assert {row.note for row in partition_stats} == {note}


def test_float_formatted_integers_parse_without_precision_loss(spark, file_with):
    header = ";".join(schemas.USERS.names)
    path = file_with(header, '9007199254740993.0;NA;"";"";1.0;;-5')
    users_df = read_csv(spark, path, schemas.USERS, SEMICOLON_DELIMITED)
    assert collect_sorted_rows(users_df) == [
        (9007199254740993, "NA", "", None, 1, None, -5)
    ]


def test_header_mapping_renames_and_drops_columns(spark, file_with):
    path = file_with("Shop,Amount,Customer.Code,Date", "north,1.50,007,2020-09-01")
    header_mapping = {
        "Shop": "shop",
        "Amount": "amount",
        "Customer.Code": "customer_code",
    }
    csv_format = CsvFormat(header=header_mapping | {"Date": "invoice_date"})
    invoices_df = read_csv(spark, path, schemas.INVOICES, csv_format)
    assert collect_sorted_rows(invoices_df) == [
        ("007", at("2020-09-01"), Decimal("1.50"))
    ]


# These inputs are intentionally malformed.
@pytest.mark.parametrize(
    ("header", "line", "complaint"),
    [
        (
            "customer_code,invoice_no,invoice_date,amount",
            "c,i,2020-09-01,1",
            "does not conform",
        ),
        (
            "invoice_no,customer_code,invoice_date,amount",
            "i,c,2020-09-01,much",
            "CAST_INVALID",
        ),
        ("invoice_no,customer_code,invoice_date,amount", "i,c", "MALFORMED_CSV_RECORD"),
    ],
    ids=["swapped columns", "not a number", "cut short"],
)
def test_read_raises_on_malformed_csv(spark, file_with, header, line, complaint):
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        read_csv(spark, file_with(header, line), schemas.INVOICES).collect()


def test_timestamps_are_inferred_as_timestamp_ntz(spark, file_with):
    path = file_with(
        "id,share,seen,note", "1,0.5,2024-03-10 02:30:00,a", "9000000000,2,,3"
    )
    df = read_csv_inferred(spark, path)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
    ]
    assert collect_sorted_rows(df)[0] == (1, 0.5, at("2024-03-10 02:30"), "a")


def test_schema_inference_scans_every_part_file_of_large_export(spark, tmp_path):
    csv_format = CsvFormat(multiline=True)
    export_dir = str(tmp_path / "export")
    share_col = F.when(F.col("id") == 599_999, "0.5").otherwise("1")
    write_csv(
        spark.range(600_000, numPartitions=1).withColumn("share", share_col),
        export_dir,
        csv_format,
    )
    df = read_csv_inferred(spark, export_dir, csv_format)
    assert df.dtypes == [("id", "int"), ("share", "double")]
    file_stats = (
        df.groupBy(F.input_file_name()).agg(F.count("*"), F.sum("share")).collect()
    )
    assert sorted(row[1:] for row in file_stats) == [
        (100_000, 99_999.5),
        (500_000, 500_000.0),
    ]
