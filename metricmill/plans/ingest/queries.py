"""Ingestion and profiling queries over a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metricmill.operators.reshape import union_with_tag
from metricmill.operators.summaries import profile_columns
from metricmill.plans.ingest import inference, layouts, loading
from metricmill.sources.sinks import OutputFolder
from metricmill.sources.tables import read_table

ANALYSED_TABLES = (
    "feed_actions",
    "message_actions",
    "users_a1",
    "users_a2",
    "users_b",
    "transactions_a1",
    "transactions_a2",
    "transactions_b",
    "invoices",
)


def _load_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    layout: layouts.ExportLayout,
) -> DataFrame:
    """Load one export type from ``export_lines`` and return each line's status and typed fields."""
    lines = read_table(spark, data_dir, "export_lines")
    stored_df = loading.load_export(lines, layout, OutputFolder.at(spark, output_dir))
    arm_columns = ["arm"] if layout.arms else []
    return stored_df.select("line_id", *arm_columns, "status", *layout.schema.names)


def feed_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed exports into a table partitioned by date."""
    return _load_export(spark, data_dir, output_dir, layouts.FEED)


def invoice_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the invoice exports, keeping amounts exact and customer codes unchanged."""
    return _load_export(spark, data_dir, output_dir, layouts.INVOICES)


def profile_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the profile exports of the three arms into a table partitioned by arm."""
    return _load_export(spark, data_dir, output_dir, layouts.PROFILES)


def transaction_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the complete rows of the three arms' payment exports into a table partitioned by arm."""
    return _load_export(spark, data_dir, output_dir, layouts.TRANSACTIONS)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count missing values for each column of each exported file."""
    return inference.infer_column_types(read_table(spark, data_dir, "export_lines"))


def input_column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ANALYSED_TABLES
) -> DataFrame:
    """Profile the type and missing values of each column of the input tables."""
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name)) for name in tables
    }
    return union_with_tag(profiles, "table_name")
