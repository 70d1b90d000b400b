"""RFM segmentation job that builds the segment table and its summaries from invoice files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.joins import join_lookup
from metricmill.operators.summaries import describe_timestamps
from metricmill.plans.rfm import scoring
from metricmill.sources.csv_files import COMMA_DELIMITED, CsvFormat, Paths, read_csv
from metricmill.sources.schemas import INVOICES
from metricmill.sources.scratch import materialize, scratch_scope
from metricmill.sources.sinks import OutputFolder

log = logging.getLogger(__name__)


def compute_invoice_coverage(invoices: DataFrame, totals: DataFrame) -> DataFrame:
    """Return a one-row summary of the invoice dates and the customers in ``totals``."""
    date_stats = describe_timestamps(invoices, [], "invoice_date").select(
        F.col("minimum").alias("first_date"),
        F.col("q25").alias("q25_date"),
        F.col("median").alias("median_date"),
        F.col("q75").alias("q75_date"),
        F.col("maximum").alias("last_date"),
        F.col("mean").alias("mean_date"),
    )
    is_anonymous = F.col("customer_code").isNull()
    frequency = F.col("frequency")
    customer_stats = totals.agg(
        F.zeroifnull(F.sum(frequency)).alias("row_count"),
        F.count("customer_code").alias("customers"),
        F.zeroifnull(F.sum(F.when(is_anonymous, frequency))).alias(
            "rows_without_customer"
        ),
        F.max(F.when(~is_anonymous, frequency)).alias("max_frequency"),
    )
    return join_lookup(customer_stats, date_stats, []).select(
        "row_count", *date_stats.columns, *customer_stats.columns[1:]
    )


def build_grain_report(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return a one-row report on whether ``customers`` has exactly one row per invoiced customer."""
    expected = invoices.agg(
        F.count_distinct(scoring.normalize_customer_code()).alias("invoiced_customers")
    )
    actual = customers.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_code").alias("customers"),
    )
    row_count = F.col("row_count")
    is_valid = (row_count == F.col("customers")) & (
        row_count == F.col("invoiced_customers")
    )
    return join_lookup(actual, expected, []).withColumn("is_valid", is_valid)


@scratch_scope()
def run_segmentation(
    spark: SparkSession,
    invoice_files: Paths,
    output_dir: str | None,
    csv_format: CsvFormat = COMMA_DELIMITED,
) -> DataFrame:
    """Segment the customers in CSV invoice files and return the segment table.

    Writes ``purchases`` (the parsed input, so the CSV is read only once), ``cuts``, ``segments``,
    ``coverage``, ``score_crosstab``, ``spend_heatmap`` and ``class_sizes``. Fails before writing
    the segments unless there is exactly one row per customer.
    """
    output = OutputFolder.at(spark, output_dir)
    parsed = read_csv(spark, invoice_files, INVOICES, csv_format).drop("invoice_no")
    invoices = output.write("purchases", parsed)

    totals = materialize(scoring.aggregate_invoices(invoices))

    def score_customers() -> DataFrame:
        customers = scoring.with_recency(totals)
        grain_report = build_grain_report(customers, invoices).first()
        if not grain_report.is_valid:
            raise ValueError(
                f"expected exactly one row per customer, found {grain_report}"
            )
        cuts = output.write("cuts", scoring.compute_quartile_cuts(customers))
        return scoring.with_scores(customers, cuts)

    results = output.write_all(
        {
            "segments": score_customers,
            "coverage": lambda: compute_invoice_coverage(invoices, totals),
        }
    )
    segments = results["segments"]
    output.write_all(
        {
            "score_crosstab": lambda: scoring.score_crosstab(segments),
            "spend_heatmap": lambda: scoring.spend_heatmap(segments),
            "class_sizes": lambda: scoring.class_sizes(segments),
        }
    )
    coverage = results["coverage"].first()
    log.info(
        "%s customers from %s to %s",
        coverage.customers,
        coverage.first_date,
        coverage.last_date,
    )
    return segments
