"""RFM drill-down queries: customer targeting lists and additional score breakdowns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio
from metricmill.functions.dates import elapsed_days
from metricmill.operators.joins import join_lookup
from metricmill.operators.quantiles import compute_exact_quantiles
from metricmill.operators.reshape import melt
from metricmill.operators.summaries import describe_timestamps
from metricmill.plans.rfm import scoring, segmentation
from metricmill.plans.rfm.queries import rfm_segments, rfm_table
from metricmill.sources.tables import read_table

TAIL_QUANTILES = {"p01": 0.01, "p10": 0.1, "p90": 0.9, "p99": 0.99}
# Column headers for spreadsheet exports of the customer table.
SPREADSHEET_HEADERS = {
    "customer_code": "CustomerCode",
    "recency": "Recency",
    "frequency": "Frequency",
    "monetary": "Monetary_Value",
}


def invoice_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice row count, latest date and min/max amounts as a sanity check."""
    return read_table(spark, data_dir, "invoices").agg(
        F.count("*").alias("row_count"),
        F.max("invoice_date").alias("last_date"),
        F.min("amount").alias("smallest_amount"),
        F.max("amount").alias("largest_amount"),
    )


def customer_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the customer table has exactly one row per invoiced customer."""
    invoices = read_table(spark, data_dir, "invoices")
    return segmentation.build_grain_report(
        scoring.compute_customer_measures(invoices), invoices
    )


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last purchase, line count and spend per customer; anonymous sales have a null key."""
    return scoring.aggregate_invoices(read_table(spark, data_dir, "invoices"))


def last_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize last purchase timestamps, showing the dates that match the recency quartiles."""
    return describe_timestamps(
        purchase_totals(spark, data_dir).dropna(), [], "last_purchase"
    )


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days between each customer's first and last purchase."""
    tenure = elapsed_days(F.min("invoice_date"), F.max("invoice_date")).alias(
        "tenure_days"
    )
    invoices = read_table(spark, data_dir, "invoices")
    return invoices.groupBy(scoring.normalize_customer_code()).agg(tenure).dropna()


def spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's share of total customer spend."""
    customers = rfm_table(spark, data_dir)
    total = customers.agg(F.sum("monetary").cast("double").alias("total"))
    share = ratio("monetary", "total").alias("share")
    return join_lookup(customers, total, []).select("customer_code", "monetary", share)


def customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers sorted by descending spend."""
    return rfm_table(spark, data_dir).orderBy(F.desc("monetary"), "customer_code")


def customer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table with columns renamed for spreadsheet export."""
    return rfm_table(spark, data_dir).withColumnsRenamed(SPREADSHEET_HEADERS)


def whole_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table with spend truncated to an integer, for tools without decimals."""
    return rfm_table(spark, data_dir).withColumn(
        "monetary", F.col("monetary").try_cast("long")
    )


def measure_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's tail percentiles to show the spread within the outer quartiles."""
    values = melt(rfm_table(spark, data_dir), scoring.MEASURES)
    return compute_exact_quantiles(values, ["measure"], "value", TAIL_QUANTILES)


def recency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency and its score, for a win-back campaign."""
    return rfm_segments(spark, data_dir).select("customer_code", "recency", "r_score")


def value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's frequency and spend with their scores, for a loyalty programme."""
    segments = rfm_segments(spark, data_dir)
    return segments.select(
        "customer_code", "frequency", "f_score", "monetary", "m_score"
    )


def class_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM class, for export to a mailing tool."""
    return rfm_segments(spark, data_dir).select("customer_code", "rfm_class")


def spend_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate customers by monetary and frequency score to show how the two correlate."""
    return scoring.score_crosstab(rfm_segments(spark, data_dir), by="m_score")


def spend_by_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median spend by monetary score and frequency score."""
    return scoring.spend_heatmap(rfm_segments(spark, data_dir), by="m_score")
