"""RFM customer segmentation queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.reshape import fill_missing_keys
from metricmill.plans.defaults import SEED, TODAY
from metricmill.plans.rfm import clusters, migration, refresh, scoring, segmentation
from metricmill.sources.sinks import OutputFolder
from metricmill.sources.tables import read_table

START_OF_MONTH = TODAY.replace(day=1)


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer."""
    return scoring.compute_customer_measures(read_table(spark, data_dir, "invoices"))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM measures, quartile scores and class."""
    return scoring.segment(rfm_table(spark, data_dir))


def invoice_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range and customers covered by the invoices."""
    invoices = read_table(spark, data_dir, "invoices")
    return segmentation.compute_invoice_coverage(
        invoices, scoring.aggregate_invoices(invoices)
    )


def rfm_quartile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartile cut points for each RFM measure."""
    cuts = scoring.compute_quartile_cuts(rfm_table(spark, data_dir))
    return fill_missing_keys(cuts, {"measure": scoring.MEASURES}, zero=["customers"])


def rfm_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by recency and frequency score."""
    return scoring.score_crosstab(rfm_segments(spark, data_dir))


def rfm_median_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median spend by recency and frequency score."""
    return scoring.spend_heatmap(rfm_segments(spark, data_dir))


def rfm_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per RFM class and rank the classes by ascending size."""
    return scoring.class_sizes(rfm_segments(spark, data_dir))


def rfm_monthly_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by class transition at each month end."""
    return migration.compute_class_migration(read_table(spark, data_dir, "invoices"))


def rfm_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_since: date | None = START_OF_MONTH,
) -> DataFrame:
    """Upsert invoices dated ``new_since`` or later into the prior totals and return the segments.

    A subsequent call with the same ``output_dir`` merges only newly added invoices. Its
    ``new_since`` must match a previously used date or be later than all merged invoices.
    """
    invoices = read_table(spark, data_dir, "invoices").drop("invoice_no")
    return refresh.catch_up(
        invoices, [new_since, None], OutputFolder.at(spark, output_dir)
    )


def rfm_by_market_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the customers in ``orders`` against the quartiles of their own market segment."""
    orders = read_table(spark, data_dir, "orders").dropna(subset=["o_orderdate"])
    market_segments = read_table(spark, data_dir, "customer").dropna(
        subset=["c_mktsegment"]
    )
    price = F.col("o_totalprice").try_cast(scoring.MONEY_TYPE)
    customer_key = F.col("o_custkey").alias("c_custkey")
    # Aggregate first so that both sides of the join have one row per customer.
    totals = scoring.customer_totals(orders, [customer_key], "o_orderdate", price).join(
        market_segments, "c_custkey"
    )
    customers = scoring.with_recency(totals, "c_custkey")
    return (
        scoring.segment(customers, within=["c_mktsegment"])
        .withColumn("monetary", F.col("monetary").cast(scoring.MONEY_TYPE))
        .select("c_custkey", "c_mktsegment", *scoring.MEASURES, "rfm_class")
    )


def approx_rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write approximate quartiles to ``cuts`` and use them to segment customers."""
    customers = rfm_table(spark, data_dir)
    cuts = OutputFolder.at(spark, output_dir).write(
        "cuts", scoring.compute_approx_quartile_cuts(customers)
    )
    return scoring.with_scores(customers, cuts)


def rfm_customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_clusters: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Fit a clustering model, write it to ``customer_groups`` and assign customers to clusters."""
    customers = rfm_table(spark, data_dir)
    model = clusters.learn_groups(customers, num_clusters, seed)
    saved_model = OutputFolder.at(spark, output_dir).write("customer_groups", model)
    return clusters.assign_clusters(customers, saved_model)
