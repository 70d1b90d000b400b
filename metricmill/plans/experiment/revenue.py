"""Descriptive statistics of payer and buyer revenue in each arm."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.operators.histograms import compute_histogram
from metricmill.operators.reshape import union_with_tag
from metricmill.operators.summaries import compute_box_stats, describe
from metricmill.plans.experiment.dataset import pooled_arm
from metricmill.plans.rfm import scoring

ALL_REGIONS = "all"


def add_log_revenue(payers: DataFrame) -> DataFrame:
    """Add ``log_revenue``, which is much closer to normally distributed than raw revenue."""
    return payers.withColumn("log_revenue", F.log("total_revenue"))


def add_all_regions_rows(units: DataFrame, output_col: str) -> DataFrame:
    """Emit each row twice, with ``output_col`` set once to its region and once to ``all``."""
    return units.withColumn(
        output_col, F.explode(F.array("region", F.lit(ALL_REGIONS)))
    )


def payer_summary(payers: DataFrame) -> DataFrame:
    """Summarize payer revenue per arm; the mean is the average revenue per paying user (ARPPU)."""
    return describe(payers, ["arm"], "total_revenue")


def compute_log_revenue_histogram(payers: DataFrame) -> DataFrame:
    """Compute a histogram of log revenue, with separate bins for each arm."""
    bins = compute_histogram(add_log_revenue(payers), ["arm"], "log_revenue")
    return bins.withColumnRenamed("frequency", "payers")


def _aggregate_regional_revenue(units: DataFrame) -> DataFrame:
    by_buyer = add_all_regions_rows(units, "region").groupBy("uid", "arm", "region")
    return by_buyer.agg(F.sum("revenue").alias("revenue"))


def summarize_by_region(units: DataFrame) -> DataFrame:
    """Summarize revenue per buyer by arm and region; ``all`` sums each buyer across regions."""
    return describe(_aggregate_regional_revenue(units), ["arm", "region"], "revenue")


def summarize_all_metrics(
    payers: DataFrame, units_by_metric: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize all revenue metrics in one job.

    Equivalent to :func:`payer_summary` for the ``total`` metric and :func:`summarize_by_region`
    for each of the others.
    """
    totals = payers.withColumns(
        {"region": F.lit(ALL_REGIONS), "revenue": F.col("total_revenue")}
    )
    samples = {
        metric: _aggregate_regional_revenue(units)
        for metric, units in units_by_metric.items()
    }
    combined = union_with_tag({"total": totals, **samples}, "metric")
    return describe(combined, ["metric", "arm", "region"], "revenue")


def compute_shared_revenue_histogram(units: DataFrame) -> DataFrame:
    """Compute a histogram of revenue per buyer by arm, using shared bins and omitting empty ones."""
    bins = compute_histogram(units, [], "revenue", split_by=["arm"])
    return bins.withColumnRenamed("frequency", "buyers")


def compute_regional_box_stats(units: DataFrame) -> DataFrame:
    """Compute regional box plot statistics of buyer revenue for each arm and the pooled controls."""
    with_pooled_arm = units.withColumn(
        "arm", F.explode(F.array_distinct(F.array("arm", pooled_arm())))
    )
    return compute_box_stats(with_pooled_arm, ["region", "arm"], "revenue").drop(
        "maximum"
    )


def compute_rfm_class_mix(payments: DataFrame) -> DataFrame:
    """Aggregate buyers and revenue per arm and RFM class. Shared cutoffs keep arms comparable."""
    totals = scoring.customer_totals(
        payments, ["arm", "uid"], "paid_at", F.col("revenue")
    )
    class_totals = (
        scoring.segment(scoring.with_recency(totals, "uid"))
        .groupBy("arm", "rfm_class")
        .agg(F.count("*").alias("buyers"), F.sum("monetary").alias("revenue"))
    )
    arm_buyer_count = F.sum("buyers").over(Window.partitionBy("arm"))
    return class_totals.withColumn("buyer_share", F.col("buyers") / arm_buyer_count)
