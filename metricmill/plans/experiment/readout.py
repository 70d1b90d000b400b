"""Cumulative end-of-day results of the price experiment, reconstructed from payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio
from metricmill.operators.joins import join_lookup
from metricmill.operators.ttests import SIDES, add_welch_ttest
from metricmill.plans.experiment import verdicts
from metricmill.sources.scratch import materialize


def build_daily_readout(
    payments: DataFrame, alpha: float = verdicts.ALPHA
) -> DataFrame:
    """Run Welch's t-tests on cumulative revenue per payer for each day with payments.

    ``alpha`` is divided by the number of days (Bonferroni correction) to allow for repeated tests.
    """
    by_day = payments.groupBy("arm", "uid", F.to_date("paid_at").alias("as_of_date"))
    daily_spend = materialize(
        by_day.agg(F.sum(F.col("revenue").cast("decimal(20,0)")).alias("revenue"))
    )
    day_index = F.row_number().over(Window.orderBy("as_of_date")).alias("day")
    days = materialize(
        daily_spend.select("as_of_date").distinct().select("as_of_date", day_index)
    )
    last_day = days.count()

    intervals = _aggregate_spend_intervals(
        join_lookup(daily_spend, days, ["as_of_date"]), last_day
    )
    tests = verdicts.pivot_comparisons(
        add_welch_ttest(_compute_daily_moments(intervals)), ["day"]
    )
    readout = days.join(tests, "day", "left").fillna(0, ["n_control", "n_test"])
    with_adjusted_alpha = readout.withColumn("alpha", F.lit(alpha / max(last_day, 1)))
    return verdicts.add_decision(with_adjusted_alpha).drop("day", "aa_ok")


def _aggregate_spend_intervals(daily_spend: DataFrame, last_day: int) -> DataFrame:
    """Aggregate positive running totals by arm and validity interval, ``day`` through ``until``.

    Pre-aggregating avoids exploding individual payer rows across days.
    """
    payer_window = Window.partitionBy("arm", "uid").orderBy("day")
    return (
        daily_spend.withColumn("total", F.sum("revenue").over(payer_window))
        .withColumn("until", F.lead("day", 1, last_day + 1).over(payer_window) - 1)
        .filter(F.col("total") > 0)
        .groupBy("arm", "day", "until")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.col("total").cast("double")).alias("mean"),
            F.var_pop("total").alias("spread"),
            F.min("total").alias("lowest"),
            F.max("total").alias("highest"),
        )
    )


def _compute_daily_moments(intervals: DataFrame) -> DataFrame:
    """Compute each side's count, mean and variance per day and comparison.

    The variance is null if all values on a side are equal.
    """
    keys, n = ["day", "comparison"], F.col("n")
    side_window = Window.partitionBy(*keys, "side")
    sum_of_squares = F.sum(
        n * (F.col("spread") + (F.col("mean") - F.col("overall")) ** 2)
    )
    side_moments = (
        verdicts.expand_comparisons(
            intervals.withColumn("day", F.explode(F.sequence("day", "until")))
        )
        .withColumn(
            "overall",
            F.sum(n * F.col("mean")).over(side_window) / F.sum(n).over(side_window),
        )
        .groupBy(*keys, "side")
        .agg(
            F.sum(n).alias("n"),
            F.max("overall").alias("mean"),
            F.when(
                F.min("lowest") < F.max("highest"), ratio(sum_of_squares, F.sum(n) - 1)
            ).alias("var"),
        )
    )
    return side_moments.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("side") == side, F.col(moment))).alias(f"{moment}{side}")
            for moment in ("n", "mean", "var")
            for side in SIDES
        )
    )
