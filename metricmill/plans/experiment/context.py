"""Checks to review before acting on a verdict: sample ratio mismatch, conversion and power."""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.ttests import compute_two_sample_moments, welch_ttest
from metricmill.plans.experiment import verdicts
from metricmill.plans.experiment.dataset import ARMS

POWER = 0.8


def check_sample_ratio_mismatch(users: DataFrame) -> DataFrame:
    """Return one row with distinct user counts per arm and a chi-square test of equal allocation.

    A small ``p_value`` means that users were lost or misassigned, which can bias every other test.
    """
    count_cols = [f"users_{arm.lower()}" for arm in ARMS]
    counts = (F.count_if(F.col("arm") == arm) for arm in ARMS)
    expected = sum(map(F.col, count_cols)) / len(ARMS)
    chi_square = ratio(
        sum((F.col(name) - expected) ** 2 for name in count_cols), expected
    )
    return (
        users.select("arm", "uid")
        .distinct()
        .agg(*counts)
        .toDF(*count_cols)
        # Three arms give two degrees of freedom, so the survival function is exp(-x / 2).
        .withColumns({"chi_square": chi_square, "p_value": F.exp(-chi_square / 2)})
    )


def run_conversion_tests(users: DataFrame) -> DataFrame:
    """Run Welch's t-test on the conversion rate (share of paying profiles) for both comparisons.

    Revenue per paying user can rise simply because low spenders stop paying at a higher price.
    """
    conversions = users.withColumn(
        "paid", F.when(F.col("total_revenue") > 0, 1).otherwise(0)
    )
    tests = welch_ttest(
        verdicts.expand_comparisons(conversions), ["comparison"], "paid"
    )
    return verdicts.fill_missing_comparisons(
        tests.select("comparison", *verdicts.TEST_COLUMNS)
    )


def compute_min_detectable_effects(
    samples: DataFrame, power: float = POWER
) -> DataFrame:
    """Compute each hypothesis's minimum detectable effect (MDE) on the mean at the given power.

    A non-significant result is inconclusive if the MDE exceeds any plausible effect.
    """
    quantile = NormalDist().inv_cdf
    mde_multipliers = [
        (metric, segment, quantile(1 - alpha / 2) + quantile(power))
        for metric, segment, alpha in verdicts.HYPOTHESES
    ]
    keys = ["metric", "segment"]
    moments = compute_two_sample_moments(
        verdicts.assign_ab_sides(samples), keys, "revenue"
    )
    mde = F.col("errors") * F.sqrt(ratio("var1", "n1") + ratio("var2", "n2"))
    return (
        create_literal_df(
            samples.sparkSession,
            mde_multipliers,
            "metric string, segment string, errors double",
        )
        .join(moments, keys, "left")
        .select(
            *keys,
            F.col("mean1").alias("mean_control"),
            mde.alias("detectable_change"),
            ratio(mde, "mean1").alias("detectable_share"),
        )
    )
