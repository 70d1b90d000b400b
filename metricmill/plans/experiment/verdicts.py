"""Hypothesis tests between the arms, and the A/A/B decision rule.

Each hypothesis has two comparisons: A/A (control vs. control) and A/B (pooled controls vs.
treatment). An effect is reported only if the A/B difference is significant and the A/A is not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.operators.bootstrap import BootstrapConfig, bootstrap_test
from metricmill.operators.reshape import (
    fill_missing_keys,
    create_literal_df,
    union_with_tag,
)
from metricmill.operators.ttests import student_ttest, welch_ttest
from metricmill.plans.experiment.dataset import (
    FIRST_CONTROL,
    SECOND_CONTROL,
    TESTED_REGIONS,
    TREATMENT,
    select_revenue_units,
)
from metricmill.plans.experiment.revenue import (
    ALL_REGIONS,
    add_all_regions_rows,
    add_log_revenue,
)
from metricmill.sources.scratch import materialize

ALPHA = 0.05
# Bonferroni correction for the per-region tests.
REGIONAL_ALPHA = ALPHA / len(TESTED_REGIONS)
BETWEEN_CONTROLS, AGAINST_TREATMENT = COMPARISONS = ("A1_A2", "AA_B")
# Each hypothesis is a (metric, segment, significance level) tuple.
TOTAL_HYPOTHESES = (("total", ALL_REGIONS, ALPHA),)
PRODUCT_HYPOTHESES = (
    ("subscription", ALL_REGIONS, ALPHA),
    *(("subscription", region, REGIONAL_ALPHA) for region in TESTED_REGIONS),
    *(("subscription_coins", region, REGIONAL_ALPHA) for region in TESTED_REGIONS),
)
HYPOTHESES = TOTAL_HYPOTHESES + PRODUCT_HYPOTHESES

TEST_COLUMNS = ("n1", "n2", "mean1", "mean2", "t_statistic", "df", "p_value")


def build_hypotheses(alpha: float) -> list[tuple[str, str, float]]:
    """Return all hypotheses with significance levels rescaled to the given overall ``alpha``."""
    return [
        (metric, segment, alpha * (level / ALPHA))
        for metric, segment, level in HYPOTHESES
    ]


def assign_ab_sides(df: DataFrame) -> DataFrame:
    """Add a ``side`` column: 1 for both controls and 2 for the treatment."""
    return df.withColumn("side", F.when(F.col("arm") == TREATMENT, 2).otherwise(1))


def expand_comparisons(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``comparison`` that includes its arm, with its ``side``."""
    arm = F.col("arm")
    side_by_comparison = F.create_map(
        F.lit(BETWEEN_CONTROLS),
        F.when(arm == FIRST_CONTROL, 1).when(arm == SECOND_CONTROL, 2),
        F.lit(AGAINST_TREATMENT),
        F.when(arm == TREATMENT, 2).otherwise(1),
    )
    return df.select(
        "*", F.explode(side_by_comparison).alias("comparison", "side")
    ).dropna(subset=["side"])


def fill_missing_comparisons(tests: DataFrame) -> DataFrame:
    """Add a row with zero sample sizes for each missing comparison."""
    return fill_missing_keys(tests, {"comparison": COMPARISONS}, zero=["n1", "n2"])


def get_comparison_value(comparison: str, column: str) -> Column:
    return F.max(F.when(F.col("comparison") == comparison, F.col(column)))


def pivot_comparisons(
    tests: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot the A/A and A/B results into one row per group."""
    return tests.groupBy(*keys).agg(
        get_comparison_value(AGAINST_TREATMENT, "n1").alias("n_control"),
        get_comparison_value(AGAINST_TREATMENT, "n2").alias("n_test"),
        get_comparison_value(AGAINST_TREATMENT, "mean1").alias("mean_control"),
        get_comparison_value(AGAINST_TREATMENT, "mean2").alias("mean_test"),
        *extra_aggs,
        get_comparison_value(BETWEEN_CONTROLS, "p_value").alias("p_aa"),
        get_comparison_value(AGAINST_TREATMENT, "p_value").alias("p_ab"),
    )


def add_decision(tests: DataFrame) -> DataFrame:
    """Add ``aa_ok`` and ``reject`` from ``p_aa``, ``p_ab`` and ``alpha``. Nulls become false."""
    aa_passed = F.col("p_aa") > F.col("alpha")
    has_effect = aa_passed & (F.col("p_ab") <= F.col("alpha"))
    return tests.withColumns(
        {"aa_ok": aa_passed.eqNullSafe(True), "reject": has_effect.eqNullSafe(True)}
    )


def add_verdict(decisions: DataFrame) -> DataFrame:
    """Add a ``verdict`` label that distinguishes a failed A/A check from no detected effect."""
    verdict = (
        F.when(F.col("reject"), "effect")
        .when(F.col("p_aa") <= F.col("alpha"), "controls_differ")
        .when(F.col("p_aa").isNull() | F.col("p_ab").isNull(), "not_testable")
        .otherwise("no_effect")
    )
    return decisions.withColumn("verdict", verdict)


def log_revenue_ttests(payers: DataFrame) -> DataFrame:
    """Run Student's t-test on log revenue for both comparisons."""
    tests = student_ttest(
        expand_comparisons(add_log_revenue(payers)), ["comparison"], "log_revenue"
    )
    return fill_missing_comparisons(tests.select("comparison", *TEST_COLUMNS))


def run_regional_ttests(units: DataFrame) -> DataFrame:
    """Run Student's t-test of pooled controls vs. treatment, per region and across both regions."""
    samples = assign_ab_sides(add_all_regions_rows(units, "segment"))
    tests = student_ttest(samples, ["segment"], "revenue").select(
        "segment", *TEST_COLUMNS
    )
    return fill_missing_keys(
        tests, {"segment": (*TESTED_REGIONS, ALL_REGIONS)}, zero=["n1", "n2"]
    )


def compute_country_decisions(payers: DataFrame) -> DataFrame:
    """Compute the decision per country using Welch's t-test with a Bonferroni correction.

    Only countries with nonzero variance in total revenue in every arm are tested.
    """
    tests = welch_ttest(
        expand_comparisons(payers), ["country", "comparison"], "total_revenue"
    )
    is_testable = F.count_if((F.col("var1") > 0) & (F.col("var2") > 0)) == len(
        COMPARISONS
    )
    country_results = pivot_comparisons(
        tests,
        ["country"],
        get_comparison_value(AGAINST_TREATMENT, "t_statistic").alias("t_ab"),
        is_testable.alias("testable"),
    )
    testable_df = materialize(country_results.filter("testable").drop("testable"))
    return add_decision(
        testable_df.withColumn("alpha", F.lit(ALPHA / max(testable_df.count(), 1)))
    )


def build_total_samples(payers: DataFrame) -> DataFrame:
    """Return total revenue per payer as ``metric``, ``segment``, ``arm`` and ``revenue``."""
    return payers.select(
        F.lit("total").alias("metric"),
        F.lit(ALL_REGIONS).alias("segment"),
        "arm",
        F.col("total_revenue").alias("revenue"),
    )


def build_product_samples(buyer_revenue: DataFrame) -> DataFrame:
    """Return samples for both product metrics, with the schema of :func:`build_total_samples`."""
    subscriptions = select_revenue_units(buyer_revenue, "subscription")
    subscription_coins = select_revenue_units(buyer_revenue, "subscription_coins")
    samples = {
        "subscription": add_all_regions_rows(subscriptions, "segment"),
        "subscription_coins": subscription_coins.withColumnRenamed("region", "segment"),
    }
    return union_with_tag(samples, "metric").select(
        "metric", "segment", "arm", "revenue"
    )


def build_all_samples(payers: DataFrame, buyer_revenue: DataFrame) -> DataFrame:
    """Union the total revenue and product samples to cover all hypotheses."""
    return build_total_samples(payers).unionByName(build_product_samples(buyer_revenue))


def compute_bootstrap_verdicts(
    samples: DataFrame,
    bootstrap_config: BootstrapConfig,
    hypotheses: Sequence[tuple[str, str, float]] = HYPOTHESES,
) -> DataFrame:
    """Compute both bootstrap p-values and the verdict for each hypothesis in a single job."""
    keys = ["metric", "segment"]
    hypotheses_df = create_literal_df(
        samples.sparkSession, hypotheses, "metric string, segment string, alpha double"
    )
    tests = bootstrap_test(
        expand_comparisons(samples), [*keys, "comparison"], "revenue", bootstrap_config
    )
    results = pivot_comparisons(tests, keys)
    joined_df = hypotheses_df.join(results, keys, "left").select(
        *results.columns, "alpha"
    )
    return add_verdict(add_decision(joined_df.fillna(0, ["n_control", "n_test"])))
