"""Price experiment queries that read from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.bootstrap import (
    BootstrapConfig,
    Statistic,
    bootstrap_intervals,
    bootstrap_test,
)
from metricmill.operators.normality import shapiro_wilk
from metricmill.plans.defaults import SEED
from metricmill.plans.experiment import (
    context,
    quality,
    readout,
    revenue,
    sensitivity,
    verdicts,
)
from metricmill.plans.experiment.dataset import (
    Experiment,
    pooled_arm,
    select_revenue_units,
)
from metricmill.sources.scratch import materialize
from metricmill.sources.sinks import OutputFolder

RESAMPLING = BootstrapConfig(SEED)
BOOTSTRAP_COLUMNS = ("boot_mean", "boot_std", "ci_low", "ci_high", "p_value")
# Below this sample size, bootstrap confidence intervals are too narrow to be reliable.
MIN_PAYERS_FOR_INTERVAL = 30


def payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paying users, excluding outliers."""
    return Experiment.read(spark, data_dir).payers()


def experiment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned profiles for all arms."""
    return Experiment.read(spark, data_dir).clean_users()


def experiment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned payments for all arms, with premium flag and region."""
    return Experiment.read(spark, data_dir).clean_transactions()


def experiment_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potential data integrity issues per arm."""
    return quality.build_integrity_report(Experiment.read(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin balance and premium flag value per arm."""
    return quality.count_profile_values(Experiment.read(spark, data_dir))


def revenue_outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier user's payments, ranked by payment time."""
    return quality.rank_outlier_payments(Experiment.read(spark, data_dir))


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of total revenue per arm, with and without outliers."""
    return quality.summarize_outlier_effect(Experiment.read(spark, data_dir))


def arppu_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue per paying user for each arm."""
    return revenue.payer_summary(payers(spark, data_dir))


def log_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of payer log revenue for each arm."""
    return revenue.compute_log_revenue_histogram(payers(spark, data_dir))


def payer_rfm_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of buyers across RFM classes for each arm."""
    return revenue.compute_rfm_class_mix(Experiment.read(spark, data_dir).payments())


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription revenue per buyer, arm and tested region."""
    return select_revenue_units(
        Experiment.read(spark, data_dir).buyer_revenue(), "subscription"
    )


def subscription_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize subscription revenue per buyer, by arm and region."""
    return revenue.summarize_by_region(subscription_revenue(spark, data_dir))


def subscription_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of subscription revenue per buyer, with bins shared across arms."""
    return revenue.compute_shared_revenue_histogram(
        subscription_revenue(spark, data_dir)
    )


def subscription_coin_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription plus coin revenue per current premium user, arm and tested region."""
    units = select_revenue_units(
        Experiment.read(spark, data_dir).buyer_revenue(), "subscription_coins"
    )
    return units.select(
        "uid", "arm", "region", pooled_arm().alias("pooled_arm"), "revenue"
    )


def subscription_coin_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of subscription plus coin revenue, by region and arm."""
    return revenue.compute_regional_box_stats(
        subscription_coin_revenue(spark, data_dir)
    )


def payer_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on total revenue per payer in each arm."""
    return shapiro_wilk(payers(spark, data_dir), ["arm"], "total_revenue")


def log_revenue_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's t-test on log revenue for the A/A and A/B comparisons."""
    return verdicts.log_revenue_ttests(payers(spark, data_dir))


def subscription_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's t-test on subscription revenue per buyer, by region and across both."""
    return verdicts.run_regional_ttests(subscription_revenue(spark, data_dir))


def country_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the countries where the new price changes revenue per paying user."""
    return verdicts.compute_country_decisions(payers(spark, data_dir))


def experiment_split_evenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for sample ratio mismatch across the three arms."""
    return context.check_sample_ratio_mismatch(Experiment.read(spark, data_dir).users)


def experiment_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the new price changes the conversion rate."""
    return context.run_conversion_tests(experiment_users(spark, data_dir))


def experiment_detectable_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum detectable effect for each metric and segment."""
    experiment = Experiment.read(spark, data_dir)
    samples = verdicts.build_all_samples(
        experiment.payers(), materialize(experiment.buyer_revenue())
    )
    return context.compute_min_detectable_effects(samples)


def experiment_daily_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test cumulative revenue per payer each day to track the verdict over time."""
    return readout.build_daily_readout(Experiment.read(spark, data_dir).payments())


def experiment_sensitivity_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outlier_limits: Sequence[int] = (50_000, 200_000, 1_000_000),
    alpha_percents: Sequence[int] = (1, 5),
    resampling: BootstrapConfig = RESAMPLING,
    split_check: quality.SplitCheck = quality.SplitCheck(),
) -> DataFrame:
    """Compute verdicts for each combination of outlier limit and significance level."""
    experiment = Experiment.read(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    decisions = sensitivity.run_sensitivity_analysis(
        experiment, outlier_limits, alpha_percents, resampling, output, split_check
    )
    key_cols = ("outlier_limit", "alpha_percent", "metric", "segment")
    stat_cols = ("n_control", "n_test", "mean_control", "mean_test")
    return decisions.select(*key_cols, *stat_cols, "z_aa", "z_ab", "reject")


def payer_subsamples(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Draw 1,000 samples of 40 payers per control arm, each without replacement."""
    return quality.sample_control_arms(payers(spark, data_dir), seed)


def aa_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Estimate the false positive rate from A/A tests on small samples of the control arms."""
    return quality.run_aa_check(
        payers(spark, data_dir), seed, OutputFolder.at(spark, output_dir)
    )


def arppu_bootstrap_test(
    spark: SparkSession, data_dir: str, resampling: BootstrapConfig = RESAMPLING
) -> DataFrame:
    """Bootstrap a p-value and confidence interval for the difference in revenue per paying user."""
    samples = verdicts.expand_comparisons(payers(spark, data_dir))
    tests = bootstrap_test(samples, ["comparison"], "total_revenue", resampling)
    difference = (F.col("mean1") - F.col("mean2")).alias("difference")
    return verdicts.fill_missing_comparisons(
        tests.select("comparison", "n1", "n2", difference, *BOOTSTRAP_COLUMNS)
    )


def median_difference_bootstrap(
    spark: SparkSession,
    data_dir: str,
    resampling: BootstrapConfig = RESAMPLING,
    statistic: Statistic = "median",
) -> DataFrame:
    """Run the A/B bootstrap test with the given statistic (the median by default)."""
    samples = verdicts.assign_ab_sides(payers(spark, data_dir))
    result = bootstrap_test(samples, [], "total_revenue", resampling, statistic)
    return result.select("n1", "n2", *BOOTSTRAP_COLUMNS)


def country_bootstrap_intervals(
    spark: SparkSession, data_dir: str, resampling: BootstrapConfig = RESAMPLING
) -> DataFrame:
    """Compute ARPPU and its bootstrap confidence interval for each arm and country."""
    intervals = bootstrap_intervals(
        payers(spark, data_dir),
        ["arm", "country"],
        "total_revenue",
        resampling,
        MIN_PAYERS_FOR_INTERVAL,
    )
    return intervals.withColumnRenamed("mean", "arppu")
