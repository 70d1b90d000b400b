"""Exploratory queries for individual cleaning steps and alternative statistical tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.bootstrap import BootstrapConfig, bootstrap_test
from metricmill.operators.normality import shapiro_wilk
from metricmill.operators.quantiles import value_counts
from metricmill.operators.sampling import sample_once, sample_with_replacement
from metricmill.operators.summaries import compute_box_stats, profile_columns, describe
from metricmill.operators.ttests import student_ttest, welch_ttest
from metricmill.plans.defaults import SEED
from metricmill.plans.experiment import dataset, queries, revenue, verdicts
from metricmill.plans.experiment.dataset import Experiment
from metricmill.plans.experiment.queries import BOOTSTRAP_COLUMNS, RESAMPLING, payers
from metricmill.sources.scratch import materialize


def tagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw profiles, tagged by arm."""
    return Experiment.read(spark, data_dir).users


def filled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all profiles, including outliers, with missing coins and flags set to 0."""
    return dataset.fill_missing_with_zero(tagged_users(spark, data_dir))


def outlier_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile rows whose total revenue exceeds the outlier threshold."""
    return Experiment.read(spark, data_dir).extreme_profiles()


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles per country name to find spellings missing from the region lookup."""
    return value_counts(tagged_users(spark, data_dir), [], "country")


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each transaction column across all arms."""
    return profile_columns(Experiment.read(spark, data_dir).transactions.drop("arm"))


def complete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with no null fields, including those from outlier users."""
    return Experiment.read(spark, data_dir).complete_transactions()


def counted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments: complete transactions from non-outlier users."""
    return Experiment.read(spark, data_dir).payments()


def payment_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments with the region looked up by country."""
    experiment = Experiment.read(spark, data_dir)
    return experiment.with_region(experiment.payments())


def payment_premium_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments with the premium flag from each matching profile row."""
    experiment = Experiment.read(spark, data_dir)
    return experiment.with_premium_flag(
        experiment.payments().select("arm", "uid", "payment_id")
    )


def tested_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments for the two products and two regions used in the regional tests."""
    return payment_regions(spark, data_dir).filter(dataset.is_in_test_scope())


def pooled_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payers with both control arms pooled as ``AA``."""
    return payers(spark, data_dir).withColumn("arm", dataset.pooled_arm())


def payer_logarithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payers with the log revenue used by the t-tests."""
    return revenue.add_log_revenue(payers(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by arm, region and product to show where spending changed."""
    grouped = payment_regions(spark, data_dir).groupBy("arm", "region", "product_type")
    return grouped.agg(F.sum("revenue").alias("revenue"))


def price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of payments by arm and product to verify the price change."""
    return compute_box_stats(
        counted_payments(spark, data_dir), ["arm", "product_type"], "revenue"
    )


def pooled_payer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payer revenue for the pooled controls and the treatment."""
    return revenue.payer_summary(pooled_payers(spark, data_dir))


def subscription_coin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize subscription plus coin revenue per premium user, by arm and region."""
    units = queries.subscription_coin_revenue(spark, data_dir)
    return describe(units, ["arm", "region"], "revenue")


def log_revenue_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on log revenue to check the t-test's normality assumption."""
    return shapiro_wilk(payer_logarithms(spark, data_dir), ["arm"], "log_revenue")


def _load_payer_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.expand_comparisons(payers(spark, data_dir))


def revenue_student_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's t-test on untransformed payer revenue for both comparisons."""
    tests = student_ttest(
        _load_payer_comparisons(spark, data_dir), ["comparison"], "total_revenue"
    )
    return verdicts.fill_missing_comparisons(
        tests.select("comparison", *verdicts.TEST_COLUMNS)
    )


def revenue_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on payer revenue, since the new price may have changed the variance."""
    tests = welch_ttest(
        _load_payer_comparisons(spark, data_dir), ["comparison"], "total_revenue"
    )
    return verdicts.fill_missing_comparisons(
        tests.select("comparison", *verdicts.TEST_COLUMNS)
    )


def ttest_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall verdict from the log revenue t-tests instead of the bootstrap."""
    tests = verdicts.pivot_comparisons(queries.log_revenue_ttest(spark, data_dir), [])
    decisions = verdicts.add_decision(tests.withColumn("alpha", F.lit(verdicts.ALPHA)))
    return verdicts.add_verdict(decisions)


def overall_verdict(
    spark: SparkSession, data_dir: str, resampling: BootstrapConfig = RESAMPLING
) -> DataFrame:
    """Compute the bootstrap verdict on total revenue per paying user, using only profiles."""
    samples = verdicts.build_total_samples(payers(spark, data_dir))
    return verdicts.compute_bootstrap_verdicts(
        samples, resampling, verdicts.TOTAL_HYPOTHESES
    )


def product_verdicts(
    spark: SparkSession, data_dir: str, resampling: BootstrapConfig = RESAMPLING
) -> DataFrame:
    """Compute bootstrap verdicts on subscription revenue, with and without coins, by region."""
    buyers = materialize(Experiment.read(spark, data_dir).buyer_revenue())
    samples = verdicts.build_product_samples(buyers)
    return verdicts.compute_bootstrap_verdicts(
        samples, resampling, verdicts.PRODUCT_HYPOTHESES
    )


def own_size_bootstrap(
    spark: SparkSession, data_dir: str, resampling: BootstrapConfig = RESAMPLING
) -> DataFrame:
    """Run the more conservative bootstrap test, resampling each side at its original size."""
    samples = _load_payer_comparisons(spark, data_dir)
    return bootstrap_test(
        samples, ["comparison"], "total_revenue", resampling, own_sizes=True
    )


def _compute_cliffs_delta(difference: Column) -> Column:
    return F.avg(F.signum(difference))


def dominance_bootstrap(
    spark: SparkSession, data_dir: str, resampling: BootstrapConfig = RESAMPLING
) -> DataFrame:
    """Bootstrap Cliff's delta on payer revenue: P(control > treatment) - P(control < treatment)."""
    samples = verdicts.assign_ab_sides(payers(spark, data_dir))
    result = bootstrap_test(
        samples, [], "total_revenue", resampling, _compute_cliffs_delta
    )
    return result.select("n1", "n2", *BOOTSTRAP_COLUMNS)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 40, seed: int = SEED
) -> DataFrame:
    """Sample each arm's payments without replacement to reconcile with the billing system."""
    return sample_once(counted_payments(spark, data_dir), ["arm"], seed, size)


def balanced_subscribers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample the same number of subscribers from each arm and region, with replacement."""
    subscribers = materialize(queries.subscription_revenue(spark, data_dir))
    return sample_with_replacement(subscribers, ["arm", "region"], seed)
