"""Experiment quality checks: data integrity, outliers and A/A validation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.operators.histograms import compute_histogram
from metricmill.operators.joins import join_lookup
from metricmill.operators.quantiles import value_counts
from metricmill.operators.ranking import add_rank
from metricmill.operators.reshape import (
    fill_missing_keys,
    melt,
    union_by_name,
    union_with_tag,
)
from metricmill.operators.sampling import sample_without_replacement
from metricmill.operators.summaries import compute_box_stats, profile_columns
from metricmill.operators.ttests import welch_ttest
from metricmill.plans.experiment.dataset import (
    ARMS,
    FIRST_CONTROL,
    SECOND_CONTROL,
    ZERO_FILL_COLUMNS,
    Experiment,
    is_complete,
)
from metricmill.plans.experiment.verdicts import ALPHA
from metricmill.sources.scratch import materialize
from metricmill.sources.sinks import OutputFolder

log = logging.getLogger(__name__)

P_VALUE_BINS = 30


@dataclass(frozen=True)
class SplitCheck:
    """A/A check settings: the number of ``tests`` and the payer sample ``size`` per control arm."""

    size: int = 40
    tests: int = 1000


def _aggregate_by_uid(experiment: Experiment) -> DataFrame:
    """Aggregate profiles and transactions per uid and arm.

    ``arms`` is the number of arms in which the uid has a profile. Unioning the two tables and
    grouping by uid takes a single shuffle and avoids a join.
    """
    profiles = experiment.users.select(
        "arm", "uid", "total_revenue", F.lit(True).alias("profile")
    )
    payments = experiment.transactions.select(
        "arm", "uid", "revenue", is_complete().alias("whole")
    )

    def build_arm_stats(arm: str) -> Column:
        def mask_other_arms(column: str) -> Column:
            return F.when(F.col("arm") == arm, F.col(column))

        return F.struct(
            F.lit(arm).alias("arm"),
            F.count(mask_other_arms("profile")).alias("profiles"),
            F.count(mask_other_arms("whole")).alias("payments"),
            F.count_if(~mask_other_arms("whole")).alias("incomplete"),
            F.zeroifnull(F.max(mask_other_arms("total_revenue"))).alias("stated"),
            F.zeroifnull(F.sum(mask_other_arms("revenue"))).alias("paid"),
        )

    arm_stats = F.array(*map(build_arm_stats, ARMS)).alias("records")
    arm_count = F.array_size(F.array_remove("records.profiles", 0)).alias("arms")
    per_uid = union_by_name([profiles, payments]).groupBy("uid").agg(arm_stats)
    return per_uid.select("uid", arm_count, F.inline("records"))


def build_integrity_report(experiment: Experiment) -> DataFrame:
    """Report row counts and potential data integrity issues in the raw tables, per arm."""
    has_profile = F.col("profiles") > 0
    is_orphan = ~has_profile & F.col("uid").isNotNull()
    counts = {
        "profile_rows": F.sum("profiles"),
        "users": F.count_if(has_profile),
        "repeated_users": F.count_if(F.col("profiles") > 1),
        "cross_arm_users": F.count_if(has_profile & (F.col("arms") > 1)),
        "transaction_rows": F.sum("payments"),
        "incomplete_rows": F.sum("incomplete"),
        "orphan_rows": F.sum(F.when(is_orphan, F.col("payments"))),
        "revenue_mismatches": F.count_if(
            has_profile & (F.col("stated") != F.col("paid"))
        ),
    }
    agg_exprs = (count.alias(name) for name, count in counts.items())
    per_arm = _aggregate_by_uid(experiment).groupBy("arm").agg(*agg_exprs)
    return fill_missing_keys(per_arm, {"arm": ARMS}, zero=list(counts))


def missing_values(experiment: Experiment) -> DataFrame:
    """Count missing values per column and arm in the users and transactions tables."""
    tables = {"users": experiment.users, "transactions": experiment.transactions}
    column_stats = {name: profile_columns(df, ["arm"]) for name, df in tables.items()}
    return union_with_tag(column_stats, "table_name")


def cleaning_report(experiment: Experiment) -> DataFrame:
    """Count total rows and rows dropped for missing fields or outlier users, per table and arm."""
    combined = union_with_tag(
        {
            "users": experiment.users.select("arm", "uid", F.lit(True).alias("whole")),
            "transactions": experiment.transactions.select(
                "arm", "uid", is_complete().alias("whole")
            ),
        },
        "table_name",
    )
    return (
        join_lookup(combined, experiment.outliers, ["uid"], "left")
        .groupBy("table_name", "arm")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("whole")).alias("incomplete_rows"),
            F.count(F.when(F.col("whole"), F.col("total_revenue"))).alias(
                "outlier_rows"
            ),
        )
    )


def count_profile_values(experiment: Experiment) -> DataFrame:
    """Count each coin balance and premium flag value per arm, marking the least frequent.

    If zero rarely occurs, missing values most likely represent zero.
    """
    melted = melt(experiment.users, ZERO_FILL_COLUMNS, ["arm"]).withColumnsRenamed(
        {"measure": "column_name", "value": "column_value"}
    )
    keys = ["arm", "column_name"]
    min_frequency = F.min("frequency").alias("fewest")
    counts = materialize(value_counts(melted, keys, "column_value"))
    return join_lookup(counts, counts.groupBy(*keys).agg(min_frequency), keys).select(
        *counts.columns, (F.col("frequency") == F.col("fewest")).alias("is_rarest")
    )


def rank_outlier_payments(experiment: Experiment) -> DataFrame:
    """Rank each outlier user's complete payments by payment time."""
    detail_cols = ("paid_at", "payment_id", "product_type", "revenue")
    payments = experiment.complete_transactions().select("uid", "arm", *detail_cols)
    outlier_payments = join_lookup(payments, experiment.outliers, ["uid"])
    ranked = add_rank(outlier_payments, ["uid"], ["paid_at"], "payment_rank")
    return ranked.select("uid", "total_revenue", "arm", "payment_rank", *detail_cols)


def summarize_outlier_effect(experiment: Experiment) -> DataFrame:
    """Compute box plot statistics of user revenue per arm, before and after outlier removal."""
    totals = experiment.users.select("arm", "uid", "total_revenue")
    stages = union_with_tag(
        {"before": totals, "after": experiment.without_outliers(totals)}, "stage"
    )
    return compute_box_stats(stages, ["stage", "arm"], "total_revenue").drop(
        "mean", "std"
    )


def sample_control_arms(
    payers: DataFrame,
    seed: int,
    config: SplitCheck = SplitCheck(),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Draw repeated payer samples from each control arm, without replacement within a sample."""
    keys = [*extra_keys, "arm"]
    controls = payers.filter(F.col("arm").isin(FIRST_CONTROL, SECOND_CONTROL))
    samples = sample_without_replacement(
        controls.select(*keys, "uid", "total_revenue"),
        keys,
        seed,
        config.size,
        config.tests,
    )
    return samples.select(*keys, "replicate", "draw", "uid", "total_revenue")


def split_tests(
    payers: DataFrame, seed: int, config: SplitCheck, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on each pair of samples from :func:`sample_control_arms`."""
    keys = [*extra_keys, "replicate"]
    samples = (
        sample_control_arms(payers, seed, config, extra_keys)
        .withColumn("side", F.when(F.col("arm") == FIRST_CONTROL, 1).otherwise(2))
        # Sum each sample in a fixed order so floating-point results are bitwise reproducible.
        .repartition(*keys)
        .sortWithinPartitions(*keys, "side", "draw")
    )
    tests = welch_ttest(samples, keys, "total_revenue").filter(F.least("n1", "n2") > 0)
    return tests.select(*keys, "mean1", "mean2", "var1", "var2", "p_value")


def build_aa_outcome_aggs(alpha: float) -> list[Column]:
    """Build aggregate expressions over the output of :func:`split_tests`.

    They give the test count, the false positive rate and whether that rate exceeds ``alpha``.
    """
    rate = F.try_divide(F.count_if(F.col("p_value") < alpha), F.count("*"))
    exceeds_alpha = (rate > alpha).alias("exceeds_alpha")
    return [
        F.count("*").alias("tests"),
        rate.alias("false_positive_rate"),
        exceeds_alpha,
    ]


def run_aa_check(
    payers: DataFrame,
    seed: int,
    output: OutputFolder,
    config: SplitCheck = SplitCheck(),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run :func:`split_tests` and return the results with their ``false_positive_rate``.

    With valid randomization, the rate should be at most about ``alpha``. Writes
    ``split_p_values``, a histogram that should be roughly uniform, and ``split_check``, which
    reports whether the rate exceeds ``alpha``.
    """
    tests = materialize(split_tests(payers, seed, config))
    output_tables = output.write_all(
        {
            "split_p_values": lambda: compute_histogram(
                tests, [], "p_value", P_VALUE_BINS
            ),
            "split_check": lambda: tests.agg(*build_aa_outcome_aggs(alpha)),
        }
    )
    outcome = output_tables["split_check"].first()
    if outcome.exceeds_alpha:
        log.warning(
            "the control arms differ in %s of the tests", outcome.false_positive_rate
        )
    observed_rate = F.lit(outcome.false_positive_rate).cast("double")
    return tests.withColumn("false_positive_rate", observed_rate)
