import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from metricmill.plans.experiment import analysis, explore, queries, sql, verdicts
from metricmill.plans.experiment.dataset import ARMS, Experiment, select_revenue_units
from metricmill.plans.experiment.quality import SplitCheck
from metricmill.sources.csv_files import CsvFormat, write_csv
from metricmill.sources.tables import read_table
from tests.brute_force import reference_shapiro_w
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    parametrize_sql_cases,
    fetch_sql_df,
    read_output_table,
    write_tables,
)


def group_by_arm(df: pd.DataFrame, value_col: str) -> dict[str, np.ndarray]:
    arms = {arm: df[df.arm == arm][value_col].to_numpy(float) for arm in ARMS}
    return arms | {"AA": np.concatenate([arms["A1"], arms["A2"]])}


@pytest.fixture
def totals(data_dir) -> dict[str, np.ndarray]:
    """Compute total revenue per payer for each arm and the pooled controls, without Spark."""
    return group_by_arm(fetch_sql_df(sql.PAYERS, data_dir), "total_revenue")


def asymptotic_std(sample1: np.ndarray, sample2: np.ndarray) -> float:
    return math.sqrt((sample1.var() + sample2.var()) / max(len(sample1), len(sample2)))


def assert_plausible_p(
    p_value: float, sample1: np.ndarray, sample2: np.ndarray
) -> None:
    z = abs(sample1.mean() - sample2.mean()) / asymptotic_std(sample1, sample2)
    assert -NormalDist().inv_cdf(p_value / 2) == pytest.approx(z, abs=0.15 + 0.1 * z)


@parametrize_sql_cases(
    (queries.profile_value_counts, sql.PROFILE_VALUE_COUNTS),
    (queries.payer_rfm_by_arm, sql.BUYER_CLASS_MIX),
    (queries.experiment_users, sql.CLEAN_USERS),
    (queries.experiment_transactions, sql.CLEAN_TRANSACTIONS),
    (queries.experiment_integrity_check, sql.INTEGRITY_COUNTS),
    (queries.revenue_outlier_review, sql.OUTLIER_PAYMENTS),
    (queries.revenue_box_stats, sql.TOTAL_REVENUE_BOX_STATS),
    (queries.arppu_by_arm, sql.PAYER_SUMMARY),
    (queries.log_revenue_histogram, sql.LOG_REVENUE_HISTOGRAM),
    (queries.subscription_revenue_summary, sql.SUBSCRIPTION_SUMMARY),
    (queries.subscription_revenue_histogram, sql.SUBSCRIPTION_HISTOGRAM),
    (queries.subscription_coin_revenue, sql.SUBSCRIPTION_COIN_UNITS),
    (queries.subscription_coin_box_stats, sql.SUBSCRIPTION_COIN_BOX_STATS),
    (queries.log_revenue_ttest, sql.LOG_REVENUE_TTESTS),
    (queries.subscription_ttest, sql.SUBSCRIPTION_TTESTS),
    (queries.experiment_daily_readout, sql.DAILY_READOUT),
    (queries.country_welch_tests, sql.COUNTRY_DECISIONS),
    (queries.experiment_split_evenness, sql.SAMPLE_RATIO_CHECK),
    (queries.experiment_conversion_test, sql.CONVERSION_TESTS),
    (queries.experiment_detectable_effects, sql.DETECTABLE_EFFECTS),
    (queries.subscription_revenue, sql.SUBSCRIPTION_UNITS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


@parametrize_sql_cases(
    (explore.tagged_users, sql.ALL_USERS),
    (explore.outlier_profiles, sql.OUTLIER_PROFILES),
    (explore.tested_payments, sql.TESTED_PAYMENTS),
    (explore.counted_payments, sql.PAYMENTS),
    (explore.complete_transactions, sql.COMPLETE_TRANSACTIONS),
    (explore.filled_users, sql.FILLED_USERS),
    (explore.payment_regions, sql.PAYMENT_REGIONS),
    (explore.pooled_payers, sql.POOLED_PAYERS),
    (explore.payment_premium_flags, sql.PAYMENT_PREMIUM_FLAGS),
    (explore.product_revenue, sql.PRODUCT_REVENUE),
    (explore.subscription_coin_summary, sql.SUBSCRIPTION_COIN_SUMMARY),
    (explore.country_spellings, sql.COUNTRY_VALUE_COUNTS),
    (explore.transaction_gaps, sql.TRANSACTION_MISSING_VALUES),
    (explore.payer_logarithms, sql.PAYER_LOG_REVENUE),
    (explore.revenue_student_tests, sql.REVENUE_STUDENT_TESTS),
    (explore.revenue_welch_tests, sql.REVENUE_WELCH_TESTS),
    (explore.ttest_verdict, sql.TTEST_VERDICT),
    (explore.price_boxes, sql.PRICE_BOX_STATS),
    (explore.pooled_payer_summary, sql.POOLED_PAYER_SUMMARY),
)
def test_drill_down_matches_sql(spark, awkward_dir, query, expected):
    assert_matches_sql(query(spark, awkward_dir), expected, awkward_dir)


def test_subscriptions_can_be_limited_to_current_premium_users(spark, awkward_dir):
    buyers = Experiment.read(spark, awkward_dir).buyer_revenue(premium_only=True)
    expected = sql.SUBSCRIPTION_UNITS.replace(
        "AND region IN", "AND is_premium = 1 AND region IN"
    )
    assert_matches_sql(
        select_revenue_units(buyers, "subscription"), expected, awkward_dir
    )


def test_failed_aa_check_is_not_reported_as_no_effect(frame):
    cases = {
        (0.3, 0.05): (True, "effect"),
        (0.3, 0.06): (False, "no_effect"),
        (0.05, 0.001): (False, "controls_differ"),
        (None, 0.001): (False, "not_testable"),
        (0.3, None): (False, "not_testable"),
    }
    tests = frame(
        [(*case, 0.05) for case in cases], "p_aa double, p_ab double, alpha double"
    )
    decisions = verdicts.add_verdict(verdicts.add_decision(tests)).collect()
    assert {
        (row.p_aa, row.p_ab): (row.reject, row.verdict) for row in decisions
    } == cases


def test_normality_test_uses_all_payers_per_arm(spark, data_dir, totals):
    for query, transform in [
        (queries.payer_normality_test, np.asarray),
        (explore.log_revenue_normality, np.log),
    ]:
        expected = [
            (arm, len(totals[arm]), reference_shapiro_w(transform(totals[arm])))
            for arm in ARMS
        ]
        assert_rows(query(spark, data_dir).select("arm", "n", "w_statistic"), expected)


def test_subsamples_draw_forty_payers_without_replacement(spark, data_dir, totals):
    draws = queries.payer_subsamples(spark, data_dir).toPandas()

    payer_keys = ["arm", "uid", "total_revenue"]
    source_counts = fetch_sql_df(sql.PAYERS, data_dir).groupby(payer_keys).size()
    max_draw_counts = (
        draws.groupby([*payer_keys, "replicate"]).size().groupby(payer_keys).max()
    )
    assert (max_draw_counts <= source_counts[max_draw_counts.index]).all()
    assert (
        len(draws) == len(draws.groupby(["arm", "replicate", "draw"])) == 2 * 1000 * 40
    )
    for arm, arm_draws in draws.groupby("arm"):
        n, std = len(totals[arm]), totals[arm].std()
        means = arm_draws.groupby("replicate").total_revenue.mean()
        assert means.mean() == pytest.approx(totals[arm].mean(), abs=0.02 * std)
        assert means.std() == pytest.approx(
            std * math.sqrt((n - 40) / 40 / (n - 1)), rel=0.1
        )


def test_audit_and_balanced_samples_are_drawn_from_source_tables(spark, awkward_dir):
    audit = explore.audit_sample(spark, awkward_dir)
    payments = explore.counted_payments(spark, awkward_dir)
    assert collect_sorted_rows(audit.groupBy("arm").count()) == [
        (arm, 40) for arm in ARMS
    ]
    assert Counter(collect_sorted_rows(audit, *payments.columns)) <= Counter(
        collect_sorted_rows(payments)
    )

    balanced = explore.balanced_subscribers(spark, awkward_dir)
    subscribers = queries.subscription_revenue(spark, awkward_dir)
    max_group_size = max(
        Counter(collect_sorted_rows(subscribers, "arm", "region")).values()
    )
    assert set(Counter(collect_sorted_rows(balanced, "arm", "region")).values()) == {
        max_group_size
    }
    assert set(collect_sorted_rows(balanced, *subscribers.columns)) <= set(
        collect_sorted_rows(subscribers)
    )


def test_aa_calibration_uses_payer_subsamples(spark, sample_dir, output):
    tests = queries.aa_calibration(spark, sample_dir, output.root).toPandas()

    tests = tests.sort_values("replicate")
    draws = queries.payer_subsamples(spark, sample_dir).toPandas()
    moments = (
        draws.groupby(["replicate", "arm"]).total_revenue.agg(["mean", "var"]).unstack()
    )
    np.testing.assert_allclose(tests[["mean1", "mean2", "var1", "var2"]], moments)
    rate = (tests.p_value < 0.05).mean()
    assert set(tests.false_positive_rate) == {rate}
    assert collect_sorted_rows(read_output_table(output, "split_check")) == [
        (1000, rate, rate > 0.05)
    ]
    bins = collect_sorted_rows(
        read_output_table(output, "split_p_values"), "bin", "frequency"
    )
    assert bins == list(enumerate(np.histogram(tests.p_value, 30)[0]))


def test_aa_calibration_requires_forty_payers_per_control(spark, tmp_path):
    payers = [{"uid": uid, "total_revenue": 100 + uid} for uid in range(40)]
    input_dir = write_tables(tmp_path, users_a1=payers, users_a2=payers[1:])
    assert collect_sorted_rows(
        queries.payer_subsamples(spark, input_dir).select("arm").distinct()
    ) == [("A1",)]
    assert queries.aa_calibration(spark, input_dir).isEmpty()


def test_mean_bootstrap_matches_normal_approximation(spark, data_dir, totals):
    tests = queries.arppu_bootstrap_test(spark, data_dir).collect()

    assert len(tests) == 2
    for test in tests:
        sample1, sample2 = (totals[arm] for arm in test.comparison.split("_"))
        difference = sample1.mean() - sample2.mean()
        std = asymptotic_std(sample1, sample2)
        assert (test.n1, test.n2) == (len(sample1), len(sample2))
        assert test.difference == pytest.approx(difference)
        assert (test.boot_mean, test.boot_std) == pytest.approx(
            (difference, std), abs=0.12 * std
        )
        interval = (difference - 1.96 * std, difference + 1.96 * std)
        assert (test.ci_low, test.ci_high) == pytest.approx(interval, abs=0.5 * std)
        z = abs(test.boot_mean) / test.boot_std
        assert test.p_value == pytest.approx(2 * NormalDist().cdf(-z))


def test_bootstrap_with_original_sample_sizes_matches_standard_error(
    spark, data_dir, totals
):
    test = (
        explore.own_size_bootstrap(spark, data_dir).where("comparison = 'AA_B'").first()
    )
    expected = math.sqrt(
        sum(totals[arm].var() / len(totals[arm]) for arm in ("AA", "B"))
    )
    assert test.boot_std == pytest.approx(expected, rel=0.1)


def test_median_and_dominance_bootstraps_match_pairwise_statistics(
    spark, data_dir, totals
):
    differences = np.subtract.outer(totals["AA"], totals["B"])
    step = 1 / math.sqrt(max(differences.shape))

    def get_quantile_bounds(low: float, high: float) -> np.ndarray:
        return np.quantile(differences, [0.5 + low * step, 0.5 + high * step]) + [-1, 1]

    median = queries.median_difference_bootstrap(spark, data_dir).first()
    assert (median.n1, median.n2) == differences.shape
    for value, (low, high) in [
        (median.boot_mean, get_quantile_bounds(-1, 1)),
        (median.ci_low, get_quantile_bounds(-1.5, -0.5)),
        (median.ci_high, get_quantile_bounds(0.5, 1.5)),
    ]:
        assert low <= value <= high
    dominance = explore.dominance_bootstrap(spark, data_dir).first()
    assert dominance.boot_mean == pytest.approx(
        np.sign(differences).mean(), abs=0.4 * step
    )


def test_country_intervals_match_normal_approximation(spark, data_dir):
    intervals = queries.country_bootstrap_intervals(spark, data_dir).collect()

    groups = (
        fetch_sql_df(sql.PAYERS, data_dir).groupby(["arm", "country"]).total_revenue
    )
    assert len(intervals) == groups.ngroups
    for row in intervals:
        values = groups.get_group((row.arm, row.country))
        assert (row.n, row.arppu) == pytest.approx((len(values), values.mean()))
        if row.n < 30:
            assert (row.boot_std, row.ci_low, row.ci_high) == (None, None, None)
            continue
        std_error = values.std(ddof=0) / math.sqrt(row.n)
        assert row.boot_std == pytest.approx(std_error, rel=0.12)
        expected_ci = (row.arppu - 1.96 * std_error, row.arppu + 1.96 * std_error)
        assert (row.ci_low, row.ci_high) == pytest.approx(
            expected_ci, abs=1.2 * std_error
        )


def test_verdicts_use_correct_sample_per_hypothesis(spark, data_dir):
    overall = explore.overall_verdict(spark, data_dir)
    decisions = overall.union(explore.product_verdicts(spark, data_dir))

    sql_by_metric = {
        "total": f"SELECT arm, total_revenue AS revenue FROM ({sql.PAYERS})",
        "subscription": sql.SUBSCRIPTION_UNITS,
        "subscription_coins": sql.SUBSCRIPTION_COIN_UNITS,
    }
    rows = decisions.collect()
    hypotheses = [(row.metric, row.segment, row.alpha) for row in rows]
    assert sorted(hypotheses) == sorted(verdicts.HYPOTHESES)
    for row in rows:
        sample = fetch_sql_df(sql_by_metric[row.metric], data_dir)
        if row.segment != "all":
            sample = sample[sample.region == row.segment]
        arms = group_by_arm(sample, "revenue")
        assert (row.n_control, row.n_test) == (len(arms["AA"]), len(arms["B"]))
        means = (arms["AA"].mean(), arms["B"].mean())
        assert (row.mean_control, row.mean_test) == pytest.approx(means)
        assert_plausible_p(row.p_aa, arms["A1"], arms["A2"])
        assert_plausible_p(row.p_ab, arms["AA"], arms["B"])
        assert row.reject == (row.p_aa > row.alpha >= row.p_ab)


def test_price_experiment_writes_all_tables_from_csv(
    spark, awkward_dir, tmp_path, output
):
    csv_format = CsvFormat(";", multiline=True)

    def export_arm_tables(prefix: str) -> dict[str, str]:
        for arm in ARMS:
            df = read_table(spark, awkward_dir, f"{prefix}_{arm.lower()}")
            write_csv(df, str(tmp_path / prefix / arm), csv_format)
        return {arm: str(tmp_path / prefix / arm) for arm in ARMS}

    regions = read_table(spark, awkward_dir, "country_regions")
    paths = export_arm_tables("users"), export_arm_tables("transactions")
    seed = queries.RESAMPLING.seed
    decisions = analysis.run_price_experiment(
        spark, *paths, regions, seed, output.root, csv_format, csv_format
    )

    overall = explore.overall_verdict(spark, awkward_dir)
    assert collect_sorted_rows(decisions) == collect_sorted_rows(
        overall.union(explore.product_verdicts(spark, awkward_dir))
    )
    for table, expected in {
        "users": sql.CLEAN_USERS,
        "transactions": sql.CLEAN_TRANSACTIONS,
        "payer_summary": sql.PAYER_SUMMARY,
        "subscription_summary": sql.SUBSCRIPTION_SUMMARY,
        "log_revenue_ttests": sql.LOG_REVENUE_TTESTS,
        "subscription_ttests": sql.SUBSCRIPTION_TTESTS,
    }.items():
        assert_matches_sql(read_output_table(output, table), expected, awkward_dir)
    for table, row_count in {
        "split_tests": 1000,
        "normality": 3,
        "missing_values": 3 * 15,
    }.items():
        assert read_output_table(output, table).count() == row_count

    report = (
        read_output_table(output, "cleaning_report")
        .toPandas()
        .groupby("table_name")
        .sum()
    )
    valid_counts = report.row_count - report.incomplete_rows - report.outlier_rows
    assert valid_counts["users"] == read_output_table(output, "users").count()
    assert valid_counts["transactions"] == len(fetch_sql_df(sql.PAYMENTS, awkward_dir))


def test_sensitivity_analysis_across_outlier_thresholds_and_alphas(
    spark, data_dir, output
):
    rows = queries.experiment_sensitivity_analysis(
        spark, data_dir, output.root, split_check=SplitCheck(size=5, tests=30)
    ).collect()
    assert len({row[:4] for row in rows}) == len(rows) == 36

    for row in (row for row in rows if row.z_aa is not None and row.z_ab is not None):
        alpha = row.alpha_percent / (100 if row.segment == "all" else 200)
        p_aa, p_ab = (2 * NormalDist().cdf(-z) for z in (row.z_aa, row.z_ab))
        assert row.reject == (p_ab <= alpha < p_aa)
    for row in (row for row in rows if row.metric == "total"):
        payers = fetch_sql_df(
            sql.PAYERS.replace("200000", str(row.outlier_limit)), data_dir
        )
        control, test = (
            group_by_arm(payers, "total_revenue")[arm] for arm in ("AA", "B")
        )
        std_error = math.sqrt(
            (control.var() + test.var()) / max(len(control), len(test))
        )
        z = abs(control.mean() - test.mean()) / std_error
        assert (row.n_control, row.n_test) == (len(control), len(test))
        assert row.z_ab == pytest.approx(z, abs=0.2 + 0.1 * z)

    assert (
        collect_sorted_rows(read_output_table(output, "split_checks"), "tests")
        == [(30,)] * 3
    )
    removed = collect_sorted_rows(
        read_output_table(output, "removed_rows")
        .groupBy("outlier_limit")
        .sum("outlier_rows")
    )
    assert removed[0][1] >= removed[1][1] >= removed[2][1] and removed[0][1] > 0
