"""Sensitivity analysis of the price test verdicts across outlier limits and significance levels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio
from metricmill.operators.bootstrap import BootstrapConfig, bootstrap_test
from metricmill.operators.reshape import create_literal_df, union_with_tag
from metricmill.plans.experiment import quality, verdicts
from metricmill.plans.experiment.dataset import Experiment
from metricmill.sources.scratch import materialize, scratch_scope
from metricmill.sources.sinks import OutputFolder

OUTLIER_LIMIT_COLUMN = "outlier_limit"
_HYPOTHESIS_KEYS = [OUTLIER_LIMIT_COLUMN, "metric", "segment"]


@scratch_scope()
def run_sensitivity_analysis(
    experiment: Experiment,
    outlier_limits: Sequence[int],
    alpha_percents: Sequence[int],
    bootstrap_config: BootstrapConfig,
    output: OutputFolder,
    aa_config: quality.SplitCheck = quality.SplitCheck(),
) -> DataFrame:
    """Write and return ``sensitivity_verdicts``, one row per hypothesis, outlier limit and alpha.

    All limits are bootstrapped in one job, and the results are reused for every alpha. Also writes
    ``removed_rows`` (rows dropped per limit) and ``split_checks`` (A/A false positives per limit).
    """
    variants = {
        limit: replace(experiment, outlier_revenue=limit) for limit in outlier_limits
    }
    payers = {
        limit: materialize(variant.payers()) for limit, variant in variants.items()
    }
    samples = {
        limit: verdicts.build_all_samples(
            payers[limit], materialize(variant.buyer_revenue())
        )
        for limit, variant in variants.items()
    }

    def build_removed_rows() -> DataFrame:
        return union_with_tag(
            {k: quality.cleaning_report(v) for k, v in variants.items()},
            OUTLIER_LIMIT_COLUMN,
        )

    def build_split_checks() -> DataFrame:
        all_payers = union_with_tag(payers, OUTLIER_LIMIT_COLUMN)
        tests = quality.split_tests(
            all_payers, bootstrap_config.seed, aa_config, [OUTLIER_LIMIT_COLUMN]
        )
        return tests.groupBy(OUTLIER_LIMIT_COLUMN).agg(
            *quality.build_aa_outcome_aggs(verdicts.ALPHA)
        )

    def build_verdicts() -> DataFrame:
        return _compute_verdicts(
            union_with_tag(samples, OUTLIER_LIMIT_COLUMN),
            list(variants),
            alpha_percents,
            bootstrap_config,
        )

    table_builders = {
        "sensitivity_verdicts": build_verdicts,
        "removed_rows": build_removed_rows,
        "split_checks": build_split_checks,
    }
    return output.write_all(table_builders)["sensitivity_verdicts"]


def _compute_verdicts(
    samples: DataFrame,
    limits: Sequence[int],
    alpha_percents: Sequence[int],
    bootstrap_config: BootstrapConfig,
) -> DataFrame:
    comparison_samples = verdicts.expand_comparisons(samples)
    tests = bootstrap_test(
        comparison_samples,
        [*_HYPOTHESIS_KEYS, "comparison"],
        "revenue",
        bootstrap_config,
    )
    results = verdicts.pivot_comparisons(
        tests.withColumn("z", F.abs(ratio("boot_mean", "boot_std"))),
        _HYPOTHESIS_KEYS,
        verdicts.get_comparison_value(verdicts.BETWEEN_CONTROLS, "z").alias("z_aa"),
        verdicts.get_comparison_value(verdicts.AGAINST_TREATMENT, "z").alias("z_ab"),
    )
    param_grid = [
        (
            limit,
            *hypothesis,
            percent,
            bootstrap_config.replicates,
            bootstrap_config.seed,
        )
        for limit in limits
        for percent in alpha_percents
        for hypothesis in verdicts.build_hypotheses(percent / 100)
    ]
    hypotheses_df = create_literal_df(
        samples.sparkSession,
        param_grid,
        f"{OUTLIER_LIMIT_COLUMN} long, metric string, segment string, alpha double, alpha_percent int, "
        "replicates int, seed long",
    )
    joined_df = hypotheses_df.join(results, _HYPOTHESIS_KEYS, "left").fillna(
        0, ["n_control", "n_test"]
    )
    return verdicts.add_verdict(verdicts.add_decision(joined_df))
