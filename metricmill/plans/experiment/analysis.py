"""Experiment job that builds verdicts and supporting tables from per-arm exports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricmill.operators.bootstrap import BootstrapConfig
from metricmill.operators.normality import shapiro_wilk
from metricmill.operators.reshape import union_with_tag
from metricmill.plans.experiment import quality, revenue, verdicts
from metricmill.plans.experiment.dataset import (
    ARMS,
    OUTLIER_REVENUE_THRESHOLD,
    Experiment,
    select_revenue_units,
)
from metricmill.sources.csv_files import SEMICOLON_DELIMITED, CsvFormat, Paths, read_csv
from metricmill.sources.schemas import TRANSACTIONS, USERS
from metricmill.sources.scratch import materialize, scratch_scope
from metricmill.sources.sinks import OutputFolder


@dataclass(frozen=True)
class Design:
    """Overall significance level, bootstrap replicate count and A/A test settings."""

    alpha: float = verdicts.ALPHA
    replicates: int = BootstrapConfig.replicates
    split_check: quality.SplitCheck = quality.SplitCheck()


@scratch_scope()
def run_price_experiment(
    spark: SparkSession,
    user_files: Mapping[str, Paths],
    transaction_files: Mapping[str, Paths],
    regions: DataFrame,
    seed: int,
    output_dir: str | None,
    user_csv: CsvFormat = SEMICOLON_DELIMITED,
    transaction_csv: CsvFormat = SEMICOLON_DELIMITED,
    outlier_limit: int = OUTLIER_REVENUE_THRESHOLD,
    config: Design = Design(),
) -> DataFrame:
    """Load the per-arm CSV files and run :func:`analyse_experiment`.

    The files are parsed once and saved as ``raw_users`` and ``raw_transactions``. Users whose
    total revenue exceeds ``outlier_limit`` (in cents) are excluded from the analysis.
    """

    def read_arms(
        files: Mapping[str, Paths], schema: StructType, csv: CsvFormat
    ) -> DataFrame:
        return union_with_tag(
            {arm: read_csv(spark, files[arm], schema, csv) for arm in ARMS}, "arm"
        )

    output = OutputFolder.at(spark, output_dir)
    raw = output.write_all(
        {
            "raw_users": lambda: read_arms(user_files, USERS, user_csv),
            "raw_transactions": lambda: read_arms(
                transaction_files, TRANSACTIONS, transaction_csv
            ),
        }
    )
    experiment = Experiment(
        raw["raw_users"], raw["raw_transactions"], regions, outlier_limit
    )
    return analyse_experiment(experiment, seed, output, config)


def analyse_experiment(
    experiment: Experiment, seed: int, output: OutputFolder, config: Design = Design()
) -> DataFrame:
    """Write the cleaned data, quality checks, summaries and test results; return the verdicts.

    Results are deterministic for a given seed.
    """
    output.write("outliers", experiment.outliers)
    user_tables = output.write_all(
        {"payers": experiment.payers, "buyers": experiment.buyer_revenue}
    )
    payers = user_tables["payers"]
    buyers = user_tables["buyers"]
    units = {
        metric: select_revenue_units(buyers, metric)
        for metric in ("subscription", "subscription_coins")
    }
    samples = verdicts.build_all_samples(payers, buyers)
    resampling = BootstrapConfig(seed, config.replicates)
    hypotheses = verdicts.build_hypotheses(config.alpha)

    def run_aa_tests() -> DataFrame:
        return quality.run_aa_check(
            payers, seed, output, config.split_check, config.alpha
        )

    results = output.write_all(
        {
            "verdicts": lambda: verdicts.compute_bootstrap_verdicts(
                samples, resampling, hypotheses
            ),
            "split_tests": run_aa_tests,
            "payer_summary": lambda: _summarize_revenue(payers, units, output),
            "transactions": experiment.clean_transactions,
            "users": experiment.clean_users,
            "normality": lambda: shapiro_wilk(payers, ["arm"], "total_revenue"),
            "log_revenue_ttests": lambda: verdicts.log_revenue_ttests(payers),
            "subscription_ttests": lambda: verdicts.run_regional_ttests(
                units["subscription"]
            ),
            "cleaning_report": lambda: quality.cleaning_report(experiment),
            "missing_values": lambda: quality.missing_values(experiment),
        }
    )
    return results["verdicts"]


def _summarize_revenue(
    payers: DataFrame, units_by_metric: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Write both regional summaries and return the payer summary, all computed in one pass."""
    summaries = materialize(revenue.summarize_all_metrics(payers, units_by_metric))

    def select_summary(metric: str) -> DataFrame:
        return summaries.filter(F.col("metric") == metric).drop("metric")

    output.write("subscription_summary", select_summary("subscription"))
    output.write("subscription_coin_summary", select_summary("subscription_coins"))
    return select_summary("total").drop("region")
