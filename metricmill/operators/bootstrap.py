"""Two-sample bootstrap tests and bootstrap confidence intervals for group means."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import population_std, ratio
from metricmill.functions.distributions import normal_two_sided_p
from metricmill.operators.joins import join_lookup
from metricmill.operators.quantiles import value_counts
from metricmill.operators.resampled_means import resample_means
from metricmill.operators.resampled_medians import resample_median_differences
from metricmill.operators.resampled_pairs import resample_pair_differences
from metricmill.operators.ttests import SIDES
from metricmill.operators.value_blocks import build_block_pairs
from metricmill.sources.scratch import materialize

Statistic = Literal["mean", "median"] | Callable[[Column], Column]


@dataclass(frozen=True)
class BootstrapConfig:
    """Random seed, number of replicates and confidence level for bootstrap resampling."""

    seed: int
    replicates: int = 1000
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if self.replicates < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "need at least one replicate and a confidence between 0 and 1"
            )


def bootstrap_test(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    config: BootstrapConfig,
    statistic: Statistic = "mean",
    *,
    own_sizes: bool = False,
) -> DataFrame:
    """Per group, test whether the statistic of ``side`` 1 minus ``side`` 2 differs from zero.

    Each replicate draws as many pairs, with replacement, as the larger side has rows, and applies
    the statistic to their differences. This underestimates the smaller side's sampling variance;
    ``own_sizes`` resamples each side at its own size instead, and is only supported for the mean.

    The statistic is ``"mean"``, ``"median"`` or any Spark aggregate function. The first two have
    exact fast paths, whereas a function generates one row per sampled pair.

    The result has the sides' ``n1, n2, mean1, mean2``, the replicates' ``boot_mean, boot_std,
    ci_low, ci_high`` and the two-sided normal ``p_value`` of ``boot_mean / boot_std``. Columns
    that depend on both sides are null if either side is empty.
    """
    if not callable(statistic) and statistic not in ("mean", "median"):
        raise ValueError(f"unknown statistic {statistic!r}")
    if own_sizes and statistic != "mean":
        raise ValueError("only the mean can be resampled without pairing the two sides")

    side_keys = [*keys, "side"]
    frequencies = materialize(value_counts(df, side_keys, value))
    side_stats = _compute_group_stats(frequencies, side_keys, value)
    groups = side_stats.groupBy(*keys).agg(
        *(
            _value_for_side(name, side).alias(f"{name}{side}")
            for name in ("n", "mean")
            for side in SIDES
        )
    )

    replicates, seed = config.replicates, config.seed
    if statistic == "mean":
        draws = F.col("n") if own_sizes else F.max("n").over(Window.partitionBy(*keys))
        resample_sizes = side_stats.withColumn("draws", draws)
        means = resample_means(
            frequencies, resample_sizes, side_keys, value, replicates, seed
        )
        difference = _value_for_side("estimate", 1) - _value_for_side("estimate", 2)
        estimates = means.groupBy(*keys, "replicate").agg(difference.alias("estimate"))
    elif statistic == "median":
        block_pairs = build_block_pairs(frequencies, side_stats, keys, value)
        estimates = resample_median_differences(block_pairs, keys, replicates, seed)
    else:
        block_pairs = build_block_pairs(frequencies, side_stats, keys, value)
        resamples = resample_pair_differences(
            block_pairs, keys, replicates, seed
        ).groupBy(*keys, "replicate")
        estimates = resamples.agg(statistic(F.col("difference")).alias("estimate"))

    summary = _summarize_replicates(estimates, keys, config.confidence)
    result = (
        groups.join(summary, list(keys), "left")
        if keys
        else join_lookup(groups, summary, keys)
    )
    p_value = normal_two_sided_p(ratio("boot_mean", "boot_std"))
    return result.fillna(0, ["n1", "n2"]).withColumn("p_value", p_value)


def bootstrap_intervals(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    config: BootstrapConfig,
    min_size: int = 1,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each group's mean.

    Returns ``n``, ``mean``, ``boot_std``, ``ci_low`` and ``ci_high``. The last three are null for
    groups with fewer than ``min_size`` rows.
    """
    frequencies = materialize(value_counts(df, keys, value))
    groups = _compute_group_stats(frequencies, keys, value)
    eligible_groups = groups.filter(F.col("n") >= min_size).withColumn(
        "draws", F.col("n")
    )
    means = resample_means(
        frequencies, eligible_groups, keys, value, config.replicates, config.seed
    )
    return groups.join(
        _summarize_replicates(means, keys, config.confidence), list(keys), "left"
    ).select(*keys, "n", "mean", "boot_std", "ci_low", "ci_high")


def _compute_group_stats(
    frequencies: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    n = F.sum("frequency")
    total = F.sum(F.col(value).cast("double") * F.col("frequency"))
    return frequencies.groupBy(*keys).agg(
        n.alias("n"), F.count("*").alias("distinct_values"), (total / n).alias("mean")
    )


def _value_for_side(column: str, side: int) -> Column:
    return F.max(F.when(F.col("side") == side, F.col(column)))


def _summarize_replicates(
    estimates: DataFrame, keys: Sequence[str], confidence: float
) -> DataFrame:
    """Compute the mean, std and percentile interval of each group's fixed number of replicates."""
    tail_prob = (1 - confidence) / 2
    interval = F.percentile("estimate", [tail_prob, 1 - tail_prob])
    # Fix the floating-point summation order so that reruns are bit-for-bit reproducible.
    return (
        estimates.repartition(*keys or [F.lit(0)])
        .sortWithinPartitions(*keys, "replicate")
        .groupBy(*keys)
        .agg(
            F.avg("estimate").alias("boot_mean"),
            population_std("estimate").alias("boot_std"),
            interval[0].alias("ci_low"),
            interval[1].alias("ci_high"),
        )
    )
