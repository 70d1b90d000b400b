"""Bootstrap replicates of the median of paired differences, without generating the pairs.

The median of L independent draws from a distribution is that distribution's quantile at the
median of L uniform draws, which follows a beta distribution. A replicate therefore needs only one
beta draw and one quantile of the differences between the two sides, and has exactly the same
distribution as if L pairs had been sampled.

All quantiles are searched in parallel, each within a bracket bounded by observed differences. For
each cell of the value grid, tasks count the pairs at or below several cut points in every bracket.
The totals select the next subinterval, until each bracket converges to a single difference.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.fanout import task_count
from metricmill.operators.value_blocks import derive_group_seed
from metricmill.sources.scratch import materialize

# Cut points per iteration, divided among a group's unconverged brackets.
CUTS_PER_STEP = 2048
MIN_CUTS_PER_BRACKET = 15


def resample_median_differences(
    grid: DataFrame, keys: Sequence[str], replicates: int, seed: int
) -> DataFrame:
    """Return the median of side 1 minus side 2 as ``estimate``, per group and ``replicate``.

    ``grid`` comes from ``build_block_pairs``. Each replicate represents one pair per row of the
    larger side.
    """

    @F.pandas_udf("array<array<double>>")
    def sample_levels(pair_counts: pd.Series, seeds: pd.Series) -> pd.Series:
        groups = zip(pair_counts, map(np.random.default_rng, seeds), strict=True)
        return pd.Series(
            [_sample_median_levels(n, replicates, rng).T.tolist() for n, rng in groups]
        )

    grid = materialize(grid.withColumn("seed", derive_group_seed(seed, keys)))
    group_keys = [*keys, "seed"]
    x = F.col("first.numbers")
    y = F.col("second.numbers")
    initial_brackets = grid.groupBy(*group_keys).agg(
        F.min(F.array_min(x) - F.array_max(y)).alias("low"),
        F.max(F.array_max(x) - F.array_min(y)).alias("high"),
        F.max(F.greatest("first.n", "second.n")).alias("pairs"),
    )
    search_df = initial_brackets.select(
        "*", F.posexplode(sample_levels("pairs", "seed")).alias("replicate", "levels")
    ).select(
        *group_keys, "replicate", F.explode("levels").alias("level"), "low", "high"
    )

    while True:
        search_df = materialize(search_df)
        brackets = (
            search_df.where("low < high").select(*group_keys, "low", "high").distinct()
        )
        max_brackets = (
            brackets.groupBy(*group_keys).count().agg(F.max("count")).first()[0]
        )
        if not max_brackets:
            break
        cuts = max(MIN_CUTS_PER_BRACKET, CUTS_PER_STEP // max_brackets)
        search_df = _narrow_brackets(
            search_df, _probe_brackets(grid, brackets, group_keys, cuts), group_keys
        )
    replicate = (F.col("replicate") + 1).alias("replicate")
    return search_df.groupBy(*keys, replicate).agg(F.avg("low").alias("estimate"))


def _sample_median_levels(
    draws: int, replicates: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the middle order statistic (two if even) of ``draws`` uniform values per replicate."""
    rank = (draws + 1) // 2
    lower = rng.beta(rank, draws + 1 - rank, replicates)
    if draws % 2:
        return lower[None, :]
    return np.stack(
        [lower, lower + (1 - lower) * rng.beta(1, draws - rank, replicates)]
    )


def _probe_brackets(
    grid: DataFrame, brackets: DataFrame, group_keys: list[str], cuts: int
) -> DataFrame:
    """Return each bracket's ``probes``: for each cut point, the ``share`` of all pairs at or below
    it, and the nearest differences ``below`` and ``above`` it."""

    @F.pandas_udf("array<array<double>>")
    def probe_cells(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_probe_cell(cuts, **cell) for cell in cells.to_dict("records")]
        )

    bracket_lists = brackets.groupBy(*group_keys).agg(
        F.collect_list(F.array("low", "high")).alias("brackets")
    )
    probe = F.explode(probe_cells(F.struct("first", "second", "brackets"))).alias(
        "found"
    )
    low, cut, share, below, above = (F.col("found")[index] for index in range(5))
    return (
        grid.join(bracket_lists, group_keys)
        .repartition(task_count(grid.sparkSession), "seed", "cell")
        .select(*group_keys, probe)
        .groupBy(*group_keys, low.alias("low"), cut)
        .agg(
            F.sum(share).alias("share"),
            F.max(below).alias("below"),
            F.min(above).alias("above"),
        )
        .groupBy(*group_keys, "low")
        .agg(F.collect_set(F.struct("share", "below", "above")).alias("probes"))
    )


def _probe_cell(
    cuts: int, first: dict, second: dict, brackets: np.ndarray
) -> list[list[float]]:
    x, y = first["numbers"], second["numbers"]
    x_cdf = np.append(0, np.cumsum(first["frequencies"])) / first["n"]
    y_pmf = second["frequencies"] / second["n"]
    padded_x = np.concatenate([[-np.inf], x, [np.inf]])
    probes = []
    for low, high in brackets:
        cut_points = np.linspace(low, high, cuts + 2)[1:-1]
        for cut in np.unique(np.clip(cut_points, low, np.nextafter(high, low))):
            indices = np.searchsorted(x, y + cut, side="right")
            # Clamping only guards against rounding error, which could otherwise stall the search.
            below = min(max((padded_x[indices] - y).max(), low), cut)
            above = min(
                max((padded_x[indices + 1] - y).min(), np.nextafter(cut, high)), high
            )
            probes.append([low, cut, (x_cdf[indices] * y_pmf).sum(), below, above])
    return probes


def _narrow_brackets(
    search_df: DataFrame, probes_df: DataFrame, group_keys: list[str]
) -> DataFrame:
    lower_probes = F.filter("probes", lambda probe: probe.share < F.col("level"))
    upper_probes = F.filter("probes", lambda probe: probe.share >= F.col("level"))
    new_bounds = {
        "low": F.greatest("low", F.array_max(lower_probes["above"])),
        "high": F.least("high", F.array_min(upper_probes["below"])),
    }
    return (
        search_df.join(probes_df, [*group_keys, "low"], "left")
        .withColumns(new_bounds)
        .drop("probes")
    )
