"""Partition samples into blocks of value frequencies that tasks can resample independently.

A group's distinct values are hash-partitioned into blocks of bounded size, ordered so that each
covers a contiguous range of the group's row indices. The number of draws in a range is determined
by the seed alone, so individual draws never need to be shuffled to look up their values.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.operators.joins import join_lookup
from metricmill.operators.ttests import SIDES

VALUES_PER_PAIRED_BLOCK = 50_000


def build_value_blocks(
    frequencies: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    value: str,
    block_size: int,
) -> DataFrame:
    """Hash-partition each group's value frequencies and return one row per block.

    Each row has the group's columns, the sorted ``numbers``, their ``frequencies`` and the ``end``
    offset of the block's row range. ``groups`` must have one row per group, including its
    ``distinct_values`` count.
    """
    block_id = F.pmod(F.xxhash64(value), F.ceil(F.col("distinct_values") / block_size))
    bucketed = join_lookup(frequencies, groups, keys).withColumn("block", block_id)
    cumulative_rows = F.sum(F.sum("frequency")).over(
        Window.partitionBy(*keys).orderBy("block")
    )
    end_offsets = bucketed.groupBy(*keys, "block").agg(cumulative_rows.alias("end"))
    entries = F.sort_array(
        F.collect_list(F.struct(F.col(value).alias("value"), "frequency"))
    )
    return (
        bucketed.groupBy(*groups.columns, "block")
        .agg(
            entries["value"].cast("array<double>").alias("numbers"),
            entries["frequency"].alias("frequencies"),
        )
        .join(end_offsets, [*keys, "block"])
    )


def build_block_pairs(
    frequencies: DataFrame, sides: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Build the Cartesian product of the ``side`` 1 and ``side`` 2 blocks within each group.

    Each row holds the two blocks as ``first`` and ``second``, each with its sample size ``n``.
    """
    counts = sides.withColumn(
        "blocks", F.ceil(F.col("distinct_values") / VALUES_PER_PAIRED_BLOCK)
    )
    other_blocks = F.sum("blocks").over(Window.partitionBy(*keys)) - F.col("blocks")
    paired_sides = counts.withColumn("other_blocks", other_blocks).filter(
        "other_blocks > 0"
    )
    blocks = build_value_blocks(
        frequencies, paired_sides, [*keys, "side"], value, VALUES_PER_PAIRED_BLOCK
    )

    is_first = F.col("side") == SIDES[0]
    pair_key = F.when(is_first, F.array("block", "other")).otherwise(
        F.array("other", "block")
    )
    block_struct = F.struct("numbers", "frequencies", "end", "n")
    return (
        blocks.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .groupBy(*keys, pair_key.alias("cell"))
        .agg(
            F.first(F.when(is_first, block_struct), ignorenulls=True).alias("first"),
            F.first(F.when(~is_first, block_struct), ignorenulls=True).alias("second"),
        )
    )


def derive_group_seed(seed: int, keys: Sequence[str]) -> Column:
    """Derive a per-group NumPy seed by hashing the base seed with the group keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)


def count_draws_in_range(
    rows: int, end: int, n: int, draws: np.ndarray, *seed: int
) -> np.ndarray:
    """Count each replicate's draws from ``n`` rows that fall in ``[end - rows, end)``."""
    return _count_draws_in_prefix(end, n, draws, seed) - _count_draws_in_prefix(
        end - rows, n, draws, seed
    )


def _count_draws_in_prefix(
    limit: int, population_size: int, draws: np.ndarray, seed: Sequence[int]
) -> np.ndarray:
    """Count each replicate's uniform draws that fall in the population's first ``limit`` rows.

    The population is bisected repeatedly, with the draws split binomially between the halves.
    Each split is seeded by the bounds of its range, so independent tasks get the same result
    without coordination.
    """
    low = 0
    high = population_size
    prefix_draws = np.zeros_like(draws)
    while low < limit < high:
        mid = (low + high) // 2
        rng = np.random.default_rng([*seed, low, high])
        left_draws = rng.binomial(draws, (mid - low) / (high - low))
        if limit <= mid:
            high, draws = mid, left_draws
        else:
            low = mid
            prefix_draws = prefix_draws + left_draws
            draws = draws - left_draws
    return prefix_draws + draws if limit == high else prefix_draws
