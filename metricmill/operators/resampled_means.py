"""Bootstrap replicates of group means, without generating a row per draw.

A resample's mean depends only on how often each distinct value was drawn, and those counts are
multinomial. Spark aggregates every group to value frequencies, splits them into small blocks, and
samples each block's counts for all replicates in one task. The cost scales with the number of
distinct values rather than rows, and every resample still has exactly the requested size.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.fanout import task_count
from metricmill.operators.value_blocks import (
    count_draws_in_range,
    derive_group_seed,
    build_value_blocks,
)

VALUES_PER_BLOCK = 2000
# Sampling one binomial count costs about as much as sampling this many individual rows, so a block
# with few repeated values is resampled row by row.
_DRAWS_PER_BINOMIAL = 16


def resample_means(
    frequencies: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    value: str,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Return one row per group and ``replicate``, with the resample's mean as ``estimate``.

    ``frequencies`` has each group's distinct values with their ``frequency``. ``groups`` has one
    row per group to resample: its size ``n``, its ``distinct_values`` and the number of ``draws``.
    """
    blocks_df = (
        build_value_blocks(frequencies, groups, keys, value, VALUES_PER_BLOCK)
        .repartition(task_count(frequencies.sparkSession))
        .withColumn("seed", derive_group_seed(seed, keys))
    )

    @F.pandas_udf("array<double>")
    def sample_block_sums(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [
                _resample_block_sums(replicates, **block)
                for block in batch.to_dict("records")
            ]
        )

    block_sums = sample_block_sums(
        F.struct("numbers", "frequencies", "end", "n", "draws", "seed")
    )
    return (
        blocks_df.select(
            *keys, "draws", F.posexplode(block_sums).alias("replicate", "block_sum")
        )
        .groupBy(*keys, (F.col("replicate") + 1).alias("replicate"))
        .agg((F.sum("block_sum") / F.max("draws")).alias("estimate"))
    )


def _resample_block_sums(
    replicates: int,
    numbers: np.ndarray,
    frequencies: np.ndarray,
    end: int,
    n: int,
    draws: int,
    seed: int,
) -> np.ndarray:
    """Return each replicate's sum of the values drawn from the block ending at row ``end``."""
    row_count = int(frequencies.sum())
    draw_counts = count_draws_in_range(
        row_count, end, n, np.full(replicates, draws), seed
    )
    rng = np.random.default_rng([seed, end, end])
    if max(row_count, draw_counts.mean()) <= _DRAWS_PER_BINOMIAL * len(numbers):
        population = np.repeat(numbers, frequencies)
        return np.array(
            [population[rng.integers(row_count, size=k)].sum() for k in draw_counts]
        )
    return (rng.multinomial(draw_counts, frequencies / row_count) * numbers).sum(axis=1)
