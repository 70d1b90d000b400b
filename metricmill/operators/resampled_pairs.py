"""Bootstrap draws of paired differences, for statistics that need the full resample.

Each task samples the pairs in one cell of the value block grid for a few replicates. The output
rows feed directly into the caller's aggregation and are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.operators.fanout import task_count
from metricmill.operators.reshape import cross_join_keys
from metricmill.operators.value_blocks import count_draws_in_range, derive_group_seed

REPLICATES_PER_TASK = 20
DRAWS_PER_BATCH = 500_000


def resample_pair_differences(
    grid: DataFrame, keys: Sequence[str], replicates: int, seed: int
) -> DataFrame:
    """Return side 1 minus side 2 as ``difference``, per group, ``replicate`` and sampled pair.

    ``grid`` comes from ``build_block_pairs``. A replicate has one pair per row of the larger side.
    """

    def sample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in (cell for batch in batches for cell in batch.to_dict("records")):
            task_replicates = min(REPLICATES_PER_TASK, replicates - cell["done"])
            for replicate, differences in _sample_cell_differences(
                cell, task_replicates
            ):
                yield pd.DataFrame(
                    [(*(cell[key] for key in keys), replicate, differences)]
                )

    template_df = grid.select(
        *keys,
        F.lit(0).alias("replicate"),
        F.lit(None).cast("array<double>").alias("drawn"),
    )
    return (
        cross_join_keys(grid, {"done": range(0, replicates, REPLICATES_PER_TASK)})
        .withColumn("seed", derive_group_seed(seed, [*keys, "done"]))
        .repartition(task_count(grid.sparkSession), "seed", "cell")
        .mapInPandas(sample_partition, template_df.schema)
        .select(*keys, "replicate", F.explode("drawn").alias("difference"))
    )


def _sample_cell_differences(
    cell: dict, replicates: int
) -> Iterator[tuple[int, np.ndarray]]:
    first = cell["first"]
    second = cell["second"]
    seed = [cell["seed"]]
    cumulative_counts = [np.cumsum(block["frequencies"]) for block in (first, second)]
    draw_counts = np.full(replicates, max(first["n"], second["n"]))
    for block, counts in zip((first, second), cumulative_counts, strict=True):
        draw_counts = count_draws_in_range(
            counts[-1], block["end"], block["n"], draw_counts, *seed
        )
        seed += [block["end"], block["end"]]
    rng = np.random.default_rng(seed)

    for replicate, pair_count in enumerate(draw_counts, start=cell["done"] + 1):
        for offset in range(0, pair_count, DRAWS_PER_BATCH):
            size = min(DRAWS_PER_BATCH, pair_count - offset)
            x, y = (
                c.searchsorted(rng.integers(c[-1], size=size), "right")
                for c in cumulative_counts
            )
            yield replicate, first["numbers"][x] - second["numbers"][y]
