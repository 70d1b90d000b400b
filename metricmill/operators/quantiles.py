"""Exact, linearly interpolated quantiles of groups of any size.

Rows are first aggregated to value counts, which handles any number of ties. Spark's
``percentile`` is exact, but holds a group's distinct values in one task's memory. For
high-cardinality groups:

1. A range sort splits every group into runs of consecutive values. Cumulative row counts
   identify the runs that contain a quantile, and those runs form its bracket.
2. Values outside the brackets are snapped down to the nearest bracket bound. This preserves
   ranks while reducing cardinality, so ``percentile`` still returns the exact quantiles.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio, has_multiple_values
from metricmill.operators.joins import join_lookup
from metricmill.operators.reshape import select_non_missing
from metricmill.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Maximum number of distinct values per group that one task may hold in memory.
VALUES_HELD = 50_000
# A bracket spans at most two runs.
VALUES_PER_RUN = 8_000

QuantileLevels = Mapping[str, float]


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the ``frequency`` of each distinct value per group."""
    valid_df = select_non_missing(rows, keys, value)
    return valid_df.groupBy(*keys, value).agg(F.count("*").alias("frequency"))


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, levels: QuantileLevels
) -> DataFrame:
    """Return one row per group, with a column for each named quantile level."""
    return summarize(value_counts(rows, keys, value), keys, value, levels).select(
        *keys, *levels
    )


def summarize(
    frequencies: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: QuantileLevels,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute frequency-weighted summary statistics from the output of :func:`value_counts`.

    Each group gets ``n``, ``mean``, the sample standard deviation ``std``, ``minimum``, the named
    quantiles, ``maximum``, and any ``extra_aggs`` evaluated over the frequency table.
    """
    frequencies = materialize(frequencies)
    numeric_value = F.col(value).cast("double")
    weight = F.col("frequency")
    if (
        frequencies.groupBy(*keys)
        .count()
        .filter(F.col("count") > VALUES_HELD)
        .isEmpty()
    ):
        window = Window.partitionBy(*keys)
        mean = F.sum(numeric_value * weight).over(window) / F.sum(weight).over(window)
        prepared_df = frequencies.withColumns({"_mean": mean, "_ranked": numeric_value})
    else:
        brackets = _find_quantile_brackets(frequencies, keys, numeric_value, levels)
        prepared_df = join_lookup(frequencies, brackets, keys).withColumn(
            "_ranked", _snap_to_bracket(numeric_value, levels)
        )

    n = F.sum(weight)
    deviation = numeric_value - F.col("_mean")
    # The second term corrects for rounding error in the mean.
    sum_squares = (
        F.sum(weight * deviation * deviation) - F.sum(weight * deviation) ** 2 / n
    )
    variance = ratio(
        F.when(has_multiple_values(numeric_value), sum_squares).otherwise(0), n - 1
    )
    quantiles = F.percentile("_ranked", list(levels.values()), weight)
    return prepared_df.groupBy(*keys).agg(
        F.zeroifnull(n).alias("n"),
        (F.sum(numeric_value * weight) / n).alias("mean"),
        F.sqrt(variance).alias("std"),
        F.min(numeric_value).alias("minimum"),
        *(quantiles[index].alias(name) for index, name in enumerate(levels)),
        F.max(numeric_value).alias("maximum"),
        *extra_aggs,
    )


def _find_quantile_brackets(
    frequencies: DataFrame,
    keys: Sequence[str],
    numeric_value: Column,
    levels: QuantileLevels,
) -> DataFrame:
    """Return each group's ``_mean`` and the bounds of the runs that contain each quantile."""
    # After sorting, these IDs increase with the sort order and are consecutive within a partition.
    run_id = F.expr(f"monotonically_increasing_id() DIV {VALUES_PER_RUN}")
    runs_df = (
        frequencies.orderBy(*keys, numeric_value)
        .withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min(numeric_value).alias("_low"),
            F.max(numeric_value).alias("_high"),
            F.sum("frequency").alias("_rows"),
            F.sum(numeric_value * F.col("frequency")).alias("_total"),
        )
    )
    window = Window.partitionBy(*keys)
    cumulative_df = runs_df.withColumns(
        {
            "_end": F.sum("_rows").over(window.orderBy("_run")),
            "_n": F.sum("_rows").over(window),
        }
    )
    bounds = []
    for name, level in levels.items():
        rank = (F.col("_n") - 1) * level
        for bound, bound_rank in (("low", F.floor(rank)), ("high", F.ceil(rank))):
            candidate_bound = F.when(F.col("_end") > bound_rank, F.col(f"_{bound}"))
            bounds.append(F.min(candidate_bound).alias(f"_{name}_{bound}"))
    return cumulative_df.groupBy(*keys).agg(
        (F.sum("_total") / F.sum("_rows")).alias("_mean"), *bounds
    )


def _snap_to_bracket(numeric_value: Column, levels: QuantileLevels) -> Column:
    """Keep values inside a bracket and snap the rest down to the nearest bracket bound."""
    capped_values = [
        F.when(
            numeric_value >= F.col(f"_{name}_low"),
            F.least(numeric_value, F.col(f"_{name}_high")),
        )
        for name in levels
    ]
    return F.greatest(F.lit(-math.inf), *capped_values)
