"""Aggregations for distribution charts: histograms, pairwise 2D histograms and Q-Q plots."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import as_number, ratio
from metricmill.operators.fanout import repeat_rows
from metricmill.operators.joins import join_lookup
from metricmill.operators.quantiles import QUARTILES, summarize, value_counts
from metricmill.operators.reshape import union_by_name
from metricmill.sources.scratch import materialize


def bin_number(value: Column, low: Column, high: Column, bins: Column) -> Column:
    """Return the value's 0-based index among ``bins`` equal-width bins from ``low`` to ``high``.

    The last bin includes ``high``. If the range is a single point, all values fall in bin 0.
    """
    bin_index = F.coalesce(F.floor(ratio(bins * (value - low), high - low)), F.lit(0))
    return F.least(bin_index, bins - 1).cast("int")


def _auto_bin_count() -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts from a group's summary."""
    n = F.col("n")
    # The bit length of n - 1 equals ceil(log2(n)) and avoids floating-point error.
    sturges = F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0) + 1
    value_range = F.col("maximum") - F.col("minimum")
    freedman_diaconis = F.ceil(
        ratio(value_range * F.cbrt(n), (F.col("q75") - F.col("q25")) * 2)
    )
    return F.greatest(sturges, freedman_diaconis)


def _get_bin_ranges(
    frequencies: DataFrame, keys: Sequence[str], value: str, bins: int | Column | None
) -> DataFrame:
    """Return the ``minimum``, ``maximum`` and number of ``bins`` for each non-empty group."""
    if bins is None:
        group_stats = summarize(frequencies, keys, value, QUARTILES)
        bins = _auto_bin_count()
    else:
        numeric_value = as_number(value)
        range_aggs = F.min(numeric_value).alias("minimum"), F.max(numeric_value).alias(
            "maximum"
        )
        group_stats = frequencies.groupBy(*keys).agg(*range_aggs)
    num_bins = F.lit(bins).cast("int").alias("bins")
    return group_stats.select(*keys, "minimum", "maximum", num_bins).dropna(
        subset=["minimum"]
    )


def compute_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bins: int | Column | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Compute equal-width histograms per group: ``bin``, ``bin_low``, ``bin_high``, ``frequency``.

    ``bins`` is a number, an expression over the keys, or ``None`` to choose it from the data.
    Empty bins are included, unless ``split_by`` divides the counts among subgroups that share
    the group's bins.
    """
    frequencies = materialize(value_counts(df, [*keys, *split_by], value))
    ranges = materialize(_get_bin_ranges(frequencies, keys, value, bins))
    low = F.col("minimum")
    high = F.col("maximum")
    num_bins = F.col("bins")
    bin_index = bin_number(F.col(value), low, high, num_bins)
    binned = join_lookup(frequencies, ranges, keys).withColumn("bin", bin_index)
    if not split_by:
        binned = union_by_name(
            [
                binned,
                ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), num_bins - 1))),
            ]
        )

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / num_bins

    return (
        binned.groupBy(*keys, *split_by, "bin", low, high, num_bins)
        .agg(F.zeroifnull(F.sum("frequency")).alias("frequency"))
        .withColumns(
            {"bin_low": bin_edge(F.col("bin")), "bin_high": bin_edge(F.col("bin") + 1)}
        )
        .select(*keys, *split_by, "bin", "bin_low", "bin_high", "frequency")
    )


def compute_pairwise_histograms(
    df: DataFrame, measures: Sequence[str], bins: int
) -> DataFrame:
    """Compute a binned scatter matrix: the ``frequency`` of each non-empty cell per column pair."""
    numeric_df = materialize(df.select(*map(as_number, measures)))
    ranges = numeric_df.agg(
        *(F.min(name).alias(f"_{name}_low") for name in measures),
        *(F.max(name).alias(f"_{name}_high") for name in measures),
    )

    def assign_bin(name: str) -> Column:
        return bin_number(
            F.col(name), F.col(f"_{name}_low"), F.col(f"_{name}_high"), F.lit(bins)
        )

    binned = join_lookup(numeric_df, ranges, []).select(
        *(
            F.when(F.col(name).isNotNull(), assign_bin(name)).alias(name)
            for name in measures
        )
    )
    cells = [
        F.struct(F.lit(x), F.lit(y), F.col(x).alias("bin_x"), F.col(y).alias("bin_y"))
        for x, y in combinations(measures, 2)
    ]
    cell_keys = ("measure_x", "measure_y", "bin_x", "bin_y")
    return (
        binned.select(F.inline(F.array(*cells)).alias(*cell_keys))
        .dropna()
        .groupBy(*cell_keys)
        .agg(F.count("*").alias("frequency"))
    )


def compute_qq_points(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute Q-Q plot points by sorting each column independently and aligning on ``sort_rank``.

    Intended for non-null integer counts, which have low cardinality: ``n`` events produce at most
    about ``sqrt(2 n)`` distinct values. Cumulative frequencies give the ranks at which a column's
    value changes, and only the ranges between those ranks are expanded into rows.
    """
    unpivoted = df.unpivot([], list(measures), "measure", "value")
    last_rank = F.sum("frequency").over(Window.partitionBy("measure").orderBy("value"))
    breakpoints = (
        value_counts(unpivoted, ["measure"], "value")
        .withColumn("last_rank", last_rank)
        .groupBy("last_rank")
        .agg(
            *(
                F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m)
                for m in measures
            )
        )
    )
    desc_rank_window = Window.orderBy(F.desc("last_rank"))
    rank_ranges = breakpoints.select(
        "last_rank",
        F.lead("last_rank", 1, 0).over(desc_rank_window).alias("before"),
        *(F.min(measure).over(desc_rank_window).alias(measure) for measure in measures),
    )
    ranks = repeat_rows(rank_ranges, F.col("last_rank") - F.col("before"), "step")
    return ranks.select((F.col("before") + F.col("step")).alias("sort_rank"), *measures)
