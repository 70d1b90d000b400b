"""Descriptive statistics: summaries, box plots, z-scores, correlations and column profiles."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import (
    as_number,
    population_std,
    ratio,
    has_multiple_values,
)
from metricmill.functions.dates import epoch_micros, micros_to_truncated_timestamp
from metricmill.operators.joins import join_lookup
from metricmill.operators.quantiles import QUARTILES, summarize, value_counts
from metricmill.sources.scratch import materialize

WHISKER_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group."""
    return summarize(value_counts(df, keys, value_col), keys, value_col, QUARTILES)


def describe_timestamps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Compute count, mean, min, max and exact quartiles of a timestamp column per group.

    The resulting timestamps are truncated to whole seconds.
    """
    micros = epoch_micros(F.col(time_col))
    frequencies = value_counts(df, keys, time_col).withColumn(time_col, micros)
    # Sum as decimal: a double cannot hold the sum of many timestamps with second precision.
    total = F.sum(F.col(time_col).cast("decimal(18,0)") * F.col("frequency"))
    exact_mean = F.floor(total / F.sum("frequency")).alias("exact_mean")
    summary = summarize(frequencies, keys, time_col, QUARTILES, exact_mean)
    timestamp_cols = (
        micros_to_truncated_timestamp(F.col(name)).alias(name)
        for name in ("minimum", *QUARTILES, "maximum")
    )
    return summary.select(
        *keys,
        "n",
        micros_to_truncated_timestamp(F.col("exact_mean")).alias("mean"),
        *timestamp_cols,
    )


def compute_box_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute box plot statistics per group, along with ``n``, ``mean``, ``std`` and ``maximum``.

    The whiskers end at the furthest values within 1.5 interquartile ranges of the box, and never
    inside it. ``outliers`` counts the values beyond them.
    """
    frequencies = materialize(value_counts(df, keys, value_col))
    value = F.col(value_col)
    q25 = F.col("q25")
    q75 = F.col("q75")
    max_whisker_length = (q75 - q25) * WHISKER_IQR_MULTIPLIER
    is_inlier = value.between(q25 - max_whisker_length, q75 + max_whisker_length)
    return (
        join_lookup(
            frequencies, summarize(frequencies, keys, value_col, QUARTILES), keys
        )
        .groupBy(*keys, "n", "mean", "std", *QUARTILES)
        .agg(
            F.least(F.min(F.when(is_inlier, value)), q25).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q75).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias("outliers"),
            F.max(value).alias("maximum"),
        )
    )


def standardize(
    df: DataFrame, scores: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add z-score columns. ``scores`` maps each output column to its input column.

    Values are scaled by the group's population standard deviation. Constant columns yield null.
    """
    df = materialize(df)
    numeric_cols = {score: as_number(column) for score, column in scores.items()}
    moments = df.groupBy(*keys).agg(
        *(F.avg(col).alias(f"_{score}_mean") for score, col in numeric_cols.items()),
        *(
            population_std(col).alias(f"_{score}_std")
            for score, col in numeric_cols.items()
        ),
    )
    z_scores = [
        ratio(col - F.col(f"_{score}_mean"), f"_{score}_std").alias(score)
        for score, col in numeric_cols.items()
    ]
    return join_lookup(df, moments, keys).select(*df.columns, *z_scores)


def _build_pearson_aggs(x_col: str, y_col: str) -> list[Column]:
    """Build the ``n`` and ``correlation`` aggregates over rows where both columns are non-null."""
    both_non_null = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    x = F.when(both_non_null, F.col(x_col))
    y = F.when(both_non_null, F.col(y_col))
    coefficient = ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped = F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0))
    correlation = F.when(
        has_multiple_values(x) & has_multiple_values(y),
        1.0 if x_col == y_col else clamped,
    )
    return [F.count(x).alias("n"), correlation.alias("correlation")]


def compute_correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise-complete rows.

    The correlation is null if either column is constant or there are fewer than two rows.
    """
    numeric_df = df.select(*map(as_number, measures))
    aggs_by_pair = {}
    for x_col, y_col in combinations_with_replacement(measures, 2):
        aggs_by_pair[x_col, y_col] = aggs_by_pair[y_col, x_col] = _build_pearson_aggs(
            x_col, y_col
        )
    matrix = [
        F.struct(F.lit(x).alias("measure_x"), F.lit(y).alias("measure_y"), *aggs)
        for (x, y), aggs in aggs_by_pair.items()
    ]
    return numeric_df.agg(F.array(*matrix).alias("cells")).select(F.inline("cells"))


def profile_columns(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report each column's data type, row count and null/NaN count per group in a single pass."""
    profiles = []
    for name, data_type in df.drop(*keys).dtypes:
        missing = F.isnull(name)
        if data_type in ("float", "double"):
            missing |= F.isnan(name)
        profiles.append(
            F.struct(F.lit(name), F.lit(data_type), F.count("*"), F.count_if(missing))
        )
    columns = F.inline("profiles").alias(
        "column_name", "data_type", "row_count", "missing"
    )
    return (
        df.groupBy(*keys)
        .agg(F.array(*profiles).alias("profiles"))
        .select(*keys, columns)
        .withColumn("missing_share", ratio("missing", "row_count"))
    )
