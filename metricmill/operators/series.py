"""Gap filling and period-over-period comparisons for regular time series.

A series has one row per time bucket. Its length depends on the time range rather than the event
volume, so a window over one series stays small regardless of the number of events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import relative_change
from metricmill.operators.fanout import repeat_rows, task_count
from metricmill.operators.joins import join_lookup
from metricmill.operators.reshape import KeyValues, cross_join_keys
from metricmill.sources.scratch import materialize


def fill_gaps(
    df: DataFrame,
    time_col: str,
    step: timedelta,
    keys: KeyValues | None = None,
    *,
    zero: Sequence[str] | None = None,
    start: Column | None = None,
    end: Column | None = None,
    reach: int | None = None,
) -> DataFrame:
    """Return one row per time step and listed key combination, filling missing counts with 0.

    All series cover the same time range: by default from the earliest to the latest time in ``df``.
    Rows with unlisted keys extend that range but are then dropped. ``start`` and ``end`` override
    its bounds, as literals or as aggregates over ``df``. If only some columns are counts, list
    them in ``zero``.

    Set ``reach`` to the maximum number of steps the caller looks back or ahead. The middle of much
    longer gaps is then skipped, so that one outlier timestamp does not generate centuries of zeros.
    """
    keys = keys or {}
    df = materialize(df)
    start_time = (F.min(time_col) if start is None else start).cast("timestamp_ntz")
    end_time = F.max(time_col) if end is None else end
    span_df = df.agg(
        start_time.alias("_start"),
        (_count_steps(start_time, end_time, step) + 1).alias("_length"),
    )
    if reach is None:
        steps_df = repeat_rows(span_df, F.col("_length"), "_step")
    else:
        steps_df = _generate_nearby_steps(df.select(time_col), span_df, step, reach)
    timestamp = F.col("_start") + F.lit(step) * (F.col("_step") - 1)
    spine_df = steps_df.select(
        timestamp.cast(df.schema[time_col].dataType).alias(time_col)
    )
    if keys:
        # A short time spine has a single partition. Repartition to spread the series across tasks.
        spine_df = cross_join_keys(spine_df, keys).repartition(
            task_count(df.sparkSession), *keys
        )
    return spine_df.join(df, [*keys, time_col], "left").fillna(0, zero)


def _count_steps(start: Column, timestamp: Column, step: timedelta) -> Column:
    return F.floor(
        (timestamp.cast("timestamp_ntz") - start).cast("long") / step.total_seconds()
    )


def _generate_nearby_steps(
    times_df: DataFrame, span_df: DataFrame, step: timedelta, reach: int
) -> DataFrame:
    """Generate steps in chunks of size ``reach`` around each timestamp and the span's bounds."""
    offset = _count_steps(F.col("_start"), F.col(times_df.columns[0]), step)
    anchors = (
        offset - reach,
        offset,
        offset + reach,
        F.lit(0),
        F.col("_length") - reach,
        F.col("_length"),
    )
    chunk_start = F.explode(
        F.array(*(F.floor(anchor / reach) * reach + 1 for anchor in anchors))
    )
    chunks_df = join_lookup(
        times_df.union(span_df.select("_start")), span_df, []
    ).select("_start", "_length", chunk_start.alias("_first"))
    steps = F.explode(F.sequence("_first", F.col("_first") + (reach - 1)))
    return (
        chunks_df.distinct()
        .withColumn("_step", steps)
        .filter("_step between 1 and _length")
    )


def lag_by_days(value: str, days: int, keys: Sequence[str], date_col: str) -> Column:
    """Return the value from ``days`` calendar days earlier, or null if that date has no row."""
    window = Window.partitionBy(*keys).orderBy(F.unix_date(date_col))
    return F.max(value).over(window.rangeBetween(-days, -days))


def add_period_changes(
    df: DataFrame, keys: Sequence[str], date_col: str, value: str
) -> DataFrame:
    """Add the relative day-over-day (``dod``) and week-over-week (``wow``) changes."""
    return df.withColumns(
        {
            "dod": relative_change(F.col(value), lag_by_days(value, 1, keys, date_col)),
            "wow": relative_change(F.col(value), lag_by_days(value, 7, keys, date_col)),
        }
    )
