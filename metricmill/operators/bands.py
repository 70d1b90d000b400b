"""Sigma-rule anomaly detection: flag values outside a rolling band of a time series.

Windows are row-based, so missing time buckets are skipped. Fill gaps first if those buckets
should count as zero.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import drop_ratio, round_half_even

# Decimal places for the rolling mean, the rolling standard deviation and the smoothed bounds.
MEAN_DIGITS = 1
STD_DIGITS = 2
BOUND_DIGITS = 4


@dataclass(frozen=True)
class SigmaRule:
    """Flags values over ``sigmas`` standard deviations from the previous ``periods`` rows' mean."""

    periods: int = 6
    sigmas: float | Column = 3

    def __post_init__(self) -> None:
        if self.periods < 2:
            raise ValueError("a standard deviation needs at least two periods")

    @property
    def memory(self) -> int:
        """Number of lookback rows needed to evaluate the rule for one row."""
        return self.periods + self.periods // 2


THREE_SIGMA = SigmaRule()


def trailing_aggregate(
    agg_fn: Callable[[str], Column], value: str, window: WindowSpec, periods: int
) -> Column:
    """Aggregate the preceding ``periods`` rows, or return null if they have too few values."""
    trailing_window = window.rowsBetween(-periods, -1)
    return F.when(
        F.count(value).over(trailing_window) == periods,
        agg_fn(value).over(trailing_window),
    )


def moving_average(
    value: Column, window: WindowSpec, periods: int, *, centered: bool
) -> Column:
    """Average the non-null values in a frame of ``periods`` rows around the current row.

    Unless ``centered``, the frame is truncated at the current row, as it is for the latest value.
    """
    lookahead = (periods - 1) // 2 if centered else 0
    return F.avg(value).over(window.rowsBetween(-(periods // 2), lookahead))


def with_bands(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    rule: SigmaRule = THREE_SIGMA,
    *,
    centered: bool = False,
) -> DataFrame:
    """Add band bounds and an alert flag to each row, using one shuffle and one sort.

    The new columns are ``rolling_mean``, ``rolling_std``, ``lower_bound``, ``upper_bound``,
    ``is_alert`` (strictly outside the band; false if there is none) and ``drop_ratio`` relative to
    the previous row. By default, later rows never change an alert flag. ``centered`` bands also
    look ahead, which gives a smoother chart but lets a spike widen its own band.
    """
    window = Window.partitionBy(*keys).orderBy(time)
    mean = trailing_aggregate(F.avg, value, window, rule.periods)
    std = trailing_aggregate(F.stddev_samp, value, window, rule.periods)
    rolling_stats = {
        "rolling_mean": round_half_even(mean, MEAN_DIGITS),
        "rolling_std": round_half_even(std, STD_DIGITS),
        "drop_ratio": drop_ratio(F.col(value), F.lag(value).over(window)),
    }
    center = F.col("rolling_mean")
    margin = F.col("rolling_std") * rule.sigmas
    bounds = {}
    for name, raw_bound in (
        ("lower_bound", center - margin),
        ("upper_bound", center + margin),
    ):
        smoothed_bound = moving_average(
            raw_bound, window, rule.periods, centered=centered
        )
        bounds[name] = round_half_even(smoothed_bound, BOUND_DIGITS)
    in_bounds = F.col(value).between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        df.withColumns(rolling_stats)
        .withColumns(bounds)
        .withColumn("is_alert", F.coalesce(~in_bounds, F.lit(False)))
    )
