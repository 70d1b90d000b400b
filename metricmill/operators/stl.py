"""Seasonal-trend decomposition using LOESS (STL; Cleveland et al., 1990) for multiple series.

Without robustness iterations, each fitted point depends only on a fixed window around it. Each
series is therefore split into blocks that overlap by that window and are fitted independently.
The result is identical to fitting the whole series, and no task holds more than one block.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from metricmill.functions.dates import HOUR, bucket_index
from metricmill.operators.fanout import task_count

POINTS_PER_BLOCK = 20_000


@dataclass(frozen=True)
class Seasonality:
    """STL parameters: sampling interval, points per cycle and the three smoother spans (odd)."""

    step: timedelta = HOUR
    period: int = 24
    seasonal_span: int = 7
    trend_span: int = 47
    low_pass_span: int = 25
    passes: int = 5

    @property
    def reach(self) -> int:
        """Maximum distance, in points, at which a value can affect the fit.

        Includes one extra pass to account for the one-sided windows at the boundaries.
        """
        cycles = self.seasonal_span // 2 + 1
        per_pass = cycles * self.period + self.low_pass_span // 2 + self.trend_span // 2
        return (self.passes + 1) * per_pass


DAILY_SEASONALITY = Seasonality()


def decompose(
    series: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    seasonality: Seasonality = DAILY_SEASONALITY,
) -> DataFrame:
    """Decompose gap-free series into additive ``trend``, ``seasonal`` and ``residual`` components.

    All three are null for a series shorter than two cycles.
    """
    series = series.select(*keys, time, value)
    columns = series.columns
    component_fields = [
        StructField(name, DoubleType()) for name in ("trend", "seasonal")
    ]

    def fit_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(time)
        trend, seasonal = _fit_stl(block[value].to_numpy(float), seasonality)
        return block[columns].assign(trend=trend, seasonal=seasonal)[block["_owned"]]

    point_index = bucket_index(F.col(time), seasonality.step)
    first_block, owner_block, last_block = (
        F.floor((point_index + offset) / POINTS_PER_BLOCK)
        for offset in (-seasonality.reach, 0, seasonality.reach)
    )
    return (
        series.withColumn("_block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("_owned", F.col("_block") == owner_block)
        .repartition(task_count(series.sparkSession), *keys, "_block")
        .groupBy(*keys, "_block")
        .applyInPandas(
            fit_block, StructType([*series.schema.toNullable(), *component_fields])
        )
        .withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal"))
    )


def _fit_stl(
    values: np.ndarray, seasonality: Seasonality
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of a single block."""
    period = seasonality.period
    if len(values) < 2 * period:
        return np.full(len(values), np.nan), np.full(len(values), np.nan)
    trend = seasonal = np.zeros(len(values))
    for _ in range(seasonality.passes):
        detrended = values - trend
        cycles = np.empty(len(values) + 2 * period)
        for phase in range(period):
            cycles[phase::period] = _loess(
                detrended[phase::period], seasonality.seasonal_span, 1
            )
        low_pass = cycles
        for width in (period, period, 3):
            low_pass = np.convolve(low_pass, np.full(width, 1 / width), mode="valid")
        seasonal = cycles[period:-period] - _loess(low_pass, seasonality.low_pass_span)
        trend = _loess(values - seasonal, seasonality.trend_span)
    return trend, seasonal


def _loess(values: np.ndarray, span: int, beyond: int = 0) -> np.ndarray:
    """Fit a tricube-weighted local linear regression, extrapolating ``beyond`` points per side."""
    size, width = len(values), min(span, len(values))
    positions = np.arange(-beyond, size + beyond)[:, None]
    neighbours = np.clip(positions - span // 2, 0, size - width) + np.arange(width)
    offsets = neighbours - positions
    radius = np.abs(offsets).max(axis=1, keepdims=True) + (span - width) // 2
    weights = (1 - (np.abs(offsets) / radius) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    mean_offset = (weights * offsets).sum(axis=1, keepdims=True)
    variance = (weights * (offsets - mean_offset) ** 2).sum(axis=1, keepdims=True)
    slope_factor = np.divide(
        mean_offset, variance, out=np.zeros_like(variance), where=variance > 0
    )
    return (
        weights * (1 - slope_factor * (offsets - mean_offset)) * values[neighbours]
    ).sum(axis=1)
