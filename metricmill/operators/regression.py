"""Ordinary least squares from one aggregation of means and covariances."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import population_std

# Linear combinations of standardized predictors below this relative variance count as constant.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``r_squared`` is ``None`` if the target has zero variance."""

    intercept: float
    slopes: Mapping[str, float]
    r_squared: float | None

    def predict(self, predictors: Mapping[str, Column]) -> Column:
        terms = (predictors[name] * slope for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame, target: Column, predictors: Mapping[str, Column]
) -> LinearModel:
    """Regress the target on an intercept and the predictors, ignoring rows with missing values.

    Constant and collinear predictors are allowed. The slopes are then the minimum-norm solution,
    and the fitted values are still unique.
    """
    variables = {**predictors, "_target": target}
    numeric_df = df.select(
        *(value.cast("double").alias(name) for name, value in variables.items())
    )
    moments = (
        numeric_df.dropna()
        .agg(
            F.array(*(F.avg(name) for name in variables)),
            F.array(*(population_std(name) for name in variables)),
            F.array(
                *(F.array(*(F.covar_pop(x, y) for y in variables)) for x in variables)
            ),
        )
        .first()
    )
    means, stds, covariances = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )

    scales = np.divide(1, stds, out=np.zeros_like(stds), where=stds > 0)
    correlations = covariances * np.outer(scales, scales)
    target_correlations = correlations[:-1, -1]
    standardized_slopes = (
        np.linalg.pinv(correlations[:-1, :-1], rcond=_COLLINEARITY_TOLERANCE)
        @ target_correlations
    )
    slopes = standardized_slopes * scales[:-1] * stds[-1]
    return LinearModel(
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(predictors, slopes.tolist(), strict=True)),
        r_squared=(
            float(standardized_slopes @ target_correlations) if stds[-1] > 0 else None
        ),
    )
