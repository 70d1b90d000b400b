"""Ratio, rounding and variance expressions that handle empty or constant input safely."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_number(column: str) -> Column:
    """Cast the column to double and replace NaN with null so that aggregates ignore both."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None)).alias(column)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def relative_change(current: Column, baseline: Column) -> Column:
    """Return the relative change from ``baseline`` to ``current``; an increase is positive."""
    return ratio(current - baseline, baseline)


def drop_ratio(current: Column, previous: Column) -> Column:
    """Return the relative decrease from ``previous`` to ``current``; an increase is negative."""
    return ratio(previous - current, previous)


def round_half_even(value: Column, digits: int) -> Column:
    """Round as NumPy does: scale, take the nearest integer with ties to even, scale back."""
    scale = float(10**digits)
    # Adding zero turns -0.0 into 0.0.
    return F.rint(value * scale) / scale + 0.0


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x``, with coefficients ordered from the constant term up."""
    result = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group contains at least two distinct values.

    Merging partial moments can leave a variance of 1e-30 for a constant group, so use this
    aggregate to detect constant groups instead of comparing the variance with zero.
    """
    return F.min(value) < F.max(value)


def sample_variance(value: Column | str) -> Column:
    """Return the group's sample variance: exactly 0 if constant, null for fewer than two values."""
    return F.var_samp(value) * has_multiple_values(value).cast("int")


def population_std(value: Column | str) -> Column:
    """Return the group's population standard deviation, exactly 0 for a constant group."""
    return F.stddev_pop(value) * has_multiple_values(value).cast("int")
