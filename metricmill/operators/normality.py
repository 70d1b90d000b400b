"""Shapiro-Wilk test on full groups of any size, using a distributed sort and one aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import polynomial, ratio, sample_variance
from metricmill.functions.distributions import normal_quantile, normal_upper_tail
from metricmill.operators.ranking import add_row_number
from metricmill.operators.reshape import select_non_missing

CALIBRATED_SIZE_RANGE = (3, 5000)

# Polynomial coefficients from algorithm AS R94 (Royston, 1995), constant term first: corrections
# for the two outermost weights, then the normalizing transform of W for n <= 11 and n > 11.
_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def shapiro_wilk(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``n``, ``w_statistic``, ``p_value`` and whether p is ``calibrated`` for n, per group.

    W and p are null for constant groups and groups with fewer than three values.
    """
    n = F.col("group_size")
    position = F.col("position")
    score = F.col("score")
    numeric_value = F.col(value).cast("double")
    scored_df = add_row_number(
        select_non_missing(df, keys, value), keys, [value]
    ).withColumn("score", normal_quantile((position - 0.375) / (n + 0.25)))

    # The outermost pair of values uses a corrected weight, as does the next pair when n > 5.
    depth = F.least(position, n + 1 - position)
    is_outer = depth == 1
    is_second = (depth == 2) & (n > 5)
    is_inner = ~is_outer & ~is_second
    stats_df = scored_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        sample_variance(numeric_value).alias("variance"),
        F.sum(score * score).alias("score_squares"),
        F.max(F.when(is_outer, score)).alias("outer_score"),
        F.max(F.when(is_second, score)).alias("second_score"),
        F.sum(F.when(is_outer, F.signum(score) * numeric_value)).alias("outer_gap"),
        F.sum(F.when(is_second, F.signum(score) * numeric_value).otherwise(0)).alias(
            "second_gap"
        ),
        F.sum(F.when(is_inner, score * score)).alias("inner_squares"),
        F.sum(F.when(is_inner, score * numeric_value)).alias("inner_product"),
    )
    return stats_df.select(
        *keys, "n", _compute_w_statistic().alias("w_statistic")
    ).withColumns(
        {
            "p_value": _compute_p_value(F.col("w_statistic"), F.col("n")),
            "calibrated": F.col("n").between(*CALIBRATED_SIZE_RANGE),
        }
    )


def _compute_w_statistic() -> Column:
    """Compute W, the squared correlation between the sorted values and the unit-norm weights."""
    n = F.col("n")
    norm = F.sqrt("score_squares")
    inv_sqrt_n = 1 / F.sqrt(n)
    corrected_weight = ratio("outer_score", norm) + polynomial(
        inv_sqrt_n, _OUTER_WEIGHT_COEFFS
    )
    outer_weight = F.when(n == 3, math.sqrt(0.5)).otherwise(corrected_weight)
    second_weight = F.zeroifnull(
        ratio("second_score", norm) + polynomial(inv_sqrt_n, _SECOND_WEIGHT_COEFFS)
    )
    inner_scale = F.sqrt(
        ratio(1 - outer_weight**2 * 2 - second_weight**2 * 2, "inner_squares")
    )
    weighted_sum = (
        outer_weight * F.col("outer_gap")
        + second_weight * F.col("second_gap")
        + F.zeroifnull(inner_scale * F.col("inner_product"))
    )
    w = F.least(weighted_sum**2 / (F.col("variance") * (n - 1)), F.lit(1.0))
    return F.when((n >= 3) & (F.col("variance") > 0), w)


def _compute_p_value(w: Column, n: Column) -> Column:
    log_complement = F.log(1 - w)
    transformed_w = -F.log(polynomial(n, _SMALL_N_GAMMA_COEFFS) - log_complement)
    z_small_n = ratio(
        transformed_w - polynomial(n, _SMALL_N_MEAN_COEFFS),
        F.exp(polynomial(n, _SMALL_N_LOG_STD_COEFFS)),
    )
    z_large_n = ratio(
        log_complement - polynomial(F.log(n), _LARGE_N_MEAN_COEFFS),
        F.exp(polynomial(F.log(n), _LARGE_N_LOG_STD_COEFFS)),
    )
    exact_p_n3 = F.greatest(
        (F.asin(F.sqrt(w)) - math.pi / 3) * (6 / math.pi), F.lit(0.0)
    )
    return (
        F.when(w.isNull() | (w == 1), w)
        .when(n == 3, exact_p_n3)
        .otherwise(normal_upper_tail(F.when(n <= 11, z_small_n).otherwise(z_large_n)))
    )
