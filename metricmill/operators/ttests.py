"""Per-group two-sample t-tests, computed in a single aggregation.

The input's ``side`` column assigns each row to sample 1 or sample 2 of its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import ratio, sample_variance
from metricmill.functions.distributions import student_two_sided_p
from metricmill.operators.reshape import select_non_missing

SIDES = (1, 2)


def compute_two_sample_moments(
    samples: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the size, mean and sample variance of both samples in each group.

    The output columns are ``n1``, ``n2``, ``mean1``, ``mean2``, ``var1`` and ``var2``.
    """
    values_by_side = {
        side: F.when(F.col("side") == side, F.col(value)) for side in SIDES
    }
    moments = [
        agg_func(values_by_side[side]).alias(f"{name}{side}")
        for name, agg_func in (
            ("n", F.count),
            ("mean", F.avg),
            ("var", sample_variance),
        )
        for side in SIDES
    ]
    return (
        select_non_missing(samples, [*keys, "side"], value).groupBy(*keys).agg(*moments)
    )


def student_ttest(samples: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Run Student's pooled-variance t-test for each group.

    Returns the sample moments, ``t_statistic``, ``df`` and the two-sided ``p_value``. The last
    three are null if either sample is empty or both samples are constant.
    """
    n1, n2 = F.col("n1"), F.col("n2")
    sum_sq1, sum_sq2 = (
        F.zeroifnull(f"var{side}") * (F.col(f"n{side}") - 1) for side in SIDES
    )
    pooled_variance = ratio(sum_sq1 + sum_sq2, n1 + n2 - 2)
    error_variance = ratio(pooled_variance, n1) + ratio(pooled_variance, n2)
    return _add_ttest_columns(
        compute_two_sample_moments(samples, keys, value), error_variance, n1 + n2 - 2
    )


def welch_ttest(samples: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Run Welch's unequal-variance t-test, returning the same columns as :func:`student_ttest`.

    The test results are null if either sample has fewer than two values or both are constant.
    """
    return add_welch_ttest(compute_two_sample_moments(samples, keys, value))


def add_welch_ttest(moments: DataFrame) -> DataFrame:
    """Add Welch's t-test columns to moments in the schema of :func:`compute_two_sample_moments`."""
    mean_var1 = ratio("var1", "n1")
    mean_var2 = ratio("var2", "n2")
    dof = ratio(
        (mean_var1 + mean_var2) ** 2,
        ratio(mean_var1**2, F.col("n1") - 1) + ratio(mean_var2**2, F.col("n2") - 1),
    )
    return _add_ttest_columns(moments, mean_var1 + mean_var2, dof)


def _add_ttest_columns(
    moments: DataFrame, error_variance: Column, dof: Column
) -> DataFrame:
    t = F.col("t_statistic")
    mean_diff = F.col("mean1") - F.col("mean2")
    return (
        moments.withColumn("t_statistic", ratio(mean_diff, F.sqrt(error_variance)))
        .withColumn("df", F.when(t.isNotNull(), dof))
        .withColumn("p_value", student_two_sided_p(t, F.col("df")))
    )
