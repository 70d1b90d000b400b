import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.functions import arithmetic, distributions


@pytest.fixture
def evaluate(frame):
    def evaluate_expression(expression, numbers):
        input_df = frame([(number,) for number in numbers], "x double")
        return [row[0] for row in input_df.select(expression).collect()]

    return evaluate_expression


def test_rounding_matches_numpy(evaluate):
    numbers = [1.015, 2.675, 0.125, 0.375, -0.125, 1e9 + 0.005, -0.001]
    rounded = evaluate(arithmetic.round_half_even(F.col("x"), 2), numbers)
    assert rounded == np.round(numbers, 2).tolist()
    assert math.copysign(1, rounded[-1]) == 1


def test_change_ratios_are_null_for_zero_or_null_baseline(evaluate):
    baselines = [8.0, 0.0, None]
    assert evaluate(arithmetic.relative_change(F.lit(10), F.col("x")), baselines) == [
        0.25,
        None,
        None,
    ]
    assert evaluate(arithmetic.drop_ratio(F.lit(10), F.col("x")), baselines) == [
        -0.25,
        None,
        None,
    ]


def test_constant_column_has_zero_variance_across_partitions(spark):
    constant_df = spark.range(0, 1003, 1, 7).select(
        (F.lit(0.1) + F.col("id") * 0).alias("x")
    )
    stats = constant_df.agg(
        arithmetic.sample_variance("x"), arithmetic.population_std("x")
    ).first()
    assert tuple(stats) == (0, 0)


def test_normal_distribution_functions_match_standard_library(evaluate):
    z_scores = [0.0, -1.0, 1.96, 12.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    *p_values, null_result = evaluate(
        distributions.normal_two_sided_p(F.col("x")), [*z_scores, None]
    )
    assert p_values == pytest.approx(expected, rel=1e-10, abs=0)
    assert null_result is None

    probabilities = [1e-13, 1e-7, 0.025, 0.5, 0.9, 0.99]
    quantiles = evaluate(distributions.normal_quantile(F.col("x")), probabilities)
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-13
    )


@pytest.mark.parametrize(
    ("df", "closed_form"),
    [
        (1, lambda t: 1 - 2 * math.atan(abs(t)) / math.pi),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (10**10, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_student_t_p_values_match_closed_forms(evaluate, df, closed_form):
    t_statistics = [0.0, 0.001, -0.7, 1.0, 2.5, -6.0]
    p_values = evaluate(
        distributions.student_two_sided_p(F.col("x"), F.lit(df)), t_statistics
    )
    assert p_values == pytest.approx([closed_form(t) for t in t_statistics], rel=1e-5)
