import numpy as np
import pytest

from metricmill.operators.normality import shapiro_wilk
from metricmill.operators.ttests import student_ttest, welch_ttest
from tests.brute_force import reference_shapiro_w

SMALL = [1, 2, 3, 4, 5]
LARGE = [2, 4, 6, 8, 10, 12]


@pytest.fixture
def tested(frame):
    def run_ttest(test, **cases) -> dict[str, tuple]:
        rows = [
            (name, side, float(value))
            for name, samples in cases.items()
            for side, values in enumerate(samples, start=1)
            for value in values
        ]
        results = test(frame(rows, "name string, side int, x double"), ["name"], "x")
        return {
            row.name: (row.t_statistic, row.df, row.p_value)
            for row in results.collect()
        }

    return run_ttest


@pytest.fixture
def normality(frame):
    def run_shapiro_wilk(groups: dict) -> dict:
        rows = [
            (str(name), float(value))
            for name, values in groups.items()
            for value in values
        ]
        results = shapiro_wilk(
            frame(rows, "name string, x double"), ["name"], "x"
        ).collect()
        by_name = {row.name: row for row in results}
        return {name: by_name[str(name)] for name in groups}

    return run_shapiro_wilk


def test_student_ttest_matches_known_values_in_both_sample_orders(tested):
    results = tested(student_ttest, given=(SMALL, LARGE), swapped=(LARGE, SMALL))
    assert results["given"] == pytest.approx((-2.215647, 9, 0.053946), abs=1e-6)
    assert results["swapped"] == pytest.approx((2.215647, 9, 0.053946), abs=1e-6)


def test_welch_ttest_matches_known_values(tested):
    result = tested(welch_ttest, given=(SMALL, LARGE))["given"]
    assert result == pytest.approx((-2.376354, 6.972256, 0.049284), abs=1e-6)


@pytest.mark.parametrize("test", [student_ttest, welch_ttest])
def test_ttests_return_nulls_for_degenerate_samples(tested, test):
    results = tested(
        test, empty=(SMALL, []), singles=([1], [2]), flat=([0.1] * 7, [0.3] * 9)
    )
    assert set(results.values()) == {(None, None, None)}


def test_student_ttest_allows_single_observation_sample(tested):
    t, dof, _ = tested(student_ttest, lone=([9], SMALL))["lone"]
    assert (t, dof) == pytest.approx((6 / np.sqrt(2.5 * 1.2), 4))


def test_shapiro_wilk_matches_published_example(normality):
    result = normality(
        {"men": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]}
    )["men"]
    assert (result.w_statistic, result.p_value) == pytest.approx(
        (0.7888, 0.0067), abs=5e-5
    )


@pytest.mark.usefixtures("many_partitions")
def test_w_statistic_matches_reference(normality):
    rng = np.random.default_rng(2)
    groups = {n: rng.lognormal(3, 1, n).round() for n in (3, 4, 5, 6, 7, 12, 200, 6000)}
    for n, result in normality(groups).items():
        assert result.w_statistic == pytest.approx(
            reference_shapiro_w(groups[n]), rel=1e-9
        )
        assert result.calibrated == (n <= 5000)


@pytest.mark.parametrize("size", [3, 5, 9, 30])
def test_p_values_of_normal_samples_are_uniform(normality, size):
    groups = dict(enumerate(np.random.default_rng(size).normal(size=(1000, size))))
    p_values = sorted(result.p_value for result in normality(groups).values())
    assert np.abs(p_values - np.linspace(0, 1, 1000)).max() < 0.06


def test_shapiro_wilk_returns_nulls_for_undersized_or_constant_groups(normality):
    results = normality({"one": [1], "two": [1, 2], "flat": [0.1] * 20})
    assert {(result.w_statistic, result.p_value) for result in results.values()} == {
        (None, None)
    }
