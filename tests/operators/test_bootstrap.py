import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.operators import resampled_means, resampled_medians, value_blocks
from metricmill.operators.bootstrap import (
    BootstrapConfig,
    bootstrap_intervals,
    bootstrap_test,
)
from metricmill.operators.quantiles import value_counts
from tests.brute_force import reference_bootstrap
from tests.support import get_executed_plan, collect_sorted_rows

SMALL = [1, 2, 3, 4, 5]
LARGE = [2, 4, 6, 8, 10, 12]
LARGE_RESAMPLING = BootstrapConfig(seed=1, replicates=5000)


@pytest.fixture
def sides(frame):
    def make_samples_df(sample1, sample2):
        rows = [
            (side, float(v))
            for side, values in ((1, sample1), (2, sample2))
            for v in values
        ]
        return frame(rows, "side int, x double")

    return make_samples_df


@pytest.fixture
def spenders():
    rng = np.random.default_rng(4)
    return rng.lognormal(3, 0.5, 120), rng.lognormal(3.1, 0.5, 75)


@pytest.mark.parametrize("statistic", ["mean", F.avg])
def test_mean_bootstrap_converges_to_theoretical_values(sides, statistic):
    result = bootstrap_test(
        sides(SMALL, LARGE), [], "x", LARGE_RESAMPLING, statistic
    ).first()
    assert (result.n1, result.n2, result.mean1, result.mean2) == (5, 6, 3, 7)
    assert (result.boot_mean, result.boot_std) == pytest.approx((-4, 1.5092), rel=0.03)
    assert result.p_value == pytest.approx(0.008, abs=0.002)


def test_own_sizes_preserves_standard_error_of_smaller_sample(sides):
    result = bootstrap_test(
        sides(SMALL, [0] * 50), [], "x", LARGE_RESAMPLING, own_sizes=True
    ).first()
    assert result.boot_std == pytest.approx(np.sqrt(2 / 5), rel=0.03)


@pytest.mark.parametrize("copies", [1, 100])
def test_draws_across_blocks_sum_to_sample_size(frame, monkeypatch, copies):
    """With large, nearly equal values, an off-by-one draw count would dominate the variance."""
    monkeypatch.setattr(resampled_means, "VALUES_PER_BLOCK", 7)
    values = np.repeat(10**9 + np.arange(100) ** 2, copies)
    df = frame([("g", int(value)) for value in values], "g string, x long")
    result = bootstrap_intervals(df, ["g"], "x", LARGE_RESAMPLING).first()
    std_error = values.std() / np.sqrt(len(values))
    assert result.boot_std == pytest.approx(std_error, rel=0.03)
    assert result.ci_low == pytest.approx(
        values.mean() - 1.96 * std_error, abs=0.2 * std_error
    )
    assert result.ci_high == pytest.approx(
        values.mean() + 1.96 * std_error, abs=0.2 * std_error
    )


@pytest.mark.parametrize("second", [[0.1, 0.4, 0.4], [0.1, 0.4, 0.4, 7.7], [2.5]])
def test_median_fast_path_matches_reference_distribution(sides, second):
    first = [0.3, 1.0, 5.2]
    frequencies = value_counts(sides(first, second), ["side"], "x")
    size_aggs = F.sum("frequency").alias("n"), F.count("*").alias("distinct_values")
    block_pairs = value_blocks.build_block_pairs(
        frequencies, frequencies.groupBy("side").agg(*size_aggs), [], "x"
    )
    medians = resampled_medians.resample_median_differences(
        block_pairs, [], 10_000, seed=1
    )
    actual = medians.toPandas().estimate.to_numpy()
    reference = reference_bootstrap(first, second, np.median, 100_000)
    assert len(actual) == 10_000
    for threshold in np.unique(reference) + 1e-9:
        assert np.mean(actual <= threshold) == pytest.approx(
            np.mean(reference <= threshold), abs=0.02
        )


def test_median_bootstrap_matches_reference_regardless_of_block_size(
    sides, spenders, monkeypatch
):
    config = BootstrapConfig(seed=1, replicates=2000, confidence=0.8)
    result = bootstrap_test(sides(*spenders), [], "x", config, "median").first()
    reference = reference_bootstrap(*spenders, np.median, 20_000)
    expected = (reference.mean(), reference.std(), *np.quantile(reference, [0.1, 0.9]))
    actual = (result.boot_mean, result.boot_std, result.ci_low, result.ci_high)
    assert actual == pytest.approx(expected, abs=0.12 * reference.std())

    monkeypatch.setattr(value_blocks, "VALUES_PER_PAIRED_BLOCK", 50)
    assert bootstrap_test(sides(*spenders), [], "x", config, "median").first() == result


def test_resampled_pairs_have_exact_count_are_independent_and_avoid_shuffle(
    sides, spenders, monkeypatch
):
    monkeypatch.setattr(value_blocks, "VALUES_PER_PAIRED_BLOCK", 50)
    samples = sides(*spenders)
    config = BootstrapConfig(seed=1)
    counts_df = bootstrap_test(samples, [], "x", config, F.count)
    assert collect_sorted_rows(counts_df, "boot_mean", "boot_std") == [(120, 0)]
    pre_shuffle_plan = (
        get_executed_plan(counts_df).split("MapInPandas")[0].rsplit("Exchange", 1)[1]
    )
    assert "partial_count" in pre_shuffle_plan

    result = bootstrap_test(samples, [], "x", config, F.stddev_pop).first()
    reference = reference_bootstrap(*spenders, np.std, 20_000)
    expected = pytest.approx(
        (reference.mean(), reference.std()), abs=0.12 * reference.std()
    )
    assert (result.boot_mean, result.boot_std) == expected


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("statistic", ["mean", "median"])
def test_result_depends_on_seed_not_partitioning(sides, spenders, statistic):
    samples = sides(*(np.round(values * 100) for values in spenders))

    def run_bootstrap(df, seed):
        return collect_sorted_rows(
            bootstrap_test(df, [], "x", BootstrapConfig(seed), statistic)
        )

    baseline = run_bootstrap(samples, 1)
    assert run_bootstrap(samples.repartition(5), 1) == baseline
    assert run_bootstrap(samples, 2) != baseline


@pytest.mark.parametrize("statistic", ["mean", "median", F.max])
def test_degenerate_groups_return_nulls(frame, statistic):
    rows = [
        ("one side", 1, 3),
        ("one side", 1, 4),
        ("flat", 1, 5),
        ("flat", 1, 5),
        ("flat", 2, 2),
    ]
    samples = frame(rows, "g string, side int, x int")
    results = bootstrap_test(
        samples, ["g"], "x", BootstrapConfig(1, replicates=20), statistic
    )
    assert collect_sorted_rows(
        results, "g", "n1", "n2", "boot_mean", "boot_std", "p_value"
    ) == [
        ("flat", 2, 1, 3, 0, None),
        ("one side", 2, 0, None, None, None),
    ]


def test_rejects_invalid_options(sides):
    with pytest.raises(ValueError, match="confidence"):
        BootstrapConfig(1, confidence=95)
    with pytest.raises(ValueError, match="unknown statistic"):
        bootstrap_test(sides(SMALL, LARGE), [], "x", LARGE_RESAMPLING, "mode")
    with pytest.raises(ValueError, match="only the mean"):
        bootstrap_test(
            sides(SMALL, LARGE), [], "x", LARGE_RESAMPLING, "median", own_sizes=True
        )
