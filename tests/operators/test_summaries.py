import numpy as np
import pandas as pd
import pytest

from metricmill.operators import histograms, summaries
from tests.support import assert_rows, at, collect_sorted_rows


@pytest.fixture
def numbers() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    a = rng.lognormal(size=500)
    b = np.where(rng.random(500) < 0.2, np.nan, a + rng.normal(size=500))
    return pd.DataFrame({"a": a, "b": b, "flat": 0.1})


@pytest.fixture
def measured(frame, numbers):
    return frame(
        numbers.itertuples(index=False), "a double, b double, flat double"
    ).repartition(3)


def test_describe_matches_pandas(measured, numbers):
    assert tuple(summaries.describe(measured, [], "b").first()) == pytest.approx(
        tuple(numbers.b.describe())
    )


def test_describe_timestamps_uses_second_precision(frame):
    times = ["2024-03-10 02:00:00.9", "2024-03-10 02:00:03", "2024-03-10 02:00:10"]
    df = frame([(at(time),) for time in times], "t timestamp_ntz")
    summary = summaries.describe_timestamps(df, [], "t").first()
    seconds = {
        name: value.second for name, value in summary.asDict().items() if name != "n"
    }
    assert seconds == {
        "mean": 4,
        "minimum": 0,
        "q25": 1,
        "median": 3,
        "q75": 6,
        "maximum": 10,
    }
    assert summary.median == at("2024-03-10 02:00:03")


def test_correlations_use_pairwise_complete_rows(measured, numbers):
    matrix = summaries.compute_correlation_matrix(
        measured, ["a", "b", "flat"]
    ).collect()
    cells = {(x, y): (n, r) for x, y, n, r in matrix}
    assert cells["a", "b"] == pytest.approx(
        (numbers.b.count(), numbers.a.corr(numbers.b))
    )
    assert cells["b", "a"] == cells["a", "b"]
    assert cells["a", "a"] == (500, 1)
    assert cells["a", "flat"] == cells["flat", "flat"] == (500, None)


def test_z_scores_use_population_stddev_per_group(frame):
    df = frame([("x", 1), ("x", 3), ("x", None), ("y", 5), ("y", 5)], "g string, v int")
    assert_rows(
        summaries.standardize(df, {"z": "v"}, ["g"]),
        [
            ("x", 1, -1.0),
            ("x", 3, 1.0),
            ("x", None, None),
            ("y", 5, None),
            ("y", 5, None),
        ],
    )


def test_whiskers_include_fence_and_are_clamped_to_quartiles(frame):
    groups = {
        "at limit": [1, 2, 3, 4, 7],
        "beyond": [1, 2, 3, 4, 8],
        "in box": [0, 0, 0, 100],
    }
    df = frame(
        [(name, v) for name, values in groups.items() for v in values],
        "g string, v int",
    )
    box_stats = summaries.compute_box_stats(df, ["g"], "v")
    assert collect_sorted_rows(box_stats, "g", "whisker_high", "outliers") == [
        ("at limit", 7, 0),
        ("beyond", 4, 1),
        ("in box", 25, 1),
    ]


def test_profile_counts_null_and_nan_as_missing_but_not_blanks(frame):
    df = frame([(float("nan"), ""), (None, None), (1.0, " ")], "x double, text string")
    expected = [("x", "double", 3, 2, 2 / 3), ("text", "string", 3, 1, 1 / 3)]
    assert_rows(summaries.profile_columns(df), expected)


@pytest.mark.parametrize(("bins", "numpy_bins"), [(22, 22), (None, "fd")])
def test_histogram_matches_numpy(measured, numbers, bins, numpy_bins):
    counts, edges = np.histogram(numbers.a, numpy_bins)
    expected = zip(range(len(counts)), edges[:-1], edges[1:], counts, strict=True)
    assert_rows(histograms.compute_histogram(measured, [], "a", bins), list(expected))


def test_constant_column_falls_in_first_sturges_bin(frame):
    bins = histograms.compute_histogram(frame([(5,)] * 8, "v int"), [], "v")
    assert collect_sorted_rows(bins, "bin", "frequency") == [
        (0, 8),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_pairwise_histograms_match_numpy(measured, numbers):
    complete_rows = numbers.dropna()
    ranges = [(numbers[name].min(), numbers[name].max()) for name in "ab"]
    grid, _, _ = np.histogram2d(complete_rows.a, complete_rows.b, bins=5, range=ranges)
    expected = [
        ("a", "b", x, y, int(grid[x, y])) for x, y in zip(*grid.nonzero(), strict=True)
    ]
    assert_rows(
        histograms.compute_pairwise_histograms(measured, ["a", "b"], 5), expected
    )
