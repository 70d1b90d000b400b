import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.operators import quantiles
from tests.support import collect_sorted_rows

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "q25": 0.25,
    "median": 0.5,
    "p999": 0.999,
    "highest": 1.0,
}


def generate_samples() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    size = 30_000
    return {
        "heavy tail": rng.standard_cauchy(size),
        "one value has a third": np.where(np.arange(size) % 3, rng.random(size), 0.5),
        "gap at the median": np.repeat([1.0, 9.0], size // 2),
        "nearly equal": 1e15 + rng.permutation(size),
        "constant": np.full(500, -3.0),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([7.0]),
    }


@pytest.fixture
def little_memory(monkeypatch, many_partitions):
    monkeypatch.setattr(quantiles, "VALUES_HELD", 100)
    monkeypatch.setattr(quantiles, "VALUES_PER_RUN", 50)


def test_quartiles_are_interpolated(frame):
    df = frame([(1.0,), (2.0,), (4.0,), (10.0,), (None,), (float("nan"),)], "x double")
    result = quantiles.compute_exact_quantiles(df, [], "x", quantiles.QUARTILES)
    assert collect_sorted_rows(result) == [(1.75, 3.0, 5.5)]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("held", "per_run"), [(10**6, 1000), (100, 1000), (100, 1)])
def test_summaries_are_exact_with_and_without_bracketing(
    frame, monkeypatch, held, per_run
):
    monkeypatch.setattr(quantiles, "VALUES_HELD", held)
    monkeypatch.setattr(quantiles, "VALUES_PER_RUN", per_run)
    groups = generate_samples()
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    frequencies = quantiles.value_counts(
        frame(rows, "name string, x double"), ["name"], "x"
    )

    summaries = quantiles.summarize(
        frequencies, ["name"], "x", QUANTILE_LEVELS
    ).collect()

    assert len(summaries) == len(groups)
    for row in summaries:
        values = groups[row.name]
        expected = np.quantile(values, list(QUANTILE_LEVELS.values()))
        tolerance = 1e-9 * np.ptp(values)
        assert [row[name] for name in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=1e-15, abs=tolerance
        )
        assert (row.n, row.mean) == pytest.approx((len(values), values.mean()))
        assert row.std == (pytest.approx(values.std(ddof=1)) if row.n > 1 else None)


@pytest.mark.usefixtures("little_memory")
def test_exact_aggregate_input_cardinality_is_bounded(spark):
    frequencies = quantiles.value_counts(spark.range(0, 200_000, 1, 5), [], "id")
    distinct_count = F.count_distinct("_ranked").alias("held")
    summary = quantiles.summarize(
        frequencies, [], "id", {"median": 0.5}, distinct_count
    ).first()
    assert summary.median == 99_999.5
    assert summary.held <= 101
