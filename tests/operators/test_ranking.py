from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricmill.operators import ranking
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def scores(frame):
    """Return skewed scores: one team has most rows, and about half of its scores are 0."""
    rng = np.random.default_rng(0)
    groups = rng.choice(["big", "small", "tiny"], 3000, p=[0.9, 0.099, 0.001])
    values = rng.integers(-50, 50, 3000) * rng.integers(0, 2, 3000)
    rows = zip(groups.tolist(), values.tolist(), strict=True)
    return frame(rows, "team string, score long").repartition(6)


def test_row_numbers_are_consecutive_in_sort_order(scores):
    numbered = ranking.add_row_number(scores, ["team"], ["score"]).toPandas()
    scores_by_team = scores.toPandas().groupby("team").score
    for team, rows in numbered.sort_values("position").groupby("team"):
        assert rows.position.tolist() == list(range(1, len(rows) + 1))
        assert rows.score.tolist() == sorted(scores_by_team.get_group(team))
        assert set(rows.group_size) == {len(rows)}


def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates = spark.range(0, 4000, 1, 8).select(
        F.lit("k").alias("key"), F.lit(1).alias("value")
    )
    numbered = ranking.add_row_number(duplicates, ["key"], ["value"])
    rows = numbered.select("position", F.spark_partition_id()).collect()
    assert sorted(position for position, _ in rows) == list(range(1, 4001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) <= 2000


def test_ties_share_a_rank(scores):
    ranked = ranking.add_rank(scores, ["team"], ["score"], "place").toPandas()
    assert len(ranked) == 3000
    assert (ranked.place == ranked.groupby("team").score.rank(method="min")).all()


def test_get_first_per_key_takes_all_columns_from_same_row(frame):
    rows_with_ties = [(1, 5, "b", None), (1, 5, None, "z"), (1, 9, "a", "a")]
    df = frame(rows_with_ties, "k int, t int, x string, y string")
    assert collect_sorted_rows(ranking.get_first_per_key(df, ["k"], "t")) == [
        (1, 5, None, "z")
    ]
