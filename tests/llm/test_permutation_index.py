import math

import numpy as np
import pytest

from metricmill.llm.permutation_index import (
    IndexConfig,
    build_index,
    footrule_distances,
    measure_recall,
    search,
)
from metricmill.llm.queries import nearest_neighbours
from tests.llm.support import read_sample_rows
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors: np.ndarray, query_ids) -> float:
    """Return recall@5, asserting that every score matches the exact cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = result_df.collect()
    assert [r.score for r in rows] == pytest.approx(
        [unit_vectors[r.query_id] @ unit_vectors[r.vec_id] for r in rows], abs=1e-12
    )
    ground_truth = {
        (q, n)
        for q in query_ids
        for n in np.argsort(-(unit_vectors @ unit_vectors[q]))[1:6]
    }
    assert len(rows) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


@pytest.mark.parametrize("prefix", [1, 11, 128, 255, 300])
def test_footrule_distance_sums_rank_differences_over_all_pivots(prefix):
    rng = np.random.default_rng(prefix)
    ranks = np.minimum(
        [np.arange(400), *(rng.permutation(400) for _ in range(50))], prefix
    )
    positions = ranks[:, :prefix].T.astype(np.min_scalar_type(prefix))
    assert (
        footrule_distances(positions).tolist()
        == abs(ranks - ranks[0]).sum(axis=1).tolist()
    )


def test_recall_across_shards_with_skewed_vectors(frame):
    vectors = np.random.default_rng(1).normal(size=(9000, 64))
    vectors[::3] = vectors[0] + 0.1 * vectors[::3]
    vectors_df = frame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, IndexConfig(shard_values=200_000))
    queries_df = vectors_df.filter("vec_id < 90")
    recall = compute_recall(search(index, queries_df), vectors, range(90))
    assert index.shard_count == 3 and recall >= 0.9
    assert measure_recall(index, queries_df) == pytest.approx(recall)


def test_single_block_search_avoids_join_and_matches_multi_block_search(frame):
    vectors = np.random.default_rng(2).normal(size=(1200, 16))
    vectors_df = frame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, IndexConfig(shard_values=8000))
    queries_df = vectors_df.filter("vec_id < 60")
    single_block_df = search(index, queries_df)
    multi_block_df = search(index, queries_df, block_values=200)
    assert "Join" not in get_executed_plan(
        single_block_df
    ) and "Join" in get_executed_plan(multi_block_df)
    assert collect_sorted_rows(single_block_df) == collect_sorted_rows(multi_block_df)
    assert search(index, queries_df.filter("vec_id < 0")).count() == 0


def test_low_dimensional_vectors_are_sharded_by_row_count(spark):
    vectors_df = spark.range(40_000).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id)) AS embedding"
    )
    assert build_index(vectors_df, IndexConfig(pivots=16, prefix=4)).shard_count == 3


def test_nearest_neighbours_query_recall(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result_df = nearest_neighbours(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert compute_recall(result_df, vectors, range(0, len(rows), 50)) >= 0.9


def test_handles_invalid_vectors_ties_and_duplicates(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = frame(
        [(*row, 0, 0) for row in rows], f"{VECTORS_SCHEMA}, id int, shard int"
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 or vec_id >= 10")
    )
    assert_rows(result_df, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 0.0)])


def test_breaks_ties_among_identical_vectors_by_smallest_id(frame):
    vectors_df = frame([(i, [0.3, 0.7, 0.1]) for i in range(2000)], VECTORS_SCHEMA)
    result_df = search(
        build_index(vectors_df, IndexConfig(shard_values=3000)),
        vectors_df.filter("vec_id = 2"),
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_results_when_index_has_no_other_vectors(frame, rows):
    assert (
        search(
            build_index(frame(rows, VECTORS_SCHEMA)),
            frame([(1, [1.0])], VECTORS_SCHEMA),
        ).count()
        == 0
    )
