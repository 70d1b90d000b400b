"""Approximate cosine nearest-neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots and added to each pivot's posting
list with that pivot's position. Nearby vectors rank the pivots similarly, so a query scans the
posting lists of its own pivots, ranks candidates by Spearman's footrule, and reranks the best by
exact cosine similarity.

The index is partitioned by vector into shards of bounded size, each with its own inverted file.
This avoids skew by spreading popular pivots and identical vectors across all tasks.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.llm.batches import use_small_batches
from metricmill.operators.fanout import task_count
from metricmill.operators.joins import join_lookup
from metricmill.operators.ranking import get_top_n_per_group
from metricmill.sources.scratch import materialize, scratch_scope

# Approximate number of vector components per query block.
BLOCK_VALUES = 512 * 1024
# Posting cost is independent of dimension, so also limit shards and blocks by row count.
_ROWS_PER_PART = 16_384
# Each shard is one large row, and Parquet buffers about 100 rows at a time regardless of size.
_SHARDS_PER_TASK = 4
_SAMPLE_PER_PIVOT = 4
_SHARD_SCHEMA = "shard int, ids binary, vectors binary, list_bounds binary, rows binary, positions binary"


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. The ``pivots`` are chosen from a sample four times as large, each vector is
    indexed under its ``prefix`` nearest, and a shard holds about ``shard_values`` components.
    """

    pivots: int = 1024
    prefix: int = 128
    shard_values: int = 512 * 1024


@dataclass(frozen=True)
class PermutationIndex:
    """A broadcast matrix of unit-norm pivots, plus one row of vectors and postings per shard."""

    pivots: Broadcast
    prefix: int
    shard_count: int
    shards: DataFrame


def build_index(
    embeddings: DataFrame,
    config: IndexConfig = IndexConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> PermutationIndex:
    """Build a permutation index over all valid rows.

    A row is skipped if its id is null, or if its vector is null, empty or all zeros, contains a
    null or non-finite component, or does not have the most common dimension. Rows are deduplicated
    by id, keeping the smallest vector. Other columns are ignored, and an index built from empty
    input returns no results.
    """
    with scratch_scope() as scope:
        valid_vectors = materialize(_select_valid_vectors(embeddings, vec_id, vector))
        dimension_counts = valid_vectors.groupBy(
            F.size("vector").alias("dimension")
        ).count()
        dimension, vector_count = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (1, 0)
        vectors = valid_vectors.filter(F.size("vector") == dimension)

        sample = vectors.orderBy(F.xxhash64("id"), "id").limit(
            _SAMPLE_PER_PIVOT * config.pivots
        )
        pivot_matrix = _sample_farthest_points(
            _normalize_rows(_to_scaled_matrix(sample.toArrow()["vector"], dimension)),
            config.pivots,
        )
        pivots = embeddings.sparkSession.sparkContext.broadcast(pivot_matrix)
        prefix = min(config.prefix, len(pivot_matrix))

        def index_shard(rows: pa.Table) -> pa.Table:
            return _build_inverted_file(rows.sort_by("id"), pivots.value, prefix)

        shard_count = _part_count(vector_count, dimension, config.shard_values)
        shards = (
            vectors.withColumn(
                "shard", F.pmod(F.xxhash64("id"), shard_count).cast("int")
            )
            .repartitionById(
                _shard_task_count(embeddings.sparkSession, shard_count), "shard"
            )
            .groupBy("shard")
            .applyInArrow(index_shard, _SHARD_SCHEMA)
        )
        return PermutationIndex(pivots, prefix, shard_count, scope.keep(shards))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    candidates: int = 128,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, excluding the query itself.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Queries run against the
    shards in blocks. Each shard scores the top ``candidates`` by footrule distance, doubling that
    number while the result keeps improving. The score is the double-precision cosine similarity of
    the original vectors, with ties broken by the smaller id. Queries that :func:`build_index` would
    skip produce no rows.
    """
    use_small_batches(queries.sparkSession)
    pivots, prefix = index.pivots, index.prefix
    dimension = pivots.value.shape[1]
    valid_queries = _select_valid_vectors(queries, vec_id, vector).filter(
        F.size("vector") == dimension
    )
    block_count = _part_count(valid_queries.count(), dimension, block_values)
    blocks = (
        valid_queries.groupBy(F.pmod(F.xxhash64("id"), block_count))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .select("queries")
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_row in (row for batch in batches for row in batch.to_struct_array()):
            if shard_row["queries"].is_valid:
                yield _search_shard(
                    shard_row, pivots.value, prefix, k, max(candidates, k)
                )

    shards_with_queries = _join_query_blocks(index, blocks, block_count)
    matches = shards_with_queries.mapInArrow(
        search_shards, "query_id long, vec_id long, score double"
    )
    nearest = get_top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return nearest.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int = 5, candidates: int = 128
) -> float | None:
    """Return the recall@k of :func:`search`, or None if there are no true neighbours.

    The ground truth is computed by brute force, so pass a small set of queries.
    """
    ground_truth = search(index, queries, k, candidates=sys.maxsize)
    retrieved = search(index, queries, k, candidates).withColumn("hit", F.lit(1))
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    return joined.agg(F.avg(F.zeroifnull("hit"))).first()[0]


def footrule_distances(positions: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule distance between a query's pivot ranking and each vector's.

    Row ``i`` holds the position of the query's ``i``-th pivot in each vector's ranking. On both
    sides, a pivot outside the prefix is treated as ranked immediately after it.
    """
    prefix = len(positions)
    query_positions = np.arange(prefix, dtype=positions.dtype)[:, None]
    # Disjoint rankings have distance prefix * (prefix + 1). Each shared pivot reduces that by
    # twice the distance from the larger of its two positions to the end of the prefix.
    max_position_sums = np.maximum(positions, query_positions).sum(
        axis=0, dtype=np.min_scalar_type(2 * prefix**2)
    )
    return 2 * max_position_sums - prefix * (prefix - 1)


def _part_count(row_count: int, dimension: int, values_per_part: int) -> int:
    return max(
        1,
        math.ceil(row_count * dimension / values_per_part),
        math.ceil(row_count / _ROWS_PER_PART),
    )


def _shard_task_count(spark: SparkSession, shard_count: int) -> int:
    return max(
        min(shard_count, task_count(spark)), math.ceil(shard_count / _SHARDS_PER_TASK)
    )


def _join_query_blocks(
    index: PermutationIndex, blocks: DataFrame, block_count: int
) -> DataFrame:
    """Pair every shard with each block's ``queries``, or with null if there are no blocks.

    A single block has bounded size and is broadcast, which avoids shuffling the index. Multiple
    blocks use a sort-merge join, which shuffles the index once.
    """
    if block_count == 1:
        return join_lookup(index.shards, blocks, [])
    partition_count = _shard_task_count(blocks.sparkSession, index.shard_count)
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(index.shard_count - 1)))
    replicated = blocks.withColumn("shard", shard_ids).repartitionById(
        partition_count, "shard"
    )
    return replicated.join(
        index.shards.repartitionById(partition_count, "shard").hint("merge"), "shard"
    )


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    values = F.col(vector).cast("array<double>")
    # NaN compares as larger than infinity, and a null component makes the condition null.
    is_valid = F.forall(values, lambda x: F.abs(x) < math.inf) & F.exists(
        values, lambda x: x != 0
    )
    return (
        df.filter(F.col(vec_id).isNotNull() & is_valid)
        .groupBy(F.col(vec_id).cast("long").alias("id"))
        .agg(F.min(values).alias("vector"))
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to avoid overflow without changing cosines."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=-1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix / _norms(matrix)[:, None]).astype(np.float32)


def _sample_farthest_points(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-point sampling, so that dense clusters get few pivots."""
    max_similarity = np.full(len(sample), -np.inf)
    selected = []
    for _ in range(min(count, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[selected[-1]])
    return sample[selected]


def _nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    chunks = np.array_split(_normalize_rows(matrix), len(matrix) // 1024 + 1)
    rankings = (np.argsort(-(chunk @ pivots.T), axis=1)[:, :prefix] for chunk in chunks)
    return np.concatenate(
        [ranking.astype(np.min_scalar_type(len(pivots))) for ranking in rankings]
    )


def _build_inverted_file(rows: pa.Table, pivots: np.ndarray, prefix: int) -> pa.Table:
    """Build a shard. Pivot ``p``'s postings span ``list_bounds[p]`` to ``list_bounds[p + 1]``."""
    vectors = _to_scaled_matrix(rows["vector"], pivots.shape[1])
    pivot_ids = _nearest_pivots(vectors, pivots, prefix).ravel()
    posting_order = np.argsort(pivot_ids, kind="stable")
    arrays = {
        "ids": rows["id"].to_numpy(),
        "vectors": vectors,
        "list_bounds": np.append(
            0, np.bincount(pivot_ids, minlength=len(pivots)).cumsum()
        ),
        "rows": (posting_order // prefix).astype(np.min_scalar_type(len(rows))),
        "positions": (posting_order % prefix).astype(np.min_scalar_type(prefix)),
    }
    serialized = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"shard": rows["shard"][:1]} | serialized)


def _search_shard(
    shard_row: pa.StructScalar, pivots: np.ndarray, prefix: int, k: int, candidates: int
) -> pa.RecordBatch:
    def read_array(name: str, dtype: type | np.dtype) -> np.ndarray:
        return np.frombuffer(shard_row[name].as_py(), dtype)

    ids = read_array("ids", np.int64)
    bounds = read_array("list_bounds", np.int64)
    row_indices = read_array("rows", np.min_scalar_type(len(ids)))
    positions = read_array("positions", np.min_scalar_type(prefix))
    vectors = read_array("vectors", np.float64).reshape(len(ids), -1)
    norms = _norms(vectors)
    # Expand the posting lists into a dense matrix once per block, so each query can scan its lists
    # sequentially. A vector missing from a list gets the sentinel position ``prefix``.
    position_matrix = np.full((len(pivots), len(ids)), prefix, positions.dtype)
    position_matrix[np.repeat(np.arange(len(pivots)), np.diff(bounds)), row_indices] = (
        positions
    )
    query_ids, query_vectors = shard_row["queries"].values.flatten()
    queries = _to_scaled_matrix(query_vectors, pivots.shape[1])

    results = []
    pivot_rankings = _nearest_pivots(queries, pivots, prefix)
    for query_id, query, query_pivots in zip(
        query_ids.to_pylist(), queries, pivot_rankings, strict=True
    ):
        ranking = np.argsort(
            footrule_distances(position_matrix[query_pivots]), kind="stable"
        )
        candidate_rows = ranking[ids[ranking] != query_id]
        best_rows, scores = _rerank(
            query, vectors, norms, candidate_rows, k, candidates
        )
        results.append((np.full(len(best_rows), query_id), ids[best_rows], scores))
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
    ranking: np.ndarray,
    k: int,
    end: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and cosines, scoring the ranking in growing batches."""
    best_rows = ranking[:0]
    scores = np.zeros(0)
    start = 0
    while len(batch := ranking[start:end]):
        # Unlike a matrix product, a row-wise sum rounds identically for identical vectors.
        cosines = (vectors[batch] * query).sum(axis=1) / (norms[batch] * _norms(query))
        pool = np.append(best_rows, batch)
        pool_scores = np.append(scores, cosines)
        top_k = np.lexsort((pool, -pool_scores))[:k]
        if top_k.max() < len(best_rows):
            break
        best_rows = pool[top_k]
        scores = pool_scores[top_k]
        start = end
        end = 2 * min(end, len(ranking))
    return best_rows, scores
