"""Connected components computed by iterative, partition-local graph contraction."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.llm.batches import mix64
from metricmill.operators.joins import join_lookup
from metricmill.sources.scratch import materialize, scratch_scope

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to the root node of its ``component``.

    Edges are partitioned evenly, so high-degree nodes do not cause skew. Each task contracts every
    component in its partition to a single root. Roots that share a node are then connected, and
    the process repeats on that smaller graph until no edges remain. Roots are chosen with a new
    seed in each iteration, so even a long chain shrinks by a constant fraction.
    """
    with scratch_scope() as scope:
        levels = []
        edges = materialize(edges)
        for level in count():
            num_partitions = math.ceil(edges.count() / links_per_task)
            if levels and not num_partitions:
                break
            partitioned_edges = edges.repartition(max(num_partitions, 1))
            roots = (
                _find_local_roots(partitioned_edges, level)
                .repartition("node")
                .distinct()
            )
            # A node has at most one root from each task.
            min_root = (
                F.min(F.struct("priority", "root"))
                .over(Window.partitionBy("node"))
                .root
            )
            merged = materialize(
                roots.select("node", "root", min_root.alias("component"))
            )
            levels.append(merged.filter("root = component").select("node", "component"))
            root_edges = merged.filter("root != component").select("root", "component")
            edges = root_edges.toDF("a", "b").distinct()
        labels = levels.pop()
        for level_labels in reversed(levels):
            labels = relabel_components(level_labels, labels)
        return scope.keep(labels)


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` using the node-to-component mapping, leaving unmatched rows unchanged."""
    mapping = components.select(
        F.col("node").alias("component"), F.col("component").alias("new")
    )
    joined = join_lookup(df, mapping, ["component"], "left")
    return joined.withColumn("component", F.coalesce("new", "component")).select(
        df.columns
    )


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if endpoints:
            nodes = np.concatenate(endpoints).ravel()
            priorities, first_indices, ranks = np.unique(
                mix64(mix64(nodes) + seed).view(np.int64),
                return_index=True,
                return_inverse=True,
            )
            roots = _min_reachable_nodes(ranks[0::2], ranks[1::2], len(priorities))
            columns = [
                nodes[first_indices],
                nodes[first_indices][roots],
                priorities[roots],
            ]
            yield pa.record_batch(columns, ["node", "root", "priority"])

    return edges.mapInArrow(contract_partition, "node long, root long, priority long")


def _min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
