"""Near-duplicate detection using MinHash LSH buckets, verified against full shingle sets.

1. Texts with identical shingle sets collapse into one *node*, so exact duplicates add no more work.
2. Each node in a bucket is compared with a single hub node. This star graph has a linear number of
   edges, whereas comparing all pairs would be quadratic.
3. Nodes that do not match the hub may still match each other, so a bucket stays *open* while it
   spans multiple components. Counting the shingles shared across components prunes most nodes,
   such as those that only share a passage.
4. The remaining candidates are compared exactly, so the result is equivalent to an all-pairs
   comparison within each bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.batches import TEXTS_PER_SLICE, text_or_empty
from metricmill.llm.components import connected_components, relabel_components
from metricmill.llm.minhash import SimilarityConfig, compute_shingles, compute_sketch
from metricmill.operators.joins import join_lookup
from metricmill.sources.scratch import materialize, scratch_scope

# Approximate number of shingles per block. Each blockwise comparison task holds two blocks.
BLOCK_SHINGLES = 500_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. ``component_id`` is the
    smallest id in the row's connected component, and the document with that id is the one kept.

    Texts are not truncated. A text that is null or has no words has no shingles and matches
    nothing. Rows with null or duplicate ids are included: null ids sort last, and only one of the
    rows tied for the smallest id is kept. Other columns are ignored, and empty input produces
    empty output.
    """
    with scratch_scope() as scope:
        labeled = _label_duplicates(docs, similarity, block_shingles, doc_id, text)
        return scope.keep(
            labeled.select("doc_id", "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their original columns."""
    with scratch_scope() as scope:
        labeled = _label_duplicates(docs, similarity, block_shingles, doc_id, text)
        duplicates = scope.keep(
            labeled.filter("not kept").select("identity", "repeats_kept").distinct()
        )
    rows = docs.select(
        F.struct("*").alias("row"), _identity(doc_id, text).alias("identity")
    )
    deduplicated = join_lookup(
        rows, duplicates, ["identity"], "left_anti", rows_per_slice=TEXTS_PER_SLICE
    )
    repeated_keys = duplicates.filter("repeats_kept")
    if not repeated_keys.isEmpty():
        repeated_rows = join_lookup(
            rows,
            repeated_keys,
            ["identity"],
            "left_semi",
            rows_per_slice=TEXTS_PER_SLICE,
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def _identity(doc_id: str, text: str) -> Column:
    """Build a join key that is stable across scans and tolerates null or duplicate ids."""
    return F.concat_ws(":", F.col(doc_id), F.xxhash64(text_or_empty(text)))


def _label_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    texts = docs.select(
        F.col(doc_id).alias("doc_id"),
        _identity(doc_id, text).alias("identity"),
        text_or_empty(text).alias("text"),
    )
    sketches = materialize(
        texts.withColumn("sketch", compute_sketch(F.col("text"), similarity)).select(
            "doc_id",
            "identity",
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    rows = _with_initial_component(sketches)
    representatives = rows.filter("node = component and n_shingles > 0")
    members = _with_hubs(
        representatives.select(
            "node", "component", F.explode("buckets").alias("bucket")
        ),
        F.col("node"),
    )
    candidates = join_lookup(
        sketches, members.select("node").distinct(), ["node"], "left_semi"
    )
    shingle_sets = _compute_shingle_sets(
        texts, candidates.select("identity", "node"), similarity
    )
    for merges in _merge_components_in_buckets(
        members, shingle_sets, similarity, block_shingles
    ):
        rows = relabel_components(rows, merges)
    return _with_keep_flags(
        rows.select("doc_id", "identity", "n_shingles", "node", "component")
    )


def _with_initial_component(sketches: DataFrame) -> DataFrame:
    """Initialize each row's ``component`` to the smallest node id with the same shingle set."""
    duplicate_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("node").alias("component"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined = join_lookup(sketches, duplicate_sets, ["set_digest"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for the candidate nodes only, since sets are larger than texts."""
    joined = join_lookup(texts, nodes, ["identity"], rows_per_slice=TEXTS_PER_SLICE)
    node_texts = joined.select("node", "text").dropDuplicates(["node"])
    shingles = compute_shingles(F.col("text"), similarity)
    return materialize(node_texts.select("node", shingles.alias("shingles")))


def _with_hubs(members: DataFrame, order: Column) -> DataFrame:
    """Return members of multi-component buckets, with the first by ``order`` as each ``hub``."""
    hubs = (
        members.groupBy("bucket")
        .agg(
            F.min_by("node", order).alias("hub"),
            F.min_by("component", order).alias("hub_component"),
            _has_multiple_values("component").alias("open"),
        )
        .filter("open")
        .drop("open")
    )
    return materialize(join_lookup(members, hubs, ["bucket"]))


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _merge_components_in_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> Iterator[DataFrame]:
    """Yield rounds of component merges until no bucket has an edge between two components."""
    while True:
        merges = connected_components(
            _find_star_edges(members, shingle_sets, similarity)
        )
        yield merges
        spokes = members.filter("node != hub").select("bucket", "node", "component")
        members = _filter_candidates(
            relabel_components(spokes, merges), shingle_sets, similarity
        )
        if members.isEmpty():
            return
        layout = materialize(_block_layout(members, block_shingles))
        # Blockwise comparison is quadratic in the number of non-core blocks, so keep running star
        # rounds while they reduce it.
        if layout.filter("outer_blocks > 1").isEmpty() or merges.isEmpty():
            with_layout = join_lookup(members, layout, ["bucket"])
            yield connected_components(
                _find_edges_blockwise(with_layout, shingle_sets, similarity)
            )
            return
        members = _with_hubs(members, F.struct(F.col("size") - F.col("shared"), "node"))


def _find_star_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component pairs connected by a verified hub-to-spoke edge."""
    edges = (
        members.filter("component != hub_component")
        .select("hub", "node", "hub_component", "component")
        .distinct()
        .toDF("node", "spoke", "a", "b")
    )
    hub_size, spoke_size = (
        F.size(name).cast("long") for name in ("shingles", "spoke_shingles")
    )
    intersection_size = F.size(F.array_intersect("shingles", "spoke_shingles")).cast(
        "long"
    )
    return (
        join_lookup(edges, shingle_sets, ["node"], rows_per_slice=TEXTS_PER_SLICE)
        .join(shingle_sets.toDF("spoke", "spoke_shingles"), "spoke")
        .filter(similarity.holds(intersection_size, hub_size, spoke_size))
        .select("a", "b")
    )


def _filter_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could have an edge to another component in their bucket.

    Adds the shingle set's ``size`` and the number of shingles ``shared`` with any node of another
    component. A member is pruned if it would miss the similarity threshold even if the bucket's
    smallest set contained all of its shared shingles.
    """
    members = materialize(
        join_lookup(members, _multi_component_keys(members, "bucket"), ["bucket"])
    )
    size = F.size("shingles").cast("long")
    shingle = F.explode("shingles")
    shingles = join_lookup(
        shingle_sets, members.select("node", "component").distinct(), ["node"]
    ).select("node", "component", size.alias("size"), shingle.alias("shingle"))
    overlaps = (
        join_lookup(shingles, _multi_component_keys(shingles, "shingle"), ["shingle"])
        .groupBy("node", "size")
        .agg(F.count("*").alias("shared"))
        .filter(similarity.holds(F.col("shared"), F.col("size"), F.col("shared")))
    )
    members = join_lookup(members, overlaps, ["node"])
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return materialize(
        join_lookup(members, min_sizes, ["bucket"])
        .filter(similarity.holds(F.col("shared"), F.col("size"), F.col("smallest")))
        .drop("smallest")
    )


def _multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg(_has_multiple_values("component").alias("across"))
        .filter("across")
        .select(key)
    )


def _block_layout(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return each open bucket's largest component (``core``) and core and non-core block counts."""
    weights = members.groupBy("bucket", "component").agg(F.sum("size").alias("weight"))
    return (
        weights.groupBy("bucket")
        .agg(
            F.max_by("component", "weight").alias("core"),
            F.ceil(F.max("weight") / block_shingles).alias("core_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )


def _find_edges_blockwise(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that span the connected components within the open buckets.

    Each non-core block is paired with every other block. Core blocks, which have negative ids, do
    not need to be compared with each other.
    """
    in_core = F.col("component") == F.col("core")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, -1 - F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, "outer_blocks")
    )
    first_partner = F.when(in_core, 0).otherwise(-F.col("core_blocks"))
    block_pairs = (
        join_lookup(shingle_sets, members, ["node"])
        .withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.sequence(first_partner, F.col("outer_blocks") - 1))
        )
        .filter("block != partner")
        .select(
            "bucket",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            "component",
            "shingles",
        )
    )

    def find_spanning_edges(block_pair: pa.Table) -> pa.Table:
        edges = np.array(
            list(_iter_spanning_edges(block_pair, similarity)), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return block_pairs.groupBy("bucket", "low", "high").applyInArrow(
        find_spanning_edges, "a long, b long"
    )


def _iter_spanning_edges(
    block_pair: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges from one hub at a time until all unvisited nodes share a component."""
    shingle_sets = block_pair["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    unique_shingles, shingle_ids = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    component_ids, labels = np.unique(
        block_pair["component"].to_numpy(), return_inverse=True
    )
    unvisited = np.ones(len(sizes), bool)
    while (
        hub_candidates := unvisited
        & (labels != np.bincount(labels[unvisited]).argmax())
    ).any():
        hub = hub_candidates.argmax()
        in_hub = np.zeros(len(unique_shingles), np.int32)
        in_hub[shingle_ids[offsets[hub] : offsets[hub] + sizes[hub]]] = 1
        intersection_sizes = np.add.reduceat(
            in_hub[shingle_ids], offsets, dtype=np.int64
        )
        matched_labels = np.unique(
            labels[similarity.holds(intersection_sizes, sizes, sizes[hub])]
        )
        yield from (
            (component_ids[labels[hub]], component_ids[c])
            for c in matched_labels
            if c != labels[hub]
        )
        labels[np.isin(labels, matched_labels)] = labels[hub]
        unvisited[hub] = False


def _with_keep_flags(rows: DataFrame) -> DataFrame:
    rows = materialize(rows)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", "identity", "node"
    )
    canonical_rows = (
        rows.groupBy("component")
        .agg(F.min(sort_key).alias("winner"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    canonical = F.coalesce("winner", sort_key)
    return join_lookup(rows, canonical_rows, ["component"], "left").select(
        "doc_id",
        "identity",
        "n_shingles",
        canonical.doc_id.alias("component_id"),
        (canonical.node == F.col("node")).alias("kept"),
        (canonical.identity == F.col("identity")).alias("repeats_kept"),
    )
