"""Index a web archive's captures by URL key and timestamp using an external merge sort.

Each task sorts its records into runs and splits every run at shared range boundaries. The slices
of each key range are shuffled to one task and merged with a loser tree (Knuth, The Art of Computer
Programming, section 5.4.1). The sort key ends with the record's file and offset, so a frequently
captured URL can be split across ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.llm.batches import text_or_empty
from metricmill.llm.url_filter import url_host
from metricmill.operators.fanout import task_count
from metricmill.operators.joins import join_lookup
from metricmill.sources.scratch import materialize, scratch_scope

RUN_CAPTURES = 100_000
# Caps the sample size and boundary count. Past this limit, key ranges grow larger than one run.
MAX_RANGES = 50_000
_SAMPLE_PER_RANGE = 16

_CAPTURE_COLUMNS = (
    "page_id url captured_at record_type payload_digest payload_bytes refers_to".split()
)
_LOCATION_COLUMNS = ["file", "offset", "bytes"]


def url_key(url: Column) -> Column:
    """Build a SURT-style key, ``com,example)/path?query``, so a site's captures sort together."""
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|:(80|443)$", "")
    path = F.regexp_extract(url, r"://[^/?#]*/?([^#]*)", 1)
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.when(
        url.contains("://"), F.concat(reversed_host, F.lit(")/"), path)
    ).otherwise(url)


def build_capture_index(
    records: DataFrame, run_captures: int = RUN_CAPTURES
) -> DataFrame:
    """Build an index from ``warc.read_warc`` records, dropping payloads and any extra columns.

    Adds ``url_key``, a 0-based global ``position`` and a 1-based ``capture_no`` within each key.
    Timestamp ties are broken by page id (nulls first), then by file and offset. Null URLs map to
    the empty key. Empty input returns an empty DataFrame.
    """
    with scratch_scope() as scope:
        captures = materialize(
            _with_sort_key(records.select(*_CAPTURE_COLUMNS, *_LOCATION_COLUMNS))
        )
        slices = _build_sorted_runs(
            captures, _compute_range_boundaries(captures, run_captures), run_captures
        )
        merged = materialize(_merge_ranges(slices))

        # This unpartitioned window is small: it has only one row per key range.
        start = F.sum("count").over(Window.orderBy("key_range")) - F.col("count")
        offsets = (
            merged.groupBy("key_range")
            .count()
            .select("key_range", start.alias("before"))
        )
        index_df = join_lookup(merged, offsets, ["key_range"]).select(
            "url_key",
            (F.col("before") + F.col("place")).alias("position"),
            *_CAPTURE_COLUMNS,
            *_LOCATION_COLUMNS,
        )
        return scope.keep(_with_capture_no(index_df))


def loser_tree_merge[Key](runs: Sequence[Iterable[Key]]) -> Iterator[int]:
    """Perform a k-way merge of sorted runs, yielding each key's run index in ascending key order.

    Each internal node stores the run that lost its comparison. When the winning run advances, only
    the comparisons on its path to the root are repeated. The merge is stable: earlier runs win ties.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)

    def next_head(run_index: int) -> tuple:
        key = next(iterators[run_index], None)
        return (True, run_index) if key is None else (False, key, run_index)

    heads = [next_head(run_index) for run_index in range(num_runs)]
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        child_winners = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = sorted(child_winners, key=heads.__getitem__)
    winner = winners[1] if num_runs else None
    while num_runs and not heads[winner][0]:
        yield winner
        heads[winner] = next_head(winner)
        node = winner + num_runs
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]


def _with_sort_key(records: DataFrame) -> DataFrame:
    def to_sortable_hex(column: str) -> Column:
        unsigned = F.col(column).cast("long").bitwiseXOR(F.lit(-(2**63)))
        return F.coalesce(F.lpad(F.hex(unsigned), 16, "0"), F.lit(""))

    tie_breakers = (
        to_sortable_hex("page_id"),
        text_or_empty("file"),
        to_sortable_hex("offset"),
    )
    return records.withColumn("url_key", url_key(text_or_empty("url"))).withColumn(
        "sort_key",
        F.concat_ws("\t", "url_key", text_or_empty("captured_at"), *tie_breakers),
    )


def _compute_range_boundaries(captures: DataFrame, run_captures: int) -> list[str]:
    """Sample the sort keys to find boundaries that split the captures into roughly equal ranges."""
    num_ranges = max(
        task_count(captures.sparkSession), math.ceil(captures.count() / run_captures)
    )
    sample_size = _SAMPLE_PER_RANGE * min(num_ranges, MAX_RANGES)
    sample = (
        captures.select("sort_key")
        .orderBy(F.xxhash64("sort_key"))
        .limit(sample_size)
        .toArrow()
    )
    return sorted(sample["sort_key"].to_pylist())[_SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE]


def _build_sorted_runs(
    captures: DataFrame, boundaries: list[str], run_captures: int
) -> DataFrame:
    """Return one row per run and ``key_range``, with the run's sorted ``entries`` in that range."""
    bounds_bc = captures.sparkSession.sparkContext.broadcast(boundaries)

    def sort_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unsorted in _batches_to_tables(batches, run_captures):
            run = unsorted.sort_by("sort_key")
            range_ids = [
                bisect_right(bounds_bc.value, key)
                for key in run["sort_key"].to_pylist()
            ]
            ranges, starts = np.unique(range_ids, return_index=True)
            offsets = np.append(starts, len(run)).astype(np.int32)
            entries = pa.ListArray.from_arrays(
                offsets, run.to_struct_array().combine_chunks()
            )
            yield pa.record_batch({"key_range": ranges, "entries": entries})

    schema = f"key_range long, entries array<{captures.schema.simpleString()}>"
    return captures.mapInArrow(sort_and_split, schema)


def _batches_to_tables(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer = None
    for table in map(pa.table, batches):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= max_rows:
            yield buffer[:max_rows]
            buffer = buffer[max_rows:]
    if buffer:
        yield buffer


def _merge_ranges(slices: DataFrame) -> DataFrame:
    """Merge the sorted runs of each ``key_range``; ``place`` is an entry's index in its range."""

    def merge_runs(runs: pa.Table) -> pa.Table:
        entry_lists = runs["entries"].combine_chunks()
        entries = pa.Table.from_struct_array(entry_lists.flatten())
        run_ends = np.cumsum(entry_lists.value_lengths().to_numpy())
        run_indices = loser_tree_merge(
            np.split(entries["sort_key"].to_numpy(), run_ends[:-1])
        )
        # Runs are contiguous and consumed in order, so a stable argsort gives the merged positions.
        positions = np.argsort(
            np.fromiter(run_indices, np.int64, len(entries)), kind="stable"
        )
        return (
            entries.drop_columns("sort_key")
            .append_column("key_range", pa.repeat(runs["key_range"][0], len(entries)))
            .append_column("place", pa.array(positions))
            .take(np.argsort(positions))
        )

    ddl = slices.select(F.inline("entries")).drop("sort_key").schema.toDDL()
    return slices.groupBy("key_range").applyInArrow(
        merge_runs, f"{ddl}, key_range long, place long"
    )


def _with_capture_no(index_df: DataFrame) -> DataFrame:
    repeated_keys = (
        index_df.groupBy("url_key")
        .agg(F.min("position").alias("first"), F.count("*").alias("captures"))
        .filter("captures > 1")
        .drop("captures")
    )
    capture_no = F.col("position") - F.coalesce("first", "position") + 1
    joined = join_lookup(index_df, repeated_keys, ["url_key"], "left")
    return joined.withColumn("capture_no", capture_no).drop("first")
