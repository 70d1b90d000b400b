"""Detect evaluation benchmark contamination in training documents."""

import math
import pickle
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from metricmill.llm import wu_manber
from metricmill.llm.batches import (
    chunked_udf,
    merge_spans,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from metricmill.llm.task_files import SEGMENT_SCHEMA, read_segments, write_segments
from metricmill.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from metricmill.sources.scratch import materialize, create_scratch_dir

WINDOW_WORDS = 10
# Bytes of benchmark text searched per pass. The index takes about 20 times as much memory.
PASS_BYTES = 8 * 1024 * 1024

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Every sequence
    of ``window`` consecutive words in an item is a pattern; a shorter item is a single pattern.
    Adds ``n_words``, ``n_hit`` (words covered by any match), ``hit_spans`` (those words as
    end-exclusive ranges) and ``item_ids`` (the matched items, as sorted strings).

    The documents are never shuffled. Tasks index the benchmark in shards of about ``pass_bytes``
    and write the indexes to the shared directory. Each shard requires one pass over the documents.

    In both inputs, null and empty texts have no words and long texts are not truncated. Duplicate
    documents are preserved. Item ids are deduplicated, and a null id is treated as the empty
    string. Existing columns with the same names are overwritten. Either input may be empty.
    """
    annotated, result_col = _with_contamination(
        docs, benchmark, window, pass_bytes, text
    )
    return with_struct_fields(annotated, F.col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
    text: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    annotated, result_col = _with_contamination(
        docs, benchmark, window, pass_bytes, text
    )
    return annotated.where(F.col(result_col).n_hit == 0).drop(result_col)


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, pass_bytes: int, text: str
) -> tuple[DataFrame, str]:
    """Add a temporary column of match results and return the DataFrame and the column name."""
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty("text").alias("text")
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()
    num_shards = math.ceil((total_bytes or 1) / pass_bytes)
    index_dir = create_scratch_dir(docs.sparkSession)

    def write_index(shard: pa.Table) -> pa.Table:
        payload = pickle.dumps(_build_benchmark_index(shard, window))
        return pa.Table.from_batches(
            list(write_segments(index_dir, ".index", [(payload, {})]))
        )

    # An empty item matches nothing and ensures that even an empty benchmark has one shard.
    empty_item = docs.sparkSession.range(1).select(
        F.lit("").alias("item_id"), F.lit("").alias("text")
    )
    segments = (
        items.union(empty_item)
        .withColumn("share", F.pmod(F.xxhash64("item_id", "text"), num_shards))
        .repartition(num_shards, "share")
        .groupBy("share")
        .applyInArrow(write_index, SEGMENT_SCHEMA)
        .collect()
    )

    result_col = temp_column_name()
    annotated = docs.withColumn(
        result_col, F.lit(None).cast(from_arrow_type(_CONTAMINATION_TYPE))
    )
    for pass_idx, segment in enumerate(segments):
        matches = _accumulate_matches(index_dir, segment.asDict(), text, result_col)
        annotated = (materialize(annotated) if pass_idx else annotated).withColumn(
            result_col, matches
        )
    return annotated, result_col


def _build_benchmark_index(items: pa.Table, window: int) -> dict:
    """Build Wu-Manber tables for the items' windows, with words encoded as vocabulary indices.

    Each window length has its own tables, since the shortest pattern limits the maximum shift.
    """
    words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    windows_by_length = defaultdict(list)
    for item_idx, (start, end) in enumerate(pairwise(words.bounds)):
        if length := min(window, end - start):
            windows = sliding_window_view(word_ids[start:end], length)
            windows_by_length[length].append(
                np.insert(windows, length, item_idx, axis=1)
            )

    groups = []
    for windows_and_items in windows_by_length.values():
        pairs = np.unique(np.concatenate(windows_and_items), axis=0)
        patterns, offsets = np.unique(pairs[:, :-1], axis=0, return_index=True)
        postings = {
            "items": pairs[:, -1].copy(),
            "item_bounds": np.append(offsets, len(pairs)),
        }
        groups.append(wu_manber.build_tables(patterns) | postings)
    return {
        "vocabulary": encoded.dictionary,
        "groups": groups,
        "ids": items["item_id"].to_numpy(),
    }


def _accumulate_matches(
    index_dir: str, segment: dict, text: str, previous_col: str
) -> Column:
    index = {}

    def search_chunk(texts: pa.Array, previous_results: pa.Array) -> list[tuple]:
        if not index:
            ((payload, _),) = read_segments(
                index_dir, [pa.RecordBatch.from_pylist([segment])]
            )
            index.update(pickle.loads(payload))
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.values, index["vocabulary"]).fill_null(-1).to_numpy()
        )
        spans, item_ids = _find_matches(index, word_ids, words.bounds)
        for doc_idx, previous in enumerate(previous_results.to_pylist()):
            if previous and previous["n_hit"]:
                spans[doc_idx] += [
                    (span["start"], span["end"]) for span in previous["hit_spans"]
                ]
                item_ids[doc_idx].update(previous["item_ids"])

        def summarize_matches(doc_idx: int, n_words: int) -> tuple:
            merged = merge_spans(spans.get(doc_idx, ()))
            n_hit = sum(end - start for start, end in merged)
            return n_words, n_hit, merged, sorted(item_ids.get(doc_idx, ()))

        return [
            summarize_matches(*entry)
            for entry in enumerate(np.diff(words.bounds).tolist())
        ]

    return chunked_udf(search_chunk, _CONTAMINATION_TYPE)(
        text_or_empty(text), F.col(previous_col)
    )


def _find_matches(
    index: dict, word_ids: np.ndarray, bounds: np.ndarray
) -> tuple[dict, dict]:
    """Return the matched word spans and benchmark item ids, both keyed by document index."""
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    for group in index["groups"]:
        length = group["patterns"].shape[1]
        starts, pattern_ids = wu_manber.search(group, word_ids)
        doc_indices = np.searchsorted(bounds, starts, "right") - 1
        within_doc = starts + length <= bounds[doc_indices + 1]
        matches = np.column_stack(
            [doc_indices, starts - bounds[doc_indices], pattern_ids]
        )[within_doc].tolist()
        for doc_idx, start, _ in matches:
            spans[doc_idx].append((start, start + length))
        for doc_idx, pattern_id in {
            (doc_idx, pattern_id) for doc_idx, _, pattern_id in matches
        }:
            items_start, items_end = group["item_bounds"][pattern_id : pattern_id + 2]
            item_ids[doc_idx].update(
                index["ids"][group["items"][items_start:items_end]]
            )
    return spans, item_ids
