import math
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from metricmill.llm.packing import (
    OpenBins,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from metricmill.llm.queries import packed_pieces
from tests.llm.support import DOCS_SCHEMA, generate_text, read_sample_rows
from tests.support import assert_rows, collect_sorted_rows


def split_into_chunks(doc_id: int | None, ids: list[int], capacity: int) -> list[tuple]:
    ids_with_eos = np.array([*ids, 0], "<u4")
    chunks = np.split(ids_with_eos, range(capacity, len(ids_with_eos), capacity))
    return [
        (doc_id, n, n * capacity, len(chunk), chunk.tobytes())
        for n, chunk in enumerate(chunks)
    ]


def sequence_lengths(chunks_df) -> Counter:
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return lengths


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_placement_matches_list_based_best_fit(lengths, max_open_bins):
    bins, free_space = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fit = min((space for space in free_space if space >= length), default=20)
        assert bins.place(length)[1] == 20 - best_fit
        if best_fit < 20:
            free_space.remove(best_fit)
        if best_fit > length:
            free_space = [
                *sorted(free_space)[len(free_space) == max_open_bins :],
                best_fit - length,
            ]
        assert bins.open == len(free_space) <= max_open_bins


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, token_ids
):
    chunks_df = packed_pieces(spark, sample_dir).cache()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for doc in read_sample_rows(sample_dir, "documents")
        for chunk in split_into_chunks(doc["doc_id"], token_ids(doc["text"]), 2048)
    ]
    assert_rows(chunks_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(chunks_df)
    assert max(lengths.values()) <= 2048
    assert len(lengths) <= math.ceil(lengths.total() / 2048) + 2


def test_packs_edge_case_rows_across_shards_regardless_of_partitioning(
    frame, tokenizer_path, token_ids
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 31),
        (4, "a " * 32),
        (5, generate_text(1, 3000)),
        (None, "x"),
    ]
    rows += [(6, "twice")] * 2 + [(10 + i, generate_text(i, i % 9)) for i in range(100)]
    docs_df = frame([(*row, 0, 0) for row in rows], f"{DOCS_SCHEMA}, ids int, lane int")
    config = PackingConfig(capacity=32, open_bins=4, lane_documents=30)
    chunks_df = pack_documents(docs_df, tokenizer_path, 0, config).cache()
    expected = [
        chunk
        for doc_id, text in rows
        for chunk in split_into_chunks(doc_id, token_ids(text), 32)
    ]
    assert_rows(chunks_df.drop("sequence_id", "offset"), expected)
    assert max(sequence_lengths(chunks_df).values()) == 32
    assert collect_sorted_rows(
        pack_documents(docs_df.repartition(3), tokenizer_path, 0, config)
    ) == collect_sorted_rows(chunks_df)

    sequences = dict(
        assemble_sequences(chunks_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks_df.collect()
    )


def test_empty_table(frame, tokenizer_path):
    assert pack_documents(frame([], DOCS_SCHEMA), tokenizer_path, 0).count() == 0


def test_packing_is_deterministic_after_executor_loss(spark, frame, tokenizer_path):
    docs_df = frame(
        [(i, generate_text(i, 20 + i)) for i in range(200)], DOCS_SCHEMA
    ).repartition(3)
    chunks_df = pack_documents(
        docs_df, tokenizer_path, 0, PackingConfig(lane_documents=50)
    )
    expected = sorted(chunks_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(chunks_df.collect()) == expected
