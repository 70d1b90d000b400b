import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from metricmill.llm import task_files
from metricmill.llm.queries import stored_tokens
from metricmill.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from tests.llm.support import DOCS_SCHEMA, generate_text, read_sample_rows
from tests.support import collect_sorted_rows


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_encode_decode_round_trip(values):
    decoded = decode_values(*encode_values(np.array(values, np.uint32))).tolist()
    assert decoded == values + [0] * (-len(values) % 4)


def test_encoding_matches_stream_vbyte_layout():
    control, data = encode_values(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@pytest.mark.usefixtures("many_partitions")
def test_query_round_trips_all_documents(spark, sample_dir, tmp_path, token_ids):
    expected, offset = [], 0
    for doc in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*token_ids(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(stored_tokens(spark, sample_dir, str(tmp_path))) == expected
    )

    files = list(tmp_path.glob("*.tokens"))
    assert len(files) > 1 and sum(file.stat().st_size for file in files) < 1.6 * offset
    counts = [
        n
        for _, n in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/ranks"), "rank", "occurrences"
        )
    ]
    assert sum(counts) == offset and counts == sorted(counts, reverse=True)


def test_edge_case_rows_round_trip_across_files(
    spark, frame, tmp_path, monkeypatch, tokenizer_path, token_ids
):
    monkeypatch.setattr(task_files, "FILE_BYTES", 1000)
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, generate_text(1, 500) * 1000),
        *[(2, "twice")] * 2,
    ]
    output_dir = tmp_path / "with blank"
    docs = frame([(*row, 0) for row in reversed(rows)], f"{DOCS_SCHEMA}, ids int")
    write_token_files(docs, str(output_dir), tokenizer_path, 1)
    assert len(list(output_dir.glob("*.tokens"))) > 1
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "part-000000-lost-0000.tokens").write_bytes(b"SVB1 cut short")

    stored = collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
    )
    actual = [(doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in stored]
    assert actual == [(doc_id, [*token_ids(text), 1]) for doc_id, text in rows]
    end_offsets = np.cumsum([len(ids) for _, ids in actual]).tolist()
    assert [start for start, *_ in stored] == [0, *end_offsets[:-1]]


def test_writes_empty_input_and_rejects_existing_output(
    spark, frame, tmp_path, tokenizer_path
):
    write_token_files(frame([], DOCS_SCHEMA), str(tmp_path), tokenizer_path, 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(frame([], DOCS_SCHEMA), str(tmp_path), tokenizer_path, 1)
