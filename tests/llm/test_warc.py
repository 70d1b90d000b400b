import gzip
import hashlib
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from metricmill.llm import sql
from metricmill.llm.capture_index import build_capture_index, loser_tree_merge
from metricmill.llm.queries import archived_pages
from metricmill.llm.warc import read_warc, write_warc
from tests.llm.support import (
    PAGES_SCHEMA,
    assert_matches_sql,
    collect_by_key,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows


@given(st.lists(st.lists(st.integers(0, 20), max_size=8).map(sorted), max_size=9))
def test_loser_tree_merge_matches_stable_sort(runs):
    expected = sorted(
        (key, run_index) for run_index, run in enumerate(runs) for key in run
    )
    assert list(loser_tree_merge(runs)) == [run_index for _, run_index in expected]


def test_edge_case_rows_round_trip(spark, frame, tmp_path):
    # Synthetic payload and URL that mimic WARC record delimiters and headers.
    injection_payload = "é\r\n\r\nWARC/1.1\r\n\0"
    injection_url = "http://a.org/ \r\nWARC-Type: revisit"
    large = "é" * 500
    small = "x" * 999
    huge = generate_text(1, 300_000)
    rows = [
        (1, "u", large),
        *[(2, None, large)] * 2,
        (None, "u", large),
        (3, "u", small),
    ]
    rows += [
        (4, "u", small),
        (5, injection_url, injection_payload),
        (6, "", None),
        (7, "u", ""),
        (8, "u", huge),
    ]
    write_warc(
        frame([(*row, 0) for row in rows], f"{PAGES_SCHEMA}, digest int"), str(tmp_path)
    )

    def build_expected_row(page_id: int | None, content: str | None) -> tuple:
        payload = (content or "").encode()
        record_fields = (
            ("revisit", 2, None)
            if page_id in (1, None)
            else ("response", None, payload)
        )
        return page_id, hashlib.sha1(payload).hexdigest(), len(payload), *record_fields

    records = read_warc(spark, str(tmp_path)).cache()
    columns = (
        "page_id payload_digest payload_bytes record_type refers_to payload".split()
    )
    assert_rows(
        records.select(columns),
        [build_expected_row(page_id, content) for page_id, _, content in rows],
    )
    assert collect_sorted_rows(build_capture_index(records), "position") == [
        (i,) for i in range(len(rows))
    ]

    def read_raw_record(record) -> bytes:
        archive = (tmp_path / record.file).read_bytes()
        return gzip.decompress(archive[record.offset : record.offset + record.bytes])

    records_by_id = collect_by_key(records, "page_id")
    assert records_by_id[5].url == "http://a.org/%20%0D%0AWARC-Type:%20revisit"
    original_record_id = (
        read_raw_record(records_by_id[2]).split(b"WARC-Record-ID: ")[1].split()[0]
    )
    assert b"\r\nWARC-Refers-To: " + original_record_id in read_raw_record(
        records_by_id[1]
    )


def test_capture_index_is_sorted_across_runs_and_ranges(spark, frame, tmp_path):
    urls = [
        "https://WWW.b.org:443/hot#top",
        "http://b.org/hot",
        "http://z.a.org/",
        "http://c.com",
    ]
    keys = ["org,b)/hot", "org,b)/hot", "org,a,z)/", "com,c)/"]
    timestamps = [datetime(2024, 3, 10, 2, i * 7 % 60) for i in range(200)]
    rows = [(i - 100, urls[i % 4], "page", ts) for i, ts in enumerate(timestamps)]
    write_warc(
        frame(rows, f"{PAGES_SCHEMA}, fetched timestamp_ntz"),
        str(tmp_path),
        captured_at="fetched",
    )
    index = build_capture_index(
        read_warc(spark, str(tmp_path), payloads=False), run_captures=16
    )

    sorted_captures = sorted(
        (keys[i % 4], ts, i - 100) for i, ts in enumerate(timestamps)
    )
    find_first_position = [key for key, *_ in sorted_captures].index
    expected = [
        (n, *capture, n - find_first_position(capture[0]) + 1)
        for n, capture in enumerate(sorted_captures)
    ]
    assert (
        collect_sorted_rows(
            index, "position", "url_key", "captured_at", "page_id", "capture_no"
        )
        == expected
    )


def test_truncated_archive_raises(spark, frame, tmp_path):
    write_warc(frame([(1, "u", "page")], PAGES_SCHEMA), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    archive.write_bytes(archive.read_bytes()[:-5])
    with pytest.raises(PythonException, match="shorter than its manifest"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, frame, tmp_path):
    write_warc(frame([], PAGES_SCHEMA), str(tmp_path))
    assert build_capture_index(read_warc(spark, str(tmp_path))).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(archived_pages(spark, sample_dir), sql.CAPTURE_INDEX, sample_dir)
