"""Read and write WARC 1.1 web archives (ISO 28500), with one gzip member per record.

A folder contains the ``.warc.gz`` files and a ``manifest`` of record-aligned byte ranges, which is
used to split reads across tasks.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metricmill.llm import task_files
from metricmill.llm.batches import (
    TEXTS_PER_SLICE,
    rechunk,
    text_or_empty,
    use_small_batches,
)
from metricmill.operators.joins import join_lookup
from metricmill.sources.scratch import scratch_scope

MIN_REVISIT_BYTES = 1000
UNKNOWN_TIME = datetime(1970, 1, 1)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_READ_CHUNK_BYTES = 16 * 1024
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "bytes": pa.int64(),
    }
)


@scratch_scope()
def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: str | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a ``response`` and the rest as ``revisit`` records that refer to it. Deduplication
    shuffles digests, not payloads. ``captured_at`` names a column of UTC capture timestamps.

    Null HTML becomes an empty payload, and long payloads are not truncated. Null URLs are stored as
    empty, whitespace in URLs is percent-encoded, and missing timestamps become ``UNKNOWN_TIME``.
    Null ids sort lowest, and rows tied for the largest id are all responses. Other columns are
    ignored, and empty input produces a folder with no records.
    """
    use_small_batches(pages.sparkSession)
    folder = task_files.create_output_folder(pages.sparkSession, folder)
    capture_ts = (
        F.col(captured_at).cast("timestamp_ntz").cast("string")
        if captured_at
        else F.lit(None)
    )
    truncated_ts = F.left(F.coalesce(capture_ts, F.lit(str(UNKNOWN_TIME))), F.lit(19))
    captures_df = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        F.concat(F.translate(truncated_ts, " ", "T"), F.lit("Z")).alias("date"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    originals_df = (
        captures_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url", "date")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )

    def build_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, dict]]:
        for chunk in rechunk(batches, "payload"):
            records = map(_serialize_record, chunk.to_pylist())
            yield b"".join(
                gzip.compress(r, _COMPRESSION_LEVEL, mtime=0) for r in records
            ), {}

    joined_df = join_lookup(
        captures_df, originals_df, ["digest"], "left", rows_per_slice=TEXTS_PER_SLICE
    )
    manifest = joined_df.mapInArrow(
        lambda batches: task_files.write_segments(
            folder, ".warc.gz", build_segments(batches)
        ),
        task_files.SEGMENT_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/{task_files.MANIFEST}")


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read the records written by :func:`write_warc`. Corrupt records raise an error.

    Columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, ``payload_digest`` and
    ``payload_bytes`` (of the full payload, even for revisits), ``refers_to`` (a revisit's original
    page id), ``payload`` if requested (null for revisits), and the record's location as ``file``,
    ``offset`` and ``bytes``.
    """
    folder = task_files.qualify_path(spark, folder)
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_partition(manifest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content, segment in task_files.read_segments(folder, manifest):
            records = [
                _parse_record(record)
                | segment
                | {"offset": segment["offset"] + start, "bytes": size}
                for record, start, size in _members(content)
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    manifest = task_files.repartition_manifest(
        spark.read.parquet(f"{folder}/{task_files.MANIFEST}")
    )
    records_df = manifest.mapInArrow(parse_partition, from_arrow_schema(schema))
    return records_df.withColumn(
        "captured_at", F.left("captured_at", F.lit(19)).cast("timestamp_ntz")
    )


def _serialize_record(capture: dict) -> bytes:
    original = capture["original"]
    digest = capture["digest"]
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture["payload"]),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else capture["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _record_id(capture: dict, digest: str) -> str:
    """Derive a deterministic id, so a revisit can reference a record written by another task."""
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _members(content: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Yield each gzip member's decompressed bytes, start offset and compressed size."""
    stream = io.BytesIO(content)
    while (start := stream.tell()) < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        while not decompressor.eof:
            if not (compressed := stream.read(_READ_CHUNK_BYTES)):
                raise ValueError("an archive ends in the middle of a record")
            parts.append(decompressor.decompress(compressed))
        yield b"".join(parts), start, stream.seek(
            -len(decompressor.unused_data), io.SEEK_CUR
        ) - start


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_headers["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    if is_response and (hashlib.sha1(payload).hexdigest(), len(payload)) != (
        digest,
        size,
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": get_int_field("WARC-Page-ID"),
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": get_int_field("WARC-Refers-To-Page-ID"),
        "payload": payload if is_response else None,
    }
