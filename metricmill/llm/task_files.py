"""Task-level I/O for file formats that Spark has no writer for.

Each task attempt writes to uniquely named files and reports the byte ranges it wrote. Spark commits
those ranges as a manifest table, and readers rely only on the manifest. Orphan files from failed or
duplicate attempts are therefore never read, and no rename is needed.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.fanout import task_count
from metricmill.sources.filesystem import resolve_path

MANIFEST = "manifest"
SEGMENT_SCHEMA = "file string, offset long, bytes long"
FILE_BYTES = 1024**3
READ_TASK_BYTES = 128 * 1024**2


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Raise an error if it is not empty."""
    file_system, location = resolve_path(spark, path)
    if file_system.exists(location) and len(file_system.listStatus(location)):
        raise FileExistsError(f"{path} is not empty")
    file_system.mkdirs(location)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every node."""
    file_system, location = resolve_path(spark, path)
    return file_system.makeQualified(location).toString()


def write_segments(
    folder: str, suffix: str, segments: Iterable[tuple[bytes, dict]]
) -> Iterator[pa.RecordBatch]:
    """Append each segment to this task's files and yield its byte range and metadata."""
    file_system, root = _resolve_filesystem(folder)
    attempt_prefix = (
        f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
    )
    file_index, offset = 0, FILE_BYTES
    with ExitStack() as stack:
        for content, metadata in segments:
            if offset >= FILE_BYTES:
                stack.close()
                name = f"{attempt_prefix}-{file_index:04d}{suffix}"
                stream = stack.enter_context(
                    file_system.open_output_stream(f"{root}/{name}", None)
                )
                file_index, offset = file_index + 1, 0
            stream.write(content)
            byte_range = {"file": name, "offset": offset, "bytes": len(content)}
            yield pa.RecordBatch.from_pylist([byte_range | metadata])
            offset += len(content)


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Range-partition a manifest, sizing the partition count by the bytes it references."""
    num_segments, total_bytes = manifest.agg(F.count("*"), F.sum("bytes")).first()
    num_tasks = max(
        task_count(manifest.sparkSession), (total_bytes or 0) // READ_TASK_BYTES
    )
    return manifest.repartitionByRange(
        max(1, min(num_segments, num_tasks)), "file", "offset"
    )


def read_segments(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[tuple[bytes, dict]]:
    """Yield each segment's content together with its manifest row."""
    file_system, root = _resolve_filesystem(folder)
    for segment in (row for batch in manifest for row in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{segment['file']}") as source:
            content = source.read_at(segment["bytes"], segment["offset"])
        if len(content) != segment["bytes"]:
            raise ValueError(f"{segment['file']} is shorter than its manifest says")
        yield content, segment


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
