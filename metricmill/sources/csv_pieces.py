"""Split large multiline CSV files into chunks at record boundaries.

Spark reads a multiline file in a single task, because a task starting mid-file cannot tell whether
it is inside quotes. This module scans the file in blocks of plain text lines, summarizes each block
for both initial quote states, and chains the summaries to find each block's first record boundary.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metricmill.sources.filesystem import read_first_bytes
from metricmill.sources.scratch import materialize, create_scratch_dir, scratch_scope

Paths = str | list[str]

# Spark's default maximum input partition size.
LARGEST_WHOLE_FILE = 128 * 1024**2

_MAX_HEADER_BYTES = 1024**2
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_BLOCK_KEY_COLUMNS = ["file", "start"]


def _ends_in_quotes(line: Column, separator: str) -> Column:
    """Check whether a line ends inside quotes. As in Spark, only a leading quote opens a field."""
    sep_pattern = re.escape(separator)
    open_quote_pattern = '"(?:[^"]++|"")*+'
    field_pattern = rf'(?:{open_quote_pattern}"|(?!"))(?:(?!{sep_pattern}).)*+'
    return line.rlike(
        rf"(?s)\A(?:{field_pattern}{sep_pattern})*+{open_quote_pattern}\z"
    )


def _read_lines_with_quote_state(
    spark: SparkSession, files: list[str], separator: str
) -> DataFrame:
    """Read each line with its position and flags for whether it ends inside quotes, assuming it
    starts outside quotes (``opens``) or inside them (``stays``)."""
    line = F.col("value")
    has_quote = line.contains('"')
    return spark.read.text(files, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("position"),
        line.alias("line"),
        (has_quote & _ends_in_quotes(line, separator)).alias("opens"),
        (~has_quote | _ends_in_quotes(F.concat(F.lit('"'), line), separator)).alias(
            "stays"
        ),
    )


def _collect_block_summaries(lines: DataFrame) -> list[Row]:
    """Collect one quote-state summary per block, in file order.

    A line whose end state is independent of its start state resets the quote state. After the last
    reset, each line with ``opens`` set toggles it. ``closed_at`` is the position at which a record
    continued from the previous block would end.
    """
    position = F.col("position")
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    last_resets = (
        lines.filter(opens_quote == stays_quoted)
        .groupBy(_BLOCK_KEY_COLUMNS)
        .agg(F.max(position).alias("settled_at"))
    )
    toggles_state = opens_quote & (position >= F.coalesce("settled_at", F.lit(0)))
    by_block = lines.join(F.broadcast(last_resets), _BLOCK_KEY_COLUMNS, "left").groupBy(
        _BLOCK_KEY_COLUMNS
    )
    summaries = by_block.agg(
        (F.count("settled_at") > 0).alias("settles"),
        (F.count_if(toggles_state) % 2 == 1).alias("flips"),
        F.min(F.when(~stays_quoted, position)).alias("closed_at"),
        F.min_by(F.col("line").endswith("\r"), position).alias("has_return"),
    )
    return sorted(summaries.collect())


def _write_chunks(lines: DataFrame, header: str, output_dir: str) -> None:
    """Write one chunk file for the records that start in each block. A file's first chunk keeps the
    original header so it can still be validated; the other chunks get ``header``."""
    block_rows, header_rows, chunk_id = [], [], -1
    for block in _collect_block_summaries(lines):
        if block.start == 0:
            # Spark's reader detects a file's line ending from its first line.
            in_quotes = False
            header_line = header + "\r" * block.has_return
        if not in_quotes or block.closed_at is not None:
            chunk_id += 1
            if block.start > 0:
                header_rows.append((chunk_id, -1, -1, header_line))
        block_rows.append(
            (block.file, block.start, chunk_id, block.closed_at if in_quotes else None)
        )
        in_quotes = (in_quotes and not block.settles) != block.flips

    create_df = lines.sparkSession.createDataFrame
    chunk_lookup = create_df(
        block_rows, "file string, start long, piece int, closed_at long"
    )
    continuation_offset = F.when(F.col("position") <= F.col("closed_at"), 1).otherwise(
        0
    )
    (
        lines.join(F.broadcast(chunk_lookup), _BLOCK_KEY_COLUMNS)
        .select(
            (F.col("piece") - continuation_offset).alias("piece"),
            "start",
            "position",
            "line",
        )
        .union(
            create_df(header_rows, "piece int, start long, position long, line string")
        )
        .repartitionById(chunk_id + 1, "piece")
        .sortWithinPartitions("start", "position")
        .select("line")
        .write.option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def _has_supported_line_endings(spark: SparkSession, path: str) -> bool:
    if path.lower().endswith(_COMPRESSED_EXTENSIONS):
        return False
    return (
        re.match(rb"[^\r\n]*\r?\n", read_first_bytes(spark, path, _MAX_HEADER_BYTES))
        is not None
    )


def split_large_files(
    spark: SparkSession, paths: Paths, column_names: Sequence[str], separator: str
) -> Paths:
    """Return the input paths with each large file replaced by chunks in the scratch directory.

    A file is not split if it is compressed, uses CR-only line endings, or gets one of its columns
    from a ``name=value`` partition directory.
    """
    listing = spark.read.format("binaryFile").load(paths)
    unsplit_paths, paths_to_split = [], []
    for path, length in listing.select("path", "length").collect():
        should_split = length > LARGEST_WHOLE_FILE and _has_supported_line_endings(
            spark, path
        )
        (paths_to_split if should_split else unsplit_paths).append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        )
    partition_columns = listing.drop(
        "path", "modificationTime", "length", "content"
    ).columns
    if not paths_to_split or {c.lower() for c in partition_columns} & {
        name.lower() for name in column_names
    }:
        return paths
    header = separator.join(
        '"' + name.replace('"', '""') + '"' for name in column_names
    )
    chunks_dir = f"{create_scratch_dir(spark)}/pieces"
    with scratch_scope():
        _write_chunks(
            materialize(_read_lines_with_quote_state(spark, paths_to_split, separator)),
            header,
            chunks_dir,
        )
    return [*unsplit_paths, chunks_dir]
