"""Store token ids as frequency ranks encoded with Stream VByte (Lemire et al., 2018).

Each id is replaced by its rank in the corpus, so the 256 most frequent tokens take one byte. A
control byte holds the byte lengths of four ranks. Control bytes are stored separately from the
data, so a whole block can be decoded with one table lookup.

A folder contains the ``.tokens`` files, the ``ranks`` Parquet table that maps ranks back to ids,
and a ``manifest`` of all blocks. A file is a sequence of blocks with this little-endian layout:

    "SVB1", number of documents (u32), number of data bytes (u64)
    document ids (i64 each), id null flags (u8 each), token counts (u32 each)
    all control bytes, all data bytes; each document is padded with rank 0 to a multiple of four
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricmill.llm import task_files
from metricmill.llm.batches import (
    chunked_udf,
    rechunk,
    text_or_empty,
    with_struct_fields,
)
from metricmill.llm.tokenizing import TOKEN_ID, make_document_encoder
from metricmill.operators.joins import join_lookup
from metricmill.sources.scratch import materialize, scratch_scope

RANKS = "ranks"

_MAGIC = b"SVB1"
_HEADER = "<4sIQ"
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask of which of its four values' 16 bytes are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)
_ENCODED_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "control": pa.binary(), "data": pa.binary()}
)


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each document's token ids and ``end_id`` to a new folder, sorted by ``doc_id``.

    Texts are tokenized once. After token frequencies are counted, documents are encoded before
    being range-partitioned and sorted for writing, which minimizes the shuffle size.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Null ids
    sort first. Rows with duplicate ids are all stored, in an order determined only by their texts.
    Other columns are ignored, and empty input produces a folder with no documents.
    """
    spark = docs.sparkSession
    folder = task_files.create_output_folder(spark, folder)
    encode = make_document_encoder(spark, tokenizer_path, end_id)
    texts_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    documents = materialize(
        texts_df.mapInArrow(encode, "doc_id long, ids binary"), codec="zstd"
    )
    _rank_tokens(documents).write.parquet(f"{folder}/{RANKS}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = map(_pack_block, rechunk(batches, "data"))
        return task_files.write_segments(folder, ".tokens", blocks)

    sort_keys = ["doc_id", F.xxhash64("data")]
    manifest = (
        _encode_documents(documents, _read_ids_by_rank(spark, folder))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, f"{task_files.SEGMENT_SCHEMA}, tokens long")
    )
    manifest.write.parquet(f"{folder}/{task_files.MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset in the folder),
    ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    folder = task_files.qualify_path(spark, folder)
    ids_by_rank = _read_ids_by_rank(spark, folder)

    def decode_partition(
        segments: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, segment in task_files.read_segments(folder, segments):
            doc_ids, lengths, ranks = _unpack_block(block)
            padded = np.split(
                ids_by_rank.take(ranks),
                4 * np.cumsum(_control_byte_count(lengths))[:-1],
            )
            ids = [
                tokens[:length].tobytes()
                for tokens, length in zip(padded, lengths, strict=True)
            ]
            columns = [
                doc_ids,
                segment["start"] + np.cumsum(lengths) - lengths,
                lengths,
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks_df = _with_start_offset(
        spark.read.parquet(f"{folder}/{task_files.MANIFEST}")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return task_files.repartition_manifest(blocks_df).mapInArrow(
        decode_partition, schema
    )


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit values as control and data bytes, zero-padding to a multiple of four values."""
    groups = np.zeros((_control_byte_count(len(values)), 4), TOKEN_ID)
    groups.ravel()[: len(values)] = values
    extra_bytes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = extra_bytes @ (1 << _SHIFTS)
    return control, np.compress(
        _BYTE_MASKS.take(control, axis=0).ravel(), groups.view(np.uint8)
    )


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`encode_values`, including its padding."""
    value_bytes = np.zeros(16 * len(control), np.uint8)
    value_bytes[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return value_bytes.view(TOKEN_ID)


def _control_byte_count[Count](count: Count) -> Count:
    return (count + 3) // 4


def _rank_tokens(documents: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for chunk in rechunk(batches, "ids"):
            ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), TOKEN_ID)
            counts = np.bincount(ids, minlength=len(totals))
            totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"token_id": seen_ids, "occurrences": totals[seen_ids]})

    # This unpartitioned window is bounded by the tokenizer's vocabulary size.
    frequency_window = Window.orderBy(F.desc("occurrences"), "token_id")
    return (
        documents.select("ids")
        .mapInArrow(count_tokens, "token_id long, occurrences long")
        .groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("rank", F.row_number().over(frequency_window) - 1)
    )


def _encode_documents(documents: DataFrame, ids_by_rank: np.ndarray) -> DataFrame:
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, TOKEN_ID)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def encode(ids: bytes) -> tuple[int, bytes, bytes]:
        ranks = ranks_by_id.take(np.frombuffer(ids, TOKEN_ID))
        control, data = encode_values(ranks)
        return len(ranks), control.tobytes(), data.tobytes()

    encode_udf = chunked_udf(
        lambda chunk: [encode(ids) for ids in chunk.to_pylist()], _ENCODED_TYPE
    )
    return with_struct_fields(documents, encode_udf("ids")).drop("ids")


def _read_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    ranks = spark.read.parquet(f"{folder}/{RANKS}").toArrow()
    return ranks.sort_by("rank")["token_id"].to_numpy().astype(TOKEN_ID)


def _with_start_offset(blocks_df: DataFrame) -> DataFrame:
    """Add each block's global token offset. Relies on file names sorting in document id order."""
    files_df = blocks_df.groupBy("file").agg(F.sum("tokens").alias("tokens"))
    file_start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    offset_in_file = F.sum("tokens").over(
        Window.partitionBy("file").orderBy("offset")
    ) - F.col("tokens")
    joined_df = join_lookup(
        blocks_df, files_df.select("file", file_start.alias("start")), ["file"]
    )
    return joined_df.withColumn("start", F.col("start") + offset_in_file)


def _pack_block(documents: pa.RecordBatch) -> tuple[bytes, dict]:
    doc_ids = documents["doc_id"]
    lengths = documents["n_tokens"].to_numpy()
    data = b"".join(documents["data"].to_pylist())
    sections = (
        struct.pack(_HEADER, _MAGIC, len(documents), len(data)),
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
        lengths.astype("<u4").tobytes(),
        *documents["control"].to_pylist(),
        data,
    )
    return b"".join(sections), {"tokens": int(lengths.sum())}


def _unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's document ids, token counts and ranks, including padding."""
    magic, num_docs, data_bytes = struct.unpack_from(_HEADER, block)
    if magic != _MAGIC:
        raise ValueError("not a block of a token file")
    body = np.frombuffer(block, np.uint8, offset=struct.calcsize(_HEADER))
    section_ends = [
        *np.cumsum([8 * num_docs, num_docs, 4 * num_docs]),
        len(body) - data_bytes,
    ]
    doc_ids, is_null, lengths, control, data = np.split(body, section_ends)
    return (
        pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
        lengths.view("<u4").astype(np.int64),
        decode_values(control, data),
    )
