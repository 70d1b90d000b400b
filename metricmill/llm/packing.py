"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Follows Csirik and Johnson (2001): each piece is assigned to the open sequence with the tightest
fit, and when too many sequences are open, the fullest is permanently closed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.llm.batches import text_or_empty
from metricmill.llm.tokenizing import TOKEN_ID, Encoder, make_document_encoder

# A sequence id stores the lane number in its high bits and a per-lane counter in this many low bits.
_LANE_SHIFT = 36


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Documents are hash-partitioned into lanes of about ``lane_documents``. One task packs each lane,
    with at most ``open_bins`` open sequences. A lane's pieces are processed in batches of about
    twice that number, each sorted longest first so that short pieces can fill the remaining space.
    """

    capacity: int = 2048
    open_bins: int = 4096
    lane_documents: int = 32_768


class OpenBins:
    """Tracks a lane's open sequences. Bit ``n`` of the mask is set if one has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity = capacity
        self.limit = limit
        self.open = 0
        self._started = 0
        self._mask = 0
        self._with_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence number and the piece's offset."""
        if fit_mask := self._mask >> length:
            free_slots = length + _lowest_bit(fit_mask)
            sequence = self._take(free_slots)
        else:
            free_slots = self.capacity
            sequence = self._started
            self._started += 1
        if free_slots > length:
            if self.open == self.limit:
                self._take(_lowest_bit(self._mask))
            self._put(sequence, free_slots - length)
        return sequence, self.capacity - free_slots

    def _put(self, sequence: int, free_slots: int) -> None:
        self._with_free[free_slots].append(sequence)
        self._mask |= 1 << free_slots
        self.open += 1

    def _take(self, free_slots: int) -> int:
        sequence = self._with_free[free_slots].pop()
        if not self._with_free[free_slots]:
            self._mask ^= 1 << free_slots
        self.open -= 1
        return sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, split those longer than a sequence, and assign each piece to a sequence.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (in the document),
    ``length``, ``ids`` (little-endian 32-bit integers), ``sequence_id`` and ``offset`` (contiguous
    from 0). Tokens go through a single shuffle. Lane assignment and ordering depend only on the
    data, so task retries or different input partitioning produce the same sequences.

    A null or empty text becomes one piece containing only ``end_id``. Rows with null or duplicate
    ids are also packed. Other columns are ignored, and empty input produces no pieces.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
    )
    pieces = _tokenize_and_split(
        texts, make_document_encoder(spark, tokenizer_path, end_id), config.capacity
    )
    partitioned = _partition_by_lane(pieces, texts.count(), config)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(config.capacity, config.open_bins)
        for batch in batches:
            placements = [bins.place(length) for length in batch["length"].to_pylist()]
            sequences, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            lanes = batch["lane"].to_numpy().astype(np.int64)
            packed = batch.append_column(
                "sequence_id", pa.array(lanes << _LANE_SHIFT | sequences)
            )
            yield packed.append_column("offset", pa.array(offsets)).drop_columns("lane")

    return partitioned.mapInArrow(
        pack_partition, f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, token ``ids``, and per-piece ``doc_ids``
    and ``lengths``, which a trainer uses to mask cross-document attention."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _lowest_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def _tokenize_and_split(texts: DataFrame, encode: Encoder, capacity: int) -> DataFrame:
    max_bytes = capacity * TOKEN_ID.itemsize

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            pieces = [
                (row_index, offset // max_bytes, ids[offset : offset + max_bytes])
                for row_index, ids in enumerate(batch["ids"].to_pylist())
                for offset in range(0, len(ids), max_bytes)
            ]
            row_indices, piece_indices, token_bytes = map(
                list, zip(*pieces, strict=True)
            )
            columns = [
                batch["doc_id"].take(row_indices),
                pa.array(piece_indices, "int32"),
                pa.array(token_bytes),
            ]
            yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    schema = f"{texts.select('doc_id').schema.toDDL()}, piece int, ids binary"
    return texts.mapInArrow(split_documents, schema).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / TOKEN_ID.itemsize).cast("long").alias("length"),
        "ids",
    )


def _partition_by_lane(
    pieces: DataFrame, doc_count: int, config: PackingConfig
) -> DataFrame:
    """Assign each piece a ``lane``, put each lane in its own partition, and sort for packing."""
    # A document has at most one partial piece. Full pieces waste no space in any lane, so spread
    # them over more lanes to avoid skew when a few very large documents hold most of the tokens.
    partial_lanes = max(1, math.ceil(doc_count / config.lane_documents))
    total_lanes = max(
        partial_lanes, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    batch_count = max(1, math.ceil(doc_count / partial_lanes / (2 * config.open_bins)))
    lane_count = F.when(F.col("length") == config.capacity, total_lanes).otherwise(
        partial_lanes
    )
    batch_id = F.pmod(F.shiftright("lot", 32), batch_count)
    return (
        pieces.withColumn("lot", F.xxhash64("doc_id", "piece", "ids"))
        .withColumn("lane", F.pmod("lot", lane_count).cast("int"))
        .repartitionById(total_lanes, "lane")
        .sortWithinPartitions(batch_id, F.desc("length"), "lot")
        .drop("lot")
    )
