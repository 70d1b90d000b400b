"""Shared helpers for the text operators: input cleaning and size-bounded chunking."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Keep chunks small: intermediate arrays are many times larger than the input text.
CHUNK_BYTES = 1024 * 1024
# Sending a batch to a Python worker creates several copies outside the executor heap.
BATCH_BYTES = 8 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Rows per task for a skewed join key, when each row contains a full page or document.
TEXTS_PER_SLICE = 5000


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_or_empty(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` over a string or binary array; values stay whole."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def rechunk(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains at most about ``chunk_bytes`` of ``column`` data."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunks(batch[column], chunk_bytes)
    )


def chunked_udf(
    func: Callable[..., list], return_type: pa.DataType
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on chunks sized by the first input column.

    ``func`` takes Arrow arrays and returns one Python value per row.
    """

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*(column[chunk] for column in columns)), return_type)
            for chunk in chunks(columns[0])
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    use_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not copy it into every filter on its result.
    return F.arrow_udf(evaluate, from_arrow_type(return_type)).asNondeterministic()


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the integers along the last axis."""
    state = np.zeros(matrix.shape[:-1], np.uint64)
    for column in np.moveaxis(matrix, -1, 0):
        state = (state ^ (state >> 29)) * 0x9E3779B97F4A7C15 + column.astype(
            np.uint64, copy=False
        )
    return mix64(state)
