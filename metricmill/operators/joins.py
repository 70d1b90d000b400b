"""Many-to-few joins that handle skewed join keys."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from metricmill.sources.scratch import materialize, get_materialized_size

# Broadcast thresholds. Parquet can compress very well, so in addition to the file size, limit
# the row count and the in-memory size of variable-width data such as strings and arrays.
BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_CONTENT_BYTES = 64 * 1024 * 1024
# Skip the row count below this size: MAX_BROADCAST_ROWS distinct keys need at least one bit each.
_SMALL_TABLE_BYTES = MAX_BROADCAST_ROWS // 8
ROWS_PER_SLICE = 1_000_000
# Bounds the size of the hot key list. Any key beyond this limit has under 0.001% of the rows.
MAX_SALTED_KEYS = 100_000

_size_cache: WeakKeyDictionary[DataFrame, tuple[int, int]] = WeakKeyDictionary()


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    Spark cannot estimate the size of an aggregate, so a plain join would shuffle ``rows`` by
    key. The lookup table is therefore materialized and measured first. It is broadcast if small
    enough; otherwise hot keys are salted. With no join keys, its single row is added to every row.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` and ``left_anti``. Salting splits a hot key
    into slices of a million rows, so pass a smaller ``rows_per_slice`` if the joined rows are wide.
    """
    if not keys:
        scalar_row = table.select(F.struct(*table.columns)).scalar()
        return rows.withColumn("_only_row", scalar_row).select(
            *rows.columns, "_only_row.*"
        )
    table = materialize(table)
    if _fits_broadcast(table, keys):
        return rows.join(F.broadcast(table), list(keys), how)
    if rows.isStreaming:
        # Hot keys cannot be detected up front in a streaming DataFrame.
        return rows.join(table, list(keys), how)
    return _salted_join(rows, table, list(keys), how, rows_per_slice or ROWS_PER_SLICE)


def build_isin_filter(rows: DataFrame, column: str) -> Column:
    """Build an ``isin`` filter from the values of a low-cardinality column, such as a date.

    Unlike a join, this allows file skipping. Values are collected as strings to preserve any date.
    """
    data_type = rows.schema[column].dataType
    values = (
        rows.select(column).distinct().select(F.col(column).cast("string")).collect()
    )
    return F.col(column).isin([F.lit(value).cast(data_type) for (value,) in values])


def _fits_broadcast(table: DataFrame, keys: Sequence[str] = ()) -> bool:
    file_bytes = get_materialized_size(table)
    if file_bytes > BROADCAST_BYTES:
        return False
    # Parquet dictionary-encodes repeated values, so file size is only safe for fixed-width types.
    value_types = (field.dataType for field in table.schema if field.name not in keys)
    if file_bytes <= _SMALL_TABLE_BYTES and all(map(_is_fixed_width, value_types)):
        return True
    if table not in _size_cache:
        bytes_expr = F.zeroifnull(
            F.sum(_estimate_content_bytes(F.struct("*"), table.schema))
        )
        # The table is only a few megabytes, so coalesce it to avoid a shuffle.
        _size_cache[table] = table.coalesce(1).agg(F.count("*"), bytes_expr).first()
    row_count, content_bytes = _size_cache[table]
    return (
        row_count <= MAX_BROADCAST_ROWS and content_bytes <= MAX_BROADCAST_CONTENT_BYTES
    )


def _is_fixed_width(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_fixed_width(field.dataType) for field in kind)
    return not isinstance(kind, StringType | BinaryType | ArrayType | MapType)


def _estimate_content_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of the string, binary, array and map data in a value."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_content_bytes(value[f.name], f.dataType) for f in kind),
            F.lit(0).cast("long"),
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_content_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        size = F.array_size(value).cast("long") * 8
        element_type = kind.elementType
        if not _is_fixed_width(element_type):
            size = F.aggregate(
                value,
                size,
                lambda acc, x: acc + _estimate_content_bytes(x, element_type),
            )
        return F.zeroifnull(size)
    is_string_or_binary = isinstance(kind, StringType | BinaryType)
    return F.zeroifnull(F.octet_length(value)) if is_string_or_binary else F.lit(0)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, rows_per_slice: int
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt value."""
    hot_keys = materialize(
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_slice).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(MAX_SALTED_KEYS)
    )
    num_slices = F.coalesce("_slices", F.lit(1))
    # Integer columns such as IDs vary the salt within a partition, and the partition ID spreads
    # duplicate rows. Unlike rand() or a floating-point sum, both are deterministic on retry.
    integer_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    )
    salt_hash = F.hash(*keys, *integer_cols).cast("long") + F.spark_partition_id()
    salted_df = rows.join(F.broadcast(hot_keys), keys, "left").select(
        *rows.columns, F.pmod(salt_hash, num_slices).alias("_slice")
    )
    replicated_df = table.join(F.broadcast(hot_keys), keys, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("_slice")
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")
