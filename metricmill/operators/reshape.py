"""Helpers to union and unpivot DataFrames and fill in missing keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

KeyValues = Mapping[str, Sequence]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. for a fitted model. Uses Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, adding a leading column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs.items()
    )


def melt(df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``(keys, measure, value)`` rows so one job can process them all."""
    numeric_df = df.select(
        *keys, *(F.col(measure).cast("double") for measure in measures)
    )
    return numeric_df.unpivot(list(keys), list(measures), "measure", "value")


def select_non_missing(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Select the key and value columns, dropping rows where any of them is null or NaN."""
    return df.select(*keys, value).dropna()


def cross_join_keys(df: DataFrame, key_values: KeyValues) -> DataFrame:
    """Replicate every row for each combination of the given key values."""
    for name, values in key_values.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def fill_missing_keys(
    df: DataFrame, key_values: KeyValues, zero: Sequence[str] = ()
) -> DataFrame:
    """Reindex a small DataFrame to exactly one row per combination of the given key values.

    In the added rows, the ``zero`` columns are 0 and all other non-key columns are null.
    """
    expected_df = cross_join_keys(
        df.sparkSession.range(1, numPartitions=1).drop("id"), key_values
    )
    return expected_df.join(df, list(key_values), "left").fillna(0, list(zero))
