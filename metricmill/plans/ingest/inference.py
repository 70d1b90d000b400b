"""Infer the column types of exported files from a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, TimestampNTZType

from metricmill.functions.delimited import parse_field, split_fields
from metricmill.operators.joins import join_lookup
from metricmill.sources.scratch import materialize

# Value types are bit flags, so a single bitmask records every type seen in a column.
INTEGER, FRACTION, TIME, TEXT = 1, 2, 4, 8
TYPE_BY_KIND_MASK = {
    0: "empty",
    INTEGER: "bigint",
    FRACTION: "double",
    INTEGER | FRACTION: "double",
    TIME: "timestamp",
}


def _infer_value_type(text: Column) -> Column:
    def parses_as(data_type: DataType) -> Column:
        return parse_field(text, data_type).isNotNull()

    return (
        F.when(text == "", 0)
        # The loader accepts 12.0 in an integer column, but inference treats it as a double.
        .when(~text.contains(".") & parses_as(LongType()), INTEGER)
        .when(parses_as(DoubleType()), FRACTION)
        .when(parses_as(TimestampNTZType()), TIME)
        .otherwise(TEXT)
    )


def _split_fields(line_column: str) -> Column:
    by_semicolon, by_comma = (
        split_fields(F.col(line_column), separator) for separator in ";,"
    )
    return F.when(F.col("has_semicolons"), by_semicolon).otherwise(by_comma)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count present and missing values for each file and column.

    The delimiter is a semicolon if the header contains one, otherwise a comma. Lines with malformed
    quoting or a field count that differs from the header's are ignored.
    """
    headers = materialize(
        lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
        .groupBy("file_name")
        .agg(F.min("line_text").alias("header"))
        .withColumn("has_semicolons", F.col("header").contains(";"))
        .withColumn("width", F.array_size(_split_fields("header")))
    )
    data_lines = lines.filter(F.col("line_no") > 1).select("file_name", "line_text")
    valid_fields = F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
    text = F.col("text")
    column_stats = (
        join_lookup(data_lines, headers, ["file_name"])
        .withColumn("fields", _split_fields("line_text"))
        .select("file_name", F.posexplode(valid_fields).alias("index", "text"))
        .groupBy("file_name", "index")
        .agg(
            F.count_if(text != "").alias("present"),
            F.count_if(text == "").alias("missing"),
            F.bit_or(_infer_value_type(text)).alias("kinds"),
        )
    )
    type_cases = (
        F.when(F.col("kinds") == mask, name) for mask, name in TYPE_BY_KIND_MASK.items()
    )
    return (
        headers.select(
            "file_name", F.posexplode(_split_fields("header")).alias("index", "title")
        )
        .join(column_stats, ["file_name", "index"], "left")
        .fillna(0)
        .select(
            "file_name",
            (F.col("index") + 1).alias("field_no"),
            F.nullif("title", F.lit("")).alias("column_name"),
            F.coalesce(*type_cases, F.lit("string")).alias("inferred_type"),
            "present",
            "missing",
        )
    )
