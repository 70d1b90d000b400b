"""Read and write well-formed CSV files with a header row.

A header mismatch or a value that cannot be cast to its column type fails the job. For exports with
malformed lines, use :mod:`metricmill.plans.ingest` instead, which quarantines them.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from metricmill.functions.delimited import strip_zero_fraction
from metricmill.sources.csv_pieces import Paths, split_large_files

# About 40 MB of event rows, so that several files fit into a typical input partition.
ROWS_PER_FILE = 500_000

# Target bytes per schema inference task. Tasks read whole files, so may exceed it by one file.
INFERENCE_SHARE = 16 * 1024**2
_INFERENCE_SPLIT_SIZE_SETTING = "spark.files.maxPartitionBytes"

# With a null marker that never occurs, an unquoted empty field is still read as null while a quoted
# one remains an empty string.
_UNUSED_NULL_MARKER = uuid.uuid4().hex


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a set of CSV files.

    ``multiline`` allows line breaks inside quoted fields, at the cost of first copying large files
    into chunks. ``header`` is for files whose columns differ from the schema: it maps every header
    name, in file order, to its target column. Columns not in the schema are skipped.
    """

    separator: str = ","
    multiline: bool = False
    header: Mapping[str, str] | None = None

    def options(self) -> dict[str, str | bool]:
        escape_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
        return {
            "header": True,
            "sep": self.separator,
            "multiLine": self.multiline,
        } | escape_options


COMMA_DELIMITED = CsvFormat(",")
SEMICOLON_DELIMITED = CsvFormat(";")


def _typed(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    normalized = (
        strip_zero_fraction(text) if isinstance(data_type, IntegralType) else text
    )
    return F.when(text != "", normalized).cast(data_type)


def _parse(
    spark: SparkSession, paths: Paths, schema: StructType, csv_format: CsvFormat
) -> DataFrame:
    column_mapping = csv_format.header or {name: name for name in schema.names}
    string_schema = StructType(
        [StructField(source, StringType()) for source in column_mapping]
    )
    raw_df = spark.read.options(**csv_format.options()).csv(
        paths,
        string_schema,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_UNUSED_NULL_MARKER,
    )
    raw_columns = {
        target: F.col(f"`{source}`") for source, target in column_mapping.items()
    }
    present_fields = [field for field in schema if field.name in raw_columns]
    return raw_df.select(
        *(_typed(raw_columns[f.name], f.dataType).alias(f.name) for f in present_fields)
    )


@contextmanager
def _limit_inference_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the application-level split size unless it is explicitly configured.
    Schema inference on ``multiline`` files uses this setting instead of the session's.
    """
    conf = spark.sparkContext._jsc.sc().conf()
    was_configured = conf.contains(_INFERENCE_SPLIT_SIZE_SETTING)
    conf.setIfMissing(_INFERENCE_SPLIT_SIZE_SETTING, str(INFERENCE_SHARE))
    try:
        yield
    finally:
        if not was_configured:
            conf.remove(_INFERENCE_SPLIT_SIZE_SETTING)


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType,
    csv_format: CsvFormat = COMMA_DELIMITED,
) -> DataFrame:
    """Read and cast the schema columns present in the files. Integers may look like ``12.0``."""
    if csv_format.multiline:
        paths = split_large_files(
            spark, paths, list(csv_format.header or schema.names), csv_format.separator
        )
    return _parse(spark, paths, schema, csv_format)


def read_csv_inferred(
    spark: SparkSession, paths: Paths, csv_format: CsvFormat = COMMA_DELIMITED
) -> DataFrame:
    """Read CSV files, inferring the schema with an extra full scan."""
    reader = spark.read.options(**csv_format.options())
    if csv_format.multiline:
        paths = split_large_files(
            spark, paths, reader.csv(paths).columns, csv_format.separator
        )
    with _limit_inference_split_size(spark):
        inferred_schema = reader.csv(paths, inferSchema=True).schema
    # Exports contain wall-clock times, which inference would interpret in the session time zone.
    fields = [
        StructField(f.name, TimestampNTZType()) if f.dataType == TimestampType() else f
        for f in inferred_schema
    ]
    return _parse(spark, paths, StructType(fields), csv_format)


def write_csv(
    rows: DataFrame,
    path: str,
    csv_format: CsvFormat = COMMA_DELIMITED,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write CSV files to a new directory in a format that round-trips through :func:`read_csv`.

    Large ``multiline`` files must be split before reading, so multiline output is limited to
    ``rows_per_file`` rows per file.
    """
    string_df = rows.select(*(F.col(name).cast("string") for name in rows.columns))
    size_options = {"maxRecordsPerFile": rows_per_file} if csv_format.multiline else {}
    string_df.write.options(**csv_format.options(), **size_options).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
