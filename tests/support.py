"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from metricmill.sources.schemas import TABLES
from metricmill.sources.sinks import OutputFolder

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def make_event(
    time: str | datetime, user_id: int | None = 1, **overrides: object
) -> dict:
    """Build a feed action or message record, defaulting to a view with no arrival delay."""
    event_time = at(time) if isinstance(time, str) else time
    defaults = {
        "post_id": 1,
        "action": "view",
        "os": "iOS",
        "source": "ads",
        "received_at": event_time,
    }
    return {"user_id": user_id, "event_time": event_time, **defaults, **overrides}


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an input table in Arrow format from tuples or dicts; missing dict keys become null."""
    schema = to_arrow_schema(TABLES[table_name])
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables as Parquet and return the directory; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with _connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def fetch_sql_df(sql: str, data_dir: str) -> pd.DataFrame:
    with _connect(data_dir) as connection:
        return connection.execute(sql).df()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first so floating-point error does not affect the order."""
    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list[tuple]:
        non_float_key = [
            (v is None, v) for i, v in enumerate(row) if i not in float_indices
        ]
        return non_float_key + [
            (row[i] is None, round(row[i] or 0, 6)) for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual = collect_sorted_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, _sort_rows(expected), strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with _connect(data_dir) as connection:
        expected_rows = connection.execute(sql).fetchall()
        duckdb_dtypes = [
            (name, str(dtype)) for name, dtype, *_ in connection.description
        ]
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in duckdb_dtypes
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected_rows)


def parametrize_sql_cases(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over pairs of ``query`` and ``expected`` SQL, using query names as IDs."""
    test_ids = [query.__name__ for query, _ in cases]
    return pytest.mark.parametrize(("query", "expected"), cases, ids=test_ids)


def read_output_table(output: OutputFolder, table_name: str) -> DataFrame:
    """Read a job's output table directly from Parquet, as a downstream consumer would."""
    return output.spark.read.parquet(output.path(table_name))


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
