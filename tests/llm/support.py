"""Synthetic text and sample table helpers for the corpus operator tests."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import SPARK_TYPES, assert_rows

DOCS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "aa": "ka ri mo ta ne shi ku no".split(),
    "bb": "ber sch ung lich ver ein keit ach".split(),
    "cc": "при ста вет ого ние ров ска жи".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match a DuckDB query on the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        rows = connection.execute(sql).fetchall()
        columns = [(name, str(dtype)) for name, dtype, *_ in connection.description]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_rows(df, rows)
