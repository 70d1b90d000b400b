"""The ingestion queries in DuckDB SQL, over views named after the input tables."""

from metricmill.operators.sql import build_column_profile_sql
from metricmill.plans.ingest import layouts
from metricmill.plans.ingest.queries import ANALYSED_TABLES
from metricmill.sources.schemas import TABLES

# Maps each Spark type to its validation regex and equivalent DuckDB type.
_TYPE_PATTERNS = {
    "int": (r"-?[0-9]+(\.0)?", "INT"),
    "bigint": (r"-?[0-9]+(\.0)?", "BIGINT"),
    "double": (r"-?[0-9]+(\.[0-9]+)?", "DOUBLE"),
    "decimal(18,2)": (r"-?[0-9]{1,16}(\.[0-9][0-9]?)?", "DECIMAL(18, 2)"),
    "timestamp_ntz": (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"),
    "string": (r"(?s).+", "VARCHAR"),
}


def _typed(expr: str, spark_type: str) -> str:
    pattern, duckdb_type = _TYPE_PATTERNS[spark_type]
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY({expr}::{duckdb_type}) END"


def _split_fields_sql(line_column: str, separator: str) -> str:
    field_pattern = f'(?:"(?:[^"]|"")*"|[^"{separator}]*)'
    return f"""
    CASE WHEN regexp_full_match({line_column}, '{field_pattern}({separator}{field_pattern})*') THEN list_transform(
        regexp_extract_all({line_column} || '{separator}', '({field_pattern}){separator}', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def _parse_lines_sql(layout: layouts.ExportLayout) -> str:
    columns = [
        (f.name, f"fields[{i}]", f.dataType)
        for i, f in enumerate(layout.schema, start=1)
    ]
    parsed_columns = ", ".join(
        f"{_typed(expr, dtype.simpleString())} AS {name}"
        for name, expr, dtype in columns
    )
    has_bad_value = " OR ".join(
        f"({expr} <> '' AND {name} IS NULL)" for name, expr, _ in columns
    )
    required_fields = ", ".join(
        expr for name, expr, _ in columns if name in layout.needed_fields
    )
    fill_values = {
        name: "0" if name in layout.zero_when_missing else "NULL"
        for name, _, _ in columns
    }
    output_columns = ", ".join(
        f"CASE WHEN status = 'ok' THEN coalesce({name}, {fill_value}) END AS {name}"
        for name, fill_value in fill_values.items()
    )
    return f"""
    SELECT line_id, {"upper(split_part(dataset, '_', 2)) AS arm," if layout.arms else ""}
           status, {output_columns}
    FROM (SELECT *,
                 CASE WHEN len(fields) IS DISTINCT FROM {len(columns)} THEN 'bad_shape'
                      WHEN {has_bad_value} THEN 'bad_value'
                      WHEN list_contains([{required_fields}], '') THEN 'incomplete'
                      ELSE 'ok' END AS status
          FROM (SELECT *, {parsed_columns}
                FROM (SELECT *, {_split_fields_sql("line_text", layout.separator)} AS fields
                      FROM export_lines WHERE dataset IN {layout.datasets} AND line_no > 1)))"""


FEED_LINES = _parse_lines_sql(layouts.FEED)
TIMED_FEED_LINES = _parse_lines_sql(layouts.TIMED_FEED)
INVOICE_LINES = _parse_lines_sql(layouts.INVOICES)
PROFILE_LINES = _parse_lines_sql(layouts.PROFILES)
TRANSACTION_LINES = _parse_lines_sql(layouts.TRANSACTIONS)

INFERRED_COLUMN_TYPES = f"""
WITH split AS (
    SELECT file_name, line_no,
           CASE WHEN contains(header, ';') THEN {_split_fields_sql("line_text", ";")}
                ELSE {_split_fields_sql("line_text", ",")} END AS fields
    FROM export_lines
    JOIN (SELECT file_name, line_text AS header FROM export_lines
          WHERE line_no = 1 AND line_text <> '') USING (file_name)),
titles AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS field_no,
           nullif(unnest(fields), '') AS column_name
    FROM split WHERE line_no = 1),
cells AS (
    SELECT titles.*, fields[field_no] AS text
    FROM titles LEFT JOIN split
        ON split.file_name = titles.file_name AND line_no > 1 AND len(fields) = width)
SELECT file_name, field_no, column_name,
       CASE count(nullif(text, ''))
            WHEN 0 THEN 'empty'
            WHEN count({_typed("text", "bigint")}) FILTER (NOT contains(text, '.')) THEN 'bigint'
            WHEN count({_typed("text", "double")}) THEN 'double'
            WHEN count({_typed("text", "timestamp_ntz")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (text <> '') AS present, count(*) FILTER (text = '') AS missing
FROM cells GROUP BY file_name, field_no, column_name"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({build_column_profile_sql(table, TABLES[table])})"
    for table in ANALYSED_TABLES
)
