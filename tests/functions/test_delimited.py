import csv
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from metricmill.functions.delimited import parse_field, split_fields
from metricmill.operators.reshape import create_literal_df
from tests.support import at


def evaluate_expression(spark, expression, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


def test_quoting_rules(spark):
    # The lines that map to None are deliberately malformed.
    cases = {
        " a ,,b": [" a ", "", "b"],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"""",': ['"', ""],
        "": [""],
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",c': None,
        '"open,c': None,
        '"a"\n': None,
        None: None,
    }
    assert evaluate_expression(spark, split_fields(F.col("text"), ","), cases) == list(
        cases.values()
    )


def test_splits_very_long_lines_without_truncation(spark):
    field, count = 'x""' * 100_000, 50_000
    long_field, many_fields = evaluate_expression(
        spark, split_fields(F.col("text"), ";"), [f'"{field}";b', '"a";' * count]
    )
    assert long_field == ['x"' * 100_000, "b"]
    assert many_fields == ["a"] * count + [""]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('ab,;|\t" \\é'), min_size=1), min_size=1, max_size=30
    ),
    separator=st.sampled_from(",;|\t"),
)
def test_round_trips_csv_writer_output(spark, records, separator):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_expression(spark, split_fields(F.col("text"), separator), lines)
        == records
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            LongType(),
            {"12.0": 12, "-007": -7},
            ["12.00", "+1", " 1", "1\n", str(2**63), "١"],
        ),
        (IntegerType(), {str(-(2**31)): -(2**31)}, [str(2**31), "1.5", ".0"]),
        (DoubleType(), {"-2.50": -2.5, "3": 3.0}, ["NaN", ".5", "5.", "1e3"]),
        (DecimalType(18, 2), {"-0.5": Decimal("-0.50")}, ["1.005", "1" * 17, "1."]),
        (
            TimestampNTZType(),
            {"2024-03-10 02:30:00": at("2024-03-10 02:30")},
            [
                "2023-02-29 10:00:00",
                "2024-03-01 24:00:00",
                "0000-01-01 00:00:00",
                "2024-03-01",
            ],
        ),
        (StringType(), {" 007 ": " 007 "}, []),
    ],
)
def test_parse_field_accepts_only_strict_formats(spark, data_type, fitting, misfits):
    values = evaluate_expression(
        spark, parse_field(F.col("text"), data_type), [*fitting, *misfits, ""]
    )
    assert values == [*fitting.values(), *[None] * (len(misfits) + 1)]
