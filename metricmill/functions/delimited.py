"""Strict parsing and type casting of delimited text.

Spark's CSV reader tolerates stray quotes, rounds long decimals and accepts many date formats.
These expressions return null for any malformed value, so that a load can quarantine the line
instead of silently coercing it.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of fields, or return null if its quoting is malformed.

    Quoted fields may contain separators and escaped (doubled) quotes. Whitespace is not trimmed.
    Lines without quotes, by far the most common case, use a plain split.
    """
    sep_regex = re.escape(separator)
    # Possessive quantifiers match iteratively, so long fields cannot overflow the stack.
    field = rf'(?:"(?:[^"]++|"")*+"|[^"{sep_regex}]*+)'
    quoted = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field}){sep_regex}")
    )
    return F.when(~line.contains('"'), F.split(line, sep_regex)).when(
        _matches(line, f"{field}(?:{sep_regex}{field})*+"),
        F.transform(quoted, _unquote),
    )


def strip_zero_fraction(text: Column) -> Column:
    """Strip the trailing ``.0`` written by tools that store integers as floats."""
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or fails strict validation."""
    match data_type:
        case StringType():
            return F.when(text != "", text)
        case IntegralType():
            valid_text = F.when(
                _matches(text, r"-?\d+(?:\.0)?"), strip_zero_fraction(text)
            )
        case DoubleType():
            valid_text = F.when(_matches(text, r"-?\d+(?:\.\d+)?"), text)
        case DecimalType(precision=precision, scale=scale) if 0 < scale < precision:
            pattern = rf"-?\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}})?"
            valid_text = F.when(_matches(text, pattern), text)
        case TimestampNTZType():
            valid_text = F.when(_matches(text, _TIME_PATTERN), text)
        case _:
            raise ValueError(f"no text form is defined for {data_type.simpleString()}")
    return valid_text.try_cast(data_type)
