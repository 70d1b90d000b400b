"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers are independent of that zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | None) -> Column:
    """Return a ``timestamp_ntz`` literal; a date without a time is treated as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its ``interval``-sized bucket.

    Uses Spark's tumbling window, which is plain integer arithmetic. As with ``F.window``, rows with
    a null timestamp are dropped and it can appear only once per ``select`` or ``groupBy``.
    """
    return F.window(timestamp, f"{int(interval.total_seconds())} seconds")["start"]


def floor_datetime(timestamp: datetime, interval: timedelta) -> datetime:
    """Round a Python datetime down to the start of its bucket, matching :func:`floor_time`."""
    return timestamp - (timestamp - EPOCH) % interval


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps; ``datediff`` counts calendar days."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def bucket_index(timestamp: Column, interval: timedelta) -> Column:
    """Return the number of full intervals between the Unix epoch and a bucket start."""
    return F.floor(
        (timestamp - timestamp_literal(EPOCH)).cast("long") / interval.total_seconds()
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_literal(EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("long")


def micros_to_truncated_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, rounded down to the second."""
    seconds = F.floor(micros.cast("decimal(20,2)") / 1_000_000).cast("long")
    return timestamp_literal(EPOCH) + F.lit(timedelta(seconds=1)) * seconds


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the time of day as a 24-hour string such as ``09:15``."""
    return F.format_string("%02d:%02d", F.hour(timestamp), F.minute(timestamp))
