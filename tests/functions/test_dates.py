from pyspark.sql import functions as F

from metricmill.functions import dates
from tests.support import at


def test_timestamp_in_dst_gap_is_not_shifted(frame):
    df = frame([(at("2024-03-10 02:29:59.999999"),)], "t timestamp_ntz")
    row = df.select(
        dates.floor_time("t", dates.QUARTER_HOUR), dates.format_time_of_day("t")
    ).first()
    assert tuple(row) == (at("2024-03-10 02:15"), "02:29")


def test_floor_time_handles_bucket_boundaries_and_pre_epoch_timestamps(frame):
    timestamps = [at("2024-01-01 10:15"), at("1969-12-31 23:59:59.5")]
    df = frame([(ts,) for ts in timestamps], "t timestamp_ntz")
    starts = [
        row[0] for row in df.select(dates.floor_time("t", dates.QUARTER_HOUR)).collect()
    ]
    assert starts == [at("2024-01-01 10:15"), at("1969-12-31 23:45")]
    assert starts == [dates.floor_datetime(ts, dates.QUARTER_HOUR) for ts in timestamps]


def test_elapsed_days_counts_full_24_hour_periods(frame):
    intervals = [
        (at("2020-09-29 23:00"), at("2020-09-30 01:00")),
        (at("2024-03-09 12:00"), at("2024-03-10 12:00")),
        (at("2024-01-01 00:00:00.000001"), at("2024-03-01 00:00")),
    ]
    days_df = frame(intervals, "a timestamp_ntz, b timestamp_ntz").select(
        dates.elapsed_days(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in days_df.collect()] == [0, 1, 59]


def test_epoch_micros_round_trip_floors_to_seconds(frame):
    rows = [(at("2024-03-10 02:30:15.999999"),), (at("1969-12-31 23:59:59.5"),)]
    truncated_df = frame(rows, "t timestamp_ntz").select(
        dates.micros_to_truncated_timestamp(dates.epoch_micros(F.col("t")))
    )
    assert [row[0] for row in truncated_df.collect()] == [
        ts.replace(microsecond=0) for (ts,) in rows
    ]
