import numpy as np
import pytest

from metricmill.functions.dates import HOUR, QUARTER_HOUR
from metricmill.plans.alerts import detectors, explore, monitor, queries, replay, sql
from metricmill.plans.defaults import NOW
from metricmill.plans.events import union_feed_and_messages
from tests.brute_force import reference_stl
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_event,
    collect_sorted_rows,
    parametrize_sql_cases,
    fetch_sql_rows,
    write_tables,
)

OPEN_BUCKET = at("2024-03-14 14:00")
BASELINE_COUNTS = [10, 12, 11, 13, 12, 11, 12, 13, 11]


def make_message_history(counts: list[int]) -> list[dict]:
    """Build iOS message events with the given counts per 15-minute bucket before OPEN_BUCKET."""
    starts = (OPEN_BUCKET - lag * QUARTER_HOUR for lag in range(len(counts), 0, -1))
    return [
        make_event(start)
        for start, count in zip(starts, counts, strict=True)
        for _ in range(count)
    ]


@parametrize_sql_cases(
    (queries.message_anomaly_alerts, sql.LATEST_ALERT_STATUS),
    (queries.message_buckets, sql.LABELLED_BUCKETS),
    (queries.anomaly_bands, sql.CENTERED_BANDS),
    (queries.alert_history_replay, sql.ALERT_STATUS_HISTORY),
    (queries.alert_polls_as_seen, sql.REPLAYED_POLLS),
    (queries.outage_aware_segment_alerts, sql.SEGMENT_ALERTS),
    (queries.post_view_anomalies, sql.POST_ALERTS),
    (queries.alert_parameter_sweep, sql.PARAMETER_SWEEP),
    (queries.alert_incident_review, sql.INCIDENTS),
    (queries.all_buckets, sql.ALL_BUCKETS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


@parametrize_sql_cases(
    (explore.replay_to_outbox, sql.REPLAYED_OUTBOX),
    (explore.watched_rows, sql.MONITORED_MESSAGES),
    (explore.previous_counts, sql.PREVIOUS_COUNTS),
    (explore.trailing_means, sql.TRAILING_MEANS),
    (explore.trailing_deviations, sql.TRAILING_DEVIATIONS),
    (explore.smoothed_counts, sql.SMOOTHED_COUNTS),
    (explore.newest_counts, sql.LATEST_COUNTS),
    (explore.feed_buckets, sql.FEED_BUCKETS),
    (explore.bucket_labels, sql.BUCKET_LABELS),
    (explore.band_moments, sql.BAND_MOMENTS),
    (explore.alert_dry_run, sql.LATEST_ALERT_STATUS),
    (explore.past_alert_messages, sql.PAST_ALERT_MESSAGES),
)
def test_drill_down_matches_sql(spark, awkward_dir, query, expected):
    assert_matches_sql(query(spark, awkward_dir), expected, awkward_dir)


@pytest.mark.parametrize("count_silence", [False, True])
def test_outage_alerts_only_when_empty_buckets_are_counted(
    table, output, count_silence
):
    messages = table("message_actions", make_message_history([*BASELINE_COUNTS, 0]))
    statuses = monitor.run_alert_check(
        messages, NOW, output.root, count_silence=count_silence
    )
    assert (
        dict(collect_sorted_rows(statuses, "metric", "is_alert"))["sent_from_iOS"]
        == count_silence
    )


def test_alert_caused_by_late_data_clears_on_next_poll(table):
    late_bucket = OPEN_BUCKET - 2 * QUARTER_HOUR
    late_rows = [make_event(late_bucket, received_at=late_bucket + QUARTER_HOUR)] * 11
    polls = replay.replay_polls(
        table(
            "message_actions",
            make_message_history([*BASELINE_COUNTS, 1, 12]) + late_rows,
        )
    )
    columns = (
        "poll_time",
        "messages_seen",
        "messages_final",
        "is_alert",
        "lower_bound",
    )
    *_, alert_poll, next_poll = collect_sorted_rows(
        polls.where("metric = 'sent_from_iOS'"), *columns
    )
    assert alert_poll[:4] == (late_bucket + QUARTER_HOUR, 1, 12, True)
    assert next_poll[:4] == (OPEN_BUCKET, 12, 12, False)
    assert next_poll[4] > 9


def test_residual_detector_flags_hourly_spike(table):
    hours = np.arange(24 * 8)
    counts = np.random.default_rng(0).poisson(3 + hours % 24)
    counts[[0, -1]] += 1
    counts[98] += 40
    start = at("2024-03-05")
    rows = [make_event(start + int(hour) * HOUR) for hour in np.repeat(hours, counts)]

    result = detectors.detect_residual_anomalies(
        table("message_actions", rows)
    ).toPandas()

    ios, android = (
        result[result.os == os].sort_values("hour_start") for os in ("iOS", "Android")
    )
    residual = counts - sum(reference_stl(counts))
    assert ios.messages.tolist() == counts.tolist()
    np.testing.assert_allclose(ios.expected, counts - residual, atol=1e-8)
    assert (
        ios.is_alert.tolist()
        == (abs(residual - residual.mean()) > 3 * residual.std()).tolist()
    )
    assert ios.is_alert.iloc[98]
    assert len(android) == len(hours) and not android.is_alert.any()


def test_short_history_yields_no_baseline_or_alerts(table):
    messages = table("message_actions", [make_event(NOW), make_event(NOW - 46 * HOUR)])
    result = detectors.detect_residual_anomalies(messages)
    assert (
        collect_sorted_rows(result, "expected", "is_alert") == [(None, False)] * 2 * 47
    )


def test_sentinel_date_alerts_like_regular_event_after_gap(table, tmp_path):
    regular_ts = at("2024-03-14 18:00")
    sentinel_ts = at("9999-12-31 23:45")
    regular_dir = write_tables(
        tmp_path,
        message_actions=[
            *make_message_history(BASELINE_COUNTS),
            make_event(regular_ts),
        ],
    )
    expected = fetch_sql_rows(sql.SEGMENT_ALERTS, regular_dir)
    assert {direction for *_, direction in expected} == {"drop", "spike"}

    messages = table(
        "message_actions",
        [*make_message_history(BASELINE_COUNTS), make_event(sentinel_ts)],
    )
    result = detectors.detect_segment_anomalies(
        union_feed_and_messages(table("feed_actions", []), messages)
    )
    assert_rows(
        result,
        [tuple(sentinel_ts if v == regular_ts else v for v in row) for row in expected],
    )
