"""The alert queries in DuckDB SQL, over views named after the input tables."""

from metricmill.plans.defaults import NOW
from metricmill.plans.kpi.sql import ACTIVITY, format_number_sql

BUCKET = "time_bucket(INTERVAL 15 MINUTE, event_time)"
PLATFORM_COUNTS = """
       count(user_id) FILTER (os = 'Android') AS sent_from_android,
       count(user_id) FILTER (os = 'iOS') AS sent_from_ios"""


def build_bucket_counts_sql(messages_sql: str) -> str:
    return f"SELECT {BUCKET} AS bucket_start, {PLATFORM_COUNTS} FROM ({messages_sql}) GROUP BY 1"


def build_unpivot_sql(buckets_sql: str) -> str:
    """Build SQL that unpivots bucket counts into ``metric`` and ``messages`` columns."""
    return f"""
    SELECT * FROM ({buckets_sql}) UNPIVOT (messages FOR metric IN (
        sent_from_android AS 'sent_from_Android', sent_from_ios AS 'sent_from_iOS'))"""


def build_bands_sql(
    series_sql: str,
    keys: str = "metric",
    time: str = "bucket_start",
    value: str = "messages",
    periods: int = 6,
    sigmas: int = 3,
    ahead: int = 0,
) -> str:
    """Build SQL that adds rolling statistics, smoothed bounds and an alert flag to each series."""
    return f"""
    SELECT *, coalesce({value} < lower_bound OR {value} > upper_bound, false) AS is_alert
    FROM (
        SELECT *,
               round(avg(rolling_mean - {sigmas} * rolling_std) OVER around, 4) AS lower_bound,
               round(avg(rolling_mean + {sigmas} * rolling_std) OVER around, 4) AS upper_bound
        FROM (
            SELECT *,
                   CASE WHEN count(*) OVER earlier = {periods}
                        THEN round_even(avg({value}) OVER earlier * 10, 0) / 10 END AS rolling_mean,
                   CASE WHEN count(*) OVER earlier = {periods}
                        THEN round(stddev_samp({value}) OVER earlier, 2) END AS rolling_std,
                   1 - {value} / nullif(lag({value}) OVER earlier, 0) AS drop_ratio
            FROM ({series_sql})
            WINDOW earlier AS (PARTITION BY {keys} ORDER BY {time}
                               ROWS BETWEEN {periods} PRECEDING AND 1 PRECEDING))
        WINDOW around AS (PARTITION BY {keys} ORDER BY {time}
                          ROWS BETWEEN {periods // 2} PRECEDING AND {ahead} FOLLOWING))"""


MONITORED_MESSAGES = f"""
SELECT * FROM message_actions
WHERE event_time >= DATE '{NOW.date()}' - 1
  AND event_time < time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '{NOW}')"""

ALL_BUCKETS = build_bucket_counts_sql("FROM message_actions")
_MONITORED_SERIES = build_unpivot_sql(build_bucket_counts_sql(MONITORED_MESSAGES))
_FULL_SERIES = build_unpivot_sql(ALL_BUCKETS)
_ALERT_TEXT = f"""
    'Messages ' || metric || ': ' || messages
    || ' (' || {format_number_sql("drop_ratio * 100", 2, unit="%")} || ')'"""

LABELLED_BUCKETS = f"""
SELECT bucket_start, bucket_start::DATE AS event_date, strftime(bucket_start, '%H:%M') AS hm,
       sent_from_android, sent_from_ios
FROM ({build_bucket_counts_sql(MONITORED_MESSAGES)})"""

CENTERED_BANDS = f"""
SELECT metric, bucket_start, messages, rolling_mean, rolling_std, lower_bound, upper_bound
FROM ({build_bands_sql(_MONITORED_SERIES, ahead=2)})"""

LATEST_ALERT_STATUS = f"""
SELECT metric, bucket_start, messages, lower_bound, upper_bound, is_alert, drop_ratio,
       CASE WHEN is_alert THEN {_ALERT_TEXT} END AS alert_text
FROM ({build_bands_sql(_MONITORED_SERIES)})
QUALIFY bucket_start = max(bucket_start) OVER ()"""

ALERT_STATUS_HISTORY = f"""
SELECT metric, bucket_start, messages, lower_bound, upper_bound, is_alert
FROM ({build_bands_sql(_FULL_SERIES)})"""

_BUCKETS_PER_POLL = f"""
SELECT poll_time, {BUCKET} AS bucket_start, {PLATFORM_COUNTS}
FROM (SELECT DISTINCT {BUCKET} + INTERVAL 15 MINUTE AS poll_time FROM message_actions)
JOIN (SELECT *, event_time::DATE + unnest([0, 1]) AS poll_day FROM message_actions)
    ON poll_day = poll_time::DATE AND event_time < poll_time AND received_at < poll_time
GROUP BY 1, 2"""

REPLAYED_POLLS = f"""
SELECT metric, poll_time, seen.messages AS messages_seen, final.messages AS messages_final,
       lower_bound, upper_bound, is_alert
FROM ({build_bands_sql(build_unpivot_sql(_BUCKETS_PER_POLL), keys="metric, poll_time")}) AS seen
JOIN ({_FULL_SERIES}) AS final USING (metric, bucket_start)
WHERE poll_time = bucket_start + INTERVAL 15 MINUTE"""

PARAMETER_SWEEP = f"WITH counts AS MATERIALIZED ({_FULL_SERIES})" + " UNION ALL ".join(
    f"""
    SELECT metric, {periods} AS periods, {sigmas} AS sigmas, count(upper_bound) AS tested,
           count(*) FILTER (messages > upper_bound) AS spikes,
           count(*) FILTER (messages < lower_bound) AS drops,
           (spikes + drops) / nullif(tested, 0) AS alert_rate
    FROM (VALUES ('sent_from_Android'), ('sent_from_iOS')) AS metrics(metric)
    LEFT JOIN ({build_bands_sql("FROM counts", periods=periods, sigmas=sigmas)}) USING (metric)
    GROUP BY metric""" for periods in (4, 6, 12) for sigmas in (2, 3, 4)
)


def build_segment_series_sql(minutes: int, time: str) -> str:
    """Build SQL for the twelve gap-filled time series, one per metric, platform and source."""
    step = f"INTERVAL {minutes} MINUTE"
    return f"""
    WITH slots AS (
        SELECT time_bucket({step}, event_time) AS {time}, user_id, os, source,
               CASE WHEN in_feed THEN action || 's' ELSE 'messages' END AS metric, in_feed
        FROM {ACTIVITY}),
    calendar AS (
        SELECT unnest(generate_series(min({time}), max({time}), {step})) AS {time} FROM slots),
    by_metric AS (SELECT *, unnest(['views', 'likes', 'messages']) AS metric FROM calendar),
    by_os AS (SELECT *, metric <> 'messages' AS in_feed, unnest(['iOS', 'Android']) AS os
              FROM by_metric),
    by_source AS (SELECT *, unnest(['ads', 'organic']) AS source FROM by_os)
    SELECT metric, os, source, {time}, count(user_id) AS actions
    FROM by_source LEFT JOIN slots USING (metric, in_feed, os, source, {time})
    GROUP BY ALL"""


SEGMENT_ALERTS = f"""
SELECT metric, os, source, bucket_start, actions, lower_bound, upper_bound,
       CASE WHEN actions > upper_bound THEN 'spike' ELSE 'drop' END AS direction
FROM ({build_bands_sql(build_segment_series_sql(15, "bucket_start"), keys="metric, os, source", value="actions")})
WHERE is_alert"""

_HOURLY_POST_VIEWS = """
SELECT post_id, date_trunc('hour', event_time) AS hour_start, count(*) AS views
FROM feed_actions
WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND action = 'view'
GROUP BY ALL"""

POST_ALERTS = f"""
SELECT post_id, hour_start, views, lower_bound, upper_bound
FROM ({build_bands_sql(_HOURLY_POST_VIEWS, keys="post_id", time="hour_start", value="views")})
WHERE is_alert"""

FEED_BUCKETS = f"""
SELECT {BUCKET} AS bucket_start, count(user_id) FILTER (action = 'view') AS views,
       count(user_id) FILTER (action = 'like') AS likes
FROM feed_actions GROUP BY 1"""

BUCKET_LABELS = f"""
SELECT *, strftime(bucket_start, '%H:%M') AS hm, strftime(bucket_start, '%m-%d') AS short_day,
       strftime(bucket_start, '%B %d, %Y') AS long_day,
       strftime(bucket_start, '%Y, %B %d') AS heading
FROM ({ALL_BUCKETS})"""


def _build_window_column_sql(column_sql: str, frame: str = "") -> str:
    return f"""
    SELECT *, {column_sql} FROM ({_FULL_SERIES})
    WINDOW frame AS (PARTITION BY metric ORDER BY bucket_start {frame})"""


_TRAILING_FRAME = "ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING"
_CASE_WHEN_FULL_FRAME = "CASE count(*) OVER frame WHEN 6 THEN"

PREVIOUS_COUNTS = _build_window_column_sql("lag(messages) OVER frame AS previous")
LATEST_COUNTS = (
    f"FROM ({PREVIOUS_COUNTS}) QUALIFY bucket_start = max(bucket_start) OVER ()"
)
TRAILING_MEANS = _build_window_column_sql(
    f"{_CASE_WHEN_FULL_FRAME} avg(messages) OVER frame END AS mean", _TRAILING_FRAME
)
TRAILING_DEVIATIONS = _build_window_column_sql(
    f"{_CASE_WHEN_FULL_FRAME} stddev(messages) OVER frame END AS std", _TRAILING_FRAME
)
SMOOTHED_COUNTS = _build_window_column_sql(
    "avg(messages) OVER frame AS smoothed", "ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING"
)

BAND_MOMENTS = f"""
SELECT metric, bucket_start, rolling_mean, rolling_std FROM ({build_bands_sql(_FULL_SERIES)})"""

PAST_ALERT_MESSAGES = f"""
SELECT metric || '@' || bucket_start AS key, {_ALERT_TEXT} AS text
FROM ({build_bands_sql(_FULL_SERIES)}) WHERE is_alert"""

REPLAYED_OUTBOX = (
    f"SELECT *, 'replay' AS kind, 'history' AS run FROM ({PAST_ALERT_MESSAGES})"
)

INCIDENTS = f"""
WITH judged AS (
    SELECT *, CASE WHEN messages > upper_bound THEN 'spike'
                   WHEN messages < lower_bound THEN 'drop' END AS direction
    FROM ({build_bands_sql(_FULL_SERIES)})),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY bucket_start)
              - row_number() OVER (PARTITION BY metric, direction ORDER BY bucket_start) AS run
    FROM judged QUALIFY direction IS NOT NULL),
sent AS (
    SELECT metric, direction, run, user_id, count(*) AS n
    FROM runs JOIN message_actions ON bucket_start = {BUCKET} AND metric = 'sent_from_' || os
    WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT metric, started_at, ended_at, direction, buckets, messages, count(user_id) AS senders,
       first(user_id ORDER BY n DESC, user_id) AS top_sender,
       coalesce(max(n), 0) AS top_sender_messages
FROM (SELECT metric, direction, run, min(bucket_start) AS started_at, count(*) AS buckets,
             max(bucket_start) + INTERVAL 15 MINUTE AS ended_at, sum(messages)::BIGINT AS messages
      FROM runs GROUP BY ALL)
LEFT JOIN sent USING (metric, direction, run) GROUP BY ALL"""
