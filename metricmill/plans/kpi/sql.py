"""The KPI queries in DuckDB SQL, over views named after the input tables."""

from metricmill.plans.defaults import TODAY

_TODAY = f"DATE '{TODAY}'"
_LAST_EIGHT_DAYS = f"event_date BETWEEN {_TODAY} - 8 AND {_TODAY} - 1"

ACTIVITY = """(
    SELECT *, event_time::DATE AS event_date, true AS in_feed FROM feed_actions
    UNION ALL BY NAME
    SELECT *, event_time::DATE AS event_date, false AS in_feed FROM message_actions)"""
IDENTIFIED_ACTIVITY = f"(SELECT * FROM {ACTIVITY} WHERE user_id IS NOT NULL)"

USERS_BY_PLATFORM = f"""
SELECT event_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (os = 'iOS') AS users_ios,
       count(DISTINCT user_id) FILTER (os = 'Android') AS users_android
FROM {ACTIVITY} WHERE {_LAST_EIGHT_DAYS} GROUP BY event_date"""

FEED_DAILY = f"""
SELECT event_date, count(DISTINCT user_id) AS users,
       count(user_id) FILTER (action = 'view') AS views,
       count(user_id) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr
FROM {ACTIVITY} WHERE in_feed AND {_LAST_EIGHT_DAYS} GROUP BY event_date"""

MESSENGER_DAILY = f"""
SELECT event_date, count(DISTINCT user_id) AS users, count(user_id) AS messages,
       messages / nullif(users, 0) AS messages_per_user
FROM {ACTIVITY} WHERE NOT in_feed AND {_LAST_EIGHT_DAYS} GROUP BY event_date"""

_NEW_USER_COUNTS = """
       count(DISTINCT user_id) AS new_users,
       count(DISTINCT user_id) FILTER (source = 'ads') AS new_ads,
       count(DISTINCT user_id) FILTER (source = 'organic') AS new_organic"""

NEW_USERS = f"""
SELECT event_date, {_NEW_USER_COUNTS}
FROM (SELECT user_id, source, min(event_date) AS event_date
      FROM {IDENTIFIED_ACTIVITY}
      WHERE event_date BETWEEN {_TODAY} - 90 AND {_TODAY} - 1
      GROUP BY user_id, source)
WHERE {_LAST_EIGHT_DAYS} GROUP BY event_date"""

_NEW_USER_HISTORY = f"""
WITH visits AS (SELECT DISTINCT event_date, user_id, source FROM {IDENTIFIED_ACTIVITY})
SELECT event_date, {_NEW_USER_COUNTS}
FROM visits
WHERE NOT EXISTS (
    SELECT 1 FROM visits AS earlier
    WHERE earlier.user_id = visits.user_id AND earlier.source IS NOT DISTINCT FROM visits.source
      AND earlier.event_date BETWEEN visits.event_date - 89 AND visits.event_date - 1)
GROUP BY event_date"""


def _metric_changes_sql(metrics_query: str, segment: str = "") -> str:
    """Build SQL that unpivots daily metrics and adds day-over-day and week-over-week changes."""
    series_keys = f"{segment} metric"
    return f"""
    WITH long AS (
        SELECT *
        FROM (SELECT {segment} event_date, COLUMNS(* EXCLUDE ({segment} event_date))::DOUBLE
              FROM ({metrics_query}))
        UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (* EXCLUDE ({segment} event_date))))
    SELECT event_date, {series_keys}, metric_value,
           (metric_value - day_before) / nullif(day_before, 0) AS dod,
           (metric_value - week_before) / nullif(week_before, 0) AS wow
    FROM long
    LEFT JOIN (SELECT event_date + 1 AS event_date, {series_keys}, metric_value AS day_before FROM long)
        USING (event_date, {series_keys})
    LEFT JOIN (SELECT event_date + 7 AS event_date, {series_keys}, metric_value AS week_before FROM long)
        USING (event_date, {series_keys})"""


def _daily_metrics_sql(start_date: str, end_date: str, new_users_query: str) -> str:
    return f"""
    SELECT event_date, count(DISTINCT user_id) AS dau,
           count(DISTINCT user_id) FILTER (os = 'iOS') AS dau_ios,
           count(DISTINCT user_id) FILTER (os = 'Android') AS dau_android,
           coalesce(max(new_users), 0) AS new_users,
           coalesce(max(new_ads), 0) AS new_ads,
           coalesce(max(new_organic), 0) AS new_organic,
           count(DISTINCT user_id) FILTER (in_feed) AS feed_dau,
           count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes,
           likes / nullif(views, 0) AS ctr,
           count(DISTINCT user_id) FILTER (NOT in_feed) AS messenger_dau,
           count(*) FILTER (NOT in_feed) AS messages,
           messages / nullif(messenger_dau, 0) AS messages_per_user
    FROM (SELECT unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE
                     AS event_date)
    LEFT JOIN {IDENTIFIED_ACTIVITY} USING (event_date)
    LEFT JOIN ({new_users_query}) USING (event_date)
    GROUP BY event_date"""


METRIC_HISTORY = _metric_changes_sql(
    _daily_metrics_sql(
        f"(SELECT min(event_date) FROM {IDENTIFIED_ACTIVITY})",
        f"(SELECT max(event_date) FROM {IDENTIFIED_ACTIVITY})",
        _NEW_USER_HISTORY,
    )
)

_REPORT_METRIC_CHANGES = _metric_changes_sql(
    _daily_metrics_sql(f"{_TODAY} - 8", f"{_TODAY} - 1", NEW_USERS)
)

YESTERDAYS_CHANGES = f"""
SELECT * EXCLUDE (event_date) FROM ({_REPORT_METRIC_CHANGES}) WHERE event_date = {_TODAY} - 1"""


def format_number_sql(value: str, digits: int, sign: str = "", unit: str = "") -> str:
    """Build SQL that formats a number using half-even rounding, with ``n/a`` for null."""
    rounded = f"round_even(round(abs({value}) * 1e{digits}, 7), 0) / 1e{digits}"
    prefix = f"CASE WHEN {value} < 0 THEN '-' ELSE '{sign}' END"
    return f"coalesce({prefix} || printf('%.{digits}f', {rounded}) || '{unit}', 'n/a')"


_REPORT_LINE = f"""
    CASE WHEN metric IN ('ctr', 'messages_per_user') THEN {format_number_sql("metric_value", 3)}
         ELSE {format_number_sql("metric_value", 0)} END
    || ' (' || {format_number_sql("dod * 100", 2, "+", "%")} || ' DoD, '
    || {format_number_sql("wow * 100", 2, "+", "%")} || ' WoW)'"""

REPORT_LINES = f"SELECT *, {_REPORT_LINE} AS report_line FROM ({YESTERDAYS_CHANGES})"

_SEGMENT_DAILY_METRICS = f"""
SELECT os, source, event_date, count(DISTINCT user_id) AS dau,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr,
       count(*) FILTER (NOT in_feed) AS messages,
       messages / nullif(count(DISTINCT user_id) FILTER (NOT in_feed), 0) AS messages_per_user
FROM (SELECT os, source, {_TODAY} - unnest([1, 2, 8]) AS event_date
      FROM (VALUES ('iOS', 'ads'), ('iOS', 'organic'), ('Android', 'ads'), ('Android', 'organic'))
          AS segments(os, source))
LEFT JOIN {IDENTIFIED_ACTIVITY} USING (os, source, event_date)
GROUP BY os, source, event_date"""

SEGMENT_CHANGES = f"""
SELECT * EXCLUDE (event_date) FROM ({_metric_changes_sql(_SEGMENT_DAILY_METRICS, segment="os, source,")})
WHERE event_date = {_TODAY} - 1"""

STORED_DAILY_METRICS = f"""
SELECT event_date, count(DISTINCT user_id) AS dau,
       count(DISTINCT user_id) FILTER (in_feed) AS feed_dau,
       count(DISTINCT user_id) FILTER (NOT in_feed) AS messenger_dau,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (NOT in_feed) AS messages,
       least(greatest(max(received_at)::DATE - {_TODAY} + 3, 0), 3)::INT AS last_delivery
FROM {IDENTIFIED_ACTIVITY} GROUP BY event_date"""

PRODUCT_OVERLAP = f"""
SELECT event_date,
       count(*) FILTER (feed AND NOT messenger) AS feed_only,
       count(*) FILTER (messenger AND NOT feed) AS messenger_only,
       count(*) FILTER (feed AND messenger) AS both_products,
       count(*) AS users
FROM (SELECT event_date, user_id, bool_or(in_feed) AS feed, bool_or(NOT in_feed) AS messenger
      FROM {IDENTIFIED_ACTIVITY} GROUP BY ALL)
GROUP BY event_date"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT user_id, source, min(event_date) AS cohort_date,
           count(*) OVER (PARTITION BY source, min(event_date)) AS cohort_users
    FROM {IDENTIFIED_ACTIVITY} WHERE source IN ('ads', 'organic') GROUP BY user_id, source)
SELECT source, cohort_date, (event_date - cohort_date)::INT AS day_offset, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM members JOIN (SELECT DISTINCT user_id, event_date FROM {IDENTIFIED_ACTIVITY}) USING (user_id)
WHERE event_date >= cohort_date
GROUP BY source, cohort_date, event_date, cohort_users"""

EXACT_REACH = f"""
WITH days AS (SELECT event_date, count(*) AS actions FROM {IDENTIFIED_ACTIVITY} GROUP BY ALL),
visits AS (SELECT DISTINCT event_date AS seen, user_id FROM {IDENTIFIED_ACTIVITY})
SELECT event_date, actions,
       count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_90d
FROM days JOIN visits ON seen BETWEEN event_date - 89 AND event_date
GROUP BY event_date, actions"""

ALL_ACTIVITY = f"SELECT * FROM {ACTIVITY}"
RECENT_ACTIVITY = f"SELECT * FROM {ACTIVITY} WHERE {_LAST_EIGHT_DAYS}"

REPORT_CHART_POINTS = f"""
SELECT CASE WHEN metric LIKE 'mess%' THEN 'messenger'
            WHEN metric IN ('feed_dau', 'views', 'likes', 'ctr') THEN 'feed'
            ELSE 'application' END AS chart,
       metric, event_date, metric_value
FROM ({_REPORT_METRIC_CHANGES}) WHERE metric NOT IN ('dau', 'new_users')"""

PAST_REPORT_LINES = f"""
SELECT event_date, metric, {_REPORT_LINE} AS report_line FROM ({METRIC_HISTORY})"""

PLATFORM_VISITS = f"""
SELECT DISTINCT event_date, user_id, os FROM {IDENTIFIED_ACTIVITY} WHERE {_LAST_EIGHT_DAYS}"""

USER_ACTIVITY_RANGES = f"""
SELECT user_id, min(event_date) AS first_day, max(event_date) AS last_day
FROM {IDENTIFIED_ACTIVITY} GROUP BY user_id"""

MONTHLY_USERS = f"""
SELECT date_trunc('month', event_date)::DATE AS month, count(DISTINCT user_id) AS users
FROM {ACTIVITY} GROUP BY 1"""

WEEKLY_USERS_BY_SOURCE = f"""
SELECT date_trunc('week', event_date)::DATE AS week,
       count(DISTINCT user_id) FILTER (source = 'ads') AS users_ads,
       count(DISTINCT user_id) FILTER (source = 'organic') AS users_organic
FROM {IDENTIFIED_ACTIVITY} GROUP BY 1"""

EVENT_COUNTS_BY_ARRIVAL_DATE = f"""
SELECT event_date, received_at::DATE AS received_date, count(*) AS events
FROM {ACTIVITY} GROUP BY ALL"""

REPORTS_TO_RERUN = f"""
SELECT event_date, count(*) AS late_events, event_date + 1 AS reported_on,
       event_date + 2 AS dod_base_on, event_date + 8 AS wow_base_on
FROM {ACTIVITY} WHERE received_at >= event_date + 1 GROUP BY event_date"""

DAILY_RATIOS = f"""
SELECT event_date,
       count(user_id) FILTER (action = 'like')
           / nullif(count(user_id) FILTER (action = 'view'), 0) AS ctr,
       count(user_id) FILTER (NOT in_feed)
           / nullif(count(DISTINCT user_id) FILTER (NOT in_feed), 0) AS messages_per_user
FROM {ACTIVITY} GROUP BY event_date"""

TRAFFIC_WITH_BASELINES = f"""
WITH days AS (SELECT in_feed, event_date, count(*) AS events FROM {ACTIVITY} GROUP BY ALL)
SELECT days.*, one.events AS day_before, seven.events AS week_before
FROM days
LEFT JOIN days AS one ON one.in_feed = days.in_feed AND one.event_date = days.event_date - 1
LEFT JOIN days AS seven
    ON seven.in_feed = days.in_feed AND seven.event_date = days.event_date - 7"""

TRAFFIC_CHANGES = f"""
SELECT in_feed, event_date, events, events / day_before - 1 AS dod, events / week_before - 1 AS wow
FROM ({TRAFFIC_WITH_BASELINES})"""

WEEKLY_FLOWS = f"""
WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM {IDENTIFIED_ACTIVITY}),
states AS (
    SELECT week_start, bool_or(week = week_start) AS now, bool_or(week = week_start - 7) AS before,
           min(week) = week_start AS is_first
    FROM (SELECT week AS week_start FROM visits UNION SELECT week + 7 FROM visits), visits
    WHERE week_start <= (SELECT max(week) FROM visits) GROUP BY week_start, user_id)
SELECT week_start, count(*) FILTER (now) AS active_users,
       count(*) FILTER (is_first) AS first_time_users,
       count(*) FILTER (now AND before) AS retained_users,
       count(*) FILTER (now AND NOT before AND NOT is_first) AS returned_users,
       count(*) FILTER (before AND NOT now) AS lost_users
FROM states GROUP BY week_start"""
