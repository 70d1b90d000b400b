"""DuckDB reference queries for the streaming results, over views named after the input tables."""

from metricmill.plans.alerts.sql import (
    ALL_BUCKETS,
    BUCKET,
    build_bands_sql,
    build_bucket_counts_sql,
    build_unpivot_sql,
)
from metricmill.plans.engagement.sql import VIEWS_AND_LIKES
from metricmill.plans.experiment.sql import PAYMENTS
from metricmill.plans.kpi.sql import IDENTIFIED_ACTIVITY

CLOSED_BUCKETS = f"""
SELECT * FROM ({ALL_BUCKETS})
WHERE bucket_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM message_actions)"""

# Assumes no message arrives in a later batch than the one that advances the watermark past it.
BUCKETS_BEHIND_WATERMARK = f"""
SELECT * FROM ({ALL_BUCKETS})
WHERE bucket_start + INTERVAL 25 MINUTE <= (SELECT max(event_time) FROM message_actions)"""

_ON_TIME_MESSAGES = f"""
SELECT * FROM message_actions
QUALIFY received_at < {BUCKET} + INTERVAL 25 MINUTE
    AND {BUCKET} + INTERVAL 25 MINUTE <= max(received_at) OVER ()"""

ALERTS_AT_BUCKET_CLOSE = f"""
SELECT metric, bucket_start, messages, lower_bound, upper_bound, drop_ratio
FROM ({build_bands_sql(build_unpivot_sql(build_bucket_counts_sql(_ON_TIME_MESSAGES)))})
WHERE is_alert"""

DAILY_USERS = f"""
SELECT event_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (os = 'iOS') AS users_ios,
       count(DISTINCT user_id) FILTER (os = 'Android') AS users_android
FROM {IDENTIFIED_ACTIVITY} GROUP BY event_date"""

USER_REGISTER = f"""
SELECT user_id, source, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {IDENTIFIED_ACTIVITY} WHERE source IS NOT NULL GROUP BY ALL"""

POST_REGISTER = f"""
SELECT post_id, {VIEWS_AND_LIKES},
       count(DISTINCT event_time::DATE) AS num_days, max(event_time) AS last_action_at
FROM feed_actions WHERE post_id IS NOT NULL GROUP BY post_id"""

ARM_REVENUE = f"""
SELECT arm, coalesce(region, 'other') AS region, count(*) AS payments,
       count(DISTINCT uid) AS buyers, sum(revenue)::BIGINT AS revenue,
       sum(revenue) / count(DISTINCT uid) AS revenue_per_buyer
FROM ({PAYMENTS}) LEFT JOIN country_regions USING (country)
GROUP BY 1, 2"""
