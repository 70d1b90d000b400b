"""The engagement queries in DuckDB SQL, over views named after the input tables."""

from metricmill.operators.sql import (
    AUTOMATIC_BINS,
    SUMMARY_AGGREGATES,
    build_binning_sql,
    build_histogram_sql,
)

VIEWS_AND_LIKES = """
       count(user_id) FILTER (action = 'view') AS views,
       count(user_id) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr"""

USER_SCORES = """
SELECT *,
       (views - avg(views) OVER ()) / nullif(stddev_pop(views) OVER (), 0) AS z_views,
       (likes - avg(likes) OVER ()) / nullif(stddev_pop(likes) OVER (), 0) AS z_likes
FROM (SELECT user_id,
             count(post_id) FILTER (action = 'view') AS views,
             count(post_id) FILTER (action = 'like') AS likes
      FROM feed_actions WHERE user_id IS NOT NULL GROUP BY user_id)"""

QUANTILE_PAIRS = f"""
WITH users AS ({USER_SCORES})
SELECT sort_rank, views, likes, z_views, z_likes
FROM (SELECT row_number() OVER (ORDER BY views) AS sort_rank, views, z_views FROM users)
JOIN (SELECT row_number() OVER (ORDER BY likes) AS sort_rank, likes, z_likes FROM users)
    USING (sort_rank)"""

POST_TABLE = f"""
SELECT post_id, {VIEWS_AND_LIKES},
       count(DISTINCT event_time::DATE) AS num_days, min(event_time) AS published_at
FROM feed_actions WHERE post_id IS NOT NULL GROUP BY post_id"""

MEASURE_HISTOGRAMS = build_histogram_sql(
    f"""SELECT 'user_views' AS measure, views AS x FROM ({USER_SCORES})
        UNION ALL SELECT 'user_likes', likes FROM ({USER_SCORES})
        UNION ALL SELECT 'post_ctr', ctr FROM ({POST_TABLE})""",
    keys="measure,",
    bins="CASE measure WHEN 'user_likes' THEN 22 ELSE 50 END",
)


def _build_melt_sql(source_sql: str, measures: list[str]) -> str:
    """Build SQL that unpivots measures into non-null ``x``, using the first column as ``id``."""
    return f"""
    SELECT * FROM (
        SELECT id, unnest(range({len(measures)})) AS place, unnest({measures}) AS measure,
               unnest([{", ".join(measures)}]) AS x
        FROM ({source_sql}) AS entities(id))
    WHERE x IS NOT NULL"""


def _build_measure_summary_sql(source_sql: str, measures: list[str]) -> str:
    return f"""
    SELECT measure, {SUMMARY_AGGREGATES}
    FROM (SELECT unnest({measures}) AS measure)
    LEFT JOIN ({_build_melt_sql(source_sql, measures)}) USING (measure)
    GROUP BY measure"""


def _build_correlation_sql(source_sql: str, measures: list[str]) -> str:
    return f"""
    WITH known AS ({_build_melt_sql(source_sql, measures)}),
    paired AS (
        SELECT a.measure AS measure_x, b.measure AS measure_y, a.x, b.x AS y
        FROM known AS a JOIN known AS b USING (id))
    SELECT measure_x, measure_y, count(x) AS n,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
                THEN corr(x, y) END AS correlation
    FROM (SELECT measure_x, unnest({measures}) AS measure_y
          FROM (SELECT unnest({measures}) AS measure_x))
    LEFT JOIN paired USING (measure_x, measure_y)
    GROUP BY measure_x, measure_y"""


def _build_pairwise_histogram_sql(
    source_sql: str, measures: list[str], count: str
) -> str:
    return f"""
    WITH cells AS ({build_binning_sql(_build_melt_sql(source_sql, measures), keys="measure,", bins="20")})
    SELECT a.measure AS measure_x, b.measure AS measure_y, a.bin AS bin_x, b.bin AS bin_y,
           count(*) AS {count}
    FROM cells AS a JOIN cells AS b ON a.id = b.id AND a.place < b.place
    GROUP BY ALL"""


_POST_MEASURES = ["likes", "views", "ctr", "num_days"]
POST_SUMMARY = _build_measure_summary_sql(POST_TABLE, _POST_MEASURES)
POST_CORRELATION = _build_correlation_sql(POST_TABLE, _POST_MEASURES)
POST_PAIRWISE_HISTOGRAMS = _build_pairwise_histogram_sql(
    POST_TABLE, _POST_MEASURES, count="posts"
)

_USER_MEASURES = ["views", "likes"]
USER_SUMMARY = f"SELECT * FROM ({_build_measure_summary_sql(USER_SCORES, _USER_MEASURES)}) WHERE n > 0"
USER_CORRELATION = _build_correlation_sql(USER_SCORES, _USER_MEASURES)
USER_PAIRWISE_HISTOGRAMS = _build_pairwise_histogram_sql(
    USER_SCORES, _USER_MEASURES, count="frequency"
)

USER_SCORE_HISTOGRAMS = f"""
WITH counts AS ({_build_melt_sql(USER_SCORES, _USER_MEASURES)})
SELECT 'z_' || measure AS measure, bin, (bin_low - mean) / std AS bin_low,
       (bin_high - mean) / std AS bin_high, frequency
FROM ({build_histogram_sql("FROM counts", keys="measure,", bins="50")})
JOIN (SELECT measure, avg(x) AS mean, stddev_pop(x) AS std FROM counts GROUP BY ALL) USING (measure)
WHERE std > 0"""

LIFETIME_HISTOGRAM = build_histogram_sql(
    f"SELECT num_days AS x FROM ({POST_TABLE})",
    keys="",
    bins=AUTOMATIC_BINS,
    count="posts",
)

FIRST_ACTIONS = """
SELECT post_id, event_time AS published_at, date_trunc('hour', event_time) AS published_hour,
       user_id, action, os, source
FROM feed_actions
WHERE post_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY post_id
    ORDER BY event_time, user_id NULLS FIRST, action NULLS FIRST, os NULLS FIRST,
             source NULLS FIRST)"""

ENGAGEMENT_BY_AGE = f"""
SELECT age_days, count(DISTINCT post_id) AS posts, {VIEWS_AND_LIKES}
FROM (SELECT *, (epoch_us(event_time) - epoch_us(min(event_time) OVER (PARTITION BY post_id)))
                    // 86400000000 AS age_days
      FROM feed_actions WHERE post_id IS NOT NULL)
GROUP BY age_days"""

MOST_VIEWED_POSTS = f"""
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY views DESC, post_id)::INT AS place,
       post_id, views, likes, ctr
FROM (SELECT event_time::DATE AS event_date, post_id, {VIEWS_AND_LIKES}
      FROM feed_actions WHERE post_id IS NOT NULL GROUP BY 1, 2)
WHERE views > 0
QUALIFY place <= 3"""

HOURLY_ACTIONS = """
SELECT date_trunc('hour', event_time) AS hour_start, count(action) AS actions
FROM feed_actions GROUP BY ALL"""

ACTIONS_BY_HOUR_OF_DAY = """
SELECT hour(event_time)::INT AS hour_of_day, count(DISTINCT event_time::DATE) AS hours_observed,
       count(action) AS actions, actions / hours_observed AS mean_actions
FROM feed_actions GROUP BY 1"""

POSTS_BY_HOUR_OF_DAY = f"""
SELECT hour(published_at)::INT AS hour_of_day, count(DISTINCT published_at::DATE) AS hours_observed,
       count(*) AS posts, posts / hours_observed AS mean_posts
FROM ({POST_TABLE}) GROUP BY 1"""

STUDY_INPUT = "SELECT user_id, post_id, action, event_time FROM feed_actions"

USER_ACTION_COUNTS = """
SELECT user_id, action, count(post_id) AS actions
FROM feed_actions WHERE user_id IS NOT NULL AND action IS NOT NULL GROUP BY ALL"""

USER_ACTION_TABLE = f"""
SELECT user_id, max(actions) FILTER (action = 'like') AS "like",
       max(actions) FILTER (action = 'view') AS "view"
FROM ({USER_ACTION_COUNTS}) GROUP BY user_id"""

USER_FIRST_ACTIONS = """
SELECT DISTINCT ON (user_id) user_id, event_time, post_id, action
FROM feed_actions WHERE user_id IS NOT NULL
ORDER BY event_time, post_id NULLS FIRST, action NULLS FIRST"""

POST_RATES = f"SELECT post_id, views, likes, ctr FROM ({POST_TABLE})"

POST_SCORES = f"""
SELECT *,
       (views - avg(views) OVER ()) / nullif(stddev_pop(views) OVER (), 0) AS z_views,
       (ctr - avg(ctr) OVER ()) / nullif(stddev_pop(ctr) OVER (), 0) AS z_ctr
FROM ({POST_RATES})"""

CTR_HISTOGRAM = build_histogram_sql(
    f"SELECT ctr AS x FROM ({POST_RATES})", keys="", bins=AUTOMATIC_BINS
)

POST_QUANTILE_PAIRS = f"""
SELECT *
FROM (SELECT row_number() OVER (ORDER BY views) AS sort_rank, views FROM ({POST_RATES}))
JOIN (SELECT row_number() OVER (ORDER BY likes) AS sort_rank, likes FROM ({POST_RATES}))
    USING (sort_rank)"""

FIRST_DAY_VIEWS = f"""
SELECT post_id, published_at::DATE AS event_date,
       count(user_id) FILTER (action = 'view' AND event_time::DATE = published_at::DATE) AS views,
       posts.views AS total_views, num_days
FROM feed_actions JOIN ({POST_TABLE}) AS posts USING (post_id)
GROUP BY post_id, published_at, posts.views, num_days"""

EARLIEST_POSTS = f"""
SELECT post_id, published_at FROM ({POST_TABLE}) ORDER BY published_at, post_id LIMIT 3"""

HOURLY_POSTS = f"""
SELECT date_trunc('hour', published_at) AS hour_start, count(*) AS posts
FROM ({POST_TABLE}) GROUP BY ALL"""

WEEK_HEATMAP = """
SELECT (isodow(event_time) - 1)::INT AS weekday, hour(event_time)::INT AS hour,
       count(action) AS actions
FROM feed_actions GROUP BY ALL"""

POSTS_BY_HOUR_OF_DAY_ZERO_FILLED = f"""
WITH hours AS ({HOURLY_POSTS})
SELECT hour(hour_start)::INT AS hour_of_day, count(*) AS hours_observed,
       sum(coalesce(hours.posts, 0))::BIGINT AS posts, avg(coalesce(hours.posts, 0)) AS mean_posts
FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                 AS hour_start FROM hours)
LEFT JOIN hours USING (hour_start)
GROUP BY 1"""
