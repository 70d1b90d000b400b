"""The experiment queries in DuckDB SQL, over views named after the input tables."""

from metricmill.operators.sql import (
    AUTOMATIC_BINS,
    BIN_EDGES,
    build_binning_sql,
    build_box_stats_sql,
    build_summary_sql,
    build_histogram_sql,
    build_column_profile_sql,
    build_student_ttest_sql,
    build_welch_ttest_sql,
)
from metricmill.plans.rfm.sql import rfm_scores_sql, days_between_sql
from metricmill.sources.schemas import TRANSACTIONS

ALL_USERS = """
SELECT 'A1' AS arm, * FROM users_a1
UNION ALL SELECT 'A2', * FROM users_a2
UNION ALL SELECT 'B', * FROM users_b"""

ALL_TRANSACTIONS = """
SELECT 'A1' AS arm, * FROM transactions_a1
UNION ALL SELECT 'A2', * FROM transactions_a2
UNION ALL SELECT 'B', * FROM transactions_b"""

OUTLIER_PROFILES = f"SELECT * FROM ({ALL_USERS}) WHERE total_revenue > 200000"
_NON_OUTLIER_FILTER = f"uid NOT IN (SELECT uid FROM ({OUTLIER_PROFILES}))"

COMPLETE_TRANSACTIONS = (
    f"SELECT * FROM ({ALL_TRANSACTIONS}) WHERE COLUMNS(*) IS NOT NULL"
)
PAYMENTS = f"SELECT * FROM ({COMPLETE_TRANSACTIONS}) WHERE {_NON_OUTLIER_FILTER}"
PAYERS = f"""
SELECT arm, uid, country, total_revenue FROM ({ALL_USERS})
WHERE total_revenue > 0 AND {_NON_OUTLIER_FILTER}"""

FILLED_USERS = f"""
SELECT * REPLACE (CASE WHEN NOT isnan(coins) THEN coins ELSE 0 END AS coins,
                  coalesce(was_premium, 0) AS was_premium, coalesce(is_premium, 0) AS is_premium)
FROM ({ALL_USERS})"""

CLEAN_USERS = f"SELECT * FROM ({FILLED_USERS}) WHERE {_NON_OUTLIER_FILTER}"

CLEAN_TRANSACTIONS = f"""
SELECT payments.*, is_premium, coalesce(region, 'other') AS region
FROM ({PAYMENTS}) AS payments
LEFT JOIN ({CLEAN_USERS}) AS users ON users.uid = payments.uid
LEFT JOIN country_regions ON country_regions.country = payments.country"""

INTEGRITY_COUNTS = f"""
WITH profiles AS ({ALL_USERS}), payments AS ({ALL_TRANSACTIONS}),
people AS (
    SELECT arm, uid, count(*) AS copies, coalesce(max(total_revenue), 0) AS stated,
           count(*) OVER (PARTITION BY uid) AS arms
    FROM profiles GROUP BY arm, uid),
paid AS (SELECT arm, uid, sum(revenue) AS summed FROM payments GROUP BY ALL),
facts AS (
    SELECT arm, 'profile' AS fact FROM profiles
    UNION ALL SELECT arm, 'user' FROM people
    UNION ALL SELECT arm, 'repeated' FROM people WHERE copies > 1
    UNION ALL SELECT arm, 'crossed' FROM people WHERE arms > 1
    UNION ALL SELECT arm, 'payment' FROM payments
    UNION ALL SELECT arm, 'complete' FROM ({COMPLETE_TRANSACTIONS})
    UNION ALL SELECT arm, 'orphan' FROM payments ANTI JOIN people USING (arm, uid)
              WHERE uid IS NOT NULL
    UNION ALL SELECT arm, 'mismatch' FROM people LEFT JOIN paid USING (arm, uid)
              WHERE stated <> coalesce(summed, 0))
SELECT arm,
       count(*) FILTER (fact = 'profile') AS profile_rows,
       count(*) FILTER (fact = 'user') AS users,
       count(*) FILTER (fact = 'repeated') AS repeated_users,
       count(*) FILTER (fact = 'crossed') AS cross_arm_users,
       count(*) FILTER (fact = 'payment') AS transaction_rows,
       transaction_rows - count(*) FILTER (fact = 'complete') AS incomplete_rows,
       count(*) FILTER (fact = 'orphan') AS orphan_rows,
       count(*) FILTER (fact = 'mismatch') AS revenue_mismatches
FROM (SELECT unnest(['A1', 'A2', 'B']) AS arm) LEFT JOIN facts USING (arm)
GROUP BY arm"""

OUTLIER_PAYMENTS = f"""
SELECT uid, total_revenue, arm, rank() OVER (PARTITION BY uid ORDER BY paid_at) AS payment_rank,
       paid_at, payment_id, product_type, revenue
FROM ({COMPLETE_TRANSACTIONS})
JOIN (SELECT uid, max(total_revenue) AS total_revenue FROM ({OUTLIER_PROFILES}) GROUP BY uid)
    USING (uid)"""

_TOTALS_BY_STAGE = f"""
SELECT 'before' AS stage, arm, total_revenue AS x FROM ({ALL_USERS})
UNION ALL SELECT 'after', arm, total_revenue FROM ({CLEAN_USERS})"""

TOTAL_REVENUE_BOX_STATS = f"""
SELECT * EXCLUDE (mean, std) FROM ({build_box_stats_sql(_TOTALS_BY_STAGE, "stage, arm,")})"""

_TOTALS = f"SELECT arm, country, total_revenue AS x FROM ({PAYERS})"
_LOG_TOTALS = f"SELECT arm, ln(total_revenue) AS x FROM ({PAYERS})"

PAYER_SUMMARY = build_summary_sql(_TOTALS, "arm,")
LOG_REVENUE_HISTOGRAM = build_histogram_sql(
    _LOG_TOTALS, "arm,", AUTOMATIC_BINS, count="payers"
)

BUYER_CLASS_MIX = f"""
WITH payments AS ({PAYMENTS}),
customers AS (
    SELECT arm, uid, {days_between_sql("max(paid_at)", "(SELECT max(paid_at) FROM payments)")} AS recency,
           count(*) AS frequency, sum(revenue) AS monetary
    FROM payments GROUP BY arm, uid)
SELECT arm, rfm_class, count(*) AS buyers, sum(monetary)::BIGINT AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY arm) AS buyer_share
FROM ({rfm_scores_sql("customers")})
GROUP BY arm, rfm_class"""

SUBSCRIPTION_UNITS = f"""
SELECT uid, arm, region, sum(revenue)::BIGINT AS revenue
FROM ({CLEAN_TRANSACTIONS})
WHERE product_type = 'premium_no_trial' AND region IN ('NA', 'EU')
GROUP BY ALL"""

SUBSCRIPTION_COIN_UNITS = f"""
SELECT uid, arm, region, CASE arm WHEN 'B' THEN 'B' ELSE 'AA' END AS pooled_arm,
       sum(revenue)::BIGINT AS revenue
FROM ({CLEAN_TRANSACTIONS})
WHERE product_type IN ('premium_no_trial', 'coins') AND region IN ('NA', 'EU') AND is_premium = 1
GROUP BY ALL"""

SUBSCRIPTION_SUMMARY = build_summary_sql(
    f"""SELECT arm, region, revenue AS x FROM ({SUBSCRIPTION_UNITS})
        UNION ALL SELECT arm, 'all', sum(revenue) FROM ({SUBSCRIPTION_UNITS}) GROUP BY arm, uid""",
    keys="arm, region,",
)

SUBSCRIPTION_HISTOGRAM = f"""
SELECT arm, bin, {BIN_EDGES}, count(*) AS buyers
FROM ({build_binning_sql(f"SELECT arm, revenue AS x FROM ({SUBSCRIPTION_UNITS})", "", AUTOMATIC_BINS)})
GROUP BY arm, bin, low, high, k"""

_COIN_UNITS_WITH_POOLED_CONTROLS = f"""
SELECT region, arm, revenue AS x FROM ({SUBSCRIPTION_COIN_UNITS})
UNION ALL SELECT region, 'AA', revenue FROM ({SUBSCRIPTION_COIN_UNITS}) WHERE arm <> 'B'"""

SUBSCRIPTION_COIN_BOX_STATS = f"""
SELECT * EXCLUDE (maximum) FROM ({build_box_stats_sql(_COIN_UNITS_WITH_POOLED_CONTROLS, "region, arm,")})"""

_AB_SIDE_EXPR = "CASE arm WHEN 'B' THEN 2 ELSE 1 END"


def _build_comparisons_sql(values_sql: str) -> str:
    """Build SQL that adds ``comparison`` and ``side``. An empty comparison gets a row of nulls."""
    return f"""
    SELECT * FROM (SELECT unnest(['A1_A2', 'AA_B']) AS comparison)
    LEFT JOIN (
        SELECT 'A1_A2' AS comparison, CASE arm WHEN 'A1' THEN 1 ELSE 2 END AS side, *
        FROM ({values_sql}) WHERE arm <> 'B'
        UNION ALL SELECT 'AA_B', {_AB_SIDE_EXPR}, * FROM ({values_sql})) USING (comparison)"""


LOG_REVENUE_TTESTS = build_student_ttest_sql(
    _build_comparisons_sql(_LOG_TOTALS), "comparison,"
)

SUBSCRIPTION_TTESTS = build_student_ttest_sql(
    f"""SELECT segment, {_AB_SIDE_EXPR} AS side, revenue AS x
        FROM (SELECT unnest(['NA', 'EU', 'all']) AS segment)
        LEFT JOIN ({SUBSCRIPTION_UNITS}) ON segment IN (region, 'all')""",
    keys="segment,",
)

COUNTRY_DECISIONS = f"""
WITH testable AS (
    SELECT country
    FROM (SELECT country, arm FROM ({_TOTALS}) GROUP BY ALL HAVING count(DISTINCT x) > 1)
    WHERE country IS NOT NULL GROUP BY country HAVING count(*) = 3),
tests AS ({build_welch_ttest_sql(_build_comparisons_sql(_TOTALS), "country, comparison,")})
SELECT country, ab.n1 AS n_control, ab.n2 AS n_test, ab.mean1 AS mean_control,
       ab.mean2 AS mean_test, ab.t_statistic AS t_ab, aa.p_value AS p_aa, ab.p_value AS p_ab,
       0.05::DOUBLE / count(*) OVER () AS alpha, p_aa > alpha AS aa_ok,
       aa_ok AND p_ab <= alpha AS reject
FROM testable JOIN tests AS aa USING (country) JOIN tests AS ab USING (country)
WHERE aa.comparison = 'A1_A2' AND ab.comparison = 'AA_B'"""

SAMPLE_RATIO_CHECK = """
SELECT a1 AS users_a1, a2 AS users_a2, b AS users_b,
       3 * (a1 * a1 + a2 * a2 + b * b) / nullif(a1 + a2 + b, 0) - (a1 + a2 + b) AS chi_square,
       exp(-chi_square / 2) AS p_value
FROM (SELECT (SELECT count(DISTINCT uid) FROM users_a1) AS a1,
             (SELECT count(DISTINCT uid) FROM users_a2) AS a2,
             (SELECT count(DISTINCT uid) FROM users_b) AS b)"""

CONVERSION_TESTS = build_welch_ttest_sql(
    _build_comparisons_sql(
        f"SELECT arm, (coalesce(total_revenue, 0) > 0)::INT AS x FROM ({CLEAN_USERS})"
    ),
    keys="comparison,",
)

# The multipliers are z(1 - alpha / 2) + z(0.8), for 80% power at alpha = 0.05 and 0.025.
DETECTABLE_EFFECTS = f"""
WITH samples(metric, segment, arm, x) AS (
    SELECT 'total', 'all', arm, total_revenue FROM ({PAYERS})
    UNION ALL SELECT 'subscription', unnest([region, 'all']), arm, revenue
              FROM ({SUBSCRIPTION_UNITS})
    UNION ALL SELECT 'subscription_coins', region, arm, revenue FROM ({SUBSCRIPTION_COIN_UNITS}))
SELECT metric, segment, avg(x) FILTER (arm <> 'B') AS mean_control,
       if(segment = 'all', 2.801585218113, 3.083023961178)
           * sqrt(var_samp(x) FILTER (arm <> 'B') / count(x) FILTER (arm <> 'B')
                  + var_samp(x) FILTER (arm = 'B') / count(x) FILTER (arm = 'B'))
           AS detectable_change,
       detectable_change / nullif(mean_control, 0) AS detectable_share
FROM (VALUES ('total', 'all'), ('subscription', 'all'), ('subscription', 'NA'),
             ('subscription', 'EU'), ('subscription_coins', 'NA'), ('subscription_coins', 'EU'))
    AS hypotheses(metric, segment)
LEFT JOIN samples USING (metric, segment)
GROUP BY metric, segment"""

PROFILE_VALUE_COUNTS = f"""
SELECT arm, column_name, column_value, count(*) AS frequency,
       count(*) = min(count(*)) OVER (PARTITION BY arm, column_name) AS is_rarest
FROM (SELECT arm, unnest(['coins', 'was_premium', 'is_premium']) AS column_name,
             unnest([coins, was_premium, is_premium]) AS column_value
      FROM ({ALL_USERS}))
WHERE NOT isnan(column_value)
GROUP BY arm, column_name, column_value"""

COUNTRY_VALUE_COUNTS = f"""
SELECT country, count(*) AS frequency FROM ({ALL_USERS}) WHERE country IS NOT NULL GROUP BY ALL"""

TRANSACTION_MISSING_VALUES = build_column_profile_sql(
    f"({ALL_TRANSACTIONS})", TRANSACTIONS
)

PAYMENT_REGIONS = f"""
SELECT payments.*, coalesce(region, 'other') AS region
FROM ({PAYMENTS}) AS payments LEFT JOIN country_regions USING (country)"""

PAYMENT_PREMIUM_FLAGS = (
    f"SELECT arm, uid, payment_id, is_premium FROM ({CLEAN_TRANSACTIONS})"
)

TESTED_PAYMENTS = f"""
SELECT * FROM ({PAYMENT_REGIONS})
WHERE product_type IN ('premium_no_trial', 'coins') AND region IN ('NA', 'EU')"""

POOLED_PAYERS = f"SELECT * REPLACE (if(arm = 'B', 'B', 'AA') AS arm) FROM ({PAYERS})"
PAYER_LOG_REVENUE = f"SELECT *, ln(total_revenue) AS log_revenue FROM ({PAYERS})"

PRODUCT_REVENUE = f"""
SELECT arm, region, product_type, sum(revenue)::BIGINT AS revenue
FROM ({PAYMENT_REGIONS}) GROUP BY ALL"""

PRICE_BOX_STATS = build_box_stats_sql(
    f"SELECT *, revenue AS x FROM ({PAYMENTS})", "arm, product_type,"
)
POOLED_PAYER_SUMMARY = build_summary_sql(
    f"SELECT arm, total_revenue AS x FROM ({POOLED_PAYERS})", "arm,"
)

SUBSCRIPTION_COIN_SUMMARY = build_summary_sql(
    f"SELECT arm, region, revenue AS x FROM ({SUBSCRIPTION_COIN_UNITS})", "arm, region,"
)

REVENUE_STUDENT_TESTS = build_student_ttest_sql(
    _build_comparisons_sql(_TOTALS), "comparison,"
)
REVENUE_WELCH_TESTS = build_welch_ttest_sql(
    _build_comparisons_sql(_TOTALS), "comparison,"
)

TTEST_VERDICT = f"""
SELECT ab.n1 AS n_control, ab.n2 AS n_test, ab.mean1 AS mean_control, ab.mean2 AS mean_test,
       aa.p_value AS p_aa, ab.p_value AS p_ab, 0.05::DOUBLE AS alpha,
       coalesce(p_aa > alpha, false) AS aa_ok, coalesce(aa_ok AND p_ab <= alpha, false) AS reject,
       CASE WHEN p_aa <= alpha THEN 'controls_differ' WHEN p_aa + p_ab IS NULL THEN 'not_testable'
            WHEN reject THEN 'effect' ELSE 'no_effect' END AS verdict
FROM (SELECT * FROM ({LOG_REVENUE_TTESTS}) WHERE comparison = 'A1_A2') AS aa
POSITIONAL JOIN (SELECT * FROM ({LOG_REVENUE_TTESTS}) WHERE comparison = 'AA_B') AS ab"""

DAILY_READOUT = f"""
WITH days AS (SELECT DISTINCT paid_at::DATE AS as_of_date FROM ({PAYMENTS})),
totals AS (
    SELECT as_of_date, arm, sum(revenue) AS x
    FROM days JOIN ({PAYMENTS}) ON paid_at::DATE <= as_of_date
    GROUP BY as_of_date, arm, uid HAVING x > 0),
varied AS (
    SELECT as_of_date, comparison,
           least(count(DISTINCT x) FILTER (side = 1), count(DISTINCT x) FILTER (side = 2)) AS sums
    FROM ({_build_comparisons_sql("FROM totals")}) GROUP BY ALL),
tests AS (
    SELECT *, if(sums > 1, p_value, NULL) AS p
    FROM ({build_welch_ttest_sql(_build_comparisons_sql("FROM totals"), "as_of_date, comparison,")}) NATURAL JOIN varied)
SELECT as_of_date, coalesce(ab.n1, 0) AS n_control, coalesce(ab.n2, 0) AS n_test,
       ab.mean1 AS mean_control, ab.mean2 AS mean_test, aa.p AS p_aa, ab.p AS p_ab,
       0.05::DOUBLE / count(*) OVER () AS alpha,
       coalesce(p_aa > alpha AND p_ab <= alpha, false) AS reject
FROM days LEFT JOIN (FROM tests WHERE comparison = 'A1_A2') AS aa USING (as_of_date)
LEFT JOIN (FROM tests WHERE comparison = 'AA_B') AS ab USING (as_of_date)"""
