"""The segmentation queries in DuckDB SQL, over views named after the input tables."""

from metricmill.operators.sql import SUMMARY_AGGREGATES


def rfm_scores_sql(customers: str, within: str = "") -> str:
    """Build SQL that adds RFM scores and class to a table of measures, using its own quartiles."""

    def count_cuts_below(measure: str) -> str:
        return " + ".join(
            f"({measure}::DOUBLE > quantile_cont({measure}::DOUBLE, {quantile}) OVER peers)::INT"
            for quantile in (0.25, 0.5, 0.75)
        )

    return f"""
    SELECT *, concat(r_score, f_score, m_score) AS rfm_class
    FROM (SELECT *,
                 1 + {count_cuts_below("recency")} AS r_score,
                 4 - ({count_cuts_below("frequency")}) AS f_score,
                 4 - ({count_cuts_below("monetary")}) AS m_score
          FROM {customers}
          WINDOW peers AS ({within and f"PARTITION BY {within}"}))"""


def days_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


CUSTOMER_MEASURES = f"""
SELECT customer_code,
       {days_between_sql("max(invoice_date)", "(SELECT max(invoice_date) FROM invoices)")} AS recency,
       count(*) AS frequency,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS monetary
FROM invoices
WHERE customer_code <> ''
GROUP BY customer_code"""

SEGMENTS = rfm_scores_sql(f"({CUSTOMER_MEASURES})")

INVOICE_COVERAGE = """
WITH period AS (
    SELECT count(*) AS row_count,
           min(micros) AS first_date,
           quantile_cont(micros, 0.25) AS q25_date,
           quantile_cont(micros, 0.5) AS median_date,
           quantile_cont(micros, 0.75) AS q75_date,
           max(micros) AS last_date,
           sum(micros) // count(*) AS mean_date
    FROM (SELECT epoch_us(invoice_date) AS micros FROM invoices))
SELECT row_count,
       make_timestamp(floor(COLUMNS('_date$') / 1e6)::BIGINT * 1000000),
       (SELECT count(DISTINCT customer_code) FROM invoices WHERE customer_code <> '') AS customers,
       (SELECT count(*) FROM invoices WHERE coalesce(customer_code, '') = '')
           AS rows_without_customer,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM invoices
                            WHERE customer_code <> '' GROUP BY customer_code)) AS max_frequency
FROM period"""

QUARTILE_CUTS = f"WITH customers AS ({CUSTOMER_MEASURES})" + " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, count(*) AS customers,
           quantile_cont({measure}::DOUBLE, 0.25) AS q25,
           quantile_cont({measure}::DOUBLE, 0.5) AS median,
           quantile_cont({measure}::DOUBLE, 0.75) AS q75
    FROM customers""" for measure in ("recency", "frequency", "monetary"))


def _pivot_by_frequency_score_sql(score_col: str, agg_expr: str, empty: str) -> str:
    columns = ", ".join(
        f"coalesce(max(cell) FILTER (f_score = {f}), {empty}) AS f{f}"
        for f in (1, 2, 3, 4)
    )
    return f"""
    SELECT {score_col}, {columns}
    FROM (SELECT {score_col}, f_score, {agg_expr} AS cell FROM ({SEGMENTS}) GROUP BY ALL)
    GROUP BY {score_col}"""


_MEDIAN_SPEND = "trunc(median((monetary * 100)::DOUBLE) / 100)::BIGINT"

SCORE_CROSSTAB = _pivot_by_frequency_score_sql("r_score", "count(*)", empty="0")
SPEND_CROSSTAB = _pivot_by_frequency_score_sql("m_score", "count(*)", empty="0")
SPEND_HEATMAP = _pivot_by_frequency_score_sql("r_score", _MEDIAN_SPEND, empty="NULL")
SPEND_BY_VALUE_SCORES = _pivot_by_frequency_score_sql(
    "m_score", _MEDIAN_SPEND, empty="NULL"
)

CLASS_SIZES = f"""
SELECT rfm_class, count(*) AS customers, rank() OVER (ORDER BY count(*))::INT AS size_rank
FROM ({SEGMENTS})
GROUP BY rfm_class"""

REFRESHED_SEGMENTS = f"""
SELECT customer_code, recency, frequency, monetary, rfm_class,
       CASE WHEN earliest >= '2024-03-01' THEN 'inserted'
            WHEN latest >= '2024-03-01' THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM ({SEGMENTS})
JOIN (SELECT customer_code, min(invoice_date) AS earliest, max(invoice_date) AS latest
      FROM invoices GROUP BY ALL) USING (customer_code)"""

CLASS_MIGRATION = f"""
WITH months AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, max(invoice_date) AS latest
    FROM invoices GROUP BY ALL),
month_ends AS (
    SELECT month_start, customer_code,
           {days_between_sql("max(invoice_date)", "max(latest)")} AS recency,
           count(*) AS frequency, coalesce(sum(amount), 0) AS monetary
    FROM months JOIN invoices ON invoice_date <= latest
    WHERE customer_code <> ''
    GROUP BY month_start, customer_code)
SELECT month_start, from_class, to_class, count(*) AS customers
FROM (SELECT month_start, rfm_class AS to_class,
             lag(rfm_class, 1, 'new') OVER (PARTITION BY customer_code ORDER BY month_start)
                 AS from_class
      FROM ({rfm_scores_sql("month_ends", within="month_start")}))
GROUP BY ALL"""

MARKET_SEGMENT_CLASSES = f"""
WITH used AS (
    SELECT * FROM orders JOIN customer ON o_custkey = c_custkey
    WHERE o_orderdate IS NOT NULL AND c_mktsegment IS NOT NULL),
buyers AS (
    SELECT c_custkey, c_mktsegment,
           {days_between_sql("max(o_orderdate)", "(SELECT max(o_orderdate) FROM used)")} AS recency,
           count(*) AS frequency,
           coalesce(sum(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(28, 2))), 0)::DECIMAL(28, 2)
               AS monetary
    FROM used GROUP BY c_custkey, c_mktsegment)
SELECT c_custkey, c_mktsegment, recency, frequency, monetary, rfm_class
FROM ({rfm_scores_sql("buyers", within="c_mktsegment")})"""

INVOICE_EXTREMES = """
SELECT count(*) AS row_count, max(invoice_date) AS last_date, min(amount) AS smallest_amount,
       max(amount) AS largest_amount
FROM invoices"""

CUSTOMER_GRAIN = """
SELECT count(DISTINCT customer_code) AS row_count, row_count AS customers,
       row_count AS invoiced_customers, true AS is_valid
FROM invoices WHERE customer_code <> ''"""

PURCHASE_TOTALS = """
SELECT nullif(customer_code, '') AS customer_code, max(invoice_date) AS last_purchase,
       count(*) AS frequency, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS monetary
FROM invoices GROUP BY 1"""

LAST_PURCHASE_SUMMARY = f"""
SELECT n, make_timestamp(floor(COLUMNS(* EXCLUDE (n, std)) / 1e6)::BIGINT * 1000000)
FROM (SELECT {SUMMARY_AGGREGATES}
      FROM (SELECT epoch_us(last_purchase) AS x FROM ({PURCHASE_TOTALS})
            WHERE customer_code IS NOT NULL))"""

CUSTOMER_TENURE = f"""
SELECT customer_code, {days_between_sql("min(invoice_date)", "max(invoice_date)")} AS tenure_days
FROM invoices WHERE customer_code <> '' GROUP BY customer_code"""

SPEND_SHARES = f"""
SELECT customer_code, monetary, monetary::DOUBLE / nullif(sum(monetary) OVER (), 0) AS share
FROM ({CUSTOMER_MEASURES})"""

CUSTOMERS_BY_SPEND = f"{CUSTOMER_MEASURES} ORDER BY monetary DESC, customer_code"

CUSTOMER_SHEET = f"""
SELECT * FROM ({CUSTOMER_MEASURES}) AS sheet(CustomerCode, Recency, Frequency, Monetary_Value)"""

INTEGER_MEASURES = f"""
SELECT * REPLACE (trunc(monetary)::BIGINT AS monetary) FROM ({CUSTOMER_MEASURES})"""

MEASURE_TAILS = f"""
SELECT measure, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.1) AS p10,
       quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.99) AS p99
FROM (SELECT unnest(['recency', 'frequency', 'monetary']) AS measure,
             unnest([recency, frequency, monetary::DOUBLE]) AS x
      FROM ({CUSTOMER_MEASURES}))
GROUP BY measure"""

RECENCY_SCORES = f"SELECT customer_code, recency, r_score FROM ({SEGMENTS})"
VALUE_SCORES = (
    f"SELECT customer_code, frequency, f_score, monetary, m_score FROM ({SEGMENTS})"
)
CLASS_CODES = f"SELECT customer_code, rfm_class FROM ({SEGMENTS})"
