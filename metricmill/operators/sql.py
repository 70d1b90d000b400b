"""DuckDB SQL builders for the statistical operators, used by the analyses' ``sql`` modules.

Input queries must have a numeric column ``x``. ``keys`` lists the grouping columns, each followed
by a comma.
"""

from pyspark.sql.types import StructType

SUMMARY_AGGREGATES = """
    count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS minimum,
    quantile_cont(x::DOUBLE, 0.25) AS q25, quantile_cont(x::DOUBLE, 0.5) AS median,
    quantile_cont(x::DOUBLE, 0.75) AS q75, max(x)::DOUBLE AS maximum"""

AUTOMATIC_BINS = """ceil(greatest(
    log2(count(*) OVER peers) + 1,
    (max(x) OVER peers - min(x) OVER peers) * pow(count(*) OVER peers, 1 / 3)
        / nullif(2 * (quantile_cont(x, 0.75) OVER peers - quantile_cont(x, 0.25) OVER peers), 0)
))"""


def build_summary_sql(query: str, keys: str) -> str:
    return f"SELECT {keys} {SUMMARY_AGGREGATES} FROM ({query}) WHERE x IS NOT NULL GROUP BY ALL"


def build_box_stats_sql(query: str, keys: str) -> str:
    return f"""
    WITH points AS ({query}),
    assessed AS (
        SELECT *, x BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS ordinary
        FROM points NATURAL JOIN ({build_summary_sql("FROM points", keys)}))
    SELECT {keys} n, mean, std, q25, median, q75,
           least(min(x) FILTER (ordinary), q25) AS whisker_low,
           greatest(max(x) FILTER (ordinary), q75) AS whisker_high,
           count(*) FILTER (NOT ordinary) AS outliers, max(x) AS maximum
    FROM assessed GROUP BY {keys} n, mean, std, q25, median, q75"""


def build_binning_sql(query: str, keys: str, bins: str) -> str:
    """Build SQL assigning values to ``k`` equal-width bins from the group's ``low`` to ``high``."""
    return f"""
    SELECT *, CASE WHEN high = low THEN 0
                   ELSE least(floor(k * (x - low) / (high - low)), k - 1) END::INT AS bin
    FROM (SELECT *, min(x) OVER peers AS low, max(x) OVER peers AS high, ({bins})::INT AS k
          FROM (SELECT * REPLACE (x::DOUBLE AS x) FROM ({query}) WHERE x IS NOT NULL)
          WINDOW peers AS (PARTITION BY {keys} x IS NULL))"""


BIN_EDGES = """
    low + bin * (high - low) / k AS bin_low, low + (bin + 1) * (high - low) / k AS bin_high"""


def build_histogram_sql(
    query: str, keys: str, bins: str, count: str = "frequency"
) -> str:
    """Build SQL for each group's histogram, including empty bins."""
    return f"""
    WITH placed AS ({build_binning_sql(query, keys, bins)}),
    axis AS (SELECT *, unnest(range(k))::INT AS bin
             FROM (SELECT DISTINCT {keys} low, high, k FROM placed))
    SELECT {keys} bin, {BIN_EDGES}, count(x) AS {count}
    FROM axis LEFT JOIN placed USING ({keys} low, high, k, bin)
    GROUP BY {keys} low, high, k, bin"""


def build_t_p_value_sql(t: str, dof: str) -> str:
    """Build SQL for the two-sided p-value, using Simpson's rule on the t density in angle form."""
    steps = 2000
    angle = f"atan(abs({t}) / sqrt({dof}))"
    weight = f"CASE WHEN i IN (0, {steps}) THEN 1 ELSE 2 + 2 * (i % 2) END"
    integral = f"""{angle} / {3 * steps} * list_sum(list_transform(range({steps + 1}),
        lambda i: {weight} * pow(cos({angle} * i / {steps}), {dof} - 1)))"""
    return f"1 - 2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi()) * {integral}"


def _build_moments_sql(query: str, keys: str) -> str:
    return f"""
    SELECT {keys} count(x) FILTER (side = 1) AS n1, count(x) FILTER (side = 2) AS n2,
           avg(x) FILTER (side = 1) AS mean1, avg(x) FILTER (side = 2) AS mean2,
           round(var_samp(x) FILTER (side = 1), 14) AS var1,
           round(var_samp(x) FILTER (side = 2), 14) AS var2
    FROM ({query}) GROUP BY ALL"""


def build_student_ttest_sql(query: str, keys: str) -> str:
    """Build SQL for Student's t-test between ``side`` 1 and 2 of each group."""
    return f"""
    SELECT *, {build_t_p_value_sql("t_statistic", "df")} AS p_value
    FROM (SELECT {keys} n1, n2, mean1, mean2,
                 (mean1 - mean2) / sqrt(
                     nullif((n1 - 1) * coalesce(var1, 0) + (n2 - 1) * coalesce(var2, 0), 0)
                     / (n1 + n2 - 2) * (1 / n1 + 1 / n2)) AS t_statistic,
                 CASE WHEN t_statistic IS NOT NULL THEN n1 + n2 - 2 END AS df
          FROM ({_build_moments_sql(query, keys)}))"""


def build_welch_ttest_sql(query: str, keys: str) -> str:
    """Build SQL for Welch's t-test between ``side`` 1 and 2 of each group."""
    return f"""
    SELECT *, {build_t_p_value_sql("t_statistic", "df")} AS p_value
    FROM (SELECT {keys} n1, n2, mean1, mean2,
                 (mean1 - mean2) / sqrt(nullif(var1 / n1 + var2 / n2, 0)) AS t_statistic,
                 nullif(var1 / n1 + var2 / n2, 0) ** 2
                     / ((var1 / n1) ** 2 / (n1 - 1) + (var2 / n2) ** 2 / (n2 - 1)) AS df
          FROM ({_build_moments_sql(query, keys)}))"""


def build_column_profile_sql(table: str, schema: StructType) -> str:
    """Build SQL that profiles the data type and missing values of each column in a table."""
    return " UNION ALL ".join(f"""
        SELECT '{column.name}' AS column_name, '{column.dataType.simpleString()}' AS data_type,
               count(*) AS row_count,
               count(*) FILTER ({column.name} IS NULL OR typeof({column.name}) = 'DOUBLE'
                                AND {column.name}::VARCHAR IN ('nan', '-nan')) AS missing,
               missing / nullif(row_count, 0) AS missing_share
        FROM {table}""" for column in schema)
