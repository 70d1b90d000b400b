"""Compute RFM quartile scores, classes and summary tables from purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.dates import elapsed_days, timestamp_literal
from metricmill.operators.joins import join_lookup
from metricmill.operators.quantiles import QUARTILES, compute_exact_quantiles
from metricmill.operators.reshape import melt
from metricmill.operators.summaries import describe
from metricmill.sources.scratch import materialize

MEASURES = ("recency", "frequency", "monetary")
SCORES = (1, 2, 3, 4)
MONEY_TYPE = "decimal(28,2)"
# The relative rank error of an approximate cut point is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def customer_totals(
    purchases: DataFrame, customer: Sequence[Column | str], time: str, amount: Column
) -> DataFrame:
    """Compute each customer's ``last_purchase``, ``frequency`` and ``monetary``.

    ``frequency`` is the row count, and ``monetary`` is net of refunds.
    """
    return purchases.groupBy(*customer).agg(
        F.max(time).alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.zeroifnull(F.sum(amount)).alias("monetary"),
    )


def normalize_customer_code() -> Column:
    """Return ``customer_code`` with empty strings converted to null."""
    return F.nullif("customer_code", F.lit("")).alias("customer_code")


def aggregate_invoices(invoices: DataFrame, *extra_keys: Column) -> DataFrame:
    """Apply :func:`customer_totals` to invoices, grouping anonymous ones under a null key."""
    keys = [normalize_customer_code(), *extra_keys]
    totals = customer_totals(invoices, keys, "invoice_date", F.col("amount"))
    return totals.withColumn("monetary", F.col("monetary").cast(MONEY_TYPE))


def with_recency(totals: DataFrame, customer: str = "customer_code") -> DataFrame:
    """Replace ``last_purchase`` with ``recency``, in whole days before the latest purchase overall.

    Anonymous purchases count toward that reference date but are excluded from the result.
    """
    totals = materialize(totals)
    reference_time = timestamp_literal(totals.agg(F.max("last_purchase")).first()[0])
    return (
        totals.filter(F.col(customer).isNotNull())
        .withColumn(
            "last_purchase", elapsed_days(F.col("last_purchase"), reference_time)
        )
        .withColumnRenamed("last_purchase", "recency")
    )


def compute_customer_measures(invoices: DataFrame) -> DataFrame:
    """Return one row per customer with recency, frequency and monetary value."""
    return with_recency(aggregate_invoices(invoices))


def compute_quartile_cuts(
    customers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``customers`` count and exact quartiles per group and ``measure``."""
    keys = [*within, "measure"]
    summary = describe(melt(customers, MEASURES, within), keys, "value")
    return summary.select(*keys, F.col("n").alias("customers"), *QUARTILES)


def compute_approx_quartile_cuts(customers: DataFrame) -> DataFrame:
    """Approximate :func:`compute_quartile_cuts` in a single pass with a quantile sketch."""
    sketch = F.percentile_approx("value", list(QUARTILES.values()), SKETCH_ACCURACY)
    quartiles = (sketch[index].alias(name) for index, name in enumerate(QUARTILES))
    count = F.count("*").alias("customers")
    return melt(customers, MEASURES).groupBy("measure").agg(count, *quartiles)


def with_scores(
    customers: DataFrame, cuts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score`` and their concatenation, ``rfm_class``.

    1 is best: most recent, most frequent or highest spend. A value equal to a cut point falls in
    the lower bucket, so ties always get the same score, which ``ntile`` would not guarantee.
    """
    pivoted_cuts = cuts.groupBy(*within).agg(
        *(
            F.max(F.when(F.col("measure") == measure, F.col(cut))).alias(
                f"{measure}_{cut}"
            )
            for measure in MEASURES
            for cut in QUARTILES
        )
    )

    def count_cuts_below(measure: str) -> Column:
        return sum(
            (F.col(measure) > F.col(f"{measure}_{cut}")).cast("int")
            for cut in QUARTILES
        )

    scored = join_lookup(customers, pivoted_cuts, within).select(
        *customers.columns,
        (1 + count_cuts_below("recency")).alias("r_score"),
        (4 - count_cuts_below("frequency")).alias("f_score"),
        (4 - count_cuts_below("monetary")).alias("m_score"),
    )
    return scored.withColumn("rfm_class", F.concat("r_score", "f_score", "m_score"))


def segment(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Score customers against exact quartiles, computed globally or per ``within`` group."""
    return with_scores(customers, compute_quartile_cuts(customers, within), within)


def _pivot_by_frequency_score(cells: DataFrame, by: str, value: Column) -> DataFrame:
    """Pivot ``f_score`` into columns ``f1`` to ``f4``, with one row per value of ``by``."""
    columns = (
        F.max(F.when(F.col("f_score") == f, value)).alias(f"f{f}") for f in SCORES
    )
    return cells.groupBy(by).agg(*columns)


def score_crosstab(segments: DataFrame, by: str = "r_score") -> DataFrame:
    """Count customers per ``by`` score and frequency score. Empty cells are 0."""
    counts = segments.groupBy(by, "f_score").count()
    return _pivot_by_frequency_score(counts, by, F.col("count")).fillna(0)


def spend_heatmap(segments: DataFrame, by: str = "r_score") -> DataFrame:
    """Compute median spend per crosstab cell, truncated to an integer. Empty cells are null."""
    # Whole cents are exact as doubles, so a median of 100.00 cannot come out as 99.99.
    cents = (F.col("monetary") * 100).cast("double").alias("cents")
    spend = segments.select(by, "f_score", cents)
    medians = compute_exact_quantiles(spend, [by, "f_score"], "cents", {"median": 0.5})
    return _pivot_by_frequency_score(medians, by, (F.col("median") / 100).cast("long"))


def class_sizes(segments: DataFrame) -> DataFrame:
    """Count customers per class and add an ascending ``size_rank``. Returns at most 64 rows."""
    sizes = segments.groupBy("rfm_class").agg(F.count("*").alias("customers"))
    return sizes.withColumn("size_rank", F.rank().over(Window.orderBy("customers")))
