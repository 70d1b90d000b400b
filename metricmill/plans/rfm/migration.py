"""Customer transitions between RFM classes across month-end snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.functions.dates import elapsed_days
from metricmill.operators.joins import join_lookup
from metricmill.plans.rfm import scoring
from metricmill.sources.scratch import materialize


def compute_month_end_measures(invoices: DataFrame) -> DataFrame:
    """Compute month-end RFM snapshots for each customer, starting from their first purchase.

    Invoices are scanned once and aggregated by customer and month. Running totals are then
    forward-filled until the customer's next purchase; only recency changes in between. Months
    with no invoices at all are omitted.
    """
    month_start = F.trunc(F.to_date("invoice_date"), "month").alias("month_start")
    monthly_totals = materialize(scoring.aggregate_invoices(invoices, month_start))
    as_of_dates = materialize(
        monthly_totals.groupBy("month_start").agg(
            F.max("last_purchase").alias("latest")
        )
    )
    final_month = F.lit(as_of_dates.agg(F.max("month_start")).first()[0]).cast("date")

    customer_window = Window.partitionBy("customer_code").orderBy("month_start")
    valid_through = F.coalesce(
        F.add_months(F.lead("month_start").over(customer_window), -1), final_month
    )
    running_totals = monthly_totals.filter(
        F.col("customer_code").isNotNull()
    ).withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary")
            .over(customer_window)
            .cast(scoring.MONEY_TYPE),
            "valid_through": valid_through,
        }
    )
    valid_months = F.sequence(
        "month_start", "valid_through", F.make_ym_interval(months=F.lit(1))
    )
    forward_filled = running_totals.withColumn("month_start", F.explode(valid_months))
    return join_lookup(forward_filled, as_of_dates, ["month_start"]).select(
        "month_start",
        "customer_code",
        elapsed_days(F.col("last_purchase"), F.col("latest")).alias("recency"),
        "frequency",
        "monetary",
    )


def compute_class_migration(invoices: DataFrame) -> DataFrame:
    """Count customers by month, previous RFM class (or ``new``) and month-end RFM class."""
    segments = scoring.segment(
        materialize(compute_month_end_measures(invoices)), within=["month_start"]
    )
    customer_window = Window.partitionBy("customer_code").orderBy("month_start")
    transitions = segments.select(
        "month_start",
        F.lag("rfm_class", default="new").over(customer_window).alias("from_class"),
        F.col("rfm_class").alias("to_class"),
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("customers")
    )
