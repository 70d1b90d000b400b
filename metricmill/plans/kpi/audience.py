"""Audience metrics: product overlap, cohort retention and rolling reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricmill.operators.fanout import task_count
from metricmill.operators.joins import join_lookup
from metricmill.plans import events
from metricmill.plans.kpi import daily
from metricmill.sources.scratch import materialize

# A sketch keeps the 2**14 smallest user hashes: at most 128 KiB, with a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14
REACH_WINDOW_DAYS = (1, 7, 90)


def compute_product_overlap(activity: DataFrame) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both products."""
    dau = F.col("dau")
    feed_dau = F.col("feed_dau")
    messenger_dau = F.col("messenger_dau")
    return daily.compute_daily_usage(events.filter_known_users(activity)).select(
        "event_date",
        (dau - messenger_dau).alias("feed_only"),
        (dau - feed_dau).alias("messenger_only"),
        (feed_dau + messenger_dau - dau).alias("both_products"),
        dau.alias("users"),
    )


def compute_retention(activity: DataFrame) -> DataFrame:
    """Compute active users and retention by source, cohort date and day offset.

    A user's cohort date for a source is their first day with that source. They count as active
    on any day with an event, regardless of its source.
    """
    # Encode active days as one bitmask per user and month to keep the shuffles small.
    user_months = (
        events.filter_known_users(activity)
        .groupBy("user_id", F.trunc("event_date", "month").alias("month"))
        .agg(
            F.bit_or(F.expr("shiftleft(1, day(event_date) - 1)")).alias("active_days"),
            *(
                F.min(F.when(F.col("source") == source, F.col("event_date"))).alias(
                    source
                )
                for source in events.SOURCES
            ),
        )
    )
    user_window = Window.partitionBy("user_id")
    cohort_activity = (
        user_months.withColumns(
            {source: F.min(source).over(user_window) for source in events.SOURCES}
        )
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.getbit("active_days", "day") == 1)
        .withColumn("event_date", F.date_add("month", F.col("day")))
        .unpivot("event_date", list(events.SOURCES), "source", "cohort_date")
        .withColumn("day_offset", F.datediff("event_date", "cohort_date"))
        .filter(F.col("day_offset") >= 0)
        .groupBy("source", "cohort_date", "day_offset")
        .agg(F.count("*").alias("active_users"))
    )
    # Every user is active on their cohort date, so the maximum count is the cohort size.
    cohort_users = F.max("active_users").over(
        Window.partitionBy("source", "cohort_date")
    )
    return cohort_activity.select(
        "source",
        "cohort_date",
        "day_offset",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def build_daily_sketches(activity: DataFrame) -> DataFrame:
    """Aggregate each day into an ``actions`` count and a theta sketch of distinct ``users``.

    A theta sketch depends only on the set of users. Spark's HyperLogLog sketch estimates also
    depend on row order, which would make reruns nondeterministic.
    """
    user_sketch = F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2)
    by_date = events.filter_known_users(activity).groupBy("event_date")
    return by_date.agg(F.count("*").alias("actions"), user_sketch.alias("users"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 90-day distinct users using only the daily sketches."""
    age = F.col("age")
    exploded_sketches = (
        sketches.repartition(task_count(sketches.sparkSession))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(REACH_WINDOW_DAYS) - 1)))
        )
        .select(F.date_add("event_date", age).alias("event_date"), "age", "users")
    )
    unions = {
        f"users_{days}d": F.theta_union_agg(
            F.when(age < days, F.col("users")), SKETCH_SIZE_LOG2
        )
        for days in REACH_WINDOW_DAYS
    }
    return (
        join_lookup(
            exploded_sketches, sketches.select("event_date", "actions"), ["event_date"]
        )
        .groupBy("event_date", "actions")
        .agg(
            *(
                F.theta_sketch_estimate(union).alias(name)
                for name, union in unions.items()
            )
        )
    )


def compute_weekly_flows(activity: DataFrame) -> DataFrame:
    """Compute weekly growth accounting: first-time, retained, returned and churned users.

    Weeks start on Monday. A week with no activity is included only if both the previous week and
    some later week have active users.
    """
    week_start = F.date_sub("event_date", F.weekday("event_date")).alias("week_start")
    prev_active_week = F.lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    gap_days = F.col("days_away")
    weekly_counts = (
        events.filter_known_users(activity)
        .select("user_id", week_start)
        .distinct()
        .withColumn("days_away", F.datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_days.isNull()).alias("first_time_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("returned_users"),
        )
    )
    weekly_counts = materialize(weekly_counts)
    latest_week = weekly_counts.agg(F.max("week_start")).scalar()
    prev_week_counts = weekly_counts.filter(F.col("week_start") < latest_week).select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("active_users").alias("before"),
    )
    lost_users = (F.col("before") - F.col("retained_users")).alias("lost_users")
    return (
        weekly_counts.join(prev_week_counts, "week_start", "full")
        .fillna(0)
        .select(*weekly_counts.columns, lost_users)
    )
