"""Reach, click-through rate and lifetime of posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.dates import HOUR, elapsed_days, floor_time
from metricmill.operators.histograms import (
    compute_histogram,
    compute_pairwise_histograms,
)
from metricmill.operators.joins import join_lookup
from metricmill.operators.ranking import get_first_per_key, get_top_n_per_group
from metricmill.operators.regression import LinearModel, fit_least_squares
from metricmill.operators.reshape import fill_missing_keys, melt
from metricmill.operators.summaries import describe
from metricmill.plans import events

MEASURES = ("likes", "views", "ctr", "num_days")
PAIR_BINS = 20


def filter_known_posts(feed: DataFrame) -> DataFrame:
    """Keep actions with a non-null ``post_id``."""
    return feed.filter(F.col("post_id").isNotNull())


def _sum_views_and_likes() -> list[Column]:
    return [F.sum("views").alias("views"), F.sum("likes").alias("likes")]


def aggregate_posts_by_day(feed: DataFrame) -> DataFrame:
    """Aggregate ``views``, ``likes`` and the ``first_action`` time per post and active day."""
    by_post_day = filter_known_posts(feed).groupBy("post_id", events.event_date())
    return by_post_day.agg(
        *events.count_views_and_likes(), F.min("event_time").alias("first_action")
    )


def build_post_metrics(feed: DataFrame) -> DataFrame:
    """Compute views, likes, click-through rate, active days and publication time per post.

    The feed has no publication event, so ``published_at`` uses the first action time as a proxy.
    """
    by_post = aggregate_posts_by_day(feed).groupBy("post_id")
    return by_post.agg(
        *_sum_views_and_likes(),
        F.count("*").alias("num_days"),
        F.min("first_action").alias("published_at"),
    ).select(
        "post_id",
        "views",
        "likes",
        events.click_through_rate(),
        "num_days",
        "published_at",
    )


def compute_post_ctr(feed: DataFrame) -> DataFrame:
    """Compute views, likes and ``ctr`` as in :func:`build_post_metrics`, without a daily rollup."""
    totals = (
        filter_known_posts(feed).groupBy("post_id").agg(*events.count_views_and_likes())
    )
    return totals.select("*", events.click_through_rate())


def get_publication_times(feed: DataFrame) -> DataFrame:
    """Compute ``published_at`` as in :func:`build_post_metrics`, without a daily rollup."""
    return (
        filter_known_posts(feed)
        .groupBy("post_id")
        .agg(F.min("event_time").alias("published_at"))
    )


def get_first_actions(feed: DataFrame) -> DataFrame:
    """Return each post's earliest action with its detail columns."""
    detail_cols = ("user_id", "action", "os", "source")
    actions = filter_known_posts(feed).select("post_id", "event_time", *detail_cols)
    return get_first_per_key(actions, ["post_id"], "event_time").select(
        "post_id",
        F.col("event_time").alias("published_at"),
        floor_time("event_time", HOUR).alias("published_hour"),
        *detail_cols,
    )


def aggregate_engagement_by_age(feed: DataFrame) -> DataFrame:
    """Aggregate posts, views, likes and click-through rate by whole days since publication."""
    age = elapsed_days(F.col("published_at"), F.col("event_time")).alias("age_days")
    actions = filter_known_posts(feed).select(
        "post_id", "user_id", "action", "event_time"
    )
    return (
        join_lookup(actions, get_publication_times(feed), ["post_id"])
        .groupBy("post_id", age)
        .agg(*events.count_views_and_likes())
        .groupBy("age_days")
        .agg(F.count("*").alias("posts"), *_sum_views_and_likes())
        .select("*", events.click_through_rate())
    )


def get_most_viewed_per_day(feed: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` most viewed posts, breaking ties by ascending ``post_id``."""
    viewed_posts = aggregate_posts_by_day(feed).filter(F.col("views") > 0)
    return get_top_n_per_group(
        viewed_posts, ["event_date"], [F.desc("views"), "post_id"], top_n
    ).select(
        "event_date", "place", "post_id", "views", "likes", events.click_through_rate()
    )


def summarize_measures(posts: DataFrame) -> DataFrame:
    """Compute summary statistics for each of the four post measures."""
    summary = describe(melt(posts, MEASURES), ["measure"], "value")
    return fill_missing_keys(summary, {"measure": MEASURES}, zero=["n"])


def compute_measure_pair_histograms(posts: DataFrame) -> DataFrame:
    """Compute a 2D histogram of posts for each pair of measures."""
    return compute_pairwise_histograms(posts, MEASURES, PAIR_BINS).withColumnRenamed(
        "frequency", "posts"
    )


def lifetime_histogram(posts: DataFrame) -> DataFrame:
    """Compute a histogram of active days per post with automatic binning."""
    return compute_histogram(posts, [], "num_days").withColumnRenamed(
        "frequency", "posts"
    )


def _build_reach_features() -> dict[str, Column]:
    return {"log_views": F.log1p("views"), "log_days": F.log("num_days")}


def fit_likes_model(posts: DataFrame) -> LinearModel:
    """Fit a log-log regression of a post's likes on its views and lifetime."""
    return fit_least_squares(posts, F.log1p("likes"), _build_reach_features())


def add_lift(posts: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``lift``, which is above 1 for a post with more likes than the model predicts."""
    return posts.withColumn(
        "lift", (F.col("likes") + 1) / F.exp(model.predict(_build_reach_features()))
    )
