"""Exploratory queries for the feed study: intermediate results and related analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.dates import HOUR
from metricmill.operators.histograms import (
    compute_histogram,
    compute_pairwise_histograms,
    compute_qq_points,
)
from metricmill.operators.ranking import get_first_per_key
from metricmill.operators.reshape import melt
from metricmill.operators.series import fill_gaps
from metricmill.operators.stl import decompose
from metricmill.operators.summaries import (
    compute_correlation_matrix,
    describe,
    standardize,
)
from metricmill.plans import events
from metricmill.plans.engagement import hourly, posts, study, users
from metricmill.plans.engagement.queries import hourly_activity, user_engagement
from metricmill.plans.events import read_feed
from metricmill.sources.scratch import materialize

USER_MEASURES = ("views", "likes")


def study_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed actions, selecting only the columns that the study uses."""
    return read_feed(spark, data_dir).select(*study.INPUT_COLUMNS)


def user_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions with a post ID per user and action type, including types the study ignores."""
    actions = read_feed(spark, data_dir).dropna(subset=["user_id", "action"])
    return actions.groupBy("user_id", "action").agg(F.count("post_id").alias("actions"))


def user_action_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's action counts into ``like`` and ``view`` columns, null where missing."""
    by_user = user_action_counts(spark, data_dir).groupBy("user_id")
    return by_user.pivot("action", [events.LIKE, events.VIEW]).sum("actions")


def user_first_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest action, including its post ID and action type."""
    return get_first_per_key(
        events.filter_known_users(study_input(spark, data_dir)),
        ["user_id"],
        "event_time",
    )


def _load_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.count_user_actions(read_feed(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of views and likes per user."""
    return describe(
        melt(_load_user_counts(spark, data_dir), USER_MEASURES), ["measure"], "value"
    )


def user_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of views and likes per user."""
    return compute_correlation_matrix(_load_user_counts(spark, data_dir), USER_MEASURES)


def user_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of users by views and likes."""
    return compute_pairwise_histograms(
        _load_user_counts(spark, data_dir), USER_MEASURES, posts.PAIR_BINS
    )


def user_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the users' standardized views and likes."""
    return study.score_histograms(user_engagement(spark, data_dir))


def post_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, likes and click-through rate per post."""
    return posts.compute_post_ctr(read_feed(spark, data_dir))


def post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each post's views and click-through rate."""
    return standardize(post_ctr(spark, data_dir), {"z_views": "views", "z_ctr": "ctr"})


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of post click-through rates with automatic binning."""
    return compute_histogram(post_ctr(spark, data_dir), [], "ctr")


def post_quantile_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Q-Q plot points of views against likes per post."""
    return compute_qq_points(post_ctr(spark, data_dir), ["views", "likes"])


def first_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's views on its publication date, with its total views and active days."""
    daily_metrics = materialize(
        posts.aggregate_posts_by_day(read_feed(spark, data_dir))
    )
    daily_views = daily_metrics.select("post_id", "event_date", "views")
    totals = daily_metrics.groupBy("post_id").agg(
        F.sum("views").alias("total_views"), F.count("*").alias("num_days")
    )
    return get_first_per_key(daily_views, ["post_id"], "event_date").join(
        totals, "post_id"
    )


def earliest_posts(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the earliest posts in the data; they may predate their first recorded action."""
    publication_times = posts.get_publication_times(read_feed(spark, data_dir))
    return publication_times.orderBy("published_at", "post_id").limit(count)


def hourly_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new posts per hourly bucket."""
    return hourly.count_posts_per_hour(
        posts.get_publication_times(read_feed(spark, data_dir))
    )


def publishing_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly new post counts into trend, daily seasonality and residual."""
    series = fill_gaps(hourly_publishing(spark, data_dir), "hour_start", HOUR)
    return decompose(series, [], "hour_start", "posts")


def week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actions by weekday (Monday = 0) and hour of day."""
    weekday = F.weekday("hour_start").alias("weekday")
    hour = F.hour("hour_start").alias("hour")
    by_weekday_hour = hourly_activity(spark, data_dir).groupBy(weekday, hour)
    return by_weekday_hour.agg(F.sum("actions").alias("actions"))


def publishing_by_every_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average new posts by hour of day, zero-filling gaps to avoid inflating overnight means."""
    return hourly.aggregate_by_hour_of_day(
        hourly_publishing(spark, data_dir), "posts", count_silence=True
    )
