"""Views and likes per user, and how the two distributions compare."""

from pyspark.sql import DataFrame

from metricmill.operators.histograms import compute_qq_points
from metricmill.operators.summaries import standardize
from metricmill.plans import events

Z_SCORE_COLUMNS = {"z_views": "views", "z_likes": "likes"}


def count_user_actions(feed: DataFrame) -> DataFrame:
    """Count ``views`` and ``likes`` with a post ID per user, including users who have neither."""
    return (
        events.filter_known_users(feed)
        .groupBy("user_id")
        .agg(*events.count_views_and_likes("post_id"))
    )


def build_user_metrics(feed: DataFrame) -> DataFrame:
    """Add z-scores to :func:`count_user_actions` to put views and likes on the same scale."""
    return standardize(count_user_actions(feed), Z_SCORE_COLUMNS)


def quantile_pairs(user_counts: DataFrame) -> DataFrame:
    """Pair the k-th smallest view count with the k-th smallest like count and add z-scores."""
    return standardize(
        compute_qq_points(user_counts, ["views", "likes"]), Z_SCORE_COLUMNS
    )
