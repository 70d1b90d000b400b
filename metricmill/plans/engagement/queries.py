"""Feed engagement queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metricmill.functions.dates import WEEK
from metricmill.operators.reshape import create_literal_df
from metricmill.operators.summaries import compute_correlation_matrix
from metricmill.plans.defaults import TODAY
from metricmill.plans.engagement import hourly, posts, study, users
from metricmill.plans.events import read_activity, read_feed
from metricmill.sources.scratch import materialize
from metricmill.sources.sinks import OutputFolder

ONE_WEEK_AGO = TODAY - WEEK


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views and likes per user, with their z-scores."""
    return users.build_user_metrics(read_feed(spark, data_dir))


def likes_views_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Q-Q plot points of views against likes per user."""
    return users.quantile_pairs(users.count_user_actions(read_feed(spark, data_dir)))


def post_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, likes, click-through rate, active days and publication time per post."""
    return posts.build_post_metrics(read_feed(spark, data_dir))


def engagement_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of views and likes per user and of click-through rate per post."""
    feed = read_feed(spark, data_dir)
    return study.compute_measure_histograms(
        users.count_user_actions(feed), posts.compute_post_ctr(feed)
    )


def post_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the four post measures."""
    return posts.summarize_measures(post_lifetime(spark, data_dir))


def post_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the four post measures."""
    return compute_correlation_matrix(post_lifetime(spark, data_dir), posts.MEASURES)


def post_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of each pair of post measures as a 2D histogram."""
    return posts.compute_measure_pair_histograms(post_lifetime(spark, data_dir))


def post_lifetime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of active days per post."""
    return posts.lifetime_histogram(post_lifetime(spark, data_dir))


def post_first_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's earliest action."""
    return posts.get_first_actions(read_feed(spark, data_dir))


def post_ctr_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, likes and click-through rate by post age in days."""
    return posts.aggregate_engagement_by_age(read_feed(spark, data_dir))


def top_posts_daily(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the most viewed posts of each day."""
    return posts.get_most_viewed_per_day(read_feed(spark, data_dir), places)


def post_likes_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each post's lift over predicted likes; write the coefficients to ``likes_model``."""
    post_metrics = materialize(
        post_lifetime(spark, data_dir).drop("ctr", "published_at")
    )
    model = posts.fit_likes_model(post_metrics)
    terms = {"intercept": model.intercept, **model.slopes}
    coefficients = create_literal_df(
        spark,
        [(term, coefficient, model.r_squared) for term, coefficient in terms.items()],
        "term string, coefficient double, r_squared double",
    )
    OutputFolder.at(spark, output_dir).write("likes_model", coefficients)
    return posts.add_lift(post_metrics, model)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed actions per hourly bucket."""
    return hourly.count_actions_per_hour(read_feed(spark, data_dir))


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of feed actions by hour of day."""
    return hourly.aggregate_by_hour_of_day(hourly_activity(spark, data_dir), "actions")


def publishing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of new posts by hour of day."""
    publication_times = posts.get_publication_times(read_feed(spark, data_dir))
    return hourly.aggregate_by_hour_of_day(
        hourly.count_posts_per_hour(publication_times), "posts"
    )


def hourly_activity_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose hourly feed actions into trend, daily seasonality and residual."""
    return hourly.decompose_activity(hourly_activity(spark, data_dir))


def segment_activity_decomposition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute trend and seasonal strength per segment; write components to ``segment_parts``."""
    components = hourly.segment_parts(read_activity(spark, data_dir))
    return hourly.compute_component_strengths(
        OutputFolder.at(spark, output_dir).write("segment_parts", components)
    )


def hourly_activity_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    origin: date = ONE_WEEK_AGO,
) -> DataFrame:
    """Forecast a week of hourly actions per platform; write ``forecast`` and ``forecast_errors``."""
    output = OutputFolder.at(spark, output_dir)
    forecast = output.write(
        "forecast", hourly.forecast_week(read_feed(spark, data_dir), origin)
    )
    output.write("forecast_errors", hourly.forecast_errors(forecast))
    return forecast
