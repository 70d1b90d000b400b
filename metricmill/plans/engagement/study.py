"""The feed study job: reads exported actions and writes all result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import population_std
from metricmill.operators.histograms import compute_histogram
from metricmill.operators.reshape import melt, union_by_name
from metricmill.operators.summaries import compute_correlation_matrix
from metricmill.plans.engagement import hourly, posts, users
from metricmill.sources.csv_files import COMMA_DELIMITED, CsvFormat, Paths, read_csv
from metricmill.sources.schemas import FEED_ACTIONS
from metricmill.sources.scratch import scratch_scope
from metricmill.sources.sinks import OutputFolder

INPUT_COLUMNS = ("user_id", "post_id", "action", "event_time")
# Histogram bin counts. Likes per user have low cardinality, so they use fewer bins.
BINS = 50
LIKE_BINS = 22


def compute_measure_histograms(
    user_metrics: DataFrame, post_metrics: DataFrame
) -> DataFrame:
    """Compute histograms of views per user, likes per user and click-through rate per post."""
    per_user = user_metrics.withColumnsRenamed(
        {"views": "user_views", "likes": "user_likes"}
    )
    per_post = post_metrics.withColumnRenamed("ctr", "post_ctr")
    values = union_by_name(
        [melt(per_user, ["user_views", "user_likes"]), melt(per_post, ["post_ctr"])]
    )
    bins = F.when(F.col("measure") == "user_likes", LIKE_BINS).otherwise(BINS)
    return compute_histogram(values, ["measure"], "value", bins)


def score_histograms(user_metrics: DataFrame) -> DataFrame:
    """Compute histograms of the users' standardized views and likes.

    The raw counts are binned first, then the bin edges are standardized. Counts often lie exactly
    on an edge, where floating-point error in their z-score would otherwise determine the bin.
    """
    counts = melt(user_metrics, list(users.Z_SCORE_COLUMNS.values()))
    stats = counts.groupBy("measure").agg(
        F.avg("value").alias("mean"), population_std("value").alias("std")
    )
    edges = {
        edge: (F.col(edge) - F.col("mean")) / F.col("std")
        for edge in ("bin_low", "bin_high")
    }
    return (
        compute_histogram(counts, ["measure"], "value", BINS)
        .join(stats.filter(F.col("std") > 0), "measure")
        .withColumns({"measure": F.concat(F.lit("z_"), "measure"), **edges})
        .drop("mean", "std")
    )


def run_feed_study(
    spark: SparkSession,
    action_files: Paths,
    output_dir: str | None,
    csv_format: CsvFormat = COMMA_DELIMITED,
) -> DataFrame:
    """Run the feed study on CSV files of actions; see :func:`study_feed`.

    The files are parsed once, and the four columns that the study uses are written to ``actions``.
    """
    output = OutputFolder.at(spark, output_dir)
    actions = read_csv(spark, action_files, FEED_ACTIONS, csv_format).select(
        *INPUT_COLUMNS
    )
    return study_feed(output.write("actions", actions), output)


@scratch_scope()
def study_feed(feed: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the study's result tables and return the post metrics.

    Only the user, post and hour rollups scan the actions. All other tables are derived from them.
    """
    rollups = output.write_all(
        {
            "users": lambda: users.build_user_metrics(feed),
            "posts": lambda: posts.build_post_metrics(feed),
            "hours": lambda: hourly.count_actions_per_hour(feed),
        }
    )
    by_user = rollups["users"]
    by_post = rollups["posts"]
    by_hour = rollups["hours"]
    new_posts = hourly.count_posts_per_hour(by_post)
    output.write_all(
        {
            "quantile_pairs": lambda: users.quantile_pairs(by_user),
            "histograms": lambda: compute_measure_histograms(by_user, by_post),
            "score_histograms": lambda: score_histograms(by_user),
            "lifetime_histogram": lambda: posts.lifetime_histogram(by_post),
            "hourly_decomposition": lambda: hourly.decompose_activity(by_hour),
            "post_summary": lambda: posts.summarize_measures(by_post),
            "post_correlation": lambda: compute_correlation_matrix(
                by_post, posts.MEASURES
            ),
            "post_pairs": lambda: posts.compute_measure_pair_histograms(by_post),
            "activity_by_hour": lambda: hourly.aggregate_by_hour_of_day(
                by_hour, "actions"
            ),
            "publishing_by_hour": lambda: hourly.aggregate_by_hour_of_day(
                new_posts, "posts"
            ),
        }
    )
    return by_post
