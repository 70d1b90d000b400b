import numpy as np
import pytest

from metricmill.functions.dates import HOUR
from metricmill.plans.alerts.sql import build_segment_series_sql
from metricmill.plans.engagement import explore, hourly, queries, sql, study
from metricmill.plans.events import read_feed
from metricmill.sources.csv_files import CsvFormat, write_csv
from tests.brute_force import reference_stl
from tests.support import (
    assert_matches_sql,
    at,
    make_event,
    collect_sorted_rows,
    parametrize_sql_cases,
    fetch_sql_df,
    read_output_table,
    write_tables,
)


@parametrize_sql_cases(
    (queries.user_engagement, sql.USER_SCORES),
    (queries.engagement_histograms, sql.MEASURE_HISTOGRAMS),
    (queries.likes_views_qq, sql.QUANTILE_PAIRS),
    (queries.post_metric_summary, sql.POST_SUMMARY),
    (queries.post_metric_correlation, sql.POST_CORRELATION),
    (queries.post_pair_density, sql.POST_PAIRWISE_HISTOGRAMS),
    (queries.post_lifetime_histogram, sql.LIFETIME_HISTOGRAM),
    (queries.post_first_action, sql.FIRST_ACTIONS),
    (queries.post_ctr_by_age, sql.ENGAGEMENT_BY_AGE),
    (queries.top_posts_daily, sql.MOST_VIEWED_POSTS),
    (queries.activity_by_hour, sql.ACTIONS_BY_HOUR_OF_DAY),
    (queries.publishing_by_hour, sql.POSTS_BY_HOUR_OF_DAY),
    (queries.post_lifetime, sql.POST_TABLE),
    (queries.hourly_activity, sql.HOURLY_ACTIONS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


@parametrize_sql_cases(
    (explore.study_input, sql.STUDY_INPUT),
    (explore.first_day_views, sql.FIRST_DAY_VIEWS),
    (explore.user_action_counts, sql.USER_ACTION_COUNTS),
    (explore.publishing_by_every_hour, sql.POSTS_BY_HOUR_OF_DAY_ZERO_FILLED),
    (explore.user_summary, sql.USER_SUMMARY),
    (explore.user_action_table, sql.USER_ACTION_TABLE),
    (explore.user_correlation, sql.USER_CORRELATION),
    (explore.user_first_actions, sql.USER_FIRST_ACTIONS),
    (explore.earliest_posts, sql.EARLIEST_POSTS),
    (explore.hourly_publishing, sql.HOURLY_POSTS),
    (explore.week_heatmap, sql.WEEK_HEATMAP),
    (explore.post_scores, sql.POST_SCORES),
    (explore.user_score_histograms, sql.USER_SCORE_HISTOGRAMS),
    (explore.ctr_histogram, sql.CTR_HISTOGRAM),
    (explore.post_quantile_pairs, sql.POST_QUANTILE_PAIRS),
    (explore.user_pair_density, sql.USER_PAIRWISE_HISTOGRAMS),
    (explore.post_ctr, sql.POST_RATES),
)
def test_drill_down_matches_sql(spark, awkward_dir, query, expected):
    assert_matches_sql(query(spark, awkward_dir), expected, awkward_dir)


def test_z_score_bins_include_left_edge(frame):
    users = frame([(count, 3) for count in range(51)], "views long, likes long")
    bins = collect_sorted_rows(
        study.score_histograms(users), "measure", "bin", "frequency"
    )
    assert bins == [("z_views", index, 2 if index == 49 else 1) for index in range(50)]


def test_feed_study_writes_all_tables_from_csv(spark, awkward_dir, tmp_path, output):
    export_dir = str(tmp_path / "export")
    csv_format = CsvFormat(multiline=True)
    write_csv(read_feed(spark, awkward_dir).repartition(3), export_dir, csv_format)

    posts = study.run_feed_study(spark, export_dir, output.root, csv_format)

    assert_matches_sql(posts, sql.POST_TABLE, awkward_dir)
    for table, expected in {
        "users": sql.USER_SCORES,
        "quantile_pairs": sql.QUANTILE_PAIRS,
        "histograms": sql.MEASURE_HISTOGRAMS,
        "score_histograms": sql.USER_SCORE_HISTOGRAMS,
        "lifetime_histogram": sql.LIFETIME_HISTOGRAM,
        "post_summary": sql.POST_SUMMARY,
        "post_correlation": sql.POST_CORRELATION,
        "post_pairs": sql.POST_PAIRWISE_HISTOGRAMS,
        "activity_by_hour": sql.ACTIONS_BY_HOUR_OF_DAY,
        "publishing_by_hour": sql.POSTS_BY_HOUR_OF_DAY,
    }.items():
        assert_matches_sql(read_output_table(output, table), expected, awkward_dir)
    decomposition = queries.hourly_activity_decomposition(spark, awkward_dir)
    assert collect_sorted_rows(
        read_output_table(output, "hourly_decomposition")
    ) == collect_sorted_rows(decomposition)


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (queries.hourly_activity_decomposition, "actions"),
        (explore.publishing_decomposition, "posts"),
    ],
)
def test_decomposition_zero_fills_missing_hours(spark, tmp_path, query, count):
    counts = np.random.default_rng(1).poisson(1.5, 100)
    counts[[0, -1]] = 1
    hours = np.repeat(np.arange(100), counts).tolist()
    feed = [
        make_event(at("2024-03-08 00:30") + h * HOUR, None, post_id=i)
        for i, h in enumerate(hours)
    ]

    components = query(spark, write_tables(tmp_path, feed_actions=feed)).toPandas()

    components = components.sort_values("hour_start")
    trend, seasonal = reference_stl(counts)
    assert 0 in counts and components[count].tolist() == counts.tolist()
    np.testing.assert_allclose(components.trend, trend, atol=1e-9)
    np.testing.assert_allclose(
        components.residual, counts - trend - seasonal, atol=1e-9
    )


def test_segment_strengths_match_stored_components(spark, data_dir, output):
    strengths = queries.segment_activity_decomposition(
        spark, data_dir, output.root
    ).toPandas()

    keys = ["metric", "os", "source"]
    component_cols = ["trend", "seasonal", "residual"]
    stored_df = read_output_table(output, "segment_parts")
    assert_matches_sql(
        stored_df.drop(*component_cols),
        build_segment_series_sql(60, "hour_start"),
        data_dir,
    )
    components = stored_df.toPandas()
    np.testing.assert_allclose(
        components[component_cols].sum(axis=1), components.actions, atol=1e-9
    )
    expected = components.groupby(keys)[component_cols].std(ddof=0)
    np.testing.assert_allclose(
        strengths.sort_values(keys).filter(like="_std"), expected
    )


def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, sample_dir, output):
    forecast = queries.hourly_activity_forecast(
        spark, sample_dir, output.root
    ).toPandas()

    assert forecast.groupby("os").size().tolist() == [168, 168]
    assert np.isfinite(forecast.forecast).all() and (forecast.forecast >= 0).all()
    totals = fetch_sql_df(
        """SELECT count(action) FILTER (event_time >= '2024-03-07'),
                  count(action) FILTER (event_time < '2024-03-07')
           FROM feed_actions
           WHERE os IN ('iOS', 'Android') AND event_time >= '2024-02-29'
             AND event_time < '2024-03-14'""",
        sample_dir,
    )
    assert [forecast.actual.sum(), forecast.week_before.sum()] == totals.iloc[
        0
    ].tolist()
    errors = read_output_table(output, "forecast_errors").collect()
    assert len(errors) == 2
    assert all(row.forecast_error < 0.9 * row.week_before_error for row in errors)


def test_forecast_has_no_data_leakage(spark, data_dir):
    feed = read_feed(spark, data_dir)
    origin = queries.ONE_WEEK_AGO
    with_holdout, without_holdout = (
        collect_sorted_rows(
            hourly.forecast_week(df, origin), "os", "hour_start", "forecast"
        )
        for df in (feed, feed.where(f"event_time < '{origin}'"))
    )
    assert with_holdout == without_holdout


def test_forecast_is_zero_without_history(spark, empty_dir):
    forecast = queries.hourly_activity_forecast(spark, empty_dir)
    assert (
        collect_sorted_rows(forecast, "actual", "week_before", "forecast")
        == [(0, 0, 0)] * 336
    )


def test_lift_matches_exponentiated_ols_residual(spark, data_dir, output):
    result = queries.post_likes_regression(spark, data_dir, output.root).toPandas()

    posts = fetch_sql_df(sql.POST_TABLE, data_dir).sort_values("post_id")
    design = np.column_stack(
        [np.ones(len(posts)), np.log1p(posts.views), np.log(posts.num_days)]
    )
    coefficients = np.linalg.lstsq(design, np.log1p(posts.likes))[0]
    expected = (1 + posts.likes) / np.exp(design @ coefficients)
    np.testing.assert_allclose(result.sort_values("post_id").lift, expected)
    model = dict(
        collect_sorted_rows(
            read_output_table(output, "likes_model"), "term", "coefficient"
        )
    )
    assert [
        model[term] for term in ("intercept", "log_views", "log_days")
    ] == pytest.approx(coefficients)


def test_lift_is_one_for_single_post(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, feed_actions=[make_event("2024-01-01", action="like")]
    )
    assert queries.post_likes_regression(
        spark, input_dir
    ).first().lift == pytest.approx(1)


@pytest.mark.parametrize("launch", ["2023-01-01", "2024-02-01"])
def test_forecast_handles_outlier_timestamps_and_late_launch(
    spark, sample_dir, table, launch
):
    old_events = [
        make_event("2020-01-01", os="Web"),
        make_event("2020-01-01 03:00"),
        make_event("0001-01-01"),
    ]
    feed = read_feed(spark, sample_dir).where(
        f"os != 'Android' or event_time >= '{launch}'"
    )
    forecast = hourly.forecast_week(
        feed.union(table("feed_actions", old_events)), queries.ONE_WEEK_AGO
    )
    errors = hourly.forecast_errors(forecast).collect()
    assert all(row.forecast_error < row.week_before_error for row in errors)
