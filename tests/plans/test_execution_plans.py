"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from metricmill.functions.dates import HOUR
from metricmill.operators.ranking import add_row_number
from metricmill.operators.series import fill_gaps
from metricmill.plans import events
from metricmill.plans.alerts import queries as alerts
from metricmill.plans.engagement import queries as engagement
from metricmill.plans.experiment import explore as experiment_explore
from metricmill.plans.experiment import queries as experiment
from metricmill.plans.kpi import queries as kpi
from metricmill.plans.rfm import queries as rfm
from tests.support import at, get_executed_plan, collect_sorted_rows


def get_final_plan(df) -> str:
    return get_executed_plan(df).rsplit("== Initial Plan ==", 1)[0]


@pytest.fixture(autouse=True)
def full_scan_descriptions(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_feed_metric_scan_prunes_columns_and_pushes_down_date_filter(spark, sample_dir):
    (scan,) = re.findall(
        r"FileScan.*", get_final_plan(kpi.feed_daily(spark, sample_dir))
    )
    assert (
        "ReadSchema: struct<user_id:bigint,action:string,event_time:timestamp_ntz>"
        in scan
    )
    assert "GreaterThanOrEqual(event_time,2024-03-06T00:00)" in scan


def test_date_partitioned_tables_use_partition_pruning(spark, sample_dir, tmp_path):
    for name, read in (("feed", events.read_feed), ("message", events.read_messages)):
        recent = events.add_event_date(read(spark, sample_dir)).filter(
            "event_date > '2024-03-01'"
        )
        recent.write.partitionBy("event_date").parquet(
            f"{tmp_path}/{name}_actions.parquet"
        )

    for query in (kpi.dau_by_platform, alerts.message_buckets):
        result = query(spark, str(tmp_path))
        scans = re.findall(r"PartitionFilters: \[(.*?)\]", get_final_plan(result))
        assert scans and all(
            re.search(r"event_date#\d+ >= 2024-03", scan) for scan in scans
        )
        assert collect_sorted_rows(result) == collect_sorted_rows(
            query(spark, sample_dir)
        )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (kpi.dau_by_platform, 2),
        (alerts.alert_history_replay, 2),
        (alerts.post_view_anomalies, 2),
        (engagement.post_lifetime, 2),
        (engagement.post_first_action, 1),
        (experiment.experiment_users, 0),
    ],
)
def test_events_are_partially_aggregated_before_shuffle(
    spark, sample_dir, query, shuffles
):
    plan = get_final_plan(query(spark, sample_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == shuffles
    assert not shuffle_inputs or "partial_" in shuffle_inputs[-1]


def test_daily_top_posts_apply_group_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(engagement.top_posts_daily(spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [rfm.rfm_segments, engagement.user_engagement, experiment.log_revenue_ttest],
)
def test_scores_and_ttests_avoid_cross_joins_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(query(spark, sample_dir))
    )


def test_bootstrap_blocks_are_repartitioned_right_before_resampling(spark, sample_dir):
    plan = get_final_plan(experiment.arppu_bootstrap_test(spark, sample_dir))
    upstream_match = re.search(
        r"ArrowEvalPython.*?(Exchange \w+|Join)", plan, re.DOTALL
    )
    assert upstream_match[1] == "Exchange RoundRobinPartitioning"


def test_gap_filled_series_span_multiple_partitions(spark, sample_dir):
    series = events.build_segment_series(
        events.read_activity(spark, sample_dir), "hour_start", HOUR
    )
    assert len(set(series.select(F.spark_partition_id()).collect())) > 1


def test_fill_gaps_splits_long_time_range_across_tasks(frame):
    counts = frame(
        [(at("2000-01-01"), 1), (at("2024-01-01"), 2)], "hour timestamp_ntz, n long"
    )
    filled = fill_gaps(counts, "hour", HOUR).withColumn("task", F.spark_partition_id())
    hours, total, tasks = filled.agg(
        F.count("*"), F.sum("n"), F.count_distinct("task")
    ).first()
    assert (hours, total) == (8766 * 24 + 1, 3) and tasks > 1


def test_single_sample_applies_group_limit_before_its_only_shuffle(spark, sample_dir):
    plan = get_final_plan(experiment_explore.audit_sample(spark, sample_dir))
    (shuffle_input,) = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert "WindowGroupLimit" in shuffle_input


def test_normal_scores_avoid_jvm_reflection(spark, sample_dir):
    assert "erfInv" not in get_final_plan(
        experiment.payer_normality_test(spark, sample_dir)
    )


@pytest.mark.usefixtures("many_partitions")
def test_sort_can_use_all_shuffle_partitions(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, 24)
    try:
        numbered = add_row_number(spark.range(1000), [], ["id"])
    finally:
        spark.conf.set(config_key, original_value)
    assert len(numbered.inputFiles()) > 24
