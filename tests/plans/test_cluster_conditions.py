"""Tests that simulate cluster-only conditions on small tables."""

import pytest

from metricmill.operators import fanout, joins, quantiles
from metricmill.plans.engagement import queries as engagement
from metricmill.plans.engagement import sql as engagement_sql
from metricmill.plans.experiment import queries as experiment
from metricmill.plans.experiment import sql as experiment_sql
from metricmill.plans.ingest import queries as ingest
from metricmill.plans.ingest import sql as ingest_sql
from metricmill.plans.rfm import queries as rfm
from metricmill.plans.rfm import sql as rfm_sql
from metricmill.streaming import queries as streaming
from metricmill.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, parametrize_sql_cases

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def everything_is_large(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(quantiles, "VALUES_HELD", 5)
    monkeypatch.setattr(quantiles, "VALUES_PER_RUN", 7)
    monkeypatch.setattr(fanout, "COPIES_PER_CHUNK", 3)


@pytest.mark.usefixtures("everything_is_large")
@parametrize_sql_cases(
    (engagement.post_ctr_by_age, engagement_sql.ENGAGEMENT_BY_AGE),
    (experiment.experiment_transactions, experiment_sql.CLEAN_TRANSACTIONS),
    (experiment.revenue_outlier_review, experiment_sql.OUTLIER_PAYMENTS),
    (experiment.subscription_revenue_histogram, experiment_sql.SUBSCRIPTION_HISTOGRAM),
    (ingest.csv_type_inference, ingest_sql.INFERRED_COLUMN_TYPES),
    (rfm.invoice_period_check, rfm_sql.INVOICE_COVERAGE),
    (rfm.rfm_by_market_segment, rfm_sql.MARKET_SEGMENT_CLASSES),
    (streaming.stream_experiment_revenue, streaming_sql.ARM_REVENUE),
)
def test_large_table_code_paths_match_sql(spark, awkward_dir, query, expected):
    assert_matches_sql(query(spark, awkward_dir), expected, awkward_dir)


@pytest.mark.parametrize("query", [experiment.arppu_bootstrap_test])
def test_random_results_are_reproducible_after_executor_loss(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    expected = sorted(result.collect())

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert sorted(result.collect()) == expected
