from decimal import Decimal

import numpy as np
import pytest

from metricmill.plans.rfm import clusters, explore, queries, scoring, segmentation, sql
from metricmill.sources.csv_files import CsvFormat, write_csv
from metricmill.sources.tables import read_table
from tests.brute_force import (
    best_kmeans_inertia,
    assign_nearest_centroid,
    within_cluster_sum_of_squares,
)
from tests.crashes import SimulatedCrash, inject_crash_before_write
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    parametrize_sql_cases,
    read_output_table,
)


@parametrize_sql_cases(
    (queries.invoice_period_check, sql.INVOICE_COVERAGE),
    (queries.rfm_quartile_cuts, sql.QUARTILE_CUTS),
    (queries.rfm_crosstab, sql.SCORE_CROSSTAB),
    (queries.rfm_median_heatmap, sql.SPEND_HEATMAP),
    (queries.rfm_class_sizes, sql.CLASS_SIZES),
    (queries.rfm_incremental_refresh, sql.REFRESHED_SEGMENTS),
    (queries.rfm_monthly_migration, sql.CLASS_MIGRATION),
    (queries.rfm_by_market_segment, sql.MARKET_SEGMENT_CLASSES),
    (queries.rfm_table, sql.CUSTOMER_MEASURES),
    (queries.rfm_segments, sql.SEGMENTS),
)
def test_query_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


@parametrize_sql_cases(
    (explore.customer_sheet, sql.CUSTOMER_SHEET),
    (explore.whole_measures, sql.INTEGER_MEASURES),
    (explore.spend_shares, sql.SPEND_SHARES),
    (explore.invoice_extremes, sql.INVOICE_EXTREMES),
    (explore.measure_tails, sql.MEASURE_TAILS),
    (explore.last_purchase_summary, sql.LAST_PURCHASE_SUMMARY),
    (explore.spend_crosstab, sql.SPEND_CROSSTAB),
    (explore.spend_by_value_scores, sql.SPEND_BY_VALUE_SCORES),
    (explore.customer_grain, sql.CUSTOMER_GRAIN),
    (explore.customers_by_spend, sql.CUSTOMERS_BY_SPEND),
    (explore.customer_tenure, sql.CUSTOMER_TENURE),
    (explore.class_codes, sql.CLASS_CODES),
    (explore.recency_scores, sql.RECENCY_SCORES),
    (explore.value_scores, sql.VALUE_SCORES),
    (explore.purchase_totals, sql.PURCHASE_TOTALS),
)
def test_drill_down_matches_reference_sql(spark, awkward_dir, query, expected):
    assert_matches_sql(query(spark, awkward_dir), expected, awkward_dir)


def test_segments_match_hand_computed_values(table):
    invoice_lines = [
        ("A", "30 01:00", 100),
        ("A", "10 00:00", 200),
        ("A", "10 00:00", 50),
        ("B", "29 23:00", 80),
        ("C", "20 01:00", 30),
        ("C", "15 00:00", -40),
        ("D", "01 01:00", 500),
    ]
    rows = [
        ("i", code, at(f"2020-09-{time}"), Decimal(amount))
        for code, time, amount in invoice_lines
    ]
    segments_df = scoring.segment(
        scoring.compute_customer_measures(table("invoices", rows))
    )
    assert collect_sorted_rows(
        segments_df, "customer_code", *scoring.MEASURES, "rfm_class"
    ) == [
        ("A", 0, 3, 350, "112"),
        ("B", 0, 1, 80, "143"),
        ("C", 10, 2, -10, "324"),
        ("D", 29, 1, 500, "441"),
    ]


def test_customers_by_spend_sorts_descending(spark, sample_dir):
    spend = [
        row.monetary for row in explore.customers_by_spend(spark, sample_dir).collect()
    ]
    assert spend == sorted(spend, reverse=True)


@pytest.fixture
def run_job(spark, awkward_dir, tmp_path, output):
    export_dir = str(tmp_path / "export")
    csv_format = CsvFormat(multiline=True)
    write_csv(
        read_table(spark, awkward_dir, "invoices").repartition(3),
        export_dir,
        csv_format,
    )
    return lambda: segmentation.run_segmentation(
        spark, export_dir, output.root, csv_format
    )


def test_job_writes_all_output_tables_from_csv(run_job, awkward_dir, output):
    assert_matches_sql(run_job(), sql.SEGMENTS, awkward_dir)
    for table_name, expected in {
        "coverage": sql.INVOICE_COVERAGE,
        "cuts": sql.QUARTILE_CUTS,
        "score_crosstab": sql.SCORE_CROSSTAB,
        "spend_heatmap": sql.SPEND_HEATMAP,
        "class_sizes": sql.CLASS_SIZES,
    }.items():
        assert_matches_sql(read_output_table(output, table_name), expected, awkward_dir)


def test_job_rejects_duplicate_customers(run_job, output, monkeypatch):
    with_recency = scoring.with_recency
    monkeypatch.setattr(
        scoring, "with_recency", lambda df: with_recency(df).union(with_recency(df))
    )
    with pytest.raises(ValueError, match="one row per customer"):
        run_job()
    assert not output.find("segments")


def test_incremental_refresh_resumes_after_crash_and_skips_committed_batches(
    spark, awkward_dir, empty_dir, output, monkeypatch
):
    inject_crash_before_write(monkeypatch, "customer_totals", delivery=1)
    with pytest.raises(SimulatedCrash):
        queries.rfm_incremental_refresh(spark, awkward_dir, output.root)
    queries.rfm_incremental_refresh(spark, awkward_dir, output.root)
    rerun_df = queries.rfm_incremental_refresh(spark, empty_dir, output.root)
    assert_matches_sql(rerun_df, sql.REFRESHED_SEGMENTS, awkward_dir)


def test_approximate_quartiles_are_within_tolerance_and_used_for_scoring(
    spark, data_dir, output
):
    segments_df = queries.approx_rfm_segments(spark, data_dir, output.root)

    measures_df = segments_df.select("customer_code", *scoring.MEASURES)
    assert_matches_sql(measures_df, sql.CUSTOMER_MEASURES, data_dir)
    customers_pdf = segments_df.toPandas()
    for measure, n, *cutoffs in read_output_table(output, "cuts").collect():
        values = customers_pdf[measure].astype(float)
        for quantile, cutoff in zip((0.25, 0.5, 0.75), cutoffs, strict=True):
            assert (values < cutoff).sum() <= (quantile + 0.001) * n + 1
            assert (values <= cutoff).sum() >= (quantile - 0.001) * n - 1
        quartile_index = sum(values > cutoff for cutoff in cutoffs)
        scores = customers_pdf[f"{measure[0]}_score"]
        assert (
            scores
            == (1 + quartile_index if measure == "recency" else 4 - quartile_index)
        ).all()


def test_clusters_have_low_inertia_and_are_numbered_by_spend(spark, data_dir):
    customers_pdf = queries.rfm_customer_clusters(spark, data_dir).toPandas()

    log_spend = np.log1p(customers_pdf.monetary.astype(float).clip(lower=0))
    features = np.column_stack(
        [customers_pdf.recency, np.log(customers_pdf.frequency), log_spend]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers_pdf.cluster_no.to_numpy()
    assert set(labels) == {1, 2, 3, 4}
    assert log_spend.groupby(labels).mean().is_monotonic_decreasing
    assert within_cluster_sum_of_squares(scaled, labels) <= 1.02 * best_kmeans_inertia(
        scaled, 4
    )
    assert np.mean(assign_nearest_centroid(scaled, labels) == labels) >= 0.99


def test_saved_model_assigns_same_clusters_as_rerun(spark, sample_dir, output):
    queries.rfm_customer_clusters(spark, sample_dir, output.root)
    subset_df = queries.rfm_table(spark, sample_dir).where("frequency > 3")
    assigned_df = clusters.assign_clusters(
        subset_df, read_output_table(output, "customer_groups")
    )
    rerun_df = queries.rfm_customer_clusters(spark, sample_dir)
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(
        rerun_df.where("frequency > 3")
    )
