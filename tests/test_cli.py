import pytest

from metricmill.plans.ingest import layouts, loading
from metricmill.sources.csv_files import COMMA_DELIMITED, SEMICOLON_DELIMITED, write_csv
from metricmill.sources.merged_table import MergedTable
from metricmill.sources.tables import read_table
from tests.support import at, collect_sorted_rows, read_output_table


@pytest.fixture
def export(spark, sample_dir, tmp_path):
    def export_table(table_name: str, csv_format=SEMICOLON_DELIMITED) -> str:
        write_csv(
            read_table(spark, sample_dir, table_name),
            str(tmp_path / table_name),
            csv_format,
        )
        return str(tmp_path / table_name)

    return export_table


def test_loads_and_segments_invoice_files(spark, run, export, sample_dir, output):
    export_dir = export("invoices", COMMA_DELIMITED)
    run("load", "invoices", export_dir)
    run("segment", export_dir)
    expected_count = read_table(spark, sample_dir, "invoices").count()
    assert loading.read_accepted(layouts.INVOICES, output).count() == expected_count
    assert read_output_table(output, "coverage").first().row_count == expected_count


def test_feed_study_accepts_custom_header_mapping(run, tmp_path, output):
    csv_path = tmp_path / "actions.csv"
    csv_path.write_text(
        "user_id,city,post_id,action,time\n1,Oslo,5,view,2022-02-20 10:00:00\n"
    )
    run(
        "feed-study",
        str(csv_path),
        "--header",
        "user_id,city,post_id,action,time=event_time",
    )
    assert collect_sorted_rows(read_output_table(output, "posts")) == [
        (5, 1, 0, 0, 1, at("2022-02-20 10:00"))
    ]


def test_experiment_maps_input_files_to_arms_by_position(
    run, export, sample_dir, output
):
    user_paths, transaction_paths = (
        [export(f"{prefix}_{arm}") for arm in ("a1", "a2", "b")]
        for prefix in ("users", "transactions")
    )
    input_args = [
        "--data",
        sample_dir,
        "--users",
        *user_paths,
        "--transactions",
        *transaction_paths,
    ]
    options = "--outlier-limit 50000 --alpha 0.1 --replicates 1 --split-size 2 --split-tests 7"
    run("experiment", *input_args, *options.split())
    verdicts = read_output_table(output, "verdicts").collect()
    assert {row.alpha for row in verdicts} == {0.1, 0.05}
    # Variance cannot be estimated from a single replicate.
    assert {row.verdict for row in verdicts} == {"not_testable"}
    assert max(
        collect_sorted_rows(read_output_table(output, "payers"), "total_revenue")
    ) <= (50_000,)
    assert read_output_table(output, "split_check").first().tests == 7
    assert len(verdicts) == 6
    assert all(row.n_control > row.n_test > 0 for row in verdicts)


def test_stream_processes_available_data_and_exits(run, sample_dir, output):
    run("stream", "posts", "--data", sample_dir)
    assert MergedTable.open(output, "post_register").read().count() > 0
