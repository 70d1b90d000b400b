"""Command-line interface with one subcommand per job, for schedulers and ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from metricmill.operators.bands import THREE_SIGMA, SigmaRule
from metricmill.plans.alerts.monitor import run_alert_check
from metricmill.plans.defaults import SEED
from metricmill.plans.engagement.study import run_feed_study
from metricmill.plans.events import read_feed, read_messages
from metricmill.plans.experiment.analysis import Design, run_price_experiment
from metricmill.plans.experiment.dataset import ARMS, OUTLIER_REVENUE_THRESHOLD
from metricmill.plans.experiment.quality import SplitCheck
from metricmill.plans.ingest import scheduled
from metricmill.plans.ingest.event_store import EVENT_TABLES
from metricmill.plans.ingest.extract import extract_events
from metricmill.plans.ingest.layouts import FEED, LAYOUTS
from metricmill.plans.ingest.lines import read_lines
from metricmill.plans.ingest.loading import load_export
from metricmill.plans.kpi.daily import NEW_USER_LOOKBACK_DAYS
from metricmill.plans.kpi.report import run_daily_report
from metricmill.plans.rfm.segmentation import run_segmentation
from metricmill.session import job_session
from metricmill.sources.csv_files import CsvFormat
from metricmill.sources.database import Database
from metricmill.sources.scratch import scratch_scope
from metricmill.sources.sinks import OutputFolder
from metricmill.sources.tables import read_table
from metricmill.streaming import queries as streaming

STREAMS = {
    "message-buckets": streaming.stream_message_buckets,
    "final-buckets": streaming.stream_bucket_counts,
    "alerts": streaming.stream_anomaly_alerts,
    "daily-users": streaming.stream_daily_active_users,
    "first-seen": streaming.stream_first_seen_users,
    "posts": streaming.stream_post_ctr,
    "revenue": streaming.stream_experiment_revenue,
}
LAYOUT_OF_DATASET = {
    dataset: layout for layout in LAYOUTS for dataset in layout.datasets
}


def _csv_format(separator: str, header: str | None, multiline: bool) -> CsvFormat:
    """Build a CSV format. ``header`` lists the file's columns as ``name`` or ``name=alias``."""
    columns = (entry.partition("=") for entry in header.split(",")) if header else ()
    return CsvFormat(
        separator, multiline, {name: alias or name for name, _, alias in columns}
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post yesterday's KPI report to the outbox."""
    feed = read_feed(spark, args.data)
    messages = read_messages(spark, args.data)
    run_daily_report(feed, messages, args.today, args.output, args.lookback_days)


def alert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the last complete 15-minute bucket of messages for anomalies."""
    run_alert_check(
        read_messages(spark, args.data),
        args.now,
        args.output,
        SigmaRule(args.periods, args.sigmas),
        always_notify=args.always_notify,
        count_silence=args.count_silence,
    )


def feed_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the engagement analysis on exported feed actions."""
    run_feed_study(
        spark, args.files, args.output, _csv_format(",", args.header, args.multiline)
    )


def segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run RFM customer segmentation on exported invoices."""
    run_segmentation(
        spark, args.files, args.output, _csv_format(",", args.header, args.multiline)
    )


def experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyse an exported A/A/B experiment."""
    users = dict(zip(ARMS, args.users, strict=True))
    transactions = dict(zip(ARMS, args.transactions, strict=True))
    regions = read_table(spark, args.data, "country_regions")
    headers = (args.user_header, args.transaction_header)
    formats = (_csv_format(";", header, args.multiline) for header in headers)
    config = Design(
        args.alpha, args.replicates, SplitCheck(args.split_size, args.split_tests)
    )
    outlier_limit = args.outlier_limit
    seed = args.seed
    run_price_experiment(
        spark,
        users,
        transactions,
        regions,
        seed,
        args.output,
        *formats,
        outlier_limit,
        config,
    )


@scratch_scope()
def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw export files and quarantine malformed lines; add feed rows to the stored feed."""
    lines = read_lines(spark, args.files, args.dataset, args.name_folders)
    layout = LAYOUT_OF_DATASET[args.dataset]
    output = OutputFolder(spark, args.output)
    if layout is FEED:
        scheduled.add_feed_exports(lines, output)
    else:
        load_export(lines, layout, output)


@scratch_scope()
def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add feed exports to the event store, recompute the affected days and post the report."""
    lines = read_lines(spark, args.files, FEED.name, args.name_folders)
    store = OutputFolder(spark, args.data)
    output = OutputFolder(spark, args.output)
    scheduled.run_export_report(lines, store, args.today, output, args.lookback_days)


def _run_database_job(
    job: Callable, spark: SparkSession, args: argparse.Namespace
) -> None:
    properties = json.loads(args.connection.read_text())
    database = Database(properties.pop("url"), properties)
    tables = dict(zip(EVENT_TABLES, args.tables, strict=True))
    job(
        database, args.now, OutputFolder(spark, args.output), args.lookback_days, tables
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the stored feed and messages from a database."""
    _run_database_job(extract_events, spark, args)


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract from a database, then post the report and any alerts."""
    _run_database_job(scheduled.run_database_monitoring, spark, args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a streaming table, either once or continuously."""
    STREAMS[args.table](spark, args.data, args.output, args.every)


def _add_csv_options(parser: argparse.ArgumentParser, *header_flags: str) -> None:
    parser.add_argument(
        "--multiline", action="store_true", help="fields may hold line breaks"
    )
    for flag in header_flags:
        parser.add_argument(
            flag, help="all titles in file order, such as 'Shop,Total=amount'"
        )


def _add_lookback_option(parser: argparse.ArgumentParser) -> None:
    help_text = "the history in which a new user must not have been seen"
    parser.add_argument(
        "--lookback-days", type=int, default=NEW_USER_LOOKBACK_DAYS, help=help_text
    )


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("files", nargs="+")
    help_text = "how many folders above a file belong to its name"
    parser.add_argument("--name-folders", type=int, default=0, help=help_text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metricmill", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(job: Callable, *, reads_tables: bool) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        if reads_tables:
            command.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        return command

    for job in (report, restate):
        command = add_command(job, reads_tables=True)
        command.add_argument("--today", type=date.fromisoformat, default=date.today())
        _add_lookback_option(command)
        if job is restate:
            _add_export_options(command)

    command = add_command(alert, reads_tables=True)
    command.add_argument("--now", type=datetime.fromisoformat, default=datetime.now())
    command.add_argument("--periods", type=int, default=THREE_SIGMA.periods)
    command.add_argument("--sigmas", type=float, default=THREE_SIGMA.sigmas)
    command.add_argument(
        "--always-notify", action="store_true", help="also post normal counts"
    )
    command.add_argument(
        "--count-silence", action="store_true", help="assess empty buckets as 0"
    )

    for job in (feed_study, segment):
        command = add_command(job, reads_tables=False)
        command.add_argument("files", nargs="+")
        _add_csv_options(command, "--header")

    command = add_command(experiment, reads_tables=True)
    command.add_argument("--users", nargs=len(ARMS), metavar=ARMS, required=True)
    command.add_argument("--transactions", nargs=len(ARMS), metavar=ARMS, required=True)
    command.add_argument("--seed", type=int, default=SEED)
    command.add_argument(
        "--outlier-limit", type=int, default=OUTLIER_REVENUE_THRESHOLD, help="in cents"
    )
    command.add_argument("--alpha", type=float, default=Design.alpha)
    command.add_argument("--replicates", type=int, default=Design.replicates)
    command.add_argument(
        "--split-size", type=int, default=SplitCheck.size, help="payers per side"
    )
    command.add_argument("--split-tests", type=int, default=SplitCheck.tests)
    _add_csv_options(command, "--user-header", "--transaction-header")

    for job in (extract, monitor):
        command = add_command(job, reads_tables=False)
        command.add_argument(
            "connection", type=Path, help="JSON file with JDBC url and properties"
        )
        command.add_argument(
            "--tables", nargs=2, metavar=EVENT_TABLES, default=EVENT_TABLES
        )
        command.add_argument(
            "--now", type=datetime.fromisoformat, default=datetime.now()
        )
        _add_lookback_option(command)

    command = add_command(load, reads_tables=False)
    command.add_argument("dataset", choices=LAYOUT_OF_DATASET)
    _add_export_options(command)

    command = add_command(stream, reads_tables=True)
    command.add_argument("table", choices=STREAMS)
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("metricmill").setLevel(logging.INFO)
    args.job(job_session(f"metricmill {args.job.__name__}"), args)
