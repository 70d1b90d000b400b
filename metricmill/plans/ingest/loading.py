"""Load text exports into typed tables and quarantine invalid lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.delimited import parse_field, split_fields
from metricmill.operators.joins import join_lookup
from metricmill.plans.ingest.layouts import ExportLayout
from metricmill.sources.scratch import materialize, scratch_scope
from metricmill.sources.sinks import OutputFolder

OK = "ok"
ACCEPTED, QUARANTINED = "accepted", "quarantined"
LINE_KEY_COLUMNS = ["dataset", "file_name", "line_no"]


def parse_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse the export's lines into typed columns and a ``status``, skipping the header.

    The status is ``bad_shape`` for malformed quoting or a wrong field count, ``bad_value`` for a
    field that cannot be parsed as its type, ``incomplete`` for an empty required field, and ``ok``
    otherwise. The typed columns are null unless the status is ``ok``.
    """
    field_names = layout.schema.names
    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(field_names)
    }
    has_bad_value = reduce(
        or_, ((raw_fields[name] != "") & F.col(name).isNull() for name in field_names)
    )
    is_incomplete = reduce(
        or_, (raw_fields[name] == "" for name in layout.needed_fields), F.lit(False)
    )
    status = (
        F.when(~F.array_size("_fields").eqNullSafe(len(field_names)), "bad_shape")
        .when(has_bad_value, "bad_value")
        .when(is_incomplete, "incomplete")
        .otherwise(OK)
    )

    def get_value_if_valid(name: str) -> Column:
        value = F.zeroifnull(name) if name in layout.zero_when_missing else F.col(name)
        return F.when(F.col("status") == OK, value)

    return (
        lines.filter(F.col("dataset").isin(layout.datasets) & (F.col("line_no") > 1))
        .withColumn("_fields", split_fields(F.col("line_text"), layout.separator))
        .withColumns(
            {f.name: parse_field(raw_fields[f.name], f.dataType) for f in layout.schema}
        )
        .withColumn("status", status)
        .withColumns({name: get_value_if_valid(name) for name in field_names})
        .drop("_fields")
    )


def _folders(layout: ExportLayout) -> dict[str, Column]:
    """Return the table's partition column expressions, keyed by column name."""
    partition_columns = {
        "outcome": F.when(F.col("status") == OK, ACCEPTED).otherwise(QUARANTINED)
    }
    if layout.arms:
        arm_cases = (
            F.when(F.col("dataset") == dataset, arm)
            for dataset, arm in layout.arms.items()
        )
        partition_columns["arm"] = F.coalesce(*arm_cases)
    if layout.dated_by:
        partition_columns["event_date"] = F.to_date(layout.dated_by)
    return partition_columns


@scratch_scope()
def load_export(
    lines: DataFrame, layout: ExportLayout, output: OutputFolder
) -> DataFrame:
    """Append the export's new lines to its target table and return the full table.

    A single pass writes two partitions under ``<layout.name>``: typed rows to ``outcome=accepted``
    and invalid lines, with their raw text and status, to ``outcome=quarantined``. Lines are keyed
    by file and line number and only new ones are appended, so the load is idempotent and a rerun
    after an interruption adds only the missing lines. If the text of a previously loaded line has
    changed, the load raises ``ValueError`` and writes nothing.
    """
    partition_columns = _folders(layout)

    def build_output_rows(new_lines: DataFrame) -> DataFrame:
        quarantined_text = F.when(F.col("status") != OK, F.col("line_text"))
        return parse_lines(new_lines, layout).withColumns(
            {"line_text": quarantined_text, **partition_columns}
        )

    lines = lines.withColumn("line_checksum", F.hash("line_text"))
    output_df = build_output_rows(lines)
    if output.find(f"{layout.name}/outcome=*"):
        incoming_lines = lines.filter(F.col("dataset").isin(layout.datasets))
        output_df = build_output_rows(
            _filter_new_lines(
                incoming_lines, output.read(layout.name, output_df.schema)
            )
        )
    if layout.dated_by:
        # Rebalance to avoid writing one file per task per day. This also splits skewed days.
        output_df = output_df.hint("rebalance", *partition_columns)
    return output.append(layout.name, output_df, *partition_columns)


def filter_to_matching_files(stored_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the stored rows whose ``file_name`` appears in ``lines``."""
    file_names = materialize(lines.select("file_name").distinct())
    # Exports are named sequentially, so this range filter lets the scan skip most earlier loads.
    min_name, max_name = file_names.agg(F.min("file_name"), F.max("file_name")).first()
    candidates = stored_df.filter(F.col("file_name").between(min_name, max_name))
    return join_lookup(candidates, file_names, ["file_name"], "left_semi")


def _filter_new_lines(lines: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the lines not yet loaded. Stored rows are shuffled only if their file name matches."""
    stored_checksum = F.col("line_checksum").alias("earlier_checksum")
    loaded_lines = filter_to_matching_files(stored_df, lines).select(
        *LINE_KEY_COLUMNS, stored_checksum
    )
    changed_lines = lines.join(loaded_lines, LINE_KEY_COLUMNS).filter(
        "line_checksum != earlier_checksum"
    )
    if line := changed_lines.select(LINE_KEY_COLUMNS).first():
        raise ValueError(
            f"line {line.line_no} of {line.file_name} is not the one loaded before"
        )
    return lines.join(loaded_lines, LINE_KEY_COLUMNS, "left_anti").select(lines.columns)


def read_accepted(layout: ExportLayout, output: OutputFolder) -> DataFrame:
    """Read the accepted rows of all loads, with any ``arm`` or ``event_date`` partition column."""
    partition_columns = [name for name in _folders(layout) if name != "outcome"]
    return _read_by_outcome(layout, output, ACCEPTED).select(
        *layout.schema.names, *partition_columns
    )


def read_quarantine(layout: ExportLayout, output: OutputFolder) -> DataFrame:
    """Read the quarantined lines with their file name, line number, raw text and ``reason``."""
    lines = _read_by_outcome(layout, output, QUARANTINED)
    return lines.select(*LINE_KEY_COLUMNS, "line_text", F.col("status").alias("reason"))


def _read_by_outcome(
    layout: ExportLayout, output: OutputFolder, outcome: str
) -> DataFrame:
    return output.spark.read.parquet(output.path(layout.name)).filter(
        F.col("outcome") == outcome
    )
