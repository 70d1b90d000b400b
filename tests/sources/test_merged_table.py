from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from metricmill.sources import merged_table
from metricmill.sources.merged_table import MergedTable
from tests.support import collect_sorted_rows

SCHEMA = "key string, total long, label string"


@pytest.fixture
def ledger(output):
    merge_rules = {"total": "sum", "label": "newest"}
    return MergedTable(output, "ledger", StructType.fromDDL(SCHEMA), merge_rules)


def test_table_is_empty_before_first_batch(ledger):
    assert ledger.read().columns == [
        "key",
        "total",
        "label",
        "first_delivery",
        "last_delivery",
    ]
    assert ledger.read().isEmpty()


def test_upsert_inserts_and_updates_idempotently(ledger, frame):
    first_df = frame([("a", 1, "old"), (None, 5, "old")], SCHEMA)
    second_df = frame([("a", 2, "new"), ("b", 7, "new"), (None, 1, None)], SCHEMA)
    for batch_df, batch_id in [
        (first_df, 0),
        (second_df, 1),
        (second_df, 1),
        (first_df, 0),
    ]:
        ledger.upsert(batch_df, batch_id)
    assert collect_sorted_rows(ledger.read()) == [
        ("a", 3, "new", 0, 1),
        ("b", 7, "new", 1, 1),
        (None, 6, None, 0, 1),
    ]


def test_opens_table_by_name(ledger, frame, output):
    with pytest.raises(FileNotFoundError):
        MergedTable.open(output, "ledger")
    for batch_id in range(2):
        ledger.upsert(frame([("a", 2, str(batch_id))], SCHEMA), batch_id)
    assert collect_sorted_rows(MergedTable.open(output, "ledger").read()) == [
        ("a", 4, "1", 0, 1)
    ]


def test_upsert_rejects_gap_in_batch_ids(ledger, frame):
    with pytest.raises(ValueError, match="needs delivery 0"):
        ledger.upsert(frame([], SCHEMA), 1)


def test_uncommitted_batch_is_ignored_until_retried(ledger, frame):
    ledger.upsert(frame([("a", 1, "")], SCHEMA), 0)
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    uncommitted_writer = ledger.read().write.option(success_marker_option, False)
    uncommitted_writer.parquet(ledger.output.path("ledger/deliveries=1-1/attempt=0"))
    assert not ledger.holds(1)
    assert collect_sorted_rows(ledger.read(), "total") == [(1,)]

    ledger.upsert(frame([("a", 10, "")], SCHEMA), 1)
    assert collect_sorted_rows(ledger.read(), "total") == [(11,)]


def test_compaction_preserves_historical_snapshots(ledger, frame, monkeypatch):
    monkeypatch.setattr(merged_table, "FOLDERS_PER_MERGE", 2)
    for batch_id in range(6):
        ledger.upsert(frame([("a", 10**batch_id, str(batch_id))], SCHEMA), batch_id)

    assert collect_sorted_rows(ledger.read()) == [("a", 111_111, "5", 0, 5)]
    assert collect_sorted_rows(ledger.read(range(3))) == [("a", 111, "2", 0, 2)]
    active_dirs = {Path(file).parents[1].name for file in ledger.read().inputFiles()}
    assert active_dirs == {"deliveries=0-3", "deliveries=4-5"}
    superseded_ranges = {
        Path(path).parent.name.split("=")[1] for path in ledger.superseded()
    }
    assert superseded_ranges == {"0-0", "1-1", "2-2", "3-3", "0-1", "2-3"}
