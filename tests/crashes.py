"""Fault injection helpers that crash a job at a chosen point."""

import pytest
from pyspark.sql import DataFrame

from metricmill.sources.merged_table import MergedTable


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def inject_crash_before_write(
    monkeypatch: pytest.MonkeyPatch, table_name: str, delivery: int
) -> None:
    """Make the next upsert of batch ``delivery`` into ``table_name`` fail once."""
    original_upsert = MergedTable.upsert

    def failing_upsert(self: MergedTable, df: DataFrame, batch_id: int) -> None:
        if (self.name, batch_id) == (table_name, delivery):
            monkeypatch.setattr(MergedTable, "upsert", original_upsert)
            raise SimulatedCrash
        original_upsert(self, df, batch_id)

    monkeypatch.setattr(MergedTable, "upsert", failing_upsert)
