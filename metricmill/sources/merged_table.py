"""Merge-on-read upserts on plain Parquet: batches are appended, then merged by key at read time.

Parquet cannot update rows in place, and rewriting a large table for every batch does not scale.
Instead, each batch is written to a new directory, and reads aggregate the directories by key. A
directory is committed once Spark writes its ``_SUCCESS`` marker. This makes upserts atomic and
idempotent, so retries and accidental replays are safe.

To limit the number of directories read, every eight batches are compacted into an additional
directory, every eight of those are compacted again, and so on. This module never overwrites or
deletes data; :meth:`MergedTable.superseded` lists the directories that are safe to clean up.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from metricmill.sources.sinks import OutputFolder

FOLDERS_PER_MERGE = 8

# Aggregations for combining a key's values across batches.
MERGE_RULES: dict[str, Callable[[str], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "any": F.bool_or,
    "newest": lambda column: F.max_by(column, "last_delivery"),
    "union": lambda column: F.array_distinct(F.flatten(F.collect_list(column))),
}
_AUDIT_MERGE_RULES = {"first_delivery": "min", "last_delivery": "max"}


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, loaded in batches (deliveries) numbered from 0.

    ``merges`` maps columns to rules in ``MERGE_RULES``; the other columns form the key. The audit
    columns ``first_delivery`` and ``last_delivery`` record each key's first and last batch ID.
    """

    output: OutputFolder
    name: str
    schema: StructType
    merges: Mapping[str, str]

    @classmethod
    def open(cls, output: OutputFolder, name: str) -> "MergedTable":
        """Open a table using its stored schema and merge rules. Safe while a job is writing to it."""
        folders = _list_committed_dirs(output, name)
        if not folders:
            raise FileNotFoundError(f"{output.path(name)} holds no delivery yet")
        stored_schema = output.spark.read.parquet(next(iter(folders.values()))).schema
        fields = [
            field for field in stored_schema if field.name not in _AUDIT_MERGE_RULES
        ]
        merge_rules = {
            f.name: f.metadata["merge"] for f in fields if "merge" in f.metadata
        }
        return cls(output, name, StructType(fields), merge_rules)

    @property
    def keys(self) -> list[str]:
        return [column for column in self.schema.names if column not in self.merges]

    def holds(self, delivery: int) -> bool:
        return any(delivery in batch_range for batch_range in self._folders())

    def upsert(self, rows: DataFrame, delivery: int) -> None:
        """Upsert rows with unique keys. Does nothing if the batch is already committed."""
        next_batch_id = count_committed_batches(self.output, self.name)
        if delivery < next_batch_id:
            return
        if delivery > next_batch_id:
            raise ValueError(
                f"{self.name} needs delivery {next_batch_id} before delivery {delivery}"
            )
        audit_columns = dict.fromkeys(_AUDIT_MERGE_RULES, F.lit(delivery))
        self._write(rows.withColumns(audit_columns), range(delivery, delivery + 1))
        compaction_size = FOLDERS_PER_MERGE
        while (delivery + 1) % compaction_size == 0:
            batch_range = range(delivery + 1 - compaction_size, delivery + 1)
            self._write(self.read(batch_range), batch_range)
            compaction_size *= FOLDERS_PER_MERGE

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read the whole table or a range of batches, merged by key."""
        folders = self._fewest_folders(batch_ids)
        if len(folders) < 2:
            return self._scan(folders)
        rules = {**self.merges, **_AUDIT_MERGE_RULES}
        agg_exprs = [
            MERGE_RULES[rule](column).alias(column) for column, rule in rules.items()
        ]
        return self._typed(self._scan(folders).groupBy(*self.keys).agg(*agg_exprs))

    def read_delivery(self, delivery: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self.read(range(delivery, delivery + 1))

    def read_unmerged(self, batch_ids: range | None = None) -> DataFrame:
        """Read the stored rows without the merge shuffle. The result may contain duplicate keys."""
        return self._scan(self._fewest_folders(batch_ids))

    def superseded(self) -> list[str]:
        """List directories replaced by compaction and not needed to replay the latest batch."""
        folders = self._folders()
        latest_id = max((batch_range[-1] for batch_range in folders), default=0)
        read_ranges = (None, range(latest_id), range(latest_id, latest_id + 1))
        required_paths = {
            path
            for batch_ids in read_ranges
            for path in self._fewest_folders(batch_ids)
        }
        return sorted(set(folders.values()) - required_paths)

    def _stored_schema(self) -> StructType:
        audit_fields = [StructField(name, LongType()) for name in _AUDIT_MERGE_RULES]
        return StructType([*self.schema, *audit_fields]).toNullable()

    def _typed(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the stored schema and record the merge rules in column metadata."""
        columns = []
        for field in self._stored_schema():
            metadata = (
                {"merge": self.merges[field.name]}
                if field.name in self.merges
                else None
            )
            columns.append(
                F.col(field.name)
                .cast(field.dataType)
                .alias(field.name, metadata=metadata)
            )
        return rows.select(*columns)

    def _write(self, rows: DataFrame, batch_range: range) -> None:
        attempt_dir = f"{self.name}/deliveries={batch_range[0]}-{batch_range[-1]}/attempt={uuid.uuid4()}"
        # Sort by key to enable data skipping on read.
        writer = self._typed(rows).sortWithinPartitions(self.keys[0]).write
        success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
        writer.option(success_marker_option, True).parquet(
            self.output.path(attempt_dir)
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.output.spark.read.schema(self._stored_schema()).parquet(*folders)

    def _folders(self) -> dict[range, str]:
        return _list_committed_dirs(self.output, self.name)

    def _fewest_folders(self, batch_ids: range | None) -> list[str]:
        """Return the fewest directories that cover each requested batch exactly once."""
        selected_paths, next_batch_id = [], 0
        folders = self._folders()
        for batch_range in sorted(folders, key=lambda r: (r.start, -r.stop)):
            is_requested = batch_ids is None or (
                batch_range[0] in batch_ids and batch_range[-1] in batch_ids
            )
            if is_requested and batch_range.start >= next_batch_id:
                selected_paths.append(folders[batch_range])
                next_batch_id = batch_range.stop
        return selected_paths


def count_committed_batches(output: OutputFolder, name: str) -> int:
    """Return the number of committed batches, which is also the next batch ID."""
    return max(
        (batch_range.stop for batch_range in _list_committed_dirs(output, name)),
        default=0,
    )


def _list_committed_dirs(output: OutputFolder, name: str) -> dict[range, str]:
    """Return a table's directories that have a ``_SUCCESS`` marker, keyed by batch range."""
    markers = output.find(f"{name}/deliveries=*/attempt=*/_SUCCESS")
    matches = (
        re.fullmatch(r"(.*=(\d+)-(\d+)/[^/]+)/_SUCCESS", path) for path in markers
    )
    return {range(int(match[2]), int(match[3]) + 1): match[1] for match in matches}
