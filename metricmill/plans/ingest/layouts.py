"""Schema, delimiter and partitioning for each export type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from metricmill.plans.experiment.dataset import ARMS, ZERO_FILL_COLUMNS
from metricmill.sources import schemas


@dataclass(frozen=True)
class ExportLayout:
    """Parsing and storage settings for one export type.

    Attributes:
        name: Target table name. Also the dataset name unless ``arms`` is set.
        schema: Export schema, with fields in file order.
        separator: Field delimiter character.
        arms: Mapping of dataset to experiment arm. If set, the table is partitioned by ``arm``.
        dated_by: Timestamp field from which the ``event_date`` partition column is derived, if any.
        zero_when_missing: Fields whose empty values are filled with 0.
        needed_fields: Required fields. A line missing any of them is quarantined as incomplete.
    """

    name: str
    schema: StructType
    separator: str
    arms: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None
    zero_when_missing: tuple[str, ...] = ()
    needed_fields: Sequence[str] = ()

    @property
    def datasets(self) -> list[str]:
        return list(self.arms) or [self.name]


def _arm_datasets(prefix: str) -> dict[str, str]:
    return {f"{prefix}_{arm.lower()}": arm for arm in ARMS}


FEED = ExportLayout("feed", schemas.FEED_EXPORT, ",", dated_by="event_time")
# The feed table read by the report requires a timestamp on every action.
TIMED_FEED = replace(FEED, needed_fields=["event_time"])
INVOICES = ExportLayout("invoices", schemas.INVOICES, ",")
PROFILES = ExportLayout(
    "users",
    schemas.USERS,
    ";",
    arms=_arm_datasets("users"),
    zero_when_missing=ZERO_FILL_COLUMNS,
)
TRANSACTIONS = ExportLayout(
    "transactions",
    schemas.TRANSACTIONS,
    ";",
    arms=_arm_datasets("transactions"),
    needed_fields=schemas.TRANSACTIONS.names,
)
LAYOUTS = (FEED, INVOICES, PROFILES, TRANSACTIONS)
