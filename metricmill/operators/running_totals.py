"""Persisted totals with exact distinct counts, updated incrementally for each delivery."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.operators.joins import build_isin_filter
from metricmill.sources.merged_table import MergedTable
from metricmill.sources.sinks import OutputFolder


class RunningTotals:
    """Sums and distinct member counts per key, such as actions and users per day.

    Distinct counts are not additive across deliveries, but counts of first-seen members are. A
    separate state table tracks the members seen so far. Each delivery looks up only its own
    members in that table and upserts only the affected keys.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        like: DataFrame,
        keys: Sequence[str],
        member: str,
        distinct: Mapping[str, Column],
        sums: Mapping[str, Column],
    ) -> None:
        """Configure the totals for deliveries with the same schema as ``like``.

        ``distinct`` maps each distinct count to the condition under which a row's member counts.
        ``sums`` maps the other totals to additive aggregates. Keys and member must not be null.
        The first key must have low cardinality, like a date, with only a few values per delivery:
        reads of the member table are pruned to those values.
        """
        self._keys = list(keys)
        self._identity = [*keys, member]
        self._distinct, self._sums = distinct, sums
        members_df = self._per_member(like)
        member_merge_rules = dict.fromkeys(distinct, "any") | dict.fromkeys(sums, "sum")
        self._members = MergedTable(
            output, f"{name}_members", members_df.schema, member_merge_rules
        )
        total_merge_rules = dict.fromkeys([*distinct, *sums], "sum")
        self.table = MergedTable(
            output, name, self._per_key(members_df).schema, total_merge_rules
        )

    def add(self, df: DataFrame, delivery_id: int) -> None:
        """Upsert one delivery. Idempotent: a retry only completes any unfinished writes."""
        if self.table.holds(delivery_id):
            return
        self._members.upsert(self._per_member(df), delivery_id)
        self.table.upsert(
            self._per_key(self._first_sightings(delivery_id)), delivery_id
        )

    def _per_member(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._identity).agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in self._distinct.items()
            ),
            *(aggregate.alias(name) for name, aggregate in self._sums.items()),
        )

    def _per_key(self, members_df: DataFrame) -> DataFrame:
        return members_df.groupBy(*self._keys).agg(
            *(F.count_if(name).alias(name) for name in self._distinct),
            *(F.sum(name).alias(name) for name in self._sums),
        )

    def _first_sightings(self, delivery_id: int) -> DataFrame:
        """Return the delivery's members, clearing flags already counted in earlier deliveries."""
        current_df = self._members.read_delivery(delivery_id)
        if delivery_id == 0:
            return current_df
        seen_df = (
            self._members.read_unmerged(range(delivery_id))
            .filter(build_isin_filter(current_df, self._keys[0]))
            .join(current_df, self._identity, "left_semi")
            .groupBy(*self._identity)
            .agg(*(F.bool_or(name).alias(f"_was_{name}") for name in self._distinct))
        )
        is_new = {
            name: F.col(name) & ~F.col(f"_was_{name}").eqNullSafe(True)
            for name in self._distinct
        }
        return current_df.join(seen_df, self._identity, "left").withColumns(is_new)
