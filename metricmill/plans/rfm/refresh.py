"""Incremental RFM refresh: persist customer totals to avoid rereading historical invoices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricmill.plans.rfm import scoring
from metricmill.sources.deliveries import DeliveryLog, pending_deliveries
from metricmill.sources.merged_table import MergedTable, count_committed_batches
from metricmill.sources.scratch import scratch_scope
from metricmill.sources.sinks import OutputFolder

TABLE = "customer_totals"
_TOTALS_SCHEMA = f"customer_code string, last_purchase timestamp_ntz, frequency long, monetary {scoring.MONEY_TYPE}"


def _totals_table(output: OutputFolder) -> MergedTable:
    merge_rules = {"last_purchase": "max", "frequency": "sum", "monetary": "sum"}
    return MergedTable(output, TABLE, StructType.fromDDL(_TOTALS_SCHEMA), merge_rules)


def upsert_customer_totals(
    invoices: DataFrame, batch_id: int, output: OutputFolder
) -> None:
    """Idempotently upsert a batch of invoices into the stored totals. Batch 0 creates the table."""
    _totals_table(output).upsert(scoring.aggregate_invoices(invoices), batch_id)


@scratch_scope()
def catch_up(
    invoices: DataFrame, cutoffs: Sequence[date | None], output: OutputFolder
) -> DataFrame:
    """Upsert the invoices dated before each cutoff as one batch, then rescore all customers.

    A table partitioned by ``invoice_day`` is scanned only from the last batch onward; see
    :func:`pending_deliveries`. For late-arriving invoices, pass each batch's rows directly to
    :func:`upsert_customer_totals` instead.
    """
    batch_log = DeliveryLog(output, TABLE)
    num_committed = count_committed_batches(output, TABLE)
    for batch in pending_deliveries(
        invoices, "invoice_date", "invoice_day", cutoffs, batch_log, num_committed
    ):
        upsert_customer_totals(*batch, output)
    return refresh_segments(count_committed_batches(output, TABLE) - 1, output)


def refresh_segments(batch_id: int, output: OutputFolder) -> DataFrame:
    """Score all customers from the totals as of ``batch_id`` and write ``refreshed_segments``.

    ``merge_result`` records how that batch affected each customer's totals. Recency and class can
    change even when the totals do not, because the latest purchase date and cut points shift.
    """
    merge_result = (
        F.when(F.col("first_delivery") == batch_id, "inserted")
        .when(F.col("last_delivery") == batch_id, "updated")
        .otherwise("unchanged")
    )
    totals = _totals_table(output).read(range(batch_id + 1))
    segments = scoring.segment(scoring.with_recency(totals)).select(
        "customer_code",
        *scoring.MEASURES,
        "rfm_class",
        merge_result.alias("merge_result"),
    )
    return output.replace_partition(
        "refreshed_segments", segments, "delivery", batch_id
    )
