"""Alerts for orders still in ``placed`` status a day after creation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemill.functions.columns import is_delete, commit_position
from changemill.functions.dates import DAY_MS
from changemill.lake import Lake
from changemill.operators.joins import lookup_join
from changemill.operators.quality import filter_applicable_changes
from changemill.settings import StreamSettings
from changemill.shop import ORDERS
from changemill.streaming.runtime import UpsertTable, get_change_journal, start_stream

_ORDER_FIELDS = {"customer_id": "bigint", "total_amount": "double"}
_STATUS_FIELDS = {"id": "bigint", "status": "string", **_ORDER_FIELDS}


def get_payment_timestamps_table(lake: Lake) -> UpsertTable:
    """Return the table that records when each order was placed, first left that status, and last changed."""
    timestamp_fields = dict.fromkeys(("placed_ms", "resolved_ms", "last_ms"), "bigint")
    return UpsertTable(
        lake, "payment_clocks", {"id": "bigint"}, _ORDER_FIELDS | timestamp_fields
    )


def get_unpaid_alerts(lake: Lake, timeout_ms: int = DAY_MS) -> DataFrame:
    """Return the orders that were still ``placed`` when their deadline passed in the stream's event time."""
    timestamps = get_payment_timestamps_table(lake).read()
    deadline = (F.col("placed_ms") + timeout_ms).alias("deadline_ms")
    return (
        timestamps.select("id", *_ORDER_FIELDS, "placed_ms", deadline, "resolved_ms")
        .filter("resolved_ms IS NULL OR resolved_ms > deadline_ms")
        .filter(F.col("deadline_ms") < timestamps.agg(F.max("last_ms")).scalar())
    )


def start_payment_clocks(
    lake: Lake, order_changes: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the payment timestamps table.

    Each batch recomputes its orders' timestamps from their full change history, so an on-time payment that
    arrives late retracts the alert, and a create event that arrives after the payment does not raise one.
    """
    timestamps_table = get_payment_timestamps_table(lake)
    journal = get_change_journal(lake, "status_changes", "id", _STATUS_FIELDS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        timestamps_table.put(
            _aggregate_order_timestamps(
                journal.last_changes_for(journal.merge(batch_df))
            )
        )

    changes = filter_applicable_changes(order_changes, ORDERS).select(
        *journal.change_fields
    )
    return start_stream(
        changes.writeStream.foreachBatch(process_batch),
        lake,
        "payment_clocks",
        settings,
    )


def _aggregate_order_timestamps(changes: DataFrame) -> DataFrame:
    first_placement = F.min(F.struct(commit_position().alias("at"), *_ORDER_FIELDS))
    placements = (
        changes.filter("op = 'c' AND status = 'placed'")
        .groupBy("id")
        .agg(first_placement.alias("start"))
    )
    is_resolved = (commit_position() > F.col("start.at")) & (
        is_delete() | (F.col("status") != "placed")
    )
    return (
        lookup_join(changes, placements, ["id"])
        .groupBy(
            "id",
            *(f"start.{name}" for name in _ORDER_FIELDS),
            F.col("start.at.ts_ms").alias("placed_ms"),
        )
        .agg(
            F.min(F.when(is_resolved, F.col("ts_ms"))).alias("resolved_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )
