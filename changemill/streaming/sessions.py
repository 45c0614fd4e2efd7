"""Sessionization of customer changes, to detect noisy writers and suspicious profile edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemill.functions.columns import is_delete
from changemill.functions.dates import MINUTE_MS, floor_ms
from changemill.lake import Lake
from changemill.operators.joins import lookup_join, union_by_name
from changemill.session import held
from changemill.settings import StreamSettings
from changemill.spec import POSITION_COLUMNS
from changemill.streaming.runtime import UpsertTable, start_stream

SESSION_GAP_MS = 30 * MINUTE_MS

_COUNT_FIELDS = {"changes": "bigint", "deletes": "bigint"}


def get_edit_sessions_table(lake: Lake) -> UpsertTable:
    """Return the table of change, delete and distinct email counts per customer and session."""
    metric_fields = {"last_ts_ms": "bigint", **_COUNT_FIELDS, "emails": "bigint"}
    return UpsertTable(
        lake, "edit_sessions", {"id": "bigint", "first_ts_ms": "bigint"}, metric_fields
    )


def start_edit_sessions(
    lake: Lake,
    customer_changes: DataFrame,
    settings: StreamSettings,
    gap_ms: int = SESSION_GAP_MS,
) -> StreamingQuery:
    """Maintain the edit sessions table. A session ends after more than ``gap_ms`` of inactivity.

    Spark's session windows require a watermark and process each key in a single task. Instead, this stream
    pre-aggregates changes into time slots of width ``gap_ms``, so all changes in a slot share a session. Each batch
    then re-merges its customers' slots, starting from the earliest session it can affect. A late change can
    therefore merge two sessions, and an unbounded session costs one row per slot.
    """
    slot_keys = {"id": "bigint", "slot": "bigint", "email": "string"}
    slots_table = UpsertTable(
        lake,
        "edit_slots",
        slot_keys,
        {"first_ts_ms": "bigint", "last_ts_ms": "bigint", **_COUNT_FIELDS},
    )
    sessions_table = get_edit_sessions_table(lake)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        previous_version = slots_table.head().number
        slots_table.put(batch_df)
        updated_slots = slots_table.changes_between(
            previous_version, slots_table.head().number
        )
        if updated_slots is None:
            sessions_table.load(_merge_slots_into_sessions(slots_table.read(), gap_ms))
        else:
            lookback_bounds = updated_slots.groupBy("id").agg(
                (F.min("first_ts_ms") - gap_ms).alias("since_ms")
            )
            with held(
                _filter_by_end_time(
                    sessions_table.read_for(updated_slots), lookback_bounds
                )
            ) as affected_sessions:
                recompute_bounds = (
                    union_by_name([updated_slots, affected_sessions])
                    .groupBy("id")
                    .agg(F.min("first_ts_ms").alias("since_ms"))
                )
                sessions_table.put(
                    _merge_slots_into_sessions(
                        _filter_by_end_time(
                            slots_table.read_for(updated_slots), recompute_bounds
                        ),
                        gap_ms,
                    ),
                    affected_sessions,
                )

    slot_aggregates = (
        customer_changes.filter("id IS NOT NULL")
        .select("id", *POSITION_COLUMNS, "op", "email")
        .dropDuplicates(["id", *POSITION_COLUMNS])
        .groupBy("id", floor_ms("ts_ms", gap_ms).alias("slot"), "email")
        .agg(
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
            F.count("*").alias("changes"),
            F.count_if(is_delete()).alias("deletes"),
        )
    )
    return start_stream(
        slot_aggregates.writeStream.outputMode("update").foreachBatch(process_batch),
        lake,
        "edit_sessions",
        settings,
    )


def _filter_by_end_time(df: DataFrame, bounds: DataFrame) -> DataFrame:
    return (
        lookup_join(df, bounds, ["id"], "inner")
        .filter("last_ts_ms >= since_ms")
        .drop("since_ms")
    )


def _merge_slots_into_sessions(slots: DataFrame, gap_ms: int) -> DataFrame:
    customer_window = Window.partitionBy("id").orderBy("slot")
    is_same_session = F.col("first") - F.lag("last").over(customer_window) <= gap_ms
    slot_to_session = (
        slots.groupBy("id", "slot")
        .agg(F.min("first_ts_ms").alias("first"), F.max("last_ts_ms").alias("last"))
        .withColumn("opening", F.when(is_same_session, None).otherwise(F.col("first")))
        .select("id", "slot", F.max("opening").over(customer_window).alias("session"))
    )
    return (
        lookup_join(slots, slot_to_session, ["id", "slot"], "inner")
        .groupBy("id", F.col("session").alias("first_ts_ms"))
        .agg(
            F.max("last_ts_ms").alias("last_ts_ms"),
            *(F.sum(name).alias(name) for name in _COUNT_FIELDS),
            F.count_distinct("email").alias("emails"),
        )
    )
