"""Transaction-consistent CDC merge, so that an order is never visible without its line items."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemill.functions.columns import all_not_null
from changemill.lake import Lake
from changemill.operators.changes import is_valid_change, get_valid_changes
from changemill.operators.joins import lookup_join, union_by_name
from changemill.operators.quality import is_valid_by_table
from changemill.plans.merge import merge_bronze
from changemill.session import held
from changemill.settings import StreamSettings
from changemill.sources.bronze import BRONZE_FIELDS_WITH_ORIGIN
from changemill.sources.rejected import with_origin
from changemill.sources.scratch import temporarily
from changemill.spec import to_ddl, get_union_fields
from changemill.streaming.runtime import UpsertTable, get_batch_marker, start_stream

_PROGRESS_FIELDS = {"tx_seq": "bigint", "event_count": "bigint"}


class PendingRecordBuffer:
    """Persistent buffer that holds records, grouped by ``keys``, until the ``is_complete`` aggregate is true.

    A complete group is released and replaced by a release marker (an entry with a null record), so that its
    late-arriving records pass through immediately. Records with a null key are never buffered.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        keys: Mapping[str, str],
        fields: Mapping[str, str],
        is_complete: Column,
    ) -> None:
        self.table = UpsertTable(
            lake,
            name,
            {**keys, "ticket": "bigint"},
            {"record": f"struct<{to_ddl(fields)}>"},
        )
        self._keys = list(keys)
        self._fields = list(fields)
        self._is_complete = is_complete

    @contextmanager
    def admit(self, incoming_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the new and buffered records that are ready. The buffer is updated only after they are processed."""
        keys = self._keys
        has_keys = all_not_null(self._keys)
        entries_df = incoming_df.select(
            *keys, F.struct(*self._fields).alias("record"), F.lit(True).alias("is_new")
        )
        with held(entries_df.withColumn("ticket", F.xxhash64("record"))) as new_df:
            combined_df = union_by_name(
                [
                    new_df.filter(has_keys),
                    self.table.read_for(new_df.filter(has_keys).select(*keys)),
                ]
            )
            is_ready = F.bool_or(F.isnull("record")) | self._is_complete.eqNullSafe(
                True
            )
            flagged_df = lookup_join(
                combined_df,
                combined_df.groupBy(*keys).agg(is_ready.alias("passes")),
                keys,
            )
            with temporarily(
                union_by_name([flagged_df, new_df.filter(~has_keys)]), "admissions"
            ) as staged_df:
                yield staged_df.filter(
                    "passes IS NOT FALSE AND record IS NOT NULL"
                ).select("record.*")
                pending_df = staged_df.filter("is_new AND NOT passes")
                released_df = staged_df.filter("passes")
                self.table.put(
                    union_by_name([pending_df, released_df.select(*keys)]).distinct(),
                    released_df.filter("is_new IS NULL"),
                )


def get_open_transaction_buffer(lake: Lake) -> PendingRecordBuffer:
    """Return the buffer for the changes and END markers of incomplete transactions."""
    is_complete = F.count_distinct("record.tx_seq") == F.max("record.event_count")
    return PendingRecordBuffer(
        lake,
        "open_transactions",
        {"tx_id": "bigint"},
        BRONZE_FIELDS_WITH_ORIGIN | _PROGRESS_FIELDS,
        is_complete,
    )


def get_orphan_change_buffer(lake: Lake) -> PendingRecordBuffer:
    """Return the buffer for released changes to rows whose create event is still buffered or was lost."""
    keys = get_union_fields(spec.only_keys() for spec in lake.tables) | {
        "source_table": "string"
    }
    return PendingRecordBuffer(
        lake,
        "uncreated_rows",
        keys,
        BRONZE_FIELDS_WITH_ORIGIN,
        F.bool_or(_is_create_op("record.op")),
    )


def start_transaction_merge(
    lake: Lake, changes: DataFrame, markers: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that merges bronze rows with ``tx_id`` and ``tx_seq`` into silver as their transactions complete.

    A transaction is complete when its distinct change count matches its END marker's event count. It can stay buffered
    indefinitely without blocking others. Rows outside a transaction pass through immediately. A source row is visible
    only after its create event is released, so a later transaction's update cannot expose an order whose line items
    are still buffered.
    """
    transaction_buffer = get_open_transaction_buffer(lake)
    orphan_buffer = get_orphan_change_buffer(lake)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with transaction_buffer.admit(batch_df) as complete_df:
            with orphan_buffer.admit(
                _with_row_keys(lake, complete_df.filter("event_count IS NULL"))
            ) as released_df:
                merge_bronze(lake, released_df, get_batch_marker(batch_df, batch_id))

    end_markers_df = markers.filter(
        "marker = 'END' AND event_count IS NOT NULL"
    ).select("tx_id", "event_count")
    events_df = union_by_name([with_origin(changes), end_markers_df])
    return start_stream(
        events_df.writeStream.foreachBatch(merge_batch),
        lake,
        "transaction_merge",
        settings,
    )


def _is_create_op(op_col: str) -> Column:
    return F.col(op_col).isin("c", "r")


def _with_row_keys(lake: Lake, bronze_df: DataFrame) -> DataFrame:
    """Add the key of the source row that each bronze row creates or changes, or null if it does neither."""
    record = F.struct(*BRONZE_FIELDS_WITH_ORIGIN).alias("_record")
    valid_df = get_valid_changes(
        bronze_df, [spec.only_checked() for spec in lake.tables], keep=[record]
    )
    affects_row = is_valid_by_table(lake.tables) | _is_create_op("op")
    keys = (
        F.when(affects_row, F.col(key)).alias(key)
        for key in get_union_fields(spec.only_keys() for spec in lake.tables)
    )
    return union_by_name(
        [
            valid_df.select("_record.*", *keys),
            bronze_df.filter(~is_valid_change(lake.tables).eqNullSafe(True)),
        ]
    )
