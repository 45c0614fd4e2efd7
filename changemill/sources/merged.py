"""Merge-on-read tables for batches of CDC changes.

To avoid rewriting a large table for every small batch, each batch is first committed as a *pending* layer that
is applied at read time. Rows are range-partitioned by key: ranges with no pending changes are scanned as is, and
affected ranges are compacted once the pending changes reach a set fraction of their size. Changes carry their
log position, so merges are idempotent and independent of batch order, and writers never block each other.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changemill.functions.columns import is_delete
from changemill.operators.history import (
    SPAN_FIELDS,
    spans_to_dimension,
    revise_spans,
    build_version_spans,
)
from changemill.operators.joins import filter_by_keys
from changemill.operators.state import (
    to_snapshot_changes,
    get_latest_per_key,
    broadcast_upsert,
)
from changemill.sources.ranges import RangePartitionedTable, find_affected_ranges
from changemill.sources.versioned import (
    MAX_LAYERS,
    Layers,
    Version,
    StagedData,
    total_size,
)
from changemill.spec import POSITION_COLUMNS, TableSpec, to_ddl

# Compact once pending changes reach this fraction of the affected ranges' size, unless the layers are few and small.
COMPACTION_THRESHOLD_RATIO = 0.25
SMALL_BYTES = 64 << 20

# For pending changes up to this size, broadcast their keys so that only matching stored rows are shuffled.
BROADCAST_BYTES = 16 << 20


class MergeOnReadTable(RangePartitionedTable, ABC):
    """Base class for merging, compaction and rebuilds. Subclasses define how changes are applied."""

    keeps_journal = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        keys: Sequence[str],
        order: Sequence[str] = POSITION_COLUMNS,
    ) -> None:
        super().__init__(spark, path, fields, keys)
        self.order = order
        self.change_fields = {
            "op": "string",
            **dict.fromkeys(order, "bigint"),
            **fields,
        }
        self._row_fields = self.change_fields

    @abstractmethod
    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version (by default, the latest)."""

    def merge(self, changes: DataFrame | StagedData) -> DataFrame:
        """Merge a batch of changes (``op``, the ordering columns and the table's fields) and return them as stored."""
        layers = self._write(changes, self.change_fields)
        version = self._commit(
            lambda head: replace(head, pending=head.pending + layers, arrived=layers)
        )
        if _needs_compaction(version) and total_size(
            version.pending
        ) >= COMPACTION_THRESHOLD_RATIO * total_size(self._touched(version)):
            self.settle()
        else:
            self._fold("pending", self.change_fields)
        return self._scan(layers, self.change_fields)

    def settle(self) -> None:
        """Compact pending changes into the affected ranges, making reads cheaper without changing their results."""
        snapshot = self.head()
        if not snapshot.pending:
            return
        affected_ranges = self._touched(snapshot)
        ranges = self._rewritten(
            snapshot.rows,
            affected_ranges,
            self._with_pending(replace(snapshot, rows=affected_ranges)),
        )

        def apply_compaction(head: Version) -> Version | None:
            if head.rows != snapshot.rows or not set(snapshot.pending) <= set(
                head.pending
            ):
                return None
            remaining_layers = tuple(
                layer for layer in head.pending if layer not in snapshot.pending
            )
            journal = head.journal + snapshot.pending if self.keeps_journal else ()
            return replace(head, rows=ranges, pending=remaining_layers, journal=journal)

        self._commit(apply_compaction)
        self._fold("journal", self.change_fields)

    def rebuild(
        self, changes: DataFrame | StagedData, keep_after: int | None = None
    ) -> int:
        """Rebuild the table from a full change history and return the row count, excluding deletes.

        Batches merged after version ``keep_after`` are reapplied on top, so concurrent streaming writes
        are not lost. Capture that version before listing the history's files.
        """
        journal = self._write(changes, self.change_fields) if self.keeps_journal else ()
        if journal:
            changes = self._scan(journal, self.change_fields)
        elif isinstance(changes, StagedData):
            changes = self.spark.read.schema(to_ddl(self.change_fields)).parquet(
                changes.path
            )
        observation = Observation()
        result_df = self._outcome(changes).observe(
            observation, F.count_if(~is_delete()).alias("rows")
        )
        self._replace(self._write(result_df, self._row_fields), journal, keep_after)
        return observation.get["rows"]

    def changes_between(self, from_version: int, to_version: int) -> DataFrame | None:
        """Return the changes in ``(from_version, to_version]``, or None if the table was overwritten in that interval."""
        if self.version(to_version).replaced_in > from_version:
            return None
        return self._scan(self._arrived(from_version, to_version), self.change_fields)

    def kept_changes(self) -> DataFrame:
        """Return all retained changes, unordered and possibly with duplicates."""
        head = self.head()
        return self._scan(
            (head.journal if self.keeps_journal else head.rows) + head.pending,
            self.change_fields,
        )

    def _replace(
        self, layers: Layers, journal: Layers = (), keep_after: int | None = None
    ) -> Version:
        ranges = self._evened(layers)

        def apply_overwrite(head: Version) -> Version:
            concurrent_layers = self._arrived(keep_after, head.number)
            return replace(
                head,
                rows=ranges,
                pending=concurrent_layers,
                journal=journal,
                replaced_in=head.number + 1,
            )

        return self._commit(apply_overwrite)

    def _applied(self, version: Version) -> DataFrame:
        """Return the stored rows with pending changes applied. Unaffected ranges are only scanned."""
        if not version.pending:
            return self._scan(version.rows, self._row_fields)
        affected_ranges = self._touched(version)
        merged_df = self._with_pending(replace(version, rows=affected_ranges))
        unaffected_ranges = tuple(
            layer for layer in version.rows if layer not in affected_ranges
        )
        return (
            merged_df.unionByName(self._scan(unaffected_ranges, self._row_fields))
            if unaffected_ranges
            else merged_df
        )

    def _touched(self, version: Version) -> Layers:
        return find_affected_ranges(
            version.rows, self._scan(version.pending, self.change_fields), self.keys[0]
        )

    @abstractmethod
    def _outcome(self, changes_df: DataFrame) -> DataFrame:
        """Compute the rows to store from a full change history."""

    @abstractmethod
    def _with_pending(self, version: Version) -> DataFrame:
        """Compute the rows to store from a version's rows and its pending changes, which must be non-empty."""


def _needs_compaction(version: Version) -> bool:
    """Check pending layer count and size. A large batch usually starts a catch-up, so defer compaction to the next."""
    return (
        len(version.pending) > MAX_LAYERS
        or total_size(version.pending[:-1]) >= SMALL_BYTES
    )


class CurrentStateTable(MergeOnReadTable):
    """Stores the latest change per key. Deletes are kept as tombstones so late changes cannot restore a row."""

    def read(self, version: int | None = None) -> DataFrame:
        """Return the current rows, excluding deletes."""
        return self.last_changes(version).filter("op <> 'd'").select(*self.fields)

    def last_changes(self, version: int | None = None) -> DataFrame:
        """Return the latest change per key with its log position, including deletes."""
        return self._applied(self.version(version))

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a small ``keys_df`` on the first key column."""
        return self.last_changes_for(keys_df).filter("op <> 'd'").select(*self.fields)

    def last_changes_for(
        self, keys_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Return the ``last_changes`` that match a small ``keys_df`` on the first key column, pruning other ranges."""
        snapshot = self.version(version)
        key = self.keys[0]
        layers = find_affected_ranges(snapshot.rows, keys_df, key) + snapshot.pending
        changes_df = self._scan(layers, self.change_fields)
        return (
            self._outcome(filter_by_keys(changes_df, keys_df, key))
            if layers
            else changes_df
        )

    def publish(
        self, latest_changes: DataFrame | StagedData, keep_after: int | None = None
    ) -> Version:
        """Rebuild the table from a history that is already deduplicated to the latest change per key."""
        return self._replace(
            self._write(latest_changes, self.change_fields), keep_after=keep_after
        )

    def load(
        self, snapshot_df: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> Version:
        """Overwrite the table with a snapshot that has one row per key. Any change supersedes these rows.

        ``audit`` receives the written rows before they are visible to readers and can raise to abort the publish.
        """
        layers = self._write(
            to_snapshot_changes(snapshot_df, self.order), self.change_fields
        )
        if audit:
            audit(self._scan(layers, self.fields))
        return self._replace(layers)

    @property
    def _precedence(self) -> list[Column | str]:
        """Deduplication order. At the same position, a real change outranks a delete implied by a truncate or snapshot."""
        return [*self.order, ~is_delete()]

    def _outcome(self, changes_df: DataFrame) -> DataFrame:
        return get_latest_per_key(changes_df, self.keys, self._precedence)

    def _with_pending(self, version: Version) -> DataFrame:
        if total_size(version.pending) > min(
            COMPACTION_THRESHOLD_RATIO * total_size(version.rows), BROADCAST_BYTES
        ):
            return self._outcome(
                self._scan(version.rows + version.pending, self.change_fields)
            )
        base_df, pending_df = (
            self._scan(layers, self.change_fields)
            for layers in (version.rows, version.pending)
        )
        return broadcast_upsert(base_df, pending_df, self.keys, self._precedence)


class HistoryTable(MergeOnReadTable):
    """SCD Type 2 table. Retains a change journal so that a late-arriving change can split a row version."""

    keeps_journal = True

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        super().__init__(spark, path, spec.fields, spec.keys)
        self.spec = spec
        self._row_fields = self.change_fields | SPAN_FIELDS

    def read(self, version: int | None = None) -> DataFrame:
        """Return the dimension, with one row per version of each key."""
        return spans_to_dimension(self._applied(self.version(version)), self.spec)

    def _outcome(self, changes_df: DataFrame) -> DataFrame:
        return build_version_spans(changes_df, self.spec)

    def _with_pending(self, version: Version) -> DataFrame:
        has_all_ranges = version.rows == self.version(version.number).rows
        if has_all_ranges and total_size(
            version.pending
        ) >= COMPACTION_THRESHOLD_RATIO * total_size(version.journal):
            return self._outcome(
                self._scan(version.journal + version.pending, self.change_fields)
            )
        journal_df, pending_df = (
            self._scan(layers, self.change_fields)
            for layers in (version.journal, version.pending)
        )
        return revise_spans(
            self._scan(version.rows, self._row_fields),
            journal_df,
            pending_df,
            self.spec,
        )
