"""Versioned Parquet tables with atomic commits.

Spark writes rows to new directories, *layers*, which are invisible until a numbered *version* references them::

    <table>/layers/<unique name>/part-....parquet
    <table>/versions/<number>/version.json

A failed write therefore leaves the table unchanged, an overwrite can read from the table itself, readers get
snapshot isolation, and a rollback only has to reference older layers again. Like Spark's own streaming
checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from changemill.sources.files import HadoopFolder
from changemill.sources.schemas import conform_to_schema, create_empty_df
from changemill.spec import to_ddl

# A layer list is compacted once it exceeds this length.
MAX_LAYERS = 16

_LAYER_LIST_FIELDS = ("rows", "pending", "journal", "arrived")


class Layer(NamedTuple):
    """A directory of Parquet files, its size in bytes and the lower bound of its key range, if any."""

    name: str
    size: int
    low: int | None = None


Layers = tuple[Layer, ...]


def total_size(layers: Layers) -> int:
    """Return the total size of the layers in bytes."""
    return sum(layer.size for layer in layers)


class StagedData(NamedTuple):
    """A staged Parquet directory that matches a table's schema and is moved in without being rewritten."""

    path: str


class CommitMarker(NamedTuple):
    """A writer's progress, such as a stream and its batch ID. Makes retried writes idempotent."""

    writer: str
    progress: int


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        number: The commit sequence number; 0 is the empty table before the first commit.
        committed_ms: The commit time in epoch milliseconds.
        replaced_in: The number of the last version that overwrote the whole table.
        rows: The data layers.
        pending: Changes that are committed but not yet compacted into ``rows``.
        journal: Changes already applied to ``rows`` and retained for replay.
        arrived: The layers appended or merged by this commit.
        marks: The progress of each writer.
    """

    number: int = 0
    committed_ms: int = 0
    replaced_in: int = 0
    rows: Layers = ()
    pending: Layers = ()
    journal: Layers = ()
    arrived: Layers = ()
    marks: dict[str, int] = field(default_factory=dict)

    def has(self, mark: CommitMarker | None) -> bool:
        """Return whether the write with this marker is already committed."""
        return mark is not None and self.marks.get(mark.writer, -1) >= mark.progress

    def marked(self, mark: CommitMarker | None) -> Version:
        """Return this version with the writer's progress recorded."""
        return (
            replace(self, marks={**self.marks, mark.writer: mark.progress})
            if mark
            else self
        )


class ConcurrentModificationError(RuntimeError):
    """Another writer modified a table while an overwrite was being computed from it."""


class VersionedTable:
    """Manages the versions and layers of a table. Subclasses define how the layers are interpreted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = HadoopFolder(spark, path)
        self._last_seen = Version()

    def head(self) -> Version:
        """Return the latest version. Numbers are contiguous, so a binary search avoids a directory listing."""
        number, step = self._last_seen.number, 1
        while self._folder.exists(f"versions/{number + step}"):
            number, step = number + step, step * 2
        while step := step // 2:
            if self._folder.exists(f"versions/{number + step}"):
                number += step
        latest = self._last_seen = self.version(number)
        return latest

    def version(self, number: int | None) -> Version:
        """Return the given version, or the latest if ``number`` is None."""
        if number is None:
            return self.head()
        for known in (self._last_seen, Version()):
            if known.number == number:
                return known
        if not self._folder.exists(f"versions/{number}"):
            raise FileNotFoundError(f"{self.path} has no version {number}")
        manifest = json.loads(
            self._folder.read_text(f"versions/{number}/version.json")
        )["version"]
        return Version(
            **manifest
            | {
                attr: tuple(map(Layer._make, manifest[attr]))
                for attr in _LAYER_LIST_FIELDS
            }
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.head().number > 0

    def restore(self, number: int) -> Version:
        """Restore an earlier version as a new commit. No rows are read or written."""
        target = self.version(number)
        layers = (*target.rows, *target.pending, *target.journal)
        if missing := [
            layer.name
            for layer in layers
            if not self._folder.exists(f"layers/{layer.name}")
        ]:
            raise FileNotFoundError(
                f"version {number} of {self.path} needs layers that were removed: {missing}"
            )
        return self._commit(
            lambda head: replace(target, arrived=(), replaced_in=head.number + 1)
        )

    def unused_layers(self, retention: timedelta) -> list[str]:
        """List the layer paths that no version in the retention period references, for the storage cleanup job."""
        cutoff_ms = (time.time() - retention.total_seconds()) * 1000
        referenced: set[str] = set()
        for number in range(self.head().number, 0, -1):
            version = self.version(number)
            referenced.update(
                x.name.partition("/")[0]
                for attr in _LAYER_LIST_FIELDS
                for x in getattr(version, attr)
            )
            if version.committed_ms < cutoff_ms:
                break
        mtimes = self._folder.entries("layers")
        return sorted(
            self._layer_path(name)
            for name in mtimes.keys() - referenced
            if mtimes[name] < cutoff_ms
        )

    def _layer_path(self, name: str) -> str:
        return f"{self.path}/layers/{name}"

    def _measured(self, name: str) -> Layers:
        return (Layer(name, self._folder.size(f"layers/{name}")),)

    def _arrived(self, after: int | None, through: int) -> Layers:
        numbers = () if after is None else range(after + 1, through + 1)
        return tuple(
            layer for number in numbers for layer in self.version(number).arrived
        )

    def _write(self, data: DataFrame | StagedData, fields: Mapping[str, str]) -> Layers:
        name = uuid.uuid4().hex
        if isinstance(data, StagedData):
            self._folder.create("layers")
            self._folder.move_in(data.path, f"layers/{name}")
        else:
            conform_to_schema(data, fields).write.parquet(self._layer_path(name))
        return self._measured(name)

    def _scan(self, layers: Layers, fields: Mapping[str, str]) -> DataFrame:
        if not layers:
            return create_empty_df(self.spark, fields)
        return self.spark.read.schema(to_ddl(fields)).parquet(
            *(self._layer_path(layer.name) for layer in layers)
        )

    def _commit(self, update_fn: Callable[[Version], Version | None]) -> Version:
        """Commit ``update_fn(head)`` unless it is None, retrying if another writer commits first."""
        while True:
            head = self.head()
            new_version = update_fn(replace(head, arrived=()))
            if new_version is None:
                return head
            new_version = replace(
                new_version,
                number=head.number + 1,
                committed_ms=time.time_ns() // 1_000_000,
            )
            if self._claim(new_version):
                self._last_seen = new_version
                return new_version

    def _succeed(
        self, based_on: int, layers: Layers, mark: CommitMarker | None = None
    ) -> Version:
        """Commit an overwrite, raising if another writer has committed since version ``based_on``."""

        def overwrite(head: Version) -> Version:
            if head.number != based_on:
                raise ConcurrentModificationError(
                    f"{self.path} went from version {based_on} to {head.number}"
                )
            return replace(head, rows=layers, replaced_in=head.number + 1).marked(mark)

        return self._commit(overwrite)

    def _claim(self, version: Version) -> bool:
        """Try to claim a version number by atomic rename. Only the first rename wins, so read back to verify."""
        temp_dir = f"draft-{uuid.uuid4().hex}"
        target = f"versions/{version.number}"
        payload = json.dumps({"draft": temp_dir, "version": asdict(version)})
        self._folder.write_text(f"versions/{temp_dir}/version.json", payload)
        renamed = self._folder.rename(f"versions/{temp_dir}", target)
        if self._folder.read_text(f"{target}/version.json") == payload:
            return True
        self._folder.discard(
            f"{target}/{temp_dir}" if renamed else f"versions/{temp_dir}"
        )
        return False

    def _fold(self, attr: str, fields: Mapping[str, str]) -> None:
        """Compact the newest layers into one once the list exceeds ``MAX_LAYERS``.

        A layer is included only once the newer layers together reach its size, so each row is rewritten a
        logarithmic number of times as batches accumulate.
        """
        layers = getattr(self.head(), attr)
        if len(layers) <= MAX_LAYERS:
            return
        eligible_indices = (
            i
            for i, layer in enumerate(layers)
            if layer.size <= total_size(layers[i + 1 :])
        )
        to_compact = layers[next(eligible_indices, -2) :]
        compacted = self._write(self._scan(to_compact, fields), fields)

        def replace_layers(head: Version) -> Version | None:
            current = getattr(head, attr)
            if not set(to_compact) <= set(current):
                return None
            return replace(
                head,
                **{
                    attr: tuple(layer for layer in current if layer not in to_compact)
                    + compacted
                },
            )

        self._commit(replace_layers)


class UnpartitionedTable(VersionedTable):
    """A table that supports full overwrites and appends. It reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, fields: Mapping[str, str]
    ) -> None:
        super().__init__(spark, path)
        self.fields = fields

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        return self._scan(self.version(version).rows, self.fields)

    def publish(
        self, data: DataFrame | StagedData, keep_after: int | None = None
    ) -> Version:
        """Overwrite the table, preserving rows appended after version ``keep_after``."""
        layers = self._write(data, self.fields)

        def overwrite(head: Version) -> Version:
            return replace(
                head,
                rows=layers + self._arrived(keep_after, head.number),
                replaced_in=head.number + 1,
            )

        return self._commit(overwrite)

    def update(
        self, df: DataFrame, based_on: int, mark: CommitMarker | None = None
    ) -> Version:
        """Overwrite the table with rows computed from version ``based_on``, which must still be the latest."""
        return self._succeed(based_on, self._write(df, self.fields), mark)

    def append(
        self, data: DataFrame | StagedData, mark: CommitMarker | None = None
    ) -> None:
        """Append rows, unless the write with this marker is already committed."""
        if self.head().has(mark):
            return
        layers = self._write(data, self.fields)

        def append_layers(head: Version) -> Version | None:
            return (
                None
                if head.has(mark)
                else replace(head, rows=head.rows + layers, arrived=layers).marked(mark)
            )

        self._commit(append_layers)
        self._fold("rows", self.fields)
