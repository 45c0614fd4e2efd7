"""Consistent snapshots across versioned tables that jobs write sequentially."""

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import SparkSession

from changemill.sources.versioned import Version, VersionedTable

_WRITER_PREFIX = "writer "
_POLL_INTERVAL_S = 0.5


class TableGroup(VersionedTable):
    """Tracks active writers and a snapshot of the table versions from the last time no writer was active.

    Readers get that snapshot while any writer is active. A failed writer stays registered, so its partial writes
    remain hidden until a writer with the same name, or one with ``replaces_all``, completes.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, VersionedTable]
    ) -> None:
        super().__init__(spark, path)
        self._tables = tables

    @contextmanager
    def writing(self, writer_name: str, replaces_all: bool = False) -> Iterator[None]:
        """Publish all commits in the block to readers atomically. Concurrent writers must use distinct names."""
        writer_key = _WRITER_PREFIX + writer_name

        def register_writer(head: Version) -> Version:
            base = (
                head
                if _get_registered_writers(head)
                else replace(head, marks=self._heads(), replaced_in=head.number + 1)
            )
            return replace(base, marks=base.marks | {writer_key: head.number + 1})

        def unregister_writer(head: Version) -> Version:
            released = {
                writer_key,
                *(
                    key
                    for key in _get_registered_writers(head)
                    if replaces_all and head.marks[key] < start_version
                ),
            }
            return replace(
                head,
                marks={
                    key: number
                    for key, number in head.marks.items()
                    if key not in released
                },
            )

        start_version = self._commit(register_writer).number
        yield
        self._commit(unregister_writer)

    def versions(self, timeout_s: float = 0) -> dict[str, int]:
        """Return a consistent snapshot: one version per table, with no write only partially visible.

        Wait up to ``timeout_s`` seconds for a snapshot that includes every write completed before the call.
        """
        initial_head = self.head()
        deadline = time.monotonic() + timeout_s
        while True:
            current_head = self.head()
            if not _get_registered_writers(current_head):
                table_versions = self._heads()
                if self.head().number == current_head.number:
                    return table_versions
            elif (
                current_head.replaced_in > initial_head.number
                or time.monotonic() >= deadline
            ):
                return {name: current_head.marks.get(name, 0) for name in self._tables}
            else:
                time.sleep(_POLL_INTERVAL_S)

    def _heads(self) -> dict[str, int]:
        return {name: table.head().number for name, table in self._tables.items()}


def _get_registered_writers(version: Version) -> list[str]:
    return [name for name in version.marks if name.startswith(_WRITER_PREFIX)]
