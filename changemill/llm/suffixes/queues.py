"""Disk-backed buffers and priority queues of fixed-size records, with bulk push and pop."""

from __future__ import annotations

import heapq
import uuid
import weakref
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem

from changemill.llm.arrays import find_run_starts

# Approximate working memory per record being processed, including copies and indexes.
_WORKING_BYTES = 512

# Larger blocks do not fit in the CPU cache, and each array allocation needs fresh pages from the OS.
_MAX_BLOCK = 50_000
_RECORDS_PER_READ = 1 << 16


class SpillStore:
    """Per-task scratch storage. Its buffers share a budget of ``memory_bytes`` and spill to files under ``uri``."""

    def __init__(self, uri: str, memory_bytes: int) -> None:
        self.block = min(max(memory_bytes // _WORKING_BYTES, 2), _MAX_BLOCK)
        self.spilled_bytes = 0
        self._uri = uri
        self._budget = memory_bytes
        self._held_at_most = 0
        self._tapes: weakref.WeakSet[SpillableBuffer] = weakref.WeakSet()

    def tape(self, dtype: DTypeLike) -> SpillableBuffer:
        """Create an empty buffer. Its memory and spill files are freed once they are no longer referenced."""
        self._tapes.add(buffer := SpillableBuffer(self, np.dtype(dtype)))
        return buffer

    def grew(self, num_bytes: int) -> None:
        """Track appended bytes, and spill all buffers to a single file if memory usage nears the budget."""
        self._held_at_most += num_bytes
        if self._held_at_most <= self._budget:
            return
        resident_buffers = [buffer for buffer in self._tapes if buffer.tail]
        self._held_at_most = sum(len(buffer.tail) for buffer in resident_buffers)
        if 4 * self._held_at_most > 3 * self._budget:
            file = _SpillFile(self._uri, [buffer.tail for buffer in resident_buffers])
            offset = 0
            for buffer in resident_buffers:
                offset += buffer.release_tail(file, offset)
            self.spilled_bytes, self._held_at_most = self.spilled_bytes + offset, 0


class SpillableBuffer:
    """An append-only sequence of records. The ``tail`` is in memory, and earlier records are in spill files."""

    def __init__(self, store: SpillStore, dtype: np.dtype) -> None:
        self.store = store
        self.dtype = dtype
        self.tail = bytearray()
        self._extents: list[tuple[_SpillFile, int]] = []
        self._bounds = [0]

    def __len__(self) -> int:
        return (self._bounds[-1] + len(self.tail)) // self.dtype.itemsize

    def append(self, records: bytes | memoryview) -> None:
        """Append serialized records."""
        self.tail += records
        self.store.grew(len(records))

    def release_tail(self, file: _SpillFile, offset: int) -> int:
        """Release the in-memory tail after it has been spilled to ``file``, and return its size in bytes."""
        size, self.tail = len(self.tail), bytearray()
        self._extents.append((file, offset))
        self._bounds.append(self._bounds[-1] + size)
        return size

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return a copy of the records in ``[start, stop)``, truncated at the end of the buffer."""
        start_byte = start * self.dtype.itemsize
        stop_byte = (len(self) if stop is None else stop) * self.dtype.itemsize
        bounds, parts = self._bounds, []
        for extent in range(
            bisect_right(bounds, start_byte) - 1,
            min(bisect_left(bounds, stop_byte), len(self._extents)),
        ):
            (file, offset), read_start = self._extents[extent], max(
                start_byte, bounds[extent]
            )
            parts.append(
                file.read(
                    offset + read_start - bounds[extent],
                    min(stop_byte, bounds[extent + 1]) - read_start,
                )
            )
        tail_part = self.tail[
            max(start_byte - bounds[-1], 0) : max(stop_byte - bounds[-1], 0)
        ]
        return np.frombuffer(
            bytearray().join([*parts, tail_part]) if parts else tail_part, self.dtype
        )

    def blocks(self, reverse: bool = False) -> Iterator[np.ndarray]:
        """Yield all records one block at a time, optionally in reverse order."""
        starts = range(0, len(self), self.store.block)
        for start in reversed(starts) if reverse else starts:
            records = self.read(start, start + self.store.block)
            yield records.take(np.arange(len(records))[::-1]) if reverse else records

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a row of ``width`` records per start, zero-padded when out of bounds. Nearby reads are coalesced."""
        result = np.empty((len(starts), width), self.dtype)
        order = starts.argsort(kind="stable")
        for group_start, group_stop in pairwise(
            [*find_run_starts(starts[order] // _RECORDS_PER_READ), len(starts)]
        ):
            indices = order[group_start:group_stop]
            low = int(starts[indices[0]])
            high = int(starts[indices[-1]]) + width
            padded = np.zeros(high - low, self.dtype)
            records = self.read(max(low, 0), high)
            padded[max(-low, 0) :][: len(records)] = records
            result[indices] = sliding_window_view(padded, width)[starts[indices] - low]
        return result


class BucketQueue:
    """A priority queue with one buffer per priority, so records of equal priority keep their insertion order."""

    def __init__(self, store: SpillStore, dtype: DTypeLike) -> None:
        self._store, self._dtype = store, np.dtype(dtype)
        self._tapes: dict[int, SpillableBuffer] = {}
        self._priorities: list[int] = []

    @property
    def lowest(self) -> int | None:
        """The next priority to be popped, or None if the queue is empty."""
        return self._priorities[0] if self._priorities else None

    def at(self, priority: int) -> SpillableBuffer:
        """Return the buffer for a priority, creating it if needed."""
        if priority not in self._tapes:
            self._tapes[priority] = self._store.tape(self._dtype)
            heapq.heappush(self._priorities, priority)
        return self._tapes[priority]

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        """Enqueue records with their corresponding priorities."""
        if not len(records):
            return
        relative_priorities = priorities - priorities.min()
        # Downcast so that NumPy can use radix sort on narrow integer types.
        order = relative_priorities.astype(
            np.min_scalar_type(relative_priorities.max())
        ).argsort(kind="stable")
        group_starts = find_run_starts(priorities[order])
        data = memoryview(records.take(order).view(np.uint8))
        byte_ranges = pairwise(
            [*(group_starts * self._dtype.itemsize).tolist(), len(data)]
        )
        for priority, (start, stop) in zip(
            priorities[order[group_starts]].tolist(), byte_ranges, strict=True
        ):
            self.at(priority).append(data[start:stop])

    def pop(self) -> SpillableBuffer:
        """Remove and return all records with the lowest priority value."""
        return self._tapes.pop(heapq.heappop(self._priorities))


class ExternalSorter:
    """Sorts records by a unique integer ``key`` by range-partitioning them and sorting each partition on read."""

    def __init__(self, store: SpillStore, **fields: DTypeLike) -> None:
        self._dtype = np.dtype([("key", np.int64), *fields.items()])
        self._block = store.block
        self._ranges = BucketQueue(store, self._dtype)

    def add(self, keys: np.ndarray, **fields: np.ndarray) -> None:
        """Add one record per key."""
        records = np.empty(len(keys), self._dtype)
        for name, values in {"key": keys, **fields}.items():
            records[name] = values
        self._ranges.push(records["key"] // self._block, records)

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield the records in key order, one range of ``SpillStore.block`` keys at a time."""
        while self._ranges.lowest is not None:
            records = self._ranges.pop().read()
            yield records.take(records["key"].argsort())


class _SpillFile:
    """A write-once file that is deleted when no buffer references it."""

    def __init__(self, uri: str, parts: list[bytearray]) -> None:
        self._file_system, directory = FileSystem.from_uri(uri)
        self._path = f"{directory}/{uuid.uuid4().hex}"
        self._file_system.create_dir(directory)
        with self._file_system.open_output_stream(
            self._path, buffer_size=1 << 20
        ) as file:
            file.writelines(parts)
        weakref.finalize(self, self._file_system.delete_file, self._path)

    def read(self, offset: int, size: int) -> bytes:
        with self._file_system.open_input_file(self._path) as file:
            return file.read_at(size, offset)
