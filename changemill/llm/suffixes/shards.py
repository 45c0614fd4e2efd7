"""Find substrings that also occur in an earlier document, using a per-shard suffix array."""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from changemill.llm.arrays import merge_spans, batches_to_rows
from changemill.llm.suffixes.induction import SEPARATOR, iter_sorted_suffixes
from changemill.llm.suffixes.queues import BucketQueue, ExternalSorter, SpillStore

SPAN_SCHEMA = pa.schema({"block": pa.int64(), "start": pa.int64(), "stop": pa.int64()})

_SPAN_DTYPE = np.dtype([(name, "i8") for name in SPAN_SCHEMA.names])
_ORIGIN_DTYPE = np.dtype(
    [(name, "i8") for name in ("offset", "document_offset", "block", "start")]
)
_PASSAGE_CACHE_SIZE = 10_000


class Passage(NamedTuple):
    """A byte range of a block, routed to a shard. ``text`` is None if it is known to occur in an earlier document."""

    route: int
    precedence: int
    block: int
    start: int
    stop: int
    text: bytes | None


def search_shards(
    length: int,
    shard_bytes: int,
    spill_uri: str,
    memory_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in passages that are sorted by route and precedence.

    Routes are independent, so a shard is flushed after the first route that brings it to ``shard_bytes``. Routes are
    never split, so a single route can make a shard arbitrarily large.
    """
    store = SpillStore(spill_uri, memory_bytes)
    shard = _Shard(store, length)
    for _, passages in groupby(
        map(Passage._make, batches_to_rows(batches)), lambda passage: passage.route
    ):
        shard.add_route(passages)
        if len(shard.text) >= shard_bytes:
            yield from shard.repeats()
            shard = _Shard(store, length)
    yield from shard.repeats()


class _Shard:
    """Concatenated passages. Identical substrings share a route, so the leftmost occurrence takes precedence."""

    def __init__(self, store: SpillStore, length: int) -> None:
        self.text = store.tape(np.uint8)
        self._store = store
        self._length = length
        self._origins = BucketQueue(store, _ORIGIN_DTYPE)
        self._copies = store.tape(_SPAN_DTYPE)

    def add_route(self, passages: Iterable[Passage]) -> None:
        """Append a route's unseen passages, unless they all come from one document and so have nothing to remove."""
        documents = (
            list(group)
            for _, group in groupby(
                self._unseen(passages), lambda passage: passage.precedence
            )
        )
        first = next(documents, None)
        second = next(documents, None)
        for document_passages in chain([first, second], documents) if second else ():
            document_offset = len(self.text)
            for passage in document_passages:
                self._append(passage, document_offset)

    def repeats(self) -> Iterator[pa.RecordBatch]:
        """Yield the spans of all substrings whose first occurrence is in another document."""
        for known_duplicates in self._copies.blocks():
            yield pa.record_batch(
                [known_duplicates[name] for name in SPAN_SCHEMA.names],
                schema=SPAN_SCHEMA,
            )
        for duplicates in self._later_occurrences().drain():
            origins = self._origins.at(
                int(duplicates["key"][0]) // self._store.block
            ).read()
            passage_indices = (
                origins["offset"].searchsorted(duplicates["key"], "right") - 1
            )
            is_cross_doc = (
                duplicates["first"] < origins["document_offset"][passage_indices]
            )
            positions = duplicates["key"][is_cross_doc]
            starts, stops, passage_indices = merge_spans(
                positions, positions + self._length, passage_indices[is_cross_doc]
            )
            shifts = (origins["start"] - origins["offset"])[passage_indices]
            yield pa.record_batch(
                [origins["block"][passage_indices], starts + shifts, stops + shifts],
                schema=SPAN_SCHEMA,
            )

    def _unseen(self, passages: Iterable[Passage]) -> Iterator[Passage]:
        """Record known duplicates and exact matches of an earlier document's cached passages, and yield the rest."""
        precedence_by_text: dict[bytes, int] = {}
        for passage in passages:
            if len(precedence_by_text) > _PASSAGE_CACHE_SIZE:
                precedence_by_text.clear()
            if (
                passage.text is None
                or precedence_by_text.setdefault(passage.text, passage.precedence)
                < passage.precedence
            ):
                self._copies.append(
                    struct.pack("3q", passage.block, passage.start, passage.stop)
                )
            else:
                yield passage

    def _append(self, passage: Passage, document_offset: int) -> None:
        offset = len(self.text)
        self.text.append(passage.text + bytes([SEPARATOR]))
        # Index the origin under every position range the passage overlaps, so each range can be read independently.
        for range_index in range(
            offset // self._store.block,
            (offset + len(passage.text)) // self._store.block + 1,
        ):
            self._origins.at(range_index).append(
                struct.pack("4q", offset, document_offset, passage.block, passage.start)
            )

    def _later_occurrences(self) -> ExternalSorter:
        """Return every position whose substring also occurs earlier, with the position of its ``first`` occurrence."""
        duplicates, pending_group = ExternalSorter(
            self._store, first=np.int64
        ), self._store.tape(np.int64)

        def add_duplicates(positions: np.ndarray, first_positions: np.ndarray) -> None:
            duplicates.add(
                positions[positions > first_positions],
                first=first_positions[positions > first_positions],
            )

        def flush_pending_group() -> None:
            if len(pending_group) > 1:
                first_position = min(
                    positions.min() for positions in pending_group.blocks()
                )
                for positions in pending_group.blocks():
                    add_duplicates(positions, np.full(len(positions), first_position))

        for positions, lcp in iter_sorted_suffixes(self.text, self._length):
            # A substring's occurrences are adjacent in suffix order. A block's last group may continue in the next.
            group_starts = np.flatnonzero(lcp < self._length)
            if len(group_starts):
                pending_group.append(positions[: group_starts[0]].tobytes())
                flush_pending_group()
                first_positions = np.minimum.reduceat(positions, group_starts)[:-1]
                add_duplicates(
                    positions[group_starts[0] : group_starts[-1]],
                    np.repeat(first_positions, np.diff(group_starts)),
                )
                pending_group, positions = (
                    self._store.tape(np.int64),
                    positions[group_starts[-1] :],
                )
            pending_group.append(positions.tobytes())
        flush_pending_group()
        return duplicates
