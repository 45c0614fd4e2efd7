"""Operations on a block of documents: extract anchors, route passages and remove duplicate spans."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from changemill.llm.arrays import rows_to_batches, merge_spans, find_run_starts
from changemill.llm.suffixes.anchors import COMMON_FLAG, Anchoring, mix_bits
from changemill.llm.suffixes.shards import Passage

MESSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "block": pa.int64(), "entries": pa.binary()}
)
PASSAGE_SCHEMA = pa.schema(
    {name: pa.binary() if name == "text" else pa.int64() for name in Passage._fields}
)
DEDUPLICATED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)

# An anchor is identified by its bucket and tag. A collision only causes extra bytes to be shuffled.
# The mark is 2 * the first block section containing the anchor, plus 1 if the anchor occurs in multiple documents.
_OCCURRENCE_DTYPE = np.dtype([("tag", "u4"), ("mark", "u2")])
_ROUTING_DTYPE = np.dtype([("tag", "u4"), ("route", "u4")])

# Passages split at the first occurrence's section boundaries. Short sections make most passages of a near-duplicate
# match exactly.
_SECTION_BYTES = 256
_PASSAGE_STRINGS = 1024


class TextBlock:
    """Documents (``block``, ``doc_id``, ``draw``, ``text``) concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("draw", "ascending")])
        texts = rows["text"].to_pylist()
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.data = b"".join(texts)
        self.offsets = np.cumsum([0, *map(len, texts)])

    def sightings(self, anchoring: Anchoring, num_buckets: int) -> pa.Table:
        """Return the block's distinct rare anchors, packed into one message per bucket."""
        starts, _, doc_indices, anchors = anchoring.runs(self.data, self.offsets)
        rare_runs = np.flatnonzero(anchors < COMMON_FLAG)
        keys = _keys(anchors[rare_runs], num_buckets)
        order = keys.argsort()
        group_starts = find_run_starts(keys[order])
        runs = rare_runs[order]
        first_run = np.minimum.reduceat(runs, group_starts)
        last_run = np.maximum.reduceat(runs, group_starts)
        keys = keys[order[group_starts]]
        entries = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
        entries["tag"] = keys
        entries["mark"] = starts[first_run] // _SECTION_BYTES * 2 + (
            doc_indices[first_run] != doc_indices[last_run]
        )
        return _pack_messages(keys >> 32, np.full(len(keys), self.number), entries)

    def passages(
        self, anchoring: Anchoring, num_buckets: int, route_messages: pa.Table
    ) -> pa.Table:
        """Return the routed passages, omitting the text of those already emitted by an earlier document in the block."""
        precedence = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_pylist()
        precedence_by_text = {}
        passages = []
        duplicates = []
        for start, stop, doc_index, route in self._routed(
            anchoring, num_buckets, route_messages
        ):
            content = self.data[start:stop]
            if (
                precedence_by_text.setdefault(content, precedence[doc_index])
                < precedence[doc_index]
            ):
                duplicates.append((start, stop, doc_index))
            else:
                passages.append(
                    Passage(
                        route, precedence[doc_index], self.number, start, stop, content
                    )
                )
        # Known duplicates can go to any shard, so route them by start offset to spread the load.
        for start, stop, doc_index in np.transpose(
            merge_spans(*np.reshape(duplicates, (-1, 3)).T)
        ).tolist():
            passages.append(
                Passage(start, precedence[doc_index], self.number, start, stop, None)
            )
        return pa.Table.from_batches(
            rows_to_batches(passages, PASSAGE_SCHEMA), PASSAGE_SCHEMA
        )

    def without(self, spans: pa.Table) -> pa.Table:
        """Merge overlapping or adjacent spans, and return each document's spans and the bytes left after removal."""
        spans = spans.sort_by("start")
        starts, stops = spans["start"].to_numpy(), spans["stop"].to_numpy()
        starts, stops, doc_indices = merge_spans(
            starts, stops, self.offsets.searchsorted(starts, "right") - 1
        )
        bounds = doc_indices.searchsorted(np.arange(len(self.offsets)))

        def remove_spans(doc_index: int) -> bytes:
            doc_spans = slice(bounds[doc_index], bounds[doc_index + 1])
            gaps = zip(
                [self.offsets[doc_index], *stops[doc_spans]],
                [*starts[doc_spans], self.offsets[doc_index + 1]],
                strict=True,
            )
            return b"".join(self.data[start:stop] for start, stop in gaps)

        relative_offsets = [
            starts - self.offsets[doc_indices],
            stops - self.offsets[doc_indices],
        ]
        spans_by_doc = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(relative_offsets, ["start", "stop"])
        )
        kept_bytes = [remove_spans(doc_index) for doc_index in range(len(self.doc_ids))]
        return pa.table(
            [self.doc_ids, np.diff(self.offsets), spans_by_doc, kept_bytes],
            schema=DEDUPLICATED_SCHEMA,
        )

    def _routed(
        self, anchoring: Anchoring, num_buckets: int, route_messages: pa.Table
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the start, stop, document index and route of consecutive substrings that share a route.

        Common anchors use their own tag as the route.
        """
        starts, stops, doc_indices, anchors = anchoring.runs(self.data, self.offsets)
        keys = _keys(anchors, num_buckets)
        routed_keys, entries = _unpack_messages(
            route_messages, "bucket", _ROUTING_DTYPE
        )
        routed_keys = np.append(
            routed_keys << 32 | entries["tag"], np.iinfo(np.int64).max
        )
        indices = routed_keys.searchsorted(keys)
        is_common = anchors >= COMMON_FLAG
        routes = (
            np.where(is_common, keys, np.append(entries["route"], 0)[indices])
            & 0xFFFFFFFF
        )
        has_route = is_common | (routed_keys[indices] == keys)
        merged_spans = merge_spans(
            starts[has_route], stops[has_route], (doc_indices << 32 | routes)[has_route]
        )
        for start, stop, doc_route_key in np.transpose(merged_spans).tolist():
            for chunk_start in range(start, stop, _PASSAGE_STRINGS):
                yield chunk_start, min(
                    chunk_start + _PASSAGE_STRINGS, stop
                ) + anchoring.length - 1, *divmod(doc_route_key, 1 << 32)


def route_shared_anchors(anchor_messages: pa.Table) -> pa.Table:
    """Assign routes to a bucket's anchors that occur in multiple documents, returning one message per affected block.

    The route is a hash of the first section containing the anchor, so the anchors of a duplicated passage share it.
    """
    blocks, occurrences = _unpack_messages(anchor_messages, "block", _OCCURRENCE_DTYPE)
    order = occurrences["tag"].argsort()
    group_starts = find_run_starts(occurrences["tag"][order])
    counts = np.diff(group_starts, append=len(order))
    first_indices = np.minimum.reduceat(order, group_starts)
    sections = blocks[first_indices] << 16 | occurrences["mark"][first_indices] >> 1

    entries = np.empty(len(order), _ROUTING_DTYPE)
    is_shared = occurrences["mark"] % 2 == 1
    entries["tag"] = occurrences["tag"]
    entries["route"][order] = np.repeat(mix_bits(sections.view(np.uint64)), counts)
    is_shared[order] |= np.repeat(counts > 1, counts)
    return _pack_messages(
        np.full(is_shared.sum(), anchor_messages["bucket"][0].as_py()),
        blocks[is_shared],
        entries[is_shared],
    )


def _keys(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash anchors to keys with the bucket in the high 32 bits and the tag in the low 32 bits."""
    return (mix_bits(anchors) % np.uint64(num_buckets << 32)).view(np.int64)


def _pack_messages(
    buckets: np.ndarray, blocks: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Serialize entries into one row per (bucket, block). One key must be constant and the other sorted ascending."""
    group_starts = find_run_starts(buckets + blocks)
    packed = [
        entries[start:stop].tobytes()
        for start, stop in pairwise([*group_starts, len(entries)])
    ]
    return pa.table(
        [buckets[group_starts], blocks[group_starts], packed], schema=MESSAGE_SCHEMA
    )


def _unpack_messages(
    messages: pa.Table, sender_col: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of senders and entries, sorted by sender."""
    messages = messages.sort_by(sender_col)
    packed = messages["entries"].to_pylist()
    senders = np.repeat(
        messages[sender_col].to_numpy(),
        [len(entries) // dtype.itemsize for entries in packed],
    )
    return senders, np.frombuffer(b"".join(packed), dtype)
