"""Suffix and LCP array construction by external-memory induced sorting (Bingmann, Fischer and Osipov, 2013).

An *LMS* (leftmost S-type) suffix is smaller than both of its neighbours in the text. Given the sorted LMS suffixes,
two scans induce the order of the rest: an ascending scan for L-type suffixes (greater than their successor) and a
descending scan for S-type suffixes. Each scan pops suffixes from a priority queue and pushes their predecessors. On
unsorted LMS suffixes, the same scans sort the LMS substrings, which run from one LMS position to the next. Their ranks
form a reduced text of at most half the length, whose suffixes are sorted recursively to order the LMS suffixes.

Each suffix is stored as a tuple with its successor's rank and its preceding symbols, so scans rarely read the text.
In the top-level scans, the tuple also holds the longest common prefix (LCP) length with the previous suffix. All data
that scales with the text is kept in spillable buffers, and the working set is a few blocks of tuples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from changemill.llm.arrays import find_run_starts
from changemill.llm.suffixes.queues import BucketQueue, ExternalSorter, SpillableBuffer

# This byte never occurs in valid UTF-8. It is always treated as a mismatch, even against itself.
SEPARATOR = 0xFF
MAX_DEPTH = 65_000

# Number of symbols cached per tuple: the suffix's first symbol, then the preceding symbols from right to left.
_CONTEXT_LENGTH = 11

_QUEUED, _UNFOLDED, _SEED = range(3)


def iter_sorted_suffixes(
    text: SpillableBuffer, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the suffixes of separator-terminated bytes in descending order, one block at a time.

    Yields their positions and each one's LCP length with the previous suffix, capped at ``depth``.
    """
    if len(text):
        for suffixes in _RecursionLevel(text, np.arange(257)).sort(depth):
            yield suffixes["position"], suffixes["common"]


class _RecursionLevel:
    """One level of the recursive suffix sort.

    ``bounds`` partitions the alphabet into buckets that hold either a single symbol or less than a block of suffixes.
    """

    def __init__(self, text: SpillableBuffer, bounds: np.ndarray) -> None:
        self.text = text
        self.bounds = bounds
        self.store = text.store
        fields = [
            ("position", "i8"),
            ("rank", "i8"),
            ("context", text.dtype, _CONTEXT_LENGTH),
        ]
        self.dtype = np.dtype(
            [*fields, ("common", "u2"), ("run", "u2"), ("steps", "u1")], align=True
        )

    def sort(self, depth: int = 0) -> Iterator[np.ndarray]:
        """Yield all suffixes in descending order, with LCP lengths if ``depth`` is nonzero."""
        for _, suffixes, _ in self._induce(
            self._sorted_valleys(self._valley_ranks(), depth), depth
        ):
            yield suffixes

    def bucket_of(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the bucket of each suffix's first symbol."""
        symbols = suffixes["context"][:, 0].astype(np.int64)
        return (
            symbols
            if len(self.bounds) > self.bounds[-1]
            else self.bounds.searchsorted(symbols, "right") - 1
        )

    def predecessors(self, suffixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the suffixes starting one symbol before those at ``indices``, each with its successor's rank."""
        predecessors = suffixes.take(indices)
        predecessors["position"] -= 1
        predecessors["steps"] += 1
        predecessors["context"][:, :-1] = predecessors["context"][:, 1:]
        if len(
            to_refill := np.flatnonzero(predecessors["steps"] == _CONTEXT_LENGTH - 1)
        ):
            predecessors["context"][to_refill], predecessors["steps"][to_refill] = (
                self._context(predecessors["position"][to_refill]),
                0,
            )
        return predecessors

    def _context(self, positions: np.ndarray) -> np.ndarray:
        return self.text.windows(positions - _CONTEXT_LENGTH + 1, _CONTEXT_LENGTH)[
            :, ::-1
        ]

    def _tuples(self, positions: np.ndarray) -> np.ndarray:
        suffixes = np.zeros(len(positions), self.dtype)
        suffixes["position"], suffixes["context"] = positions, self._context(positions)
        return suffixes

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions in text order, i.e. the last decrease in symbol value before an increase."""
        positions = np.empty(0, np.int64)
        is_decrease = np.empty(0, bool)
        for start in range(0, len(self.text), self.store.block):
            symbols = self.text.read(start, start + self.store.block + 1)
            changes = find_run_starts(symbols)[1:]
            positions = np.append(positions[-1:], start + changes)
            is_decrease = np.append(
                is_decrease[-1:], symbols[changes] < symbols[changes - 1]
            )
            yield positions[:-1][is_decrease[:-1] & ~is_decrease[1:]]

    def _induce(
        self, lms_suffixes: Iterable[np.ndarray], depth: int = 0, complete: bool = True
    ) -> _InductionScan:
        """Run the ascending scan and return the descending scan. Within a bucket, induced suffixes precede seeds.

        If ``complete`` is false, the descending scan receives only the seeds that induce another suffix.
        """
        ascending_queue = BucketQueue(self.store, self.dtype)
        descending_queue = BucketQueue(self.store, self.dtype)
        last_suffix = self._tuples(np.array([len(self.text) - 1]))
        ascending_queue.push(2 * self.bucket_of(last_suffix), last_suffix)
        for seeds in lms_suffixes:
            ascending_queue.push(2 * self.bucket_of(seeds) + 1, seeds)
        for bucket, suffixes, is_induced in _InductionScan(
            self, ascending_queue, 1, depth
        ):
            seed_mask = (
                is_induced
                if complete
                else is_induced
                & (suffixes["context"][:, 1] < suffixes["context"][:, 0])
            )
            descending_queue.at(-2 * bucket + 1).append(
                suffixes.compress(seed_mask).tobytes()
            )
        return _InductionScan(self, descending_queue, -1, depth)

    def _valley_ranks(self) -> SpillableBuffer:
        """Return each LMS suffix's rank among the LMS suffixes, in text order."""
        reduced_text, bounds = self._reduced_text()
        if bounds[-1] == len(reduced_text):
            return reduced_text
        sorter = ExternalSorter(self.store, rank=np.int64)
        ranks = self.store.tape(np.int64)
        remaining = len(reduced_text)
        for suffixes in _RecursionLevel(reduced_text, bounds).sort():
            sorter.add(
                suffixes["position"], rank=remaining - 1 - np.arange(len(suffixes))
            )
            remaining -= len(suffixes)
        for records in sorter.drain():
            ranks.append(records["rank"].tobytes())
        return ranks

    def _reduced_text(self) -> tuple[SpillableBuffer, np.ndarray]:
        """Return the reduced text, which holds the dense rank of each LMS substring, and its bucket bounds."""
        sorter, splitters = ExternalSorter(self.store, from_top=np.int64), []
        num_seen, num_distinct, last_rank = 0, 0, -1
        for _, suffixes, is_induced in self._induce(
            map(self._tuples, self._valleys()), complete=False
        ):
            context = suffixes["context"]
            lms_indices = np.flatnonzero(is_induced & (context[:, 1] > context[:, 0]))
            if len(lms_indices):
                ranks = suffixes["rank"][lms_indices]
                descending_ranks = num_distinct + np.cumsum(
                    ranks != _shift_right(ranks, last_rank)
                )
                sorter.add(suffixes["position"][lms_indices], from_top=descending_ranks)
                splitters += descending_ranks[
                    -num_seen % self.store.block :: self.store.block
                ].tolist()
                num_seen, num_distinct, last_rank = (
                    num_seen + len(lms_indices),
                    int(descending_ranks[-1]),
                    ranks[-1],
                )
        reduced_text = self.store.tape(np.min_scalar_type(num_distinct))
        for records in sorter.drain():
            reduced_text.append(
                (num_distinct - records["from_top"])
                .astype(reduced_text.dtype)
                .tobytes()
            )
        # Give the rank at each block boundary its own bucket, so the buckets in between hold less than one block.
        return reduced_text, np.unique(
            [
                0,
                num_distinct,
                *(
                    num_distinct - rank + offset
                    for rank in splitters
                    for offset in (0, 1)
                ),
            ]
        )

    def _sorted_valleys(
        self, ranks: SpillableBuffer, depth: int
    ) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes in ascending order. Their LCPs are computed directly and used to induce all others."""
        raw_dtype = np.dtype((np.void, self.dtype.itemsize))
        offset = 0
        sorter = ExternalSorter(self.store, suffix=raw_dtype, head=(np.uint8, (depth,)))
        for positions in self._valleys():
            prefixes = {"head": self.text.windows(positions, depth)} if depth else {}
            sorter.add(
                ranks.read(offset, offset + len(positions)),
                suffix=self._tuples(positions).view(raw_dtype),
                **prefixes,
            )
            offset += len(positions)
        last_prefix = np.full((1, depth), SEPARATOR, np.uint8)
        for records in sorter.drain():
            lms_suffixes = records["suffix"].copy().view(self.dtype)
            prefixes = records["head"].copy()
            lms_suffixes["rank"] = records["key"]
            if depth:
                lms_suffixes["common"] = _common_prefix_lengths(
                    prefixes, np.concatenate([last_prefix, prefixes[:-1]])
                )
                lms_suffixes["run"], last_prefix = (
                    _common_prefix_lengths(prefixes, prefixes[:, :1]),
                    prefixes[-1:],
                )
            yield lms_suffixes


class _InductionScan:
    """An ascending (1) or descending (-1) pass over a queue that yields ``(bucket, suffixes, is_induced)``."""

    def __init__(
        self, level: _RecursionLevel, queue: BucketQueue, direction: int, depth: int
    ) -> None:
        self._level = level
        self._queue = queue
        self._direction = direction
        self._prefixes = _LcpInducer(depth) if depth else None
        self._ranks_given = 0

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        while (priority := self._queue.lowest) is not None:
            bucket = abs(priority // 2)
            low, high = self._level.bounds[bucket : bucket + 2].tolist()
            blocks = (
                self._one_symbol(bool(priority % 2))
                if high - low == 1
                else self._many_symbols(low, high)
            )
            for suffixes, is_induced in blocks:
                yield bucket, suffixes, is_induced

    def _one_symbol(self, is_seed: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Stream a single-symbol bucket of any size. Its suffixes were pushed in order, so no sort is needed."""
        reverse = is_seed and self._direction < 0
        last_rank = -1
        blocks = self._queue.pop().blocks(reverse)
        for suffixes in (
            self._prefixes.joined(blocks, reverse)
            if self._prefixes and is_seed
            else blocks
        ):
            ranks = suffixes["rank"].copy()
            is_induced = np.full(len(suffixes), not is_seed)
            self._rank(suffixes, np.cumsum(ranks != _shift_right(ranks, last_rank)))
            self._push(suffixes, self._induces(suffixes, is_induced))
            last_rank = ranks[-1]
            yield suffixes, is_induced

    def _many_symbols(
        self, low: int, high: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Process a bucket of rare symbols in memory: expand all suffixes induced within the bucket, then sort."""

        def has_predecessor_in_bucket(suffixes: np.ndarray) -> np.ndarray:
            return (suffixes["context"][:, 1] >= low) & (
                suffixes["context"][:, 1] < high
            )

        base_priority = self._queue.lowest // 2 * 2
        queued = self._pop_whole(base_priority)
        seeds = self._pop_whole(base_priority + 1)
        # Seeds were ranked in ascending order, regardless of this scan's direction.
        seeds["rank"] *= self._direction
        frontiers = [self._join([queued, seeds])]
        kinds = [np.repeat([_QUEUED, _SEED], [len(queued), len(seeds)])]
        successor_parts = [np.arange(len(frontiers[0]))]
        num_processed = 0
        while len(frontier := frontiers[-1]):
            indices = np.flatnonzero(
                self._induces(frontier, kinds[-1] != _SEED)
                & has_predecessor_in_bucket(frontier)
            )
            frontiers.append(self._level.predecessors(frontier, indices))
            kinds.append(np.full(len(indices), _UNFOLDED))
            successor_parts.append(num_processed + indices)
            num_processed += len(frontier)
        if not num_processed:
            return

        suffixes, kind, successors = (
            self._join(frontiers),
            np.concatenate(kinds),
            np.concatenate(successor_parts),
        )
        symbols = (suffixes["context"][:, 0].astype(np.int64) - low) * self._direction
        known_ranks = np.where(kind == _UNFOLDED, 0, suffixes["rank"])
        order, ranks = _sort_by_key_chain(
            (3 * symbols + kind) * (np.ptp(known_ranks) + 1) + known_ranks,
            successors,
            len(frontiers) - 1,
        )
        suffixes, is_induced = suffixes.take(order), kind[order] != _SEED
        self._rank(suffixes, ranks + 1)
        self._push(
            suffixes,
            self._induces(suffixes, is_induced) & ~has_predecessor_in_bucket(suffixes),
        )
        yield suffixes, is_induced

    def _induces(self, suffixes: np.ndarray, is_induced: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes whose predecessor comes later in this scan."""
        symbols = suffixes["context"][:, 0]
        prev_symbols = suffixes["context"][:, 1]
        is_ahead = (
            prev_symbols > symbols if self._direction > 0 else prev_symbols < symbols
        )
        return (is_ahead | (prev_symbols == symbols) & is_induced) & (
            suffixes["position"] > 0
        )

    def _rank(self, suffixes: np.ndarray, one_based_ranks: np.ndarray) -> None:
        suffixes["rank"] = self._ranks_given + one_based_ranks
        self._ranks_given += int(one_based_ranks[-1])

    def _push(self, suffixes: np.ndarray, mask: np.ndarray) -> None:
        indices = np.flatnonzero(mask)
        predecessors = self._level.predecessors(suffixes, indices)
        if self._prefixes:
            predecessors["common"], predecessors["run"] = self._prefixes.induce(
                suffixes, indices
            )
        self._queue.push(
            2 * self._direction * self._level.bucket_of(predecessors), predecessors
        )

    def _pop_whole(self, priority: int) -> np.ndarray:
        return (
            self._queue.pop().read()
            if self._queue.lowest == priority
            else self._join([])
        )

    def _join(self, parts: Iterable[np.ndarray]) -> np.ndarray:
        return np.frombuffer(
            bytearray().join(part.view(np.uint8) for part in parts), self._level.dtype
        )


class _LcpInducer:
    """Induces LCP lengths during a byte-level scan (Fischer, WADS 2011).

    The LCP of two suffixes pushed consecutively for the same symbol is one plus the minimum LCP scanned between their
    successors. ``run`` is the length of a suffix's leading run of identical symbols.
    """

    def __init__(self, depth: int) -> None:
        self._depth = depth
        self._last_symbol = -1
        self._last_run = 0
        self._least_since_push = np.full(256, -1, np.int32)

    def joined(
        self, blocks: Iterable[np.ndarray], reverse: bool
    ) -> Iterator[np.ndarray]:
        """Yield a bucket's seeds with each LCP made relative to the previously scanned suffix.

        At the boundary between induced suffixes and seeds, only the leading runs can match.
        """
        carry = 0
        for block_index, seeds in enumerate(blocks):
            lcp = seeds["common"]
            if reverse:
                carry, lcp[:] = lcp[-1], _shift_right(lcp, carry)
            if not block_index:
                lcp[0] = (
                    min(self._last_run, seeds["run"][0])
                    if seeds["context"][0, 0] == self._last_symbol
                    else 0
                )
            yield seeds

    def induce(
        self, suffixes: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP and run lengths for the predecessors of the suffixes at ``indices``.

        Must be called for every block of scanned suffixes.
        """
        self._last_symbol, self._last_run = int(suffixes["context"][-1, 0]), int(
            suffixes["run"][-1]
        )
        lcp = np.append(suffixes["common"], np.uint16(self._depth))
        symbols = suffixes["context"][:, 1][indices]
        order = symbols.argsort(kind="stable")
        grouped_indices = indices[order]
        group_starts = find_run_starts(symbols[order])
        pushed_symbols = symbols[order[group_starts]]
        min_lcp = np.empty(len(indices), np.int32)

        min_lcp[order[1:]] = np.minimum.reduceat(lcp, grouped_indices + 1)[:-1]
        min_lcp[order[group_starts]] = np.minimum(
            self._least_since_push[pushed_symbols],
            np.minimum.accumulate(lcp)[grouped_indices[group_starts]],
        )
        self._least_since_push = np.minimum(self._least_since_push, lcp.min())
        self._least_since_push[pushed_symbols] = np.minimum.accumulate(lcp[::-1])[::-1][
            grouped_indices[np.roll(group_starts, -1) - 1] + 1
        ]

        run_lengths = suffixes["run"][indices] * (symbols == self._last_symbol)
        return tuple(
            np.minimum(lengths + 1, self._depth) * (symbols != SEPARATOR)
            for lengths in (min_lcp, run_lengths)
        )


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.empty_like(values)
    shifted[0], shifted[1:] = fill_value, values[:-1]
    return shifted


def _sort_by_key_chain(
    keys: np.ndarray, successors: np.ndarray, max_chain_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort items by the keys along their successor chains. Return the order and sorted ranks (ties share the lowest).

    Uses prefix doubling: each round re-sorts only the tied items and compares twice as many keys.
    """
    order, ranks = keys.argsort(), np.empty_like(keys)
    indices = np.arange(len(keys))
    sorted_keys = keys[order]
    for steps_left in range((max_chain_length - 1).bit_length(), -1, -1):
        group_starts = find_run_starts(sorted_keys)
        group_sizes = np.diff(group_starts, append=len(indices))
        ranks[order[indices]] = np.repeat(indices[group_starts], group_sizes)
        indices = indices[np.repeat(group_sizes > 1, group_sizes)]
        if not steps_left or not len(indices):
            break
        tied = order[indices]
        refined_keys = ranks[tied] * len(keys) + ranks[successors[tied]]
        tie_order = refined_keys.argsort()
        order[indices], sorted_keys, successors = (
            tied[tie_order],
            refined_keys[tie_order],
            successors[successors],
        )
    return order, ranks[order]


def _common_prefix_lengths(
    prefixes: np.ndarray, other_prefixes: np.ndarray
) -> np.ndarray:
    """Return the row-wise LCP length in bytes, stopping at the first separator."""
    is_mismatch = (prefixes != other_prefixes) | (prefixes == SEPARATOR)
    first_mismatch = is_mismatch.argmax(axis=1)
    return np.where(
        is_mismatch[np.arange(len(prefixes)), first_mismatch],
        first_mismatch,
        prefixes.shape[1],
    )
