"""Anchors (minimizers): hashes shared by all occurrences of a substring, and usually by adjacent substrings.

A substring's anchor is the minimum hash of its n-grams, as in winnowing (Schleimer et al., SIGMOD 2003). N-grams that
are common in the corpus rank after all others (Jain et al., 2020), so a substring that only partly overlaps
boilerplate is anchored on a rare n-gram, which reduces skew.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from changemill.llm.arrays import find_run_starts

# Anchors at or above this value come from common n-grams.
COMMON_FLAG = np.uint64(1 << 63)

_COMMON_HIT_THRESHOLD = 4
_SLOT_BITS = 22
_MAX_BATCH_STRINGS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to unsigned integers so that all bits are well distributed."""
    mixed = (values ^ values >> 32) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 29


@dataclass(frozen=True)
class Anchoring:
    """Anchor selection for substrings of ``length`` bytes. Correctness does not depend on ``common_slots``."""

    length: int
    common_slots: np.ndarray

    @classmethod
    def from_sample(cls, length: int, sample: Iterable[bytes]) -> "Anchoring":
        """Create an instance that treats the frequent n-grams of a corpus sample as common."""
        hashes, counts = np.unique(
            _hash_ngrams(b"".join(sample), _choose_ngram_size(length)),
            return_counts=True,
        )
        return cls(
            length,
            np.unique(_hashes_to_slots(hashes[counts >= _COMMON_HIT_THRESHOLD])).astype(
                np.int32
            ),
        )

    def runs(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop, document index and anchor of each run of substrings that share an anchor.

        ``data`` holds concatenated documents. Start and stop bound the substrings' start offsets, and no substring
        crosses a document boundary.
        """
        is_common = np.zeros(1 << _SLOT_BITS, np.uint8)
        is_common[self.common_slots] = 1
        ngram_size, starts, anchors = (
            _choose_ngram_size(self.length),
            [np.empty(0, np.int64)],
            [np.empty(0, np.uint64)],
        )
        for batch_start in range(0, len(data) - self.length + 1, _MAX_BATCH_STRINGS):
            hashes = _hash_ngrams(
                data[batch_start : batch_start + _MAX_BATCH_STRINGS + self.length - 1],
                ngram_size,
            )
            minimizers = _sliding_minimum(
                hashes >> 1 | is_common.take(_hashes_to_slots(hashes)) * COMMON_FLAG,
                self.length - ngram_size + 1,
            )
            doc_starts = (
                offsets[
                    offsets.searchsorted(batch_start) : offsets.searchsorted(
                        batch_start + len(minimizers)
                    )
                ]
                - batch_start
            )
            run_starts = np.sort(np.append(find_run_starts(minimizers), doc_starts))
            starts.append(batch_start + run_starts)
            anchors.append(minimizers[run_starts])

        starts, anchors = np.concatenate(starts), np.concatenate(anchors)
        doc_indices = offsets.searchsorted(starts, "right") - 1
        stops = np.minimum(
            np.append(starts, len(data))[1:], offsets[doc_indices + 1] - self.length + 1
        )
        return tuple(
            values[starts < stops] for values in (starts, stops, doc_indices, anchors)
        )


def _choose_ngram_size(length: int) -> int:
    """Choose the n-gram size. Longer n-grams give fewer chance matches; shorter ones give fewer anchors."""
    return max(length * 3 // 5, 1)


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _hash_ngrams(data: bytes, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    words = np.ndarray(
        max(len(data) - width + 1, 0), "<u8", data + bytes(8), strides=(1,)
    )
    hashes = mix_bits(words << 64 - 8 * width)
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = hashes[:-step] * (_HASH_MULTIPLIER + 2 * width) + hashes[step:]
        width = width + step
    return hashes


def _sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
