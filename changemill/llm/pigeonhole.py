"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into m partitions and assign partition i a threshold t[i] >= -1, such that the thresholds sum to
d - m + 1. Two fingerprints that differ in at most d bits then differ in at most t[i] bits of some partition i.
This holds for any partitioning and any such thresholds, so the choices made here affect only the cost of a search,
never its result.

Correlated bits are grouped into the same partition. The resulting skew is useful: a fingerprint with a common value
skips the partition (threshold -1) and searches a larger radius in partitions where its value is rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64

# Histograms are built over fields of at most this many bits. Fields within a partition are assumed independent.
FIELD_BITS = 11

# Each probe shuffles one row, which costs about as much as this many comparisons.
PROBE_COST = 50

BitPositions = tuple[int, ...]


def hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest partition count for uniformly distributed fingerprints. Larger inputs get wider keys."""

    def estimate_cost(num_partitions: int) -> float:
        budgets = np.array_split(np.arange(max_distance + 1), num_partitions)
        num_probes = sum(
            hamming_ball_size(FINGERPRINT_BITS // num_partitions, len(budget) - 1)
            for budget in budgets
        )
        return num_probes * (
            PROBE_COST + num_fingerprints / 2 ** (FINGERPRINT_BITS // num_partitions)
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def bit_products(fingerprints: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix: for each pair of bits, the number of fingerprints with both set."""
    bits = (
        fingerprints[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1
    ).astype(float)
    return (bits.T @ bits).astype(np.int64)


def group_bits(
    products: np.ndarray, num_fingerprints: int, num_partitions: int
) -> list[BitPositions]:
    """Build equal-width partitions by greedily adding the unassigned bit most correlated with a partition's bits."""
    mean = products.diagonal() / num_fingerprints
    std = np.sqrt(mean * (1 - mean))
    scale = np.outer(std, std)
    correlation = np.divide(
        abs(products / num_fingerprints - np.outer(mean, mean)),
        scale,
        np.zeros_like(scale),
        where=scale > 0,
    )
    # A constant bit adds no selectivity, so treat it as perfectly correlated.
    correlation[std == 0] = 1

    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for positions in np.array_split(np.arange(FINGERPRINT_BITS), num_partitions):
        selected: list[int] = []
        while len(selected) < len(positions):
            selected.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, selected or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(tuple(selected))
    return partitions


def field_counts(
    fingerprints: np.ndarray, partitions: Sequence[BitPositions]
) -> np.ndarray:
    """Return a histogram of values for each field of the partitions, one row per field."""
    fields = [field for bits in partitions for field in _fields(bits)]
    return np.array(
        [
            np.bincount(_extract_field(fingerprints, field), minlength=1 << FIELD_BITS)
            for field in fields
        ]
    )


def build_bitmask(bits: Sequence[int]) -> np.uint64:
    """Return a mask with only the given bits set."""
    return np.uint64(sum(1 << bit for bit in bits))


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and, for each field, the fraction of fingerprints at each distance from each value."""

    partitions: Sequence[BitPositions]
    max_distance: int
    size: int
    shares: dict[BitPositions, np.ndarray]

    @classmethod
    def from_counts(
        cls, partitions: Sequence[BitPositions], max_distance: int, counts: np.ndarray
    ) -> SearchPlan:
        """Build a plan from the histograms returned by ``field_counts``."""
        num_fingerprints = int(counts[0].sum())
        values = np.arange(1 << FIELD_BITS)
        distributions = {}
        for field, histogram in zip(
            (x for bits in partitions for x in _fields(bits)), counts, strict=True
        ):
            distribution = np.zeros((max_distance + 1, len(values)))
            distribution[0] = histogram / num_fingerprints
            for bit in range(len(field)):
                distribution[1:] += distribution[:-1, values ^ 1 << bit]
            distributions[field] = distribution
        return cls(partitions, max_distance, num_fingerprints, distributions)

    def costs(self, fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
        """Estimate a partition's candidate plus probe cost: one row per threshold from -1, one column per fingerprint."""
        distances = range(self.max_distance + 1)
        joint, *marginals = (
            self.shares[field][:, _extract_field(fingerprints, field)]
            for field in _fields(bits)
        )
        for marginal in marginals:
            joint = np.array(
                [
                    (joint[: distance + 1] * marginal[distance::-1]).sum(axis=0)
                    for distance in distances
                ]
            )
        probe_counts = np.array(
            [[float(hamming_ball_size(len(bits), radius))] for radius in distances]
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                self.size * joint.cumsum(axis=0) + PROBE_COST * probe_counts,
            ]
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Find each fingerprint's minimum-cost thresholds by dynamic programming, one row per partition.

        A threshold t uses t + 1 units of a budget of d + 1. ``min_cost[u]`` is the minimum cost of allocating u units
        to the partitions processed so far.
        """
        budget = self.max_distance + 1
        indices = np.arange(len(fingerprints))
        min_cost = np.full((budget + 1, len(fingerprints)), np.inf)
        min_cost[0] = 0
        choices = []
        for bits in self.partitions:
            costs = self.costs(fingerprints, bits)
            options = [
                costs[: used + 1] + min_cost[used::-1] for used in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_cost = np.array([option.min(axis=0) for option in options])

        remaining = np.full(len(fingerprints), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, indices])
            remaining = remaining - allocations[-1]
        return np.array(allocations[::-1]) - 1

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (partition index, probe keys, query fingerprints) for every key within each query's thresholds."""
        for index, (bits, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(fingerprints), strict=True)
        ):
            for distance in range(thresholds.max(initial=-1) + 1):
                queries = fingerprints[thresholds >= distance]
                for flipped in combinations(bits, distance):
                    yield index, queries & build_bitmask(bits) ^ build_bitmask(
                        flipped
                    ), queries


def _fields(bits: BitPositions) -> list[BitPositions]:
    return [
        bits[start : start + FIELD_BITS] for start in range(0, len(bits), FIELD_BITS)
    ]


def _extract_field(fingerprints: np.ndarray, field: BitPositions) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1).astype(np.intp) << position
        for position, bit in enumerate(field)
    )
