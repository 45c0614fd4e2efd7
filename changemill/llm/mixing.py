"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded random order to form a token ring, which is split into fixed-size
blocks. The blocks of the mix are allocated to sources by highest quotient, so every shard gets a whole number of
blocks from each source. Each source is then read from a seeded offset in its ring, wrapping around as needed, so no
token is repeated until all of that source's tokens have been used once.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import integer_divide
from changemill.llm.frames import ShuffledOrder, unpack_row, pack_row
from changemill.llm.text import word_count
from changemill.operators.joins import lookup_join
from changemill.sources.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# The plan holds one quota per source and shard. Up to this limit, it is computed on the driver and broadcast;
# above it, the same plan is computed on the executors and joined.
MAX_QUOTAS = 2_000_000

_PLAN_SCHEMA = (
    "source struct<name: string>, source_size long, target double, cuts array<long>"
)

# The block size is reduced until the smallest target spans this many blocks, keeping its rounding error near 0.1%.
_MIN_BLOCKS = 500


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight (missing sources are excluded) or a callable that takes all
    sources, sorted by code point with nulls last, and returns their weights. The mix contains ``volume`` times the
    corpus token count and uses each source at most ``max_epochs`` times. ``block_tokens`` is the maximum block size.

    The number of sources is unbounded. A callable runs on the driver, which must have enough memory for the returned
    weights, and for the source names if the callable reads them.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 3
    shards: int = 16
    block_tokens: int = 2048
    seed: int = 0

    def weigh(self, sources: Sequence[str | None]) -> Sequence[float]:
        """Return the weight of each of the sorted sources."""
        weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        if any(weight < 0 for weight in weights):
            raise ValueError("weights must not be negative")
        return weights


def plan_mix(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Annotate each row with its contribution to the mix. ``tokens`` is the row's length (default: word count).

    Adds or replaces ``size``, ``source_size``, ``target`` (per source), ``taken`` (tokens sampled, including repeats)
    and ``pieces``, the sampled spans, each with its ``shard`` and its ``start`` and ``stop`` within the document. Null
    is treated as a regular source. Null or empty texts have size 0 and are never sampled. Duplicate rows and rows
    without an id count as separate documents. The result is deterministic regardless of partitioning.
    """
    plan_df = _build_document_plan(docs, config, tokens)
    return unpack_row(
        plan_df,
        {
            name: F.col(name)
            for name in ("size", "source_size", "target", "taken", "pieces")
        },
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the mix as whole, unmodified rows, each repeated as many times as ``plan_mix`` samples it.

    At most two documents per source are partially sampled; a partial copy counts if it covers at least half.
    """
    copies = integer_divide(
        2 * F.col("taken") + F.col("size"), 2 * F.greatest("size", F.lit(1))
    ).cast("int")
    return unpack_row(
        _build_document_plan(docs, config, tokens).select(
            "row", F.explode(F.array_repeat(F.lit(0), copies))
        )
    )


def compute_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: Fraction
) -> list[Fraction]:
    """Split ``total`` by weight, redistributing any excess over a cap proportionally among the other sources."""
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(exact_weights)
    for source in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: caps[i] / exact_weights[i],
    ):
        targets[source] = min(
            Fraction(caps[source]), total * exact_weights[source] / remaining_weight
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def allocate_sainte_lague(votes: Sequence[Fraction | int], seats: int) -> list[int]:
    """Allocate each seat to the highest quotient, votes / (2 * seats won + 1). Ties go to the earlier party.

    Quotients above a safe bound are allocated in bulk, so the seats left for the heap never outnumber the parties.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    lower_bound = max(Fraction(2 * seats - len(votes), 2), Fraction(0))
    seats_won = [
        math.ceil(lower_bound * vote / total - Fraction(1, 2)) for vote in votes
    ]
    heap = [
        (-Fraction(vote, 2 * seats_won[party] + 1), party)
        for party, vote in enumerate(votes)
    ]
    heapq.heapify(heap)
    for _ in range(seats - sum(seats_won)):
        party = heap[0][1]
        seats_won[party] += 1
        heapq.heapreplace(
            heap, (-Fraction(votes[party], 2 * seats_won[party] + 1), party)
        )
    return seats_won


def compute_cumulative_quotas(
    targets: Sequence[Fraction], block: int, shards: int
) -> list[list[int]]:
    """Return each source's cumulative block counts over the first 0, 1, ... equal-sized shards.

    Sainte-Laguë is house monotone (adding seats never costs a party one), so a shard's quota is the difference between
    consecutive counts, and every prefix of the shards is itself a proportional mix.
    """
    total_blocks = round(Fraction(sum(targets), block))
    allocations = [
        allocate_sainte_lague(targets, total_blocks * i // shards)
        for i in range(shards + 1)
    ]
    return [list(seats) for seats in zip(*allocations, strict=True)]


def _build_document_plan(
    docs: DataFrame, config: MixConfig, tokens: Column | None
) -> DataFrame:
    rows_df = docs.select(
        pack_row(),
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        F.zeroifnull(word_count("text") if tokens is None else tokens)
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw"),
    )
    source_order = ShuffledOrder(rows_df, "source", F.col("size"))
    plan_df = lookup_join(
        source_order.with_offsets(),
        _build_source_plan(source_order.totals(), config),
        ["source"],
        "inner",
    )
    # Use a single projection so that columns the caller does not select can be pruned before the shuffle.
    spans = _shard_overlaps(config)
    sampled_tokens = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return plan_df.withColumns({"pieces": spans, "taken": sampled_tokens})


def _build_source_plan(totals_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target, ring ``entry`` offset and shard boundaries (``cuts``, in tokens from it)."""
    max_sources = MAX_QUOTAS // config.shards
    source_sizes = {
        source.name: total for source, total in totals_df.take(max_sources + 1)
    }
    if len(source_sizes) > max_sources:
        return _build_distributed_plan(totals_df, config)
    names = sorted(source_sizes, key=_nulls_last_key)
    caps = [config.max_epochs * source_sizes[name] for name in names]
    targets = compute_capped_targets(
        config.weigh(names), caps, Fraction(config.volume) * sum(source_sizes.values())
    )
    block = max(
        min(
            [
                config.block_tokens,
                *(target // _MIN_BLOCKS for target in targets if target),
            ]
        ),
        1,
    )

    quotas = compute_cumulative_quotas(targets, block, config.shards)
    plan = [
        (
            (name,),
            source_sizes[name],
            float(target),
            [min(num_blocks * block, cap) for num_blocks in cumulative_blocks],
        )
        for name, target, cap, cumulative_blocks in zip(
            names, targets, caps, quotas, strict=True
        )
    ]
    return F.broadcast(
        _with_entry_offset(
            totals_df.sparkSession.createDataFrame(plan, _PLAN_SCHEMA),
            block,
            config.seed,
        )
    )


def _nulls_last_key(name: str | None) -> tuple[bool, str | None]:
    return name is None, name


def _with_entry_offset(plan_df: DataFrame, block: int, seed: int) -> DataFrame:
    entry_block = F.pmod(
        F.xxhash64(F.lit(seed), "source"), integer_divide("source_size", block) + 1
    )
    return plan_df.withColumn("entry", entry_block * block)


class _Source(NamedTuple):
    name: str | None
    size: int
    place: int
    weight: Fraction
    target: Fraction = Fraction(0)


class _LazySourceNames(Sequence):
    """A sequence of source names that is collected to the driver only when an element is accessed."""

    def __init__(self, names: RDD) -> None:
        self._names, self._count = names, names.count()

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, place: int) -> str | None:
        return self._fetched[place]

    @cached_property
    def _fetched(self) -> list[str | None]:
        return self._names.collect()


def _build_distributed_plan(totals_df: DataFrame, config: MixConfig) -> DataFrame:
    """Build the ``_build_source_plan`` result on the cluster, using an RDD as columns cannot hold exact fractions."""
    epochs = config.max_epochs
    sources = _build_weighted_sources(totals_df, config)
    tokens_per_weight = _solve_tokens_per_weight(
        sources,
        epochs,
        Fraction(config.volume) * totals_df.agg(F.sum("total")).first()[0],
    )
    sources = sources.map(
        lambda x: x._replace(
            target=min(Fraction(epochs * x.size), tokens_per_weight * x.weight)
        )
    ).cache()
    try:
        active_sources = sources.filter(lambda x: x.target)
        targets = active_sources.map(lambda x: x.target)
        total = targets.sum()
        block = max(
            (
                min(config.block_tokens, targets.min() // _MIN_BLOCKS)
                if total
                else config.block_tokens
            ),
            1,
        )
        total_blocks = round(Fraction(total, block))
        seat_counts = [
            total_blocks * i // config.shards for i in range(config.shards + 1)
        ]
        cutoffs = (
            _find_seat_cutoffs(active_sources, total, sorted(set(seat_counts) - {0}))
            if total_blocks
            else {}
        )

        def build_plan_row(source: _Source) -> tuple:
            cumulative_blocks = (
                _count_seats_won(source, *cutoffs[seats]) if seats else 0
                for seats in seat_counts
            )
            boundaries = [
                min(num_blocks * block, epochs * source.size)
                for num_blocks in cumulative_blocks
            ]
            return (source.name,), source.size, float(source.target), boundaries

        plan_df = totals_df.sparkSession.createDataFrame(
            sources.map(build_plan_row), _PLAN_SCHEMA
        )
        return materialize(_with_entry_offset(plan_df, block, config.seed), "quotas")
    finally:
        sources.unpersist()


def _build_weighted_sources(totals_df: DataFrame, config: MixConfig) -> RDD:
    sorted_totals = (
        totals_df.select("source.name", "total")
        .rdd.map(tuple)
        .sortBy(lambda pair: _nulls_last_key(pair[0]))
    )
    weights = sorted_totals.context.broadcast(
        config.weigh(_LazySourceNames(sorted_totals.keys()))
    )
    return sorted_totals.zipWithIndex().map(
        lambda pair: _Source(*pair[0], pair[1], Fraction(weights.value[pair[1]]))
    )


def _solve_tokens_per_weight(sources: RDD, epochs: int, total: Fraction) -> Fraction:
    """Solve for the tokens per unit weight in ``compute_capped_targets``, iterating until no new source is capped."""

    def refine_estimate(estimate: Fraction) -> Fraction:
        contributions = sources.map(
            lambda x: (
                (epochs * x.size, 0)
                if epochs * x.size <= estimate * x.weight
                else (0, x.weight)
            )
        )
        capped_tokens, uncapped_weight = contributions.reduce(_add_elementwise)
        return (
            (total - capped_tokens) / uncapped_weight if uncapped_weight else estimate
        )

    estimate = Fraction(0)
    while (next_estimate := refine_estimate(estimate)) > estimate:
        estimate = next_estimate
    return estimate


def _find_seat_cutoffs(
    parties: RDD, total: Fraction, seat_counts: Sequence[int]
) -> dict[int, tuple[Fraction, int]]:
    """Map each of the ascending ``seat_counts`` to the quotient and index of the party that wins the last seat.

    Rounding shifts a party by at most half a seat, so only about one seat per party is contested and needs sorting.
    """
    num_parties = parties.count()
    # Distinct fractions differ by at least 1 / (product of their denominators), so this scale preserves their order.
    scale = parties.map(lambda x: x.target.numerator).max() ** 2

    def get_contested_ranges(party: _Source) -> list[range]:
        numerator, denominator = (party.target / total).as_integer_ratio()
        bounds = (
            (max(2 * seats - num_parties, 0), 2 * seats + num_parties)
            for seats in seat_counts
        )
        return [
            range(
                *(
                    (half_seats * numerator + denominator - 1) // (2 * denominator)
                    for half_seats in pair
                )
            )
            for pair in bounds
        ]

    def generate_candidates(party: _Source) -> Iterator[tuple[int, ...]]:
        votes, denominator = party.target.as_integer_ratio()
        for seats, contested in zip(
            seat_counts, get_contested_ranges(party), strict=True
        ):
            for seats_won in contested:
                divisor = (2 * seats_won + 1) * denominator
                yield seats, divisor * scale // votes, party.place, votes, divisor

    sums = parties.map(
        lambda x: [
            n for seats in get_contested_ranges(x) for n in (seats.start, len(seats))
        ]
    ).reduce(_add_elementwise)
    cutoff_ranks, offset = set(), 0
    for seats, num_guaranteed, num_contested in zip(
        seat_counts, sums[::2], sums[1::2], strict=True
    ):
        cutoff_ranks.add(offset + seats - num_guaranteed - 1)
        offset += num_contested
    ranked = (
        parties.flatMap(generate_candidates)
        .sortBy(lambda candidate: candidate[:3])
        .zipWithIndex()
    )
    cutoffs = ranked.filter(lambda pair: pair[1] in cutoff_ranks).keys().collect()
    return {
        seats: (Fraction(votes, divisor), index)
        for seats, _, index, votes, divisor in cutoffs
    }


def _count_seats_won(
    party: _Source, cutoff_quotient: Fraction, cutoff_index: int
) -> int:
    """Count a party's winning quotients. A tie with the cutoff wins unless the party comes after ``cutoff_index``."""
    divisor, remainder = divmod(party.target, cutoff_quotient)
    return (
        (divisor + 1) // 2 if remainder or party.place <= cutoff_index else divisor // 2
    )


def _add_elementwise(left: Sequence, right: Sequence) -> list:
    return [x + y for x, y in zip(left, right, strict=True)]


def _shard_overlaps(config: MixConfig) -> Column:
    """Return a document's overlap with each shard per epoch. A document spanning ``entry`` starts in epoch -1."""
    size = F.col("size")
    ring_size = F.greatest("source_size", F.lit(1))
    boundaries = F.col("cuts")
    relative_offset = F.pmod(F.col("offset") - F.col("entry"), ring_size)
    epoch_offsets = F.array(
        *(relative_offset + epoch * ring_size for epoch in range(-1, config.max_epochs))
    )

    def find_overlaps(offset: Column) -> Column:
        def clip_to_shard(shard: Column) -> Column:
            start = F.greatest(boundaries[shard] - offset, F.lit(0))
            stop = F.least(boundaries[shard + 1] - offset, size)
            return F.struct(
                shard.alias("shard"), start.alias("start"), stop.alias("stop")
            )

        shards = F.sequence(F.lit(0), F.lit(config.shards - 1))
        return F.filter(
            F.transform(shards, clip_to_shard),
            lambda span: span["start"] < span["stop"],
        )

    offsets_in_mix = F.filter(
        epoch_offsets,
        lambda offset: (offset + size > 0) & (offset < boundaries[config.shards]),
    )
    return F.flatten(F.transform(offsets_in_mix, find_overlaps))
