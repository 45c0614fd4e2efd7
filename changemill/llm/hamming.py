"""Hamming distance search over 64-bit fingerprints: index, probe and verify using a ``pigeonhole`` search plan."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.llm.arrays import concat_ranges, find_run_starts
from changemill.llm.pigeonhole import (
    FINGERPRINT_BITS,
    SearchPlan,
    bit_products,
    field_counts,
    group_bits,
    build_bitmask,
    choose_partition_count,
)
from changemill.operators.joins import lookup_join
from changemill.sources.scratch import materialize

TILE_SIZE = 512

_MAX_BATCH_PAIRS = 1 << 19
_BUCKET_KEY = ("part", "key")
_EDGE_SCHEMA = "one long, other long"


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect distinct ``fingerprint`` values within ``max_distance``.

    Skewed buckets are split into tiles of about ``tile_size`` fingerprints, and tile pairs are spread across tasks.
    Each task emits only a spanning forest of its verified pairs, which preserves the connected components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    row_count = fingerprints.count()
    if not row_count:
        return fingerprints.sparkSession.createDataFrame([], _EDGE_SCHEMA)
    plan = _build_search_plan(
        fingerprints,
        row_count,
        max_distance,
        partitions or choose_partition_count(row_count, max_distance),
    )
    entries = fingerprints.mapInArrow(
        partial(_generate_bucket_entries, plan),
        "part int, key long, fingerprint long, probes boolean",
    )
    return _pair_tiles(materialize(entries, "probes"), tile_size).mapInArrow(
        partial(_verify_candidates, max_distance), _EDGE_SCHEMA
    )


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _build_search_plan(
    fingerprints: DataFrame, row_count: int, max_distance: int, n_partitions: int
) -> SearchPlan:
    partitions = group_bits(
        _sum_counts(fingerprints, bit_products), row_count, n_partitions
    )
    counts = _sum_counts(fingerprints, partial(field_counts, partitions=partitions))
    return SearchPlan.from_counts(partitions, max_distance, counts)


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape count arrays returned by ``count_fn`` over all fingerprints."""
    zero_counts = count_fn(np.empty(0, np.uint64))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sum(
            (count_fn(_to_uint64(batch["fingerprint"])) for batch in batches),
            zero_counts,
        ).reshape(-1, FINGERPRINT_BITS)
        yield pa.record_batch({"line": np.arange(len(rows)), "counts": list(rows)})

    sums = F.expr(
        f"array({', '.join(f'sum(counts[{i}])' for i in range(FINGERPRINT_BITS))})"
    )
    rows = (
        fingerprints.mapInArrow(sum_partition, "line long, counts array<long>")
        .groupBy("line")
        .agg(sums)
        .collect()
    )
    return np.array([counts for _, counts in sorted(rows)]).reshape(zero_counts.shape)


def _generate_bucket_entries(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint, yield an index entry per bit partition and a probe entry per lookup key."""

    def build_entry_batch(
        part: int, keys: np.ndarray, values: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        parts = np.full(len(keys), part, np.int32)
        probe_flags = np.full(len(keys), is_probe)
        columns = [parts, keys.view(np.int64), values.view(np.int64), probe_flags]
        return pa.record_batch(columns, [*_BUCKET_KEY, "fingerprint", "probes"])

    for batch in batches:
        fingerprints = _to_uint64(batch["fingerprint"])
        for part, bits in enumerate(plan.partitions):
            yield build_entry_batch(
                part, fingerprints & build_bitmask(bits), fingerprints, False
            )
        for probe in plan.probes(fingerprints):
            yield build_entry_batch(*probe, True)


def _pair_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Cross join the tiles of ``probing`` and ``indexed`` fingerprints within each bucket."""
    side_filters = {"probing": F.col("probes"), "indexed": ~F.col("probes")}
    tile_counts = (
        F.ceil(F.count_if(predicate) / tile_size).alias(f"{side}_tiles")
        for side, predicate in side_filters.items()
    )
    skewed_buckets = (
        entries.groupBy(*_BUCKET_KEY)
        .agg(*tile_counts)
        .filter("greatest(probing_tiles, indexed_tiles) > 1")
    )
    entries_with_counts = lookup_join(
        entries, materialize(skewed_buckets, "buckets"), _BUCKET_KEY
    ).fillna(1, ["probing_tiles", "indexed_tiles"])

    def build_tiles(side: str, other_side: str) -> DataFrame:
        tile_id = F.pmod(F.xxhash64("fingerprint"), F.col(f"{side}_tiles")).alias(
            f"{side}_tile"
        )
        other_tile_ids = F.sequence(
            F.lit(0), F.greatest(F.col(f"{other_side}_tiles") - 1, F.lit(0))
        )
        by_tile = entries_with_counts.filter(side_filters[side]).groupBy(
            *_BUCKET_KEY, tile_id, f"{other_side}_tiles"
        )
        return by_tile.agg(F.collect_list("fingerprint").alias(side)).withColumn(
            f"{other_side}_tile", F.explode(other_tile_ids)
        )

    join_keys = [*_BUCKET_KEY, "probing_tile", "indexed_tile"]
    return (
        build_tiles("probing", "indexed")
        .join(build_tiles("indexed", "probing"), join_keys)
        .select(*side_filters)
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_sizes, index_sizes = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        chunk_starts = find_run_starts(
            np.cumsum(probe_sizes * index_sizes) // _MAX_BATCH_PAIRS
        )
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            probing, indexed = (
                _to_uint64(column[start:stop].flatten()) for column in batch.columns
            )
            n_probing = probe_sizes[start:stop]
            n_indexed = index_sizes[start:stop]
            pairs_per_probe = np.repeat(n_indexed, n_probing)
            src = np.repeat(probing, pairs_per_probe)
            dst = indexed[
                concat_ranges(
                    np.repeat(np.cumsum(n_indexed) - n_indexed, n_probing),
                    pairs_per_probe,
                )
            ]
            # Matching pairs are found in both directions, so keep only one.
            is_match = (np.bitwise_count(src ^ dst) <= max_distance) & (src > dst)
            edges = spanning_forest(src[is_match], dst[is_match])
            yield pa.record_batch(
                [endpoints.view(np.int64) for endpoints in edges], ["one", "other"]
            )


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
