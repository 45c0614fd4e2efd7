"""Shard documents by vector bin packing (Panigrahy et al., 2011), jointly balancing bytes, tokens and rows.

Identical texts form a group. Groups are assigned largest first, each to the shard whose residual capacity has the
highest dot product with the group's demand. This heuristic is sequential, so it runs in two phases. *Large* groups, of
which there are at most 768 per shard, are packed on the driver. The rest are hashed into buckets called *lanes*, and a
task packs each lane into its share of the remaining capacity.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.llm.frames import ShuffledOrder, unpack_row, pack_row
from changemill.llm.text import encode_utf8, word_count
from changemill.operators.joins import lookup_join
from changemill.sources.scratch import materialize

DIMENSIONS = ("bytes", "tokens", "rows")

# Relative weight of each dimension. Bytes take priority when a few large texts prevent balancing all three.
DIMENSION_WEIGHTS = (1.0, 0.2, 0.005)

# Approximate number of groups per shard in each lane.
LANE_DEPTH = 512

# A group is large if it exceeds this fraction of a shard's capacity in any dimension.
_LARGE_GROUP_FRACTION = 1 / 256

# A group that exceeds a shard's capacity is split into parts of about this fraction of a shard.
_GROUP_SPLIT_FRACTION = 1 / 16

_GROUP_KEY = ("digest", "part")
_ASSIGNMENT_SCHEMA = "digest binary, part long, shard int"


def stored_size(text: Column | str) -> Column:
    """Return a text's stored size in bytes, including a one-byte terminator."""
    return F.length(encode_utf8(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | None = None,
    weights: Sequence[float] = DIMENSION_WEIGHTS,
    lane_depth: int = LANE_DEPTH,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, replacing columns of the same name.

    Slots are contiguous from 0, in a seeded random order. ``tokens`` is the row's token count (default: word count).
    Identical texts are co-located in one shard unless together they exceed its capacity, in which case they are
    distributed by id. Null texts are treated as empty. Every row gets a slot, including duplicates and rows with no id.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows_df = docs.select(
        pack_row(),
        F.unhex(F.md5(encode_utf8("text"))).alias("digest"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        stored_size("text").alias("bytes"),
        F.zeroifnull(word_count("text") if tokens is None else tokens)
        .cast("long")
        .alias("tokens"),
        F.lit(1).alias("rows"),
    )
    demands_df = materialize(rows_df.drop("row"), "demands")
    sum_exprs = [F.sum(name).alias(name) for name in DIMENSIONS]
    totals = demands_df.agg(*sum_exprs).first()
    capacity = np.array([max(totals[name] or 0, 1) / num_shards for name in DIMENSIONS])

    split_index = _group_split_index(
        demands_df.groupBy("digest").agg(*sum_exprs), capacity
    )
    groups_df = materialize(
        demands_df.groupBy("digest", split_index.alias("part")).agg(*sum_exprs),
        "groups",
    )
    assignments_df = _assign_groups(
        groups_df, num_shards, capacity, np.asarray(weights, float), lane_depth
    )
    sharded_df = lookup_join(
        rows_df.select("row", "draw", "digest", split_index.alias("part")),
        assignments_df,
        _GROUP_KEY,
        "inner",
    )
    indexed_df = ShuffledOrder(sharded_df, "shard", F.lit(1)).with_offsets()
    return unpack_row(indexed_df, {"shard": F.col("shard"), "slot": F.col("offset")})


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory per shard, with file names that sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def pack_bins(
    demands: np.ndarray, residual: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the bin for each row of ``demands``, updating ``residual`` in place. Ties go to the first row and bin."""
    bins = np.empty(len(demands), np.int32)
    weighted_demands = demands * weights
    for item in np.argsort(-weighted_demands.sum(axis=1), kind="stable"):
        bins[item] = best_bin = (residual @ weighted_demands[item]).argmax()
        residual[best_bin] -= demands[item]
    return bins


def _fill_ratio(capacity: np.ndarray) -> Column:
    """Return the largest fraction of a shard's capacity that a group uses in any dimension."""
    return F.greatest(
        *(
            F.col(name) / limit
            for name, limit in zip(DIMENSIONS, capacity.tolist(), strict=True)
        )
    )


def _group_split_index(groups_df: DataFrame, capacity: np.ndarray) -> Column:
    """Return a row's split index if its group is oversized, else 0. Fewer than three groups per shard are oversized."""
    oversized_groups = (
        groups_df.select("digest", _fill_ratio(capacity).alias("fill"))
        .filter("fill > 1")
        .collect()
    )
    num_splits = F.lit(1)
    for group in oversized_groups:
        num_splits = F.when(
            F.col("digest") == F.lit(group.digest),
            math.ceil(group.fill / _GROUP_SPLIT_FRACTION),
        ).otherwise(num_splits)
    return F.pmod("draw", num_splits)


def _assign_groups(
    groups_df: DataFrame,
    num_shards: int,
    capacity: np.ndarray,
    weights: np.ndarray,
    lane_depth: int,
) -> DataFrame:
    def normalize_demands(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in DIMENSIONS]) / capacity
        )

    def build_assignments(table: pa.Table, bins: np.ndarray) -> pa.Table:
        return table.select(_GROUP_KEY).append_column(
            "shard", pa.array(bins, pa.int32())
        )

    sort_keys = [(name, "ascending") for name in _GROUP_KEY]
    fill_ratio = _fill_ratio(capacity)
    large_groups = (
        groups_df.filter(fill_ratio > _LARGE_GROUP_FRACTION)
        .toArrow()
        .sort_by(sort_keys)
    )
    residual = np.ones((num_shards, len(DIMENSIONS)))
    large_groups = build_assignments(
        large_groups, pack_bins(normalize_demands(large_groups), residual, weights)
    )
    free_capacity = residual.clip(min=1e-12)

    def pack_lane(key: tuple[pa.Scalar, ...], lane: pa.Table) -> pa.Table:
        lane = lane.sort_by(sort_keys)
        demands = normalize_demands(lane)
        # Rotate the shard order per lane so that ties do not always go to the first shard.
        shard_order = np.roll(np.arange(num_shards), key[-1].as_py())
        lane_capacity = (
            free_capacity[shard_order] / free_capacity.sum(axis=0) * demands.sum(axis=0)
        )
        return build_assignments(
            lane, shard_order[pack_bins(demands, lane_capacity, weights)]
        )

    # Groups 256, 65,536, ... times the average row size would not fit a regular lane's share of a shard. They are
    # proportionally rarer, so each size tier gets its own, smaller set of lanes.
    rows_per_shard = float(capacity[-1])
    tier = F.floor(F.log(256.0, F.greatest(fill_ratio * rows_per_shard, F.lit(1.0))))
    num_lanes = F.ceil(rows_per_shard / lane_depth / F.pow(F.lit(256), tier))
    small_groups_df = groups_df.filter(fill_ratio <= _LARGE_GROUP_FRACTION).withColumns(
        {"tier": tier, "lane": F.pmod(F.xxhash64(*_GROUP_KEY), num_lanes)}
    )
    small_groups_df = small_groups_df.groupBy("tier", "lane").applyInArrow(
        pack_lane, _ASSIGNMENT_SCHEMA
    )
    return materialize(
        small_groups_df.union(
            groups_df.sparkSession.createDataFrame(large_groups, _ASSIGNMENT_SCHEMA)
        ),
        "placement",
    )
