"""Current table state: one row per key, determined by its latest change."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import all_not_null
from changemill.operators.joins import lookup_join, union_by_name
from changemill.spec import POSITION_COLUMNS, TableSpec

# This also limits the size of the broadcast list of mismatched buckets.
_CHECKSUM_BUCKETS = 1 << 16


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = POSITION_COLUMNS,
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key. Nulls sort lowest, and null is a valid key value.

    This uses an aggregation, so each task shuffles only one row per key regardless of how many it reads.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value per key."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_fn(F.struct(*non_key_cols), F.struct(*order_by)).alias("_picked"))
        .select(*(name if name in keys else f"_picked.{name}" for name in df.columns))
    )


def to_snapshot_changes(
    df: DataFrame, position_cols: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Convert table rows to snapshot reads with a null position, so that any real change supersedes them."""
    return df.withColumns(
        {"op": F.lit("r"), **dict.fromkeys(position_cols, F.lit(None).cast("bigint"))}
    )


def apply_changes(
    current: DataFrame | None, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply each key's latest change to ``current`` as an upsert or delete. ``None`` is treated as an empty table."""
    change_log = changes.filter(all_not_null(spec.keys)).select(*spec.change_fields)
    if current is not None:
        change_log = change_log.unionByName(
            to_snapshot_changes(current.select(*spec.fields))
        )
    return (
        get_latest_per_key(change_log, spec.keys)
        .filter("op <> 'd'")
        .select(*spec.fields)
    )


def broadcast_upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Upsert ``changes``, keeping the latest row per key. The set of changed keys must be small enough to broadcast."""
    changed_keys = F.broadcast(changes.select(*keys).distinct())
    candidates = lookup_join(target, changed_keys, keys, "left_semi").unionByName(
        changes
    )
    return lookup_join(target, changed_keys, keys, "left_anti").unionByName(
        get_latest_per_key(candidates, keys, order_by)
    )


def compare_states(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Full outer join two states, returning each key with its ``old`` and ``new`` structs and an ``effect``.

    The effect is 'inserted', 'deleted', 'updated' or 'unchanged'.
    """
    row_image = F.struct(*_non_key_fields(spec))
    effect = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old.select(*spec.keys, row_image.alias("old"))
        .join(new.select(*spec.keys, row_image.alias("new")), list(spec.keys), "full")
        .withColumn("effect", effect)
    )


def prune_matching_buckets(
    old: DataFrame, new: DataFrame, spec: TableSpec
) -> list[DataFrame]:
    """Drop the key hash buckets that match in both states, without shuffling their rows.

    Identical rows cancel out in a bucket's 64-bit XOR checksum, so matching buckets have a checksum of zero.
    """
    bucket = F.pmod(F.xxhash64(*spec.keys), _CHECKSUM_BUCKETS)
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    row_hash = F.xxhash64(*spec.fields, *map(F.isnull, spec.fields))
    states = [df.select(*spec.fields, bucket.alias("_bucket")) for df in (old, new)]
    mismatched = (
        union_by_name(states)
        .groupBy("_bucket")
        .agg(F.bit_xor(row_hash).alias("_checksum"))
        .filter("_checksum <> 0")
    )
    return [
        df.join(F.broadcast(mismatched), "_bucket", "left_semi").drop("_bucket")
        for df in states
    ]


def compute_net_changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the minimal change feed from ``old`` to ``new``, with ``old_*`` and ``new_*`` columns."""
    op = F.when(F.isnull("old"), "c").when(F.isnull("new"), "d").otherwise("u")
    value_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in _non_key_fields(spec)
    ]
    return (
        compare_states(old, new, spec)
        .filter("effect <> 'unchanged'")
        .select(*spec.keys, op.alias("op"), *value_cols)
    )


def _non_key_fields(spec: TableSpec) -> list[str]:
    return [name for name in spec.fields if name not in spec.keys]
