"""Row-level deletes inferred from truncates and snapshots, which the source never emits explicitly.

Inferred deletes are ordinary typed changes. They sort before any real change at the same log position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import (
    count_at_most,
    is_delete,
    long_array,
    commit_position,
)
from changemill.operators.joins import lookup_join
from changemill.spec import POSITION_COLUMNS, TableSpec

# Range join bins span 16, 256, 4,096, ... ids. Each chunk uses the largest bin size that does not exceed its width.
_LEVEL_BITS = 4


def infer_truncate_deletes(
    changes: DataFrame, truncates: Sequence[tuple[int, int]], spec: TableSpec
) -> DataFrame:
    """Emit a delete for the key of each non-delete change at the position of the next truncate, if any."""
    timestamps, lsns = (
        long_array(values).alias(name)
        for name, values in zip(POSITION_COLUMNS, zip(*sorted(truncates)))
    )
    truncate_positions = F.arrays_zip(timestamps, lsns)
    next_truncate = F.get(
        truncate_positions, count_at_most(truncate_positions, commit_position())
    ).alias("_truncate")
    truncated_keys = (
        changes.filter(~is_delete())
        .select(*spec.keys, next_truncate)
        .filter("_truncate IS NOT NULL")
    )
    return _as_deletes(
        truncated_keys.select(*spec.keys, "_truncate.*").distinct(), spec
    )


def get_complete_chunks(chunks: DataFrame, reads: DataFrame) -> DataFrame:
    """Return snapshot chunks with exactly ``row_count`` reads at their position. ``reads`` must be deduplicated."""
    with_counts = lookup_join(
        chunks, reads.groupBy(*POSITION_COLUMNS).count(), POSITION_COLUMNS
    )
    return with_counts.filter(F.zeroifnull("count") == F.col("row_count")).select(
        "first_id", "last_id", *POSITION_COLUMNS
    )


def infer_snapshot_deletes(
    changes: DataFrame, chunks: DataFrame, reads: DataFrame, spec: TableSpec
) -> DataFrame:
    """Emit a delete at a chunk's position for each previously seen key that is in its range but not in its reads.

    Chunks may span ten ids or billions. Each is assigned to a few bins of roughly its own width, and each key is
    matched against one bin of every size in use, which turns the range join into an equi-join.
    """
    (key,) = spec.keys
    width = F.col("last_id").cast("double") - F.col("first_id") + 1
    level = F.least(F.floor(F.log2(width) / _LEVEL_BITS) * _LEVEL_BITS, F.lit(60)).cast(
        "int"
    )
    chunks_with_level = chunks.filter("first_id <= last_id").select(
        F.struct("*").alias("_chunk"), level.alias("_level")
    )
    bins_sql = "explode(sequence(shiftright(_chunk.first_id, _level), shiftright(_chunk.last_id, _level))) AS _bin"
    levels = long_array(chunks_with_level.agg(F.collect_set("_level")).first()[0]).cast(
        "array<int>"
    )

    known_keys = (
        changes.groupBy(key)
        .agg(F.min(commit_position()).alias("_since"))
        .withColumn("_level", F.explode(levels))
    )
    in_range = F.col(key).between(F.col("_chunk.first_id"), F.col("_chunk.last_id"))
    expected_keys = (
        known_keys.withColumn("_bin", F.expr(f"shiftright(bigint({key}), _level)"))
        .join(chunks_with_level.selectExpr("*", bins_sql), ["_level", "_bin"])
        .withColumns({name: F.col("_chunk")[name] for name in POSITION_COLUMNS})
        .filter(in_range & (F.col("_since") < commit_position()))
    )
    return _as_deletes(
        expected_keys.select(key, *POSITION_COLUMNS).join(
            reads, [key, *POSITION_COLUMNS], "left_anti"
        ),
        spec,
    )


def _as_deletes(deleted_keys: DataFrame, spec: TableSpec) -> DataFrame:
    null_fields = {
        name: F.lit(None).cast(dtype)
        for name, dtype in spec.fields.items()
        if name not in spec.keys
    }
    return deleted_keys.withColumns({"op": F.lit("d"), **null_fields}).select(
        *spec.change_fields
    )
