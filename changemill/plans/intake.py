"""Ingestion step shared by all silver write paths: validate, split and count typed changes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from changemill.functions.columns import (
    all_not_null,
    is_delete,
    commit_position,
    sum_or_zero,
)
from changemill.lake import Lake
from changemill.operators.changes import is_valid_change, get_valid_changes
from changemill.operators.quality import (
    is_valid,
    build_quarantine_columns,
    split_by_validity,
)
from changemill.sources.files import HadoopFolder
from changemill.sources.rejected import build_lineage_columns, with_origin
from changemill.sources.schemas import conform_to_schema, create_empty_df
from changemill.sources.versioned import CommitMarker, StagedData
from changemill.spec import TableSpec

_LINEAGE_COLUMNS = ("image_json", "_origin")


@dataclass(frozen=True)
class StagedBatch:
    """A batch of one table's changes, validated and written but not yet committed.

    Attributes:
        accepted: The valid changes with a non-null key.
        rejected: The invalid changes, in the quarantine schema.
        events: The number of changes in the batch.
        quarantined: The number of invalid changes.
        upserts: The number of non-delete rows in ``accepted``.
    """

    accepted: StagedData | DataFrame
    rejected: StagedData | DataFrame
    events: int
    quarantined: int
    upserts: int


def extract_table_changes(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a table's well-formed changes, with the origin and raw row image JSON needed for quarantine."""
    return get_valid_changes(with_origin(bronze), [spec], keep=_LINEAGE_COLUMNS)


def get_malformed_rows(
    lake: Lake, bronze: DataFrame, mark: CommitMarker | None = None
) -> DataFrame:
    """Return the bronze rows that are not well-formed changes to any of the lake's tables, with lineage columns."""
    return (
        with_origin(bronze)
        .filter(~is_valid_change(lake.tables).eqNullSafe(True))
        .withColumns(build_lineage_columns(mark))
    )


@contextmanager
def take_in(
    lake: Lake,
    spec: TableSpec,
    changes: DataFrame,
    mark: CommitMarker | None = None,
    last_only: bool = False,
) -> Iterator[StagedBatch]:
    """Stage and count the accepted and rejected changes in a single pass.

    JSON parsing is the most expensive step of a silver load. Staging its output on shared storage avoids
    recomputation on a second read or executor loss. Staged data not moved into a table is deleted on exit.
    With ``last_only``, only the latest valid change per key is accepted, at the cost of a shuffle.
    """
    valid_flag = F.col("_valid")
    metrics = Observation()
    is_accepted = valid_flag & all_not_null(spec.keys)
    validated = (
        _with_lineage_columns(changes)
        .select(*spec.change_fields, *_LINEAGE_COLUMNS, is_valid(spec).alias("_valid"))
        .withColumns(
            {name: F.when(~valid_flag, F.col(name)) for name in _LINEAGE_COLUMNS}
        )
    )
    audit_columns = build_quarantine_columns(spec) | build_lineage_columns(mark)
    output = (
        (
            _drop_superseded_changes(validated, spec)
            if last_only
            else validated.withColumn("_events", F.lit(1))
        )
        .observe(
            metrics,
            sum_or_zero("_events").alias("events"),
            F.count_if(~valid_flag).alias("quarantined"),
            F.count_if(is_accepted & ~is_delete()).alias("upserts"),
        )
        .filter(is_accepted | ~valid_flag)
        .withColumns(
            {
                name: F.when(~valid_flag, column)
                for name, column in audit_columns.items()
            }
        )
    )
    fields = lake.quarantine(spec).fields
    staging_dir = HadoopFolder(lake.spark, lake.incoming)
    batch_id = uuid.uuid4().hex

    def get_partition(subdir: str) -> StagedData | DataFrame:
        return (
            StagedData(f"{staging_dir.path}/{subdir}")
            if staging_dir.exists(subdir)
            else create_empty_df(lake.spark, fields)
        )

    try:
        conform_to_schema(output, {**fields, "_valid": "boolean"}).write.partitionBy(
            "_valid"
        ).parquet(f"{staging_dir.path}/{batch_id}")
        yield StagedBatch(
            get_partition(f"{batch_id}/_valid=true"),
            get_partition(f"{batch_id}/_valid=false"),
            **metrics.get,
        )
    finally:
        staging_dir.discard(batch_id)


def quarantine_invalid(
    lake: Lake, spec: TableSpec, changes: DataFrame, mark: CommitMarker | None = None
) -> DataFrame:
    """Append the invalid changes to the table's quarantine, and return the valid ones."""
    valid, rejected = split_by_validity(_with_lineage_columns(changes), spec)
    lake.quarantine(spec).append(
        rejected.withColumns(build_lineage_columns(mark)), mark
    )
    return valid.select(*changes.columns)


def _drop_superseded_changes(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the latest valid change per key and all invalid ones; ``_events`` counts the changes each row represents.

    Identical invalid changes (including origin) collapse to one row per task for the shuffle and are exploded after.
    """
    valid_flag = F.col("_valid")
    row_count = F.col("_copies")
    change = F.struct(*(name for name in validated.columns if name not in spec.keys))
    event_counts = F.when(valid_flag, F.array(row_count)).otherwise(
        F.array_repeat(F.lit(1), row_count.cast("int"))
    )
    return (
        validated.withColumn(
            "_rejected", F.when(~valid_flag, F.struct(F.spark_partition_id(), change))
        )
        .groupBy(*spec.keys, "_rejected")
        .agg(
            F.max_by(change, commit_position()).alias("_last"),
            F.count("*").alias("_copies"),
        )
        .select(*spec.keys, "_last.*", row_count)
        .withColumn("_events", F.explode(event_counts))
    )


def _with_lineage_columns(changes: DataFrame) -> DataFrame:
    """Add the lineage columns. Changes parsed elsewhere have no raw row image, so ``image_json`` defaults to null."""
    return with_origin(
        changes
        if "image_json" in changes.columns
        else changes.withColumn("image_json", F.lit(None))
    )
