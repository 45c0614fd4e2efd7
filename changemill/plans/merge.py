"""Merging batches of changes into the stored silver tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import all_not_null, is_delete, commit_position
from changemill.lake import Lake
from changemill.logs import log_event
from changemill.operators.changes import is_valid_change
from changemill.operators.joins import lookup_join
from changemill.operators.quality import (
    filter_applicable_changes,
    get_failed_rules,
    is_valid,
)
from changemill.operators.state import (
    get_latest_per_key,
    compute_net_changes,
    prune_matching_buckets,
)
from changemill.plans.intake import extract_table_changes, take_in, get_malformed_rows
from changemill.session import held, run_in_parallel
from changemill.sources.merged import CurrentStateTable
from changemill.sources.rejected import with_origin
from changemill.sources.versioned import CommitMarker
from changemill.spec import POSITION_COLUMNS, TableSpec


@dataclass(frozen=True)
class MergeResult:
    """Event counts for one merge, and the table versions before and after it."""

    spec: TableSpec
    events: int
    quarantined: int
    before: int
    after: int


def merge_changes(
    lake: Lake, spec: TableSpec, changes: DataFrame, mark: CommitMarker | None = None
) -> MergeResult:
    """Merge a table's valid typed changes into silver and quarantine the rest.

    The merge is idempotent for both silver and quarantine. Changes with no source file count as duplicates if
    their values are equal, unless their commit markers differ.
    """
    silver = lake.silver(spec)
    with take_in(lake, spec, changes, mark) as staged:
        if staged.quarantined:
            lake.quarantine(spec).append(staged.rejected, mark)
        version_before = silver.head().number
        if staged.events > staged.quarantined:
            silver.merge(staged.accepted)
    batch_id = mark.progress if mark else None
    log_event(
        "table_merged",
        source_table=spec.name,
        batch_id=batch_id,
        events=staged.events,
        quarantined=staged.quarantined,
    )
    return MergeResult(
        spec, staged.events, staged.quarantined, version_before, silver.head().number
    )


def merge_bronze(
    lake: Lake, bronze: DataFrame, mark: CommitMarker | None = None
) -> list[MergeResult]:
    """Merge a bronze batch into the affected tables as one unit, and store malformed rows separately."""
    pruned_before_json = F.when(
        is_valid_change(lake.tables) & ~is_delete(), None
    ).otherwise(F.col("before_json"))
    with lake.writing_silver(mark), held(
        with_origin(bronze).withColumn("before_json", pruned_before_json)
    ) as batch:
        return merge_tables(lake, batch, mark)


def merge_tables(
    lake: Lake, batch: DataFrame, mark: CommitMarker | None
) -> list[MergeResult]:
    """Merge a batch like ``merge_bronze``. The caller must have cached the batch and registered as a writer."""
    table_name = F.when(is_valid_change(lake.tables), F.col("source_table"))
    batch_tables = {name for (name,) in batch.select(table_name).distinct().collect()}

    def merge_table(spec: TableSpec) -> MergeResult:
        return merge_changes(lake, spec, extract_table_changes(batch, spec), mark)

    merge_jobs = [
        partial(merge_table, spec) for spec in lake.tables if spec.name in batch_tables
    ]
    malformed_writes = (
        [partial(lake.unsound.append, get_malformed_rows(lake, batch, mark), mark)]
        if None in batch_tables
        else []
    )
    return run_in_parallel(lake.spark, merge_jobs + malformed_writes)[: len(merge_jobs)]


def compact_silver(lake: Lake) -> None:
    """Compact each silver table's pending changes into its base data, so readers need not merge them on read."""
    run_in_parallel(lake.spark, [lake.silver(spec).settle for spec in lake.tables])


def backfill(
    lake: Lake,
    spec: TableSpec,
    start_date: date,
    end_date: date,
    bronze: DataFrame | None = None,
) -> MergeResult:
    """Merge an inclusive date range the stream missed. Only those partitions are read, and newer data is preserved."""
    bronze = lake.bronze.read(traced=True) if bronze is None else bronze
    batch = bronze.filter(F.col("ingest_date").between(start_date, end_date))
    return merge_changes(lake, spec, extract_table_changes(batch, spec))


def build_merge_report(lake: Lake, merge: MergeResult) -> DataFrame:
    """Return a single row of key counts by outcome for a merge into a current-state table.

    The batch is the lookup side, so a small one avoids shuffling the table. Unmatched keys are counted by subtraction.
    """
    spec = merge.spec
    table = _get_current_state_table(lake, merge.spec)
    changes = table.changes_between(merge.before, merge.after)
    if changes is None:
        raise ValueError(f"{spec.name} was rebuilt during the merge")
    latest_changes = get_latest_per_key(changes, spec.keys)
    row_image = F.struct(*spec.fields)
    existing = table.last_changes(merge.before).select(
        *spec.keys,
        F.when(~is_delete(), row_image).alias("_row"),
        commit_position().alias("_at"),
    )
    is_live = F.isnotnull("_row")
    is_newer = commit_position() > F.col("_at")
    match_counts = lookup_join(existing, latest_changes, spec.keys).agg(
        F.count_if(is_live).alias("earlier"),
        F.count_if(
            is_live & is_newer & ~is_delete() & (row_image != F.col("_row"))
        ).alias("updated"),
        F.count_if(is_live & is_newer & is_delete()).alias("deleted"),
        F.count_if((is_live | ~is_newer) & ~is_delete()).alias("met_upserts"),
        F.count_if(is_live & is_delete()).alias("met_deletes"),
    )
    batch_counts = latest_changes.agg(
        F.struct(
            F.count_if(~is_delete()).alias("upserts"),
            F.count_if(is_delete()).alias("deletes"),
        )
    )
    return match_counts.withColumn("batch", batch_counts.scalar()).selectExpr(
        f"'{spec.name}' AS source_table",
        f"{merge.events}L AS events",
        f"{merge.quarantined}L AS quarantined",
        "batch.upserts - met_upserts AS inserted",
        "updated",
        "met_upserts + met_deletes - updated - deleted AS unchanged",
        "deleted",
        "batch.deletes - met_deletes AS missed_deletes",
        "earlier + inserted - deleted AS silver_rows",
    )


def diff_versions(
    lake: Lake, spec: TableSpec, old_version: int, new_version: int | None = None
) -> DataFrame:
    """Return the net changes from one version of a current-state table to another, by default the latest.

    This shows what a rebuild or backfill corrected. The diff is usually small, so checksums prune most of
    the table before any rows are shuffled.
    """
    table = _get_current_state_table(lake, spec)
    return compute_net_changes(
        *prune_matching_buckets(table.read(old_version), table.read(new_version), spec),
        spec,
    )


def replay_quarantine(
    lake: Lake, spec: TableSpec, repairs: Mapping[str, Column]
) -> DataFrame:
    """Repair a table's quarantined changes, merge those that are now valid and keep the rest in quarantine.

    ``repairs`` maps field names to expressions. Repaired changes keep their commit position, so they never
    overwrite newer data. Returns the distinct repaired changes with the rules they still fail. A rebuild
    starts over from bronze, so rerun the replay afterward.
    """
    quarantine = lake.quarantine(spec)
    still_invalid = ~is_valid(spec)
    base_version = quarantine.head().number
    quarantined = quarantine.read_traced(base_version).withColumn(
        "_stored", F.struct(*quarantine.fields)
    )
    repaired = quarantined.withColumns(dict(repairs))
    lake.silver(spec).merge(filter_applicable_changes(repaired, spec))
    quarantine.publish(
        repaired.filter(still_invalid).select("_stored.*"), keep_after=base_version
    )
    deduplicated = repaired.select(*spec.change_fields).distinct()
    return deduplicated.withColumn(
        "dq_failures", F.when(still_invalid, get_failed_rules(spec))
    )


def with_replay_outcome(lake: Lake, spec: TableSpec, replayed: DataFrame) -> DataFrame:
    """Label each ``replay_quarantine`` result for a current-state table as applied, superseded or still invalid."""
    latest_changes = (
        _get_current_state_table(lake, spec)
        .last_changes()
        .select(*spec.keys, *POSITION_COLUMNS)
    )
    current_positions = lookup_join(
        latest_changes, replayed.select(*spec.keys).distinct(), spec.keys, "left_semi"
    )
    outcome = (
        F.when(F.isnotnull("dq_failures") | ~all_not_null(spec.keys), "still_invalid")
        .when(commit_position() == F.col("_winner"), "applied")
        .otherwise("superseded")
    )
    joined = lookup_join(
        replayed,
        current_positions.select(*spec.keys, commit_position().alias("_winner")),
        spec.keys,
    )
    return joined.select(*replayed.columns, outcome.alias("outcome"))


def _get_current_state_table(lake: Lake, spec: TableSpec) -> CurrentStateTable:
    table = lake.silver(spec)
    if not isinstance(table, CurrentStateTable):
        raise ValueError(f"{spec.name} keeps history, not current state")
    return table
