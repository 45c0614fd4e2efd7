"""Resync silver when source rows are removed without a delete event, by a truncate or during an outage."""

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import all_not_null
from changemill.lake import Lake
from changemill.operators.changes import get_change_keys, is_from_tables
from changemill.operators.implied import (
    get_complete_chunks,
    infer_snapshot_deletes,
    infer_truncate_deletes,
)
from changemill.plans.merge import merge_tables
from changemill.session import held, run_in_parallel
from changemill.sources.rejected import with_origin
from changemill.sources.versioned import CommitMarker
from changemill.spec import POSITION_COLUMNS, TableSpec

# Maximum number of truncate events per query; a table with more needs several queries.
_TRUNCATE_BATCH_SIZE = 5_000


def merge_with_truncates(
    lake: Lake, bronze: DataFrame, mark: CommitMarker | None = None
) -> None:
    """Merge like ``merge_bronze``, treating op 't' as a truncate that deletes every row of its table.

    Truncates are persisted, so a late-arriving older change is added to history without restoring a deleted row.
    Only a batch that contains a truncate triggers a full table scan.
    """
    is_truncate = (
        is_from_tables(lake.tables)
        & (F.col("op") == "t")
        & all_not_null(POSITION_COLUMNS)
    ).eqNullSafe(True)
    with lake.writing_silver(mark), held(with_origin(bronze)) as batch:
        truncated_tables = {
            name
            for (name,) in batch.filter(is_truncate)
            .select("source_table")
            .distinct()
            .collect()
        }
        if truncated_tables:
            lake.truncates.append(
                batch.filter(is_truncate).select(*lake.truncates.fields).distinct(),
                mark,
            )
        pre_merge_versions = {
            merge.spec.name: merge.before
            for merge in merge_tables(lake, batch.filter(~is_truncate), mark)
        }
        since_versions = pre_merge_versions | dict.fromkeys(truncated_tables)
        affected_specs = [spec for spec in lake.tables if spec.name in since_versions]
        run_in_parallel(
            lake.spark,
            [
                partial(apply_truncates, lake, spec, since_versions[spec.name])
                for spec in affected_specs
            ],
        )


def apply_truncates(lake: Lake, spec: TableSpec, since: int | None = None) -> None:
    """Apply the table's stored truncates to rows merged after version ``since``, or to all rows if it is None."""
    if not lake.truncates.exists():
        return
    table = lake.silver(spec)
    new_changes = (
        None if since is None else table.changes_between(since, table.head().number)
    )
    changes = table.kept_changes() if new_changes is None else new_changes
    truncates = (
        lake.truncates.read()
        .filter(is_from_tables([spec]))
        .select(*POSITION_COLUMNS)
        .distinct()
    )
    for truncate_batch in batched(truncates.toLocalIterator(), _TRUNCATE_BATCH_SIZE):
        table.merge(infer_truncate_deletes(changes, truncate_batch, spec))


def reconcile_silver_with_snapshot(
    lake: Lake, chunks: DataFrame, bronze: DataFrame | None = None
) -> None:
    """Delete rows missing from the complete chunks of a new snapshot, or close their SCD2 versions.

    ``chunks`` lists the id ranges the connector read from each table, with their log positions and row counts.
    Merge the snapshot's read events first. Newer rows are preserved, and the operation is idempotent. Rerun it after
    a rebuild, or when changes that predate the snapshot arrive late.
    """
    bronze = lake.bronze.read() if bronze is None else bronze

    def reconcile_table(spec: TableSpec) -> None:
        table = lake.silver(spec)
        with held(
            get_change_keys(bronze.filter("op = 'r'"), [spec])
            .select(*spec.keys, *POSITION_COLUMNS)
            .distinct()
        ) as snapshot_reads:
            complete_chunks = get_complete_chunks(
                chunks.filter(is_from_tables([spec])), snapshot_reads
            )
            table.merge(
                infer_snapshot_deletes(
                    table.kept_changes(), complete_chunks, snapshot_reads, spec
                )
            )

    with lake.silver_group.writing("sweep"):
        run_in_parallel(
            lake.spark, [partial(reconcile_table, spec) for spec in lake.tables]
        )
