"""Full rebuild of silver from the bronze log, for the nightly backfill and for recovery after a bad deploy."""

from __future__ import annotations

import time
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from changemill.lake import Lake
from changemill.logs import log_event
from changemill.plans.intake import extract_table_changes, take_in, get_malformed_rows
from changemill.plans.resync import apply_truncates
from changemill.session import run_in_parallel
from changemill.sources.merged import CurrentStateTable
from changemill.sources.rejected import with_origin
from changemill.spec import TableSpec


@dataclass(frozen=True)
class TableStats:
    """Input, quarantined and output row counts and elapsed time for one table's rebuild."""

    events: int
    quarantined: int
    silver_rows: int
    elapsed_s: float


@dataclass(frozen=True)
class RebuildResult:
    """Result of one lake rebuild. Run IDs increase over time."""

    run_id: int
    started: str
    tables: dict[str, TableStats]


class _BaseVersions(NamedTuple):
    """Table versions captured before bronze files are listed. Later streaming commits must be preserved."""

    silver: int
    quarantine: int

    @classmethod
    def of(cls, lake: Lake, spec: TableSpec) -> _BaseVersions:
        return cls(lake.silver(spec).head().number, lake.quarantine(spec).head().number)


def rebuild_silver(lake: Lake, bronze: DataFrame | None = None) -> RebuildResult:
    """Rebuild every silver table, its quarantine and the malformed-rows table, and store the run's statistics.

    Reads the lake's bronze log unless ``bronze`` is provided. The silver stream can run concurrently: the
    batches it commits during the rebuild are preserved, as are the truncates it has recorded.
    """
    started_at = datetime.now(UTC)
    if bronze is None:
        lake.bronze.require()
    with lake.silver_group.writing("rebuild", replaces_all=True):
        base_versions = [_BaseVersions.of(lake, spec) for spec in lake.tables]
        malformed_version = lake.unsound.head().number
        bronze = (
            lake.bronze.read(traced=True) if bronze is None else with_origin(bronze)
        )

        jobs = [
            partial(_rebuild_from_base, lake, spec, bronze, base)
            for spec, base in zip(lake.tables, base_versions)
        ]
        write_malformed = partial(
            lake.unsound.publish,
            get_malformed_rows(lake, bronze).hint("rebalance"),
            malformed_version,
        )
        *stats, _ = run_in_parallel(lake.spark, [*jobs, write_malformed])

    run = RebuildResult(
        run_id=int(started_at.timestamp() * 1_000_000),
        started=started_at.strftime("%Y-%m-%dT%H:%M:%SZ"),
        tables={
            spec.name: table_stats for spec, table_stats in zip(lake.tables, stats)
        },
    )
    lake.rebuild_stats.add(
        {
            "run_id": run.run_id,
            "started": run.started,
            "source_table": name,
            **asdict(table_stats),
        }
        for name, table_stats in run.tables.items()
    )
    return run


def rebuild_table(
    lake: Lake, spec: TableSpec, bronze: DataFrame | None = None
) -> TableStats:
    """Rebuild one silver table and its quarantine.

    This also handles schema evolution: bronze retains fields that were not declared at ingestion time,
    and readers using the previous table spec still see their columns.
    """
    base_versions = _BaseVersions.of(lake, spec)
    return _rebuild_from_base(
        lake,
        spec,
        lake.bronze.read(traced=True) if bronze is None else bronze,
        base_versions,
    )


def _rebuild_from_base(
    lake: Lake, spec: TableSpec, bronze: DataFrame, base_versions: _BaseVersions
) -> TableStats:
    start_time = time.monotonic()
    silver = lake.silver(spec)
    is_current_state = isinstance(silver, CurrentStateTable)
    with take_in(
        lake, spec, extract_table_changes(bronze, spec), last_only=is_current_state
    ) as staged:
        if is_current_state:
            silver.publish(staged.accepted, keep_after=base_versions.silver)
            row_count = staged.upserts
        else:
            row_count = silver.rebuild(staged.accepted, keep_after=base_versions.silver)
        lake.quarantine(spec).publish(
            staged.rejected, keep_after=base_versions.quarantine
        )
    if lake.truncates.exists():
        apply_truncates(lake, spec)
        row_count = silver.read().count()
    stats = TableStats(
        staged.events,
        staged.quarantined,
        row_count,
        round(time.monotonic() - start_time, 3),
    )
    log_event("table_rebuilt", source_table=spec.name, **asdict(stats))
    return stats
