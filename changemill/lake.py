"""Data lake layout: the tables and folders that jobs store under one root path."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from changemill.shop import SHOP_TABLES
from changemill.sources.bronze import BRONZE_FIELDS, BronzeLog
from changemill.sources.files import HadoopFolder
from changemill.sources.groups import TableGroup
from changemill.sources.merged import HistoryTable, CurrentStateTable, MergeOnReadTable
from changemill.sources.records import (
    REBUILD_STATS_FIELDS,
    ROUTE_SUMMARY_FIELDS,
    STREAM_PROGRESS_FIELDS,
    JsonLinesFolder,
)
from changemill.sources.rejected import QuarantineTable
from changemill.sources.scratch import new_scratch_path
from changemill.sources.versioned import (
    CommitMarker,
    UnpartitionedTable,
    VersionedTable,
)
from changemill.spec import POSITION_COLUMNS, TableSpec

QUARANTINE_FIELDS = {
    "dq_failures": "string",
    "quarantined_at": "timestamp",
    "image_json": "string",
}


class Lake:
    """The tables and folders of a data lake on any Spark-compatible file system."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Sequence[TableSpec] = SHOP_TABLES
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tuple(tables)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake for the shop tables in the session's scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def landing(self) -> str:
        """The landing folder for incoming change files."""
        return f"{self.root}/landing"

    @property
    def incoming(self) -> str:
        """The staging folder for validated changes before they are moved into their target tables."""
        return f"{self.root}/incoming"

    @property
    def dead_letters(self) -> str:
        """The dead-letter folder for raw records that cannot be loaded into silver."""
        return f"{self.root}/dead_letters"

    @cached_property
    def bronze(self) -> BronzeLog:
        """The append-only log of all records."""
        return BronzeLog(self.spark, f"{self.root}/bronze")

    def silver(self, spec: TableSpec) -> MergeOnReadTable:
        """Return the silver history table if the spec has tracked fields, otherwise the current-state table."""
        path = f"{self.root}/silver/{spec.name}"
        if spec.tracked:
            return HistoryTable(self.spark, path, spec)
        return CurrentStateTable(self.spark, path, spec.fields, spec.keys)

    @cached_property
    def silver_group(self) -> TableGroup:
        """The group of all silver tables, for consistent multi-table reads and writes."""
        tables = {spec.name: self.silver(spec) for spec in self.tables}
        return TableGroup(self.spark, f"{self.root}/silver/_group", tables)

    def writing_silver(
        self, commit_marker: CommitMarker | None
    ) -> AbstractContextManager[None]:
        """Return a context manager that makes a batch's merges visible atomically across silver tables."""
        return self.silver_group.writing(
            commit_marker.writer if commit_marker else "batch"
        )

    def read_silver(
        self, missing_as_empty: bool = False, patience_s: float = 0
    ) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the silver tables, keyed by table name.

        Each batch or rebuild is visible in all tables or in none. Tables that were never written are omitted, or
        returned empty if ``missing_as_empty`` is set. If a write is in progress, wait up to ``patience_s`` seconds
        for it to finish, then fall back to the snapshot from before it began.
        """
        versions = self.silver_group.versions(patience_s)
        included_specs = [
            spec for spec in self.tables if missing_as_empty or versions[spec.name]
        ]
        return {
            spec.name: self.silver(spec).read(versions[spec.name])
            for spec in included_specs
        }

    def quarantine(self, spec: TableSpec) -> QuarantineTable:
        """Return the quarantine table holding rejected changes, their failed rules and their original row images."""
        return QuarantineTable(
            self.spark,
            f"{self.root}/quarantine/{spec.name}",
            spec.change_fields | QUARANTINE_FIELDS,
        )

    @cached_property
    def unsound(self) -> QuarantineTable:
        """The quarantine table for bronze rows with an undeclared table, unknown operation or no commit position."""
        return QuarantineTable(self.spark, f"{self.root}/unsound", BRONZE_FIELDS)

    @cached_property
    def truncates(self) -> UnpartitionedTable:
        """The commit positions at which source tables were truncated."""
        fields = {"source_table": "string", **dict.fromkeys(POSITION_COLUMNS, "bigint")}
        return UnpartitionedTable(self.spark, self.live("truncates"), fields)

    @property
    def marts(self) -> str:
        """The parent folder of all marts built by batch jobs."""
        return f"{self.root}/gold"

    @property
    def exports(self) -> str:
        """The folder for plain Parquet exports of the silver tables."""
        return f"{self.root}/export"

    def gold(self, mart: str) -> str:
        """Return the path of a mart's plain Parquet folder."""
        return f"{self.marts}/{mart}"

    def live(self, name: str) -> str:
        """Return the path of an incrementally updated table."""
        return f"{self.root}/live/{name}"

    def versioned_tables(self) -> list[VersionedTable]:
        """List all versioned tables under the lake root."""
        version_dirs = HadoopFolder(self.spark, self.root).matches(
            "{unsound,silver/*,quarantine/*,live/*,dimensions/*/*}/versions"
        )
        return [
            VersionedTable(self.spark, path.removesuffix("/versions"))
            for path in version_dirs
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return f"{self.root}/checkpoints/{stream_name}"

    @cached_property
    def rebuild_stats(self) -> JsonLinesFolder:
        """Rebuild statistics, with one row per rebuild and table."""
        return JsonLinesFolder(
            self.spark, f"{self.root}/stats/rebuilds", REBUILD_STATS_FIELDS
        )

    @cached_property
    def route_summaries(self) -> JsonLinesFolder:
        """Batch pipeline summaries, with one row per landing-to-gold run."""
        return JsonLinesFolder(
            self.spark, f"{self.root}/stats/routes", ROUTE_SUMMARY_FIELDS
        )

    @cached_property
    def stream_progress(self) -> JsonLinesFolder:
        """Streaming query events, with one row per start, micro-batch and termination."""
        return JsonLinesFolder(
            self.spark, f"{self.root}/stats/streams", STREAM_PROGRESS_FIELDS
        )
