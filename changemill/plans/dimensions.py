"""Incremental updates to an SCD Type 2 dimension that was imported without its change log.

A silver table retains its changes, so it can apply a late-arriving one in order. An imported dimension has only
its versions, so new ones can only be appended. A batch reads and rewrites only the key ranges it touches.
"""

from functools import partial

from pyspark.sql import DataFrame

from changemill.lake import Lake
from changemill.operators.history import (
    VERSION_FIELDS,
    extend_dimension,
    merge_latest_changes,
)
from changemill.operators.quality import filter_applicable_changes
from changemill.plans.intake import quarantine_invalid
from changemill.session import run_in_parallel
from changemill.sources.ranges import CopyOnWriteTable
from changemill.sources.versioned import CommitMarker, UnpartitionedTable
from changemill.spec import TableSpec


class ImportedDimension:
    """A stored dimension, plus the late-arriving changes that cannot be applied until a rebuild.

    The dimension is written last, so retrying a failed batch classifies the same changes as late.
    """

    def __init__(self, lake: Lake, spec: TableSpec) -> None:
        self.lake = lake
        self.spec = spec
        base_path = f"{lake.root}/dimensions/{spec.name}"
        self.versions = CopyOnWriteTable(
            lake.spark,
            f"{base_path}/table",
            {**spec.fields, **VERSION_FIELDS},
            spec.keys,
        )
        self.late_changes = UnpartitionedTable(
            lake.spark, f"{base_path}/late", spec.change_fields
        )

    def merge_last(self, changes: DataFrame, mark: CommitMarker | None = None) -> None:
        """Apply the latest valid change per key, and quarantine invalid changes."""
        quarantine_invalid(self.lake, self.spec, changes, mark)
        valid_changes = filter_applicable_changes(changes, self.spec)
        self.versions.revise(
            valid_changes,
            lambda existing: merge_latest_changes(existing, valid_changes, self.spec),
        )

    def extend(self, changes: DataFrame, mark: CommitMarker | None = None) -> None:
        """Apply valid changes newer than their key's versions; store late changes and quarantine invalid ones."""
        valid_changes = filter_applicable_changes(changes, self.spec)

        def apply_changes(existing: DataFrame) -> DataFrame:
            versions, late_changes = extend_dimension(
                existing, valid_changes, self.spec
            )
            reject_writes = [
                partial(quarantine_invalid, self.lake, self.spec, changes, mark),
                partial(self.late_changes.append, late_changes, mark),
            ]
            run_in_parallel(self.lake.spark, reject_writes)
            return versions

        self.versions.revise(valid_changes, apply_changes)
