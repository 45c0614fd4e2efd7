"""SCD Type 2 history: one row per version, where a version lasts until a tracked field changes.

Versions have two representations. A *dimension* is the reader-facing table: the fields, ``effective_from``,
``effective_to`` (exclusive) and ``is_current``. *Spans* store the same versions by log position, as the opening
change plus ``_closed_at``, which distinguishes changes within the same millisecond.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import is_delete, commit_position
from changemill.functions.dates import from_epoch_ms
from changemill.operators.joins import lookup_join, union_by_name
from changemill.operators.ordered import (
    Ordering,
    build_commit_ordering,
    find_run_starts,
)
from changemill.operators.state import get_latest_per_key
from changemill.sources.scratch import materialize
from changemill.spec import POSITION_COLUMNS, TableSpec

VERSION_FIELDS = {
    "effective_from": "timestamp",
    "effective_to": "timestamp",
    "is_current": "boolean",
}
SPAN_FIELDS = {"_closed_at": "struct<ts_ms bigint, lsn bigint>"}


def build_version_spans(
    changes: DataFrame, spec: TableSpec, ordering: Ordering | None = None
) -> DataFrame:
    """Build version spans from a full history of keyed changes, which may contain duplicates.

    A change that does not modify the tracked fields opens no version. A delete closes the current version, so
    re-creating an identical row opens a new one. Pass ``ordering`` to reuse an existing result of
    ``build_commit_ordering`` for these changes.
    """
    runs = _find_state_runs(
        changes, spec, ordering or _deletes_first_ordering(changes, spec)
    )
    return runs.filter("op <> 'd'").select(
        *spec.change_fields, F.col("_next_run").alias("_closed_at")
    )


def spans_to_dimension(
    spans: DataFrame, spec: TableSpec, *extra_cols: Column | str
) -> DataFrame:
    """Convert spans to dimension rows, appending ``extra_cols``."""
    return spans.select(
        *spec.fields,
        from_epoch_ms("ts_ms").alias("effective_from"),
        from_epoch_ms("_closed_at.ts_ms").alias("effective_to"),
        F.isnull("_closed_at").alias("is_current"),
        *extra_cols,
    )


def build_dimension(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 dimension from a full history of keyed changes."""
    return spans_to_dimension(build_version_spans(changes, spec), spec)


def revise_spans(
    spans: DataFrame, journal: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Incrementally update ``spans``, which were built from ``journal``, with new ``changes``.

    Each key is replayed only from its earliest new change, starting with the version active at that point.
    In-order changes need no journal rows. Late-arriving changes do, because an update that was originally a
    no-op may now open a version.
    """
    replay_starts = changes.groupBy(*spec.keys).agg(
        F.min(commit_position()).alias("_since")
    )
    with_replay_start = lookup_join(spans, replay_starts, spec.keys)
    is_unaffected = F.expr("_since IS NULL OR (_closed_at < _since) IS TRUE")
    is_before_replay = commit_position() < F.col("_since")

    active_spans = with_replay_start.filter(~is_unaffected & is_before_replay)
    recent_journal = journal.filter(
        F.col("ts_ms") >= changes.agg(F.min("ts_ms")).scalar()
    )
    journal_to_replay = lookup_join(
        recent_journal, replay_starts, spec.keys, "inner"
    ).filter(~is_before_replay)
    ordering = _deletes_first_ordering(union_by_name([recent_journal, changes]), spec)
    rebuilt_spans = build_version_spans(
        union_by_name([active_spans, journal_to_replay, changes]), spec, ordering
    )
    return (
        with_replay_start.filter(is_unaffected)
        .drop("_since")
        .unionByName(rebuilt_spans)
    )


def merge_latest_changes(
    dimension: DataFrame | None, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Merge the latest change per key into ``dimension`` (``None`` if empty), skipping intermediate versions.

    A delete closes all current rows for its key. Any other change closes the current rows that differ from it
    and opens a new version unless a current row remains.
    """
    latest_changes = get_latest_per_key(changes.select(*spec.change_fields), spec.keys)
    null_position = F.lit(None).cast(SPAN_FIELDS["_closed_at"])
    if dimension is None:
        return spans_to_dimension(
            latest_changes.filter("op <> 'd'").withColumn("_closed_at", null_position),
            spec,
        )
    return _append_runs(
        dimension,
        latest_changes.withColumns(
            {"_next_run": null_position, "_first_run": F.lit(True)}
        ),
        spec,
    )


def extend_dimension(
    dimension: DataFrame, changes: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Apply every change to ``dimension`` in order, so the history does not depend on batch size.

    Return the updated dimension and the deduplicated late changes. A change is late, and cannot be applied, if
    it is no newer than the latest timestamp recorded for its key.
    """
    high_watermark_ms = F.unix_millis(
        F.max(F.greatest("effective_from", "effective_to"))
    )
    joined = lookup_join(
        changes,
        dimension.groupBy(*spec.keys).agg(high_watermark_ms.alias("_horizon_ms")),
        spec.keys,
    )
    is_late = F.expr("(ts_ms <= _horizon_ms) IS TRUE")
    runs = materialize(
        _find_state_runs(
            joined.filter(~is_late), spec, build_commit_ordering(changes, spec.keys)
        ),
        "runs",
    )
    return (
        _append_runs(dimension, runs, spec),
        joined.filter(is_late).select(*spec.change_fields).distinct(),
    )


def _deletes_first_ordering(changes: DataFrame, spec: TableSpec) -> Ordering:
    """Build a commit ordering where truncate and snapshot deletes precede real changes at the same position."""
    return build_commit_ordering(changes, spec.keys, [~is_delete()])


def _tracked_state(spec: TableSpec) -> Column:
    return F.when(~is_delete(), F.struct(*spec.tracked))


def _find_state_runs(
    changes: DataFrame, spec: TableSpec, ordering: Ordering
) -> DataFrame:
    return find_run_starts(
        changes.select(*spec.change_fields),
        ordering,
        _tracked_state(spec),
        POSITION_COLUMNS,
    )


def _append_runs(dimension: DataFrame, runs: DataFrame, spec: TableSpec) -> DataFrame:
    """Append runs to a dimension that may have any number of current rows per key.

    A key's first run extends the current rows with the same tracked values and closes the others.
    """
    tracked = F.struct(*spec.tracked)
    first_runs = runs.filter("_first_run").select(
        *spec.keys,
        _tracked_state(spec).alias("_state"),
        F.col("ts_ms").alias("_from_ms"),
        F.col("_next_run.ts_ms").alias("_until_ms"),
    )
    end_ms = F.when(tracked.eqNullSafe(F.col("_state")), F.col("_until_ms")).otherwise(
        F.col("_from_ms")
    )
    existing_versions = (
        lookup_join(dimension, first_runs, spec.keys)
        .withColumn("_closed_ms", F.when(F.col("is_current"), end_ms))
        .select(
            *spec.fields,
            "effective_from",
            F.coalesce(from_epoch_ms("_closed_ms"), "effective_to").alias(
                "effective_to"
            ),
            F.expr("is_current AND _closed_ms IS NULL").alias("is_current"),
        )
    )

    open_states = (
        dimension.filter("is_current")
        .select(*spec.keys, tracked.alias("_state"), "is_current")
        .distinct()
    )
    candidates = runs.filter("op <> 'd'").withColumns(
        {"_state": tracked, "_closed_at": F.col("_next_run")}
    )
    new_spans = lookup_join(candidates, open_states, [*spec.keys, "_state"]).filter(
        "NOT _first_run OR is_current IS NULL"
    )
    return existing_versions.unionByName(spans_to_dimension(new_spans, spec))
