"""Point-in-time lookups that avoid joining each row to its key's full history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import commit_position
from changemill.functions.dates import midnight_ms
from changemill.operators.joins import lookup_join, union_by_name
from changemill.operators.ordered import Ordering, running_max, with_running_aggregates
from changemill.spec import POSITION_COLUMNS, TableSpec

# Keys with at most this many versions use an array lookup instead of the interval index.
SHORT_HISTORY_THRESHOLD = 128

# Upper bound, in epoch microseconds, on every Spark timestamp in the years 1 to 9999.
MAX_EPOCH_MICROS = 1 << 60


def get_state_as_of(
    changes: DataFrame, spec: TableSpec, days: Sequence[date]
) -> DataFrame:
    """Return a snapshot of the table at the start of each day, with ``as_of`` and each row's last change ``ts_ms``.

    All snapshots are computed in a single aggregation per key.
    """

    def latest_change_before(day: date) -> Column:
        eligible_position = F.when(F.col("ts_ms") < midnight_ms(day), commit_position())
        return F.struct(
            F.lit(day).alias("as_of"),
            F.max_by(F.struct(*spec.change_fields), eligible_position).alias("last"),
        )

    return (
        changes.filter(F.col("ts_ms") < midnight_ms(max(days)))
        .groupBy(*spec.keys)
        .agg(F.array(*map(latest_change_before, days)).alias("_moments"))
        .select(F.inline("_moments"))
        .filter("last.op <> 'd'")
        .select("as_of", *(f"last.{name}" for name in (*spec.fields, "ts_ms")))
    )


def join_latest_change_as_of(
    df: DataFrame,
    changes: DataFrame,
    ordering: Ordering,
    output_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """As-of join each row to its key's latest change at or before the row's commit position.

    ``ordering`` is the result of ``build_commit_ordering`` over both sides. ``output_col`` is a struct of that
    change's position and ``value_cols``, or null. Both sides are unioned and sorted per key, so the cost scales
    with the sum of their sizes rather than the product.
    """
    events = changes.select(
        *ordering.keys,
        *POSITION_COLUMNS,
        F.struct(*POSITION_COLUMNS, *value_cols).alias("_change"),
    )
    combined = union_by_name([df, ordering.thin_out(events)])
    changes_first = replace(ordering, order=[*ordering.order, F.isnull("_change")])
    return (
        with_running_aggregates(
            combined, changes_first, **{output_col: running_max("_change")}
        )
        .filter("_change IS NULL")
        .drop("_change")
    )


def validity_interval_columns() -> list[Column]:
    """Return a version's validity interval as ``_from`` and ``_to`` (exclusive) in epoch microseconds."""
    end = F.coalesce(F.unix_micros("effective_to"), F.lit(MAX_EPOCH_MICROS))
    return [F.unix_micros("effective_from").alias("_from"), end.alias("_to")]


def join_point_in_time(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value_cols: Sequence[str],
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add ``version``, a struct of ``effective_from`` and ``value_cols`` or null, with a point-in-time join.

    Versions may overlap; if several are valid at the row's ``timestamp_col``, the greatest struct is selected.
    Keys with a short history (normally all of them) need a single join. The rest use an interval index.
    """
    version = F.struct("effective_from", *value_cols).alias("version")
    intervals = dimension.select(*keys, *validity_interval_columns(), version).filter(
        "_from < _to"
    )
    facts = df.withColumn("_at", F.unix_micros(timestamp_col))
    long_history_keys = (
        intervals.groupBy(*keys)
        .agg((F.count("*") > short_history_threshold).alias("_is_long"))
        .filter("_is_long")
    )
    if long_history_keys.isEmpty():
        return lookup_join(facts, _collect_intervals(intervals, keys), keys).select(
            *df.columns, _lookup_version_in_array()
        )

    histories = union_by_name(
        [
            _collect_intervals(
                lookup_join(intervals, long_history_keys, keys, "left_anti"), keys
            ),
            long_history_keys,
        ]
    )
    joined = lookup_join(facts, histories, keys)
    long_history_intervals = lookup_join(
        intervals, long_history_keys, keys, "left_semi"
    ).distinct()
    index_results = _lookup_version_in_index(
        joined.filter("_is_long"), long_history_intervals, keys
    ).select(*df.columns, "version")
    return (
        joined.filter("_is_long IS NULL")
        .select(*df.columns, _lookup_version_in_array())
        .union(index_results)
    )


def _collect_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_first = F.sort_array(
        F.collect_list(F.struct("version", "_from", "_to")), asc=False
    )
    return intervals.groupBy(*keys).agg(latest_first.alias("_spans"))


def _lookup_version_in_array() -> Column:
    timestamp = F.col("_at")
    matches = F.filter(
        "_spans",
        lambda interval: (interval["_from"] <= timestamp)
        & (timestamp < interval["_to"]),
    )
    return F.get(matches, 0)["version"].alias("version")


def _lookup_version_in_index(
    facts: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match timestamps to intervals on a hierarchical grid of cells 1, 16, 256, ... microseconds wide.

    Each interval is decomposed into the widest cells it contains, at most 30 per width. Each cell keeps its
    greatest version, and each timestamp probes the one cell per width that contains it.
    """
    cell_keys = [*keys, "_bits", "_cell"]
    explode_widths = "explode(sequence(0, 60, 4)) AS _bits"
    explode_boundary_cells = "explode(array_union(sequence(_low, _low + 14), sequence(_high - 15, _high - 1))) AS _cell"
    cell_in_interval = F.expr("_low <= _cell AND _cell < _high")
    parent_in_interval = F.expr("_low <= (_cell & -16) AND (_cell | 15) < _high")
    interval_index = (
        intervals.selectExpr("*", explode_widths)
        .selectExpr(
            "*", "-shiftright(-_from, _bits) AS _low", "shiftright(_to, _bits) AS _high"
        )
        .filter("_low < _high")
        .selectExpr("*", explode_boundary_cells)
        .filter(cell_in_interval & ~parent_in_interval)
        .groupBy(*cell_keys)
        .agg(F.max("version").alias("version"))
    )
    probes = facts.select(*keys, "_at").distinct().selectExpr("*", explode_widths)
    matches = (
        lookup_join(
            probes.selectExpr("*", "shiftright(_at, _bits) AS _cell"),
            interval_index,
            cell_keys,
            "inner",
        )
        .groupBy(*keys, "_at")
        .agg(F.max("version").alias("version"))
    )
    return lookup_join(facts, matches, [*keys, "_at"])
