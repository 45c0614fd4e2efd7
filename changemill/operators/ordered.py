"""Skew-tolerant window functions for keys whose rows may not fit in a single task.

``PARTITION BY key`` sorts all rows of a key in one task, which works for nearly all keys. A *skewed* key is
instead split into evenly sized *slices*, contiguous ranges of its sort order. One window runs within each slice,
then a second runs over the whole key but reads at most three rows per slice. Both plans give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changemill.operators.joins import lookup_join
from changemill.spec import POSITION_COLUMNS

# Approximate row count at which a key is treated as skewed.
SKEW_THRESHOLD_ROWS = 100_000

# Expected number of sampled rows for a key at the threshold, and the maximum number of skewed keys tracked individually.
_SKEW_SAMPLE_HITS = 100
_MAX_LISTED_KEYS = 1_000

# The sort order is split into quantile ranges, each with its own slice width. The tails get separate ranges,
# because a single outlier timestamp would otherwise widen every slice in its range.
_NUM_SLICES = 32
_SLICE_QUANTILES = [0.001, 0.999, *(i / _NUM_SLICES for i in range(_NUM_SLICES + 1))]


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window definition partitioned by ``keys`` and sorted by ``order``, which must be unique within a key.

    ``slice`` is non-decreasing in sort order. It is null for all rows of an unsliced key, and None if no key
    is sliced.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice: Column | None

    @property
    def whole_key(self) -> WindowSpec:
        """The window over all rows of a key."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def one_slice(self) -> WindowSpec:
        """The window over one slice of a key. Requires a ``_slice`` column."""
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key so that aggregations and windows share one shuffle, unless any key is skewed."""
        return rows.repartition(*self.keys) if self.slice is None else rows

    def thin_out(self, rows: DataFrame) -> DataFrame:
        """Deduplicate the rows of skewed keys, since all duplicates of a row would land in the same slice."""
        if self.slice is None:
            return rows
        return rows.filter(self.slice.isNull()).union(
            rows.filter(self.slice.isNotNull()).distinct()
        )


def slice_skewed_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_sql: str,
    limit: int = SKEW_THRESHOLD_ROWS,
) -> Column | None:
    """Build a ``slice`` expression for keys with roughly ``limit`` rows or more, or return None if there are none.

    ``order_sql`` is an integer SQL expression, such as an epoch timestamp. Skewed keys and slice boundaries are
    estimated from a random sample. Sampling only affects the plan: every row is processed, and a key gets the
    same result whether or not it is sliced.
    """
    key_hash = F.xxhash64(*keys)
    min_hits = min(_SKEW_SAMPLE_HITS, limit)
    sample = rows.sample(fraction=min_hits / limit, seed=0)
    counts = sample.groupBy(key_hash).count()
    skewed_hashes = [
        hash_value
        for hash_value, _ in counts.filter(F.col("count") >= min_hits).take(
            _MAX_LISTED_KEYS + 1
        )
    ]
    if not skewed_hashes:
        return None

    is_skewed = (
        key_hash.isin(skewed_hashes)
        if len(skewed_hashes) <= _MAX_LISTED_KEYS
        else F.lit(True)
    )
    quantiles = F.percentile_approx(F.expr(order_sql), _SLICE_QUANTILES)
    sample_count, bounds = sample.filter(is_skewed).agg(F.count("*"), quantiles).first()
    # Cap the slice count at sqrt(row count); beyond that, boundary rows would outnumber the rows in a slice.
    num_slices = min(
        sample_count / min_hits, math.sqrt(sample_count / min_hits * limit)
    )
    return F.when(
        is_skewed,
        _slice_lower_bound(
            order_sql, sorted(set(bounds or [0])), int(num_slices / _NUM_SLICES) + 1
        ),
    )


def _slice_lower_bound(
    order_sql: str, bounds: Sequence[int], slices_per_range: int
) -> Column:
    starts = {bounds[-1]: f"{bounds[-1]}L"}
    for high, low in pairwise(reversed(bounds)):
        width = (high - low) // slices_per_range + 1
        starts[low] = (
            f"{order_sql} - ({order_sql} - {low}L) % {width}L"
            if slices_per_range > 1
            else f"{low}L"
        )
    cases = " ".join(
        f"WHEN {order_sql} >= {low}L THEN {start}" for low, start in starts.items()
    )
    return F.expr(f"CASE {cases} ELSE {bounds[0] - 1}L END")


def build_commit_ordering(
    changes: DataFrame,
    keys: Sequence[str],
    tie_breaks: Sequence[Column | str] = (),
    limit: int = SKEW_THRESHOLD_ROWS,
) -> Ordering:
    """Build an ``Ordering`` that sorts each key's changes in source commit order."""
    return Ordering(
        keys,
        [*POSITION_COLUMNS, *tie_breaks],
        slice_skewed_keys(changes, keys, "ts_ms", limit),
    )


def with_lag(rows: DataFrame, ordering: Ordering, **columns: str) -> DataFrame:
    """Add values from the previous row of the same key. ``columns`` maps output names to source columns."""
    return _with_adjacent_row(rows, ordering, F.lag, columns)


def with_lead(rows: DataFrame, ordering: Ordering, **columns: str) -> DataFrame:
    """Add values from the next row of the same key. ``columns`` maps output names to source columns."""
    return _with_adjacent_row(rows, ordering, F.lead, columns)


def _with_adjacent_row(
    rows: DataFrame,
    ordering: Ordering,
    offset_fn: Callable[[str], Column],
    columns: dict[str, str],
) -> DataFrame:
    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: offset_fn(source).over(window) for name, source in columns.items()
        }

    if ordering.slice is None:
        return rows.withColumns(build_offset_columns(ordering.whole_key))

    slice_window = ordering.one_slice
    per_slice = rows.withColumn("_slice", ordering.slice).withColumns(
        {
            **build_offset_columns(slice_window),
            "_looks_outside": offset_fn("_slice").over(slice_window).isNull(),
            "_is_end": F.lag("_slice").over(slice_window).isNull()
            | F.lead("_slice").over(slice_window).isNull(),
        }
    )
    is_boundary = F.expr("_slice IS NOT NULL AND _is_end")
    boundary_rows = per_slice.filter(is_boundary).withColumns(
        {
            name: F.when(F.col("_looks_outside"), cross_slice_value).otherwise(
                F.col(name)
            )
            for name, cross_slice_value in build_offset_columns(
                ordering.whole_key
            ).items()
        }
    )
    return (
        per_slice.filter(~is_boundary)
        .unionByName(boundary_rows)
        .select(*rows.columns, *columns)
    )


def find_run_starts(
    rows: DataFrame, ordering: Ordering, state: Column, next_run_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each run of consecutive rows with the same ``state``, using null-safe equality.

    Adds ``_next_run``, a struct of ``next_run_cols`` from the first row of the key's next run (null for the last
    run), and ``_first_run``, which is true for the key's first run. The input may contain duplicates.
    """
    output_cols = [*rows.columns, "_next_run", F.expr("_place = 1").alias("_first_run")]
    next_run = F.lead(F.struct(*next_run_cols))

    def matches_previous_state(window: WindowSpec) -> Column:
        return F.lag("_state").over(window).eqNullSafe(F.col("_state"))

    def collapse_runs(df: DataFrame, window: WindowSpec) -> DataFrame:
        with_state = df.withColumn("_state", F.struct(state.alias("value")))
        starts = with_state.withColumn(
            "_continues", matches_previous_state(window)
        ).filter("NOT _continues")
        return starts.withColumns(
            {"_next_run": next_run.over(window), "_place": F.row_number().over(window)}
        )

    key_window = ordering.whole_key
    if ordering.slice is None:
        return collapse_runs(rows, key_window).select(*output_cols)

    per_slice = collapse_runs(
        ordering.thin_out(rows).withColumn("_slice", ordering.slice), ordering.one_slice
    )
    # A slice's first run may continue the previous slice's last run, in which case its second run marks the end.
    is_boundary = F.expr("_slice IS NOT NULL AND (_place <= 2 OR _next_run IS NULL)")
    boundary_rows = (
        per_slice.filter(is_boundary)
        .withColumn(
            "_continues", (F.col("_place") == 1) & matches_previous_state(key_window)
        )
        .filter("NOT _continues")
        .withColumn("_next_run", F.coalesce("_next_run", next_run.over(key_window)))
        .withColumn("_place", F.row_number().over(key_window))
    )
    return (
        per_slice.filter(~is_boundary).unionByName(boundary_rows).select(*output_cols)
    )


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``, which is 0 for an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of ``value``, which is null for an empty window frame."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame, ordering: Ordering, **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, *excluding* the current row."""

    def with_preceding_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    if ordering.slice is None:
        key_window = with_preceding_frame(ordering.whole_key)
        return rows.withColumns(
            {
                name: agg.combine(
                    agg.aggregate(agg.value).over(key_window), F.lit(None)
                )
                for name, agg in aggs.items()
            }
        )

    slice_keys = [*ordering.keys, "_slice"]
    sliced = rows.withColumn("_slice", ordering.slice)
    prior_slices = with_preceding_frame(
        Window.partitionBy(*ordering.keys).orderBy("_slice")
    )
    prior_totals = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(*slice_keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        .select(
            *slice_keys,
            *(
                agg.aggregate(name).over(prior_slices).alias(f"_in_{name}")
                for name, agg in aggs.items()
            ),
        )
    )
    slice_window = with_preceding_frame(ordering.one_slice)
    per_slice = sliced.withColumns(
        {
            name: agg.aggregate(agg.value).over(slice_window)
            for name, agg in aggs.items()
        }
    )
    return lookup_join(per_slice, prior_totals, slice_keys).select(
        *rows.columns,
        *(
            agg.combine(F.col(name), F.col(f"_in_{name}")).alias(name)
            for name, agg in aggs.items()
        ),
    )
