"""Streaming query health reports built from the metrics table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import integer_divide, sum_or_zero
from changemill.operators.ordered import (
    Ordering,
    slice_skewed_keys,
    running_sum,
    with_running_aggregates,
)
from changemill.operators.ranking import get_values_at_ranks
from changemill.sources.scratch import materialize

TRIGGER_INTERVAL_MS = 10_000


def compute_stream_totals(progress: DataFrame) -> DataFrame:
    """Compute total input rows, starts, terminations, failures, batches and batch durations per query name."""
    return progress.groupBy("query_name").agg(
        sum_or_zero("input_rows").alias("input_rows"),
        F.count_if(_is_event("query_started")).alias("starts"),
        F.count_if(_is_event("query_terminated")).alias("terminations"),
        F.count("error_text").alias("failures"),
        F.count("batch_id").alias("batches"),
        sum_or_zero("trigger_ms").alias("trigger_ms"),
        sum_or_zero("add_batch_ms").alias("add_batch_ms"),
    )


def stream_health(
    progress: DataFrame, interval_ms: int = TRIGGER_INTERVAL_MS
) -> DataFrame:
    """Compute starts, failures, input volume, exact batch duration percentiles and trigger overruns per query."""
    is_attempt = F.col("is_attempt")
    event_flags = [
        (_is_event("query_progress") & F.isnotnull("batch_id")).alias("is_attempt"),
        _is_event("query_started").alias("is_start"),
        (_is_event("query_terminated") & F.isnotnull("error_text")).alias("is_failure"),
    ]
    event_columns = ["query_id", "query_name", "batch_id", "input_rows", "trigger_ms"]
    events = materialize(
        progress.distinct().select(*event_columns, *event_flags), "stream-events"
    )
    counts = events.groupBy("query_id").agg(
        F.min("query_name").alias("query_name"),
        F.count_if("is_start").alias("starts"),
        F.count_if("is_failure").alias("failures"),
        F.count_if(is_attempt).alias("attempts"),
        F.count_distinct(F.when(is_attempt, F.col("batch_id"))).alias("batches"),
        sum_or_zero(F.when(is_attempt, F.col("input_rows"))).alias("input_rows"),
        F.count_if(is_attempt & (F.col("trigger_ms") > interval_ms)).alias("overruns"),
    )
    rank_functions = {
        "p50_trigger_ms": _nearest_rank(50),
        "p95_trigger_ms": _nearest_rank(95),
    }
    percentiles = get_values_at_ranks(
        events.filter(is_attempt), ["query_id"], "trigger_ms", **rank_functions
    )
    return counts.join(percentiles, "query_id", "left").select(
        *counts.columns[:-1], *rank_functions, "overruns"
    )


def slow_spells(
    progress: DataFrame, interval_ms: int = TRIGGER_INTERVAL_MS, min_attempts: int = 3
) -> DataFrame:
    """Find runs of consecutive batches that exceeded the trigger interval, with each run's total delay.

    Uses gaps-and-islands grouping: slow batches in the same run have the same count of preceding on-time batches.
    """
    progress_events = progress.filter(
        _is_event("query_progress") & F.isnotnull("trigger_ms")
    )
    ordering = Ordering(
        ["query_id"],
        ["logged_at"],
        slice_skewed_keys(progress_events, ["query_id"], "unix_micros(logged_at)"),
    )
    attempts = (
        ordering.gather(progress_events)
        .groupBy("query_id", "logged_at")
        .agg(F.max("trigger_ms").alias("trigger_ms"))
    )
    overrun_ms = F.col("trigger_ms") - interval_ms
    return (
        with_running_aggregates(
            attempts, ordering, timely_before=running_sum((overrun_ms <= 0).cast("int"))
        )
        .filter(overrun_ms > 0)
        .groupBy("query_id", "timely_before")
        .agg(
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
            F.count("*").alias("attempts"),
            F.max("trigger_ms").alias("worst_trigger_ms"),
            F.sum(overrun_ms).alias("behind_ms"),
        )
        .filter(F.col("attempts") >= min_attempts)
        .drop("timely_before")
    )


def batch_costs(
    progress: DataFrame, interval_ms: int = TRIGGER_INTERVAL_MS
) -> DataFrame:
    """Fit a linear regression of batch duration on batch size per query and estimate row capacity per trigger."""
    regression_columns = ("trigger_ms", "input_rows")
    available_ms = interval_ms - F.col("fixed_ms")
    ms_per_row = F.col("ms_per_row")
    return (
        progress.filter(_is_event("query_progress"))
        .dropna(subset=regression_columns)
        .distinct()
        .groupBy("query_id")
        .agg(
            F.count("*").alias("batches"),
            F.regr_intercept(*regression_columns).alias("fixed_ms"),
            F.regr_slope(*regression_columns).alias("ms_per_row"),
            F.when(
                F.min("trigger_ms") < F.max("trigger_ms"),
                F.regr_r2(*regression_columns),
            ).alias("r_squared"),
        )
        .filter("ms_per_row IS NOT NULL")
        .withColumn(
            "rows_per_trigger",
            F.when((available_ms > 0) & (ms_per_row > 0), available_ms / ms_per_row),
        )
    )


def _is_event(event: str) -> Column:
    return F.col("log_event") == event


def _nearest_rank(percentile: int) -> Callable[[Column], Column]:
    return lambda count: integer_divide(count * percentile + 99, 100)
