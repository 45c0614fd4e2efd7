"""Order lifecycle reports built from typed changes. Only valid changes with a non-null id are included."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemill.functions.columns import (
    is_delete,
    commit_position,
    integer_divide,
    sum_or_zero,
)
from changemill.functions.dates import DAY_MS, midnight_ms
from changemill.functions.money import to_money
from changemill.operators.joins import union_by_name
from changemill.operators.ordered import build_commit_ordering, find_run_starts
from changemill.operators.quality import filter_applicable_changes
from changemill.operators.ranking import get_values_at_ranks
from changemill.operators.state import get_latest_per_key
from changemill.shop import OPEN_STATUSES, ORDER_STATUSES, ORDERS
from changemill.sources.scratch import materialize
from changemill.spec import POSITION_COLUMNS

STATES = (*ORDER_STATUSES, "deleted")
TERMINAL_STATES = tuple(state for state in STATES if state not in OPEN_STATUSES)


def get_order_milestones(order_changes: DataFrame) -> DataFrame:
    """Return one row per non-deleted order with the time it first reached each status."""
    state, ts_ms = F.col("state"), F.col("ts_ms")
    milestones = {
        f"{status}_ms": F.min(F.when(state == status, ts_ms))
        for status in ORDER_STATUSES
    }
    return (
        _get_order_states(order_changes)
        .distinct()
        .groupBy("id")
        .agg(
            F.max_by(state, commit_position()).alias("status"),
            *(first_ts_ms.alias(name) for name, first_ts_ms in milestones.items()),
            (milestones["paid_ms"] - milestones["placed_ms"]).alias("pay_wait_ms"),
            (milestones["delivered_ms"] - milestones["placed_ms"]).alias("delivery_ms"),
            F.count("*").alias("changes"),
        )
        .filter("status <> 'deleted'")
    )


def get_state_transitions(order_changes: DataFrame) -> DataFrame:
    """Return one row per order state transition, with the time spent in the previous state."""
    run_starts = find_run_starts(
        _get_order_states(order_changes),
        build_commit_ordering(order_changes, ["id"]),
        F.col("state"),
        ["state", "ts_ms"],
    )
    return run_starts.filter("_next_run IS NOT NULL").selectExpr(
        "id",
        "state AS from_state",
        "_next_run.state AS to_state",
        "_next_run.ts_ms - ts_ms AS wait_ms",
    )


def transitions(order_changes: DataFrame) -> DataFrame:
    """Return transition and order counts per state pair, with the mean, exact median and maximum wait."""
    transition_keys = ["from_state", "to_state"]
    state_transitions = materialize(get_state_transitions(order_changes), "moves")
    median_bounds = get_values_at_ranks(
        state_transitions,
        transition_keys,
        "wait_ms",
        low=lambda n: integer_divide(n + 1, 2),
        high=lambda n: integer_divide(n, 2) + 1,
    )
    median = (F.col("low") + F.col("high")) / 2
    return (
        state_transitions.groupBy(*transition_keys)
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("id").alias("orders"),
            F.avg("wait_ms").alias("mean_wait_ms"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
        .join(median_bounds, transition_keys)
        .select(
            *transition_keys,
            "moves",
            "orders",
            "mean_wait_ms",
            median.alias("median_wait_ms"),
            "max_wait_ms",
        )
    )


def compute_outcome_probabilities(
    order_changes: DataFrame, steps: int = 100
) -> DataFrame:
    """Estimate each open state's outcome probabilities from a Markov chain of observed transitions.

    Spark counts the transitions. The chain on the driver has seven states regardless of data volume.
    """
    counts = np.zeros((len(STATES), len(STATES)), dtype=np.int64)
    transitions_from_open = get_state_transitions(order_changes).filter(
        F.col("from_state").isin(*OPEN_STATUSES)
    )
    for from_state, to_state, count in (
        transitions_from_open.groupBy("from_state", "to_state").count().collect()
    ):
        counts[STATES.index(from_state), STATES.index(to_state)] = count
    outgoing_counts = counts.sum(axis=1)
    transition_matrix = counts / np.maximum(outgoing_counts, 1)[:, None] + np.diag(
        outgoing_counts == 0
    )
    probabilities = np.linalg.matrix_power(transition_matrix, steps)
    rows = [
        {
            "from_state": from_state,
            "outcome": outcome,
            "probability": probabilities[
                STATES.index(from_state), STATES.index(outcome)
            ],
            "observed_moves": outgoing_counts[STATES.index(from_state)],
        }
        for from_state in OPEN_STATUSES
        for outcome in TERMINAL_STATES
    ]
    return order_changes.sparkSession.createDataFrame(pa.Table.from_pylist(rows))


def compute_daily_backlog(
    order_changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the end-of-day count and value of open orders per status.

    An order emits a positive delta on the day it enters a status and a negative delta on the day it leaves, so
    the cost is independent of how long orders stay open. Partitions of both windows have at most one row per day.
    """
    day_index = integer_divide(
        F.greatest(F.col("ts_ms") - midnight_ms(start_date), F.lit(0)), DAY_MS
    )
    order_states = _get_order_states(
        order_changes, "total_amount", day_index.alias("day")
    ).filter(F.col("ts_ms") < midnight_ms(end_date + timedelta(days=1)))
    next_day = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    deltas = (
        get_latest_per_key(order_states, ["id", "day"])
        .withColumn("next_day", next_day)
        .filter(F.col("state").isin(*OPEN_STATUSES))
        .withColumn("amount", to_money("total_amount"))
        .selectExpr(
            "state AS status",
            "stack(2, day, 1, amount, next_day, -1, -amount) AS (day, orders, amount)",
        )
        .filter("day IS NOT NULL")
    )
    days = order_changes.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).toDF("day")
    date_spine = days.withColumn("status", F.explode(F.lit(list(OPEN_STATUSES))))
    cumulative_window = Window.partitionBy("status").orderBy("day")
    return (
        union_by_name([deltas, date_spine])
        .groupBy("day", "status")
        .agg(
            sum_or_zero("orders").alias("orders"), sum_or_zero("amount").alias("amount")
        )
        .select(
            F.date_add(F.lit(start_date), F.col("day").cast("int")).alias(
                "backlog_date"
            ),
            "status",
            F.sum("orders").over(cumulative_window).alias("open_orders"),
            F.sum("amount").over(cumulative_window).cast("double").alias("open_amount"),
        )
    )


def _get_order_states(
    order_changes: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    state = F.when(is_delete(), "deleted").otherwise(F.col("status"))
    return filter_applicable_changes(order_changes, ORDERS).select(
        "id", *POSITION_COLUMNS, state.alias("state"), *extra_columns
    )
