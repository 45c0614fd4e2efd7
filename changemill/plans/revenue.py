"""The live daily revenue mart, maintained incrementally from the silver orders table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import is_delete, commit_position, sum_or_zero
from changemill.functions.dates import written_date
from changemill.functions.money import to_money, rounded_ratio
from changemill.lake import Lake
from changemill.operators.joins import union_by_name
from changemill.shop import ORDERS
from changemill.sources.versioned import CommitMarker, UnpartitionedTable

_GROUP_KEYS = ("order_date", "status")
_FIELDS = {
    "order_date": "date",
    "status": "string",
    "orders": "bigint",
    "amount": "decimal(28, 2)",
}
_SOURCE_VERSION_KEY = "silver orders"


class IncrementalRevenueMart:
    """Order count and revenue per day and status.

    The mart records the last silver orders version it processed. For orders changed since then, a refresh
    subtracts their contribution at that version and adds their current one. Refreshes can be repeated,
    skipped or interrupted without double counting.
    """

    def __init__(self, lake: Lake) -> None:
        self.orders = lake.silver(ORDERS)
        self.table = UnpartitionedTable(lake.spark, lake.live("daily_revenue"), _FIELDS)

    def read(self) -> DataFrame:
        """Return the mart with the same columns as ``gold_daily_revenue``."""
        return self.table.read().select(*_GROUP_KEYS, *_metric_columns())

    def refresh(self) -> int:
        """Update the mart to the latest silver orders version and return the mart's version."""
        head = self.table.head()
        processed_version = head.marks.get(_SOURCE_VERSION_KEY, 0)
        latest_version = self.orders.head().number
        if processed_version == latest_version:
            return head.number
        changes = (
            self.orders.changes_between(processed_version, latest_version)
            if processed_version
            else None
        )
        if changes is None:
            contributions = self.orders.read(latest_version).select(
                *_contribution_columns(), F.lit(1).alias("orders")
            )
        else:
            previous_changes = self.orders.last_changes_for(changes, processed_version)
            contributions = union_by_name(
                [
                    self.table.read(head.number),
                    _compute_deltas(previous_changes, changes),
                ]
            )
        totals = contributions.groupBy(*_GROUP_KEYS).agg(
            F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
        )
        return self.table.update(
            totals.filter("orders > 0"),
            based_on=head.number,
            mark=CommitMarker(_SOURCE_VERSION_KEY, latest_version),
        ).number

    def restatement(self, old_version: int, new_version: int) -> DataFrame:
        """Compare two mart versions, returning the new metrics and their deltas for each group in either."""
        old_totals = self.table.read(old_version).withColumnsRenamed(
            {"orders": "old_orders", "amount": "old_amount"}
        )
        return (
            union_by_name([old_totals, self.table.read(new_version)])
            .groupBy(*_GROUP_KEYS)
            .agg(
                *(
                    sum_or_zero(name).alias(name)
                    for name in ("orders", "amount", "old_orders", "old_amount")
                )
            )
            .select(
                *_GROUP_KEYS,
                *_metric_columns(),
                (F.col("orders") - F.col("old_orders")).alias("orders_delta"),
                (F.col("amount") - F.col("old_amount"))
                .cast("double")
                .alias("revenue_delta"),
            )
        )


def _contribution_columns() -> list[Column]:
    """Return the grouping keys and amount that an order contributes to the mart."""
    return [
        written_date("created_at").alias("order_date"),
        F.col("status"),
        to_money("total_amount").alias("amount"),
    ]


def _compute_deltas(previous_changes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return signed rows that retract the old contribution and add the new one for each order where they differ."""
    columns = [
        "id",
        commit_position().alias("at"),
        F.when(~is_delete(), F.struct(*_contribution_columns())).alias("entry"),
    ]
    previous_entries = previous_changes.select(*columns).withColumn(
        "was", F.col("entry")
    )
    return (
        union_by_name([previous_entries, changes.select(*columns)])
        .groupBy("id")
        .agg(
            F.max("was").alias("was"),
            F.max_by("entry", F.struct("at", F.isnotnull("entry"))).alias("now"),
        )
        .filter("NOT was <=> now")
        .selectExpr("stack(2, -1, was, 1, now) AS (orders, entry)")
        .filter("entry IS NOT NULL")
        .selectExpr(
            "entry.order_date",
            "entry.status",
            "orders",
            "orders * entry.amount AS amount",
        )
    )


def _metric_columns() -> list[Column]:
    return [
        F.col("orders"),
        F.col("amount").cast("double").alias("revenue"),
        rounded_ratio("amount", "orders", places=2).alias("avg_order_value"),
    ]
