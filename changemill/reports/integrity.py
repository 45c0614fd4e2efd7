"""Integrity checks within and across silver tables, for violations that row-level rules cannot detect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import sum_or_zero
from changemill.functions.money import line_amount, to_money, total
from changemill.operators.joins import union_by_name
from changemill.operators.ordered import (
    SKEW_THRESHOLD_ROWS,
    Ordering,
    slice_skewed_keys,
    running_max,
    with_lead,
    with_running_aggregates,
)
from changemill.operators.temporal import validity_interval_columns


def find_orphan_references(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the count and total amount of orphaned rows per foreign key relation and missing parent."""

    def find_orphans(
        relation: str,
        child_df: DataFrame,
        foreign_key: str,
        amount: Column,
        parent_df: DataFrame,
    ) -> DataFrame:
        return (
            child_df.groupBy(F.col(foreign_key).alias("parent_id"))
            .agg(
                F.count("*").alias("child_rows"),
                F.min("id").alias("first_child_id"),
                total(amount).alias("amount"),
            )
            .join(
                parent_df.select(F.col("id").alias("parent_id")),
                "parent_id",
                "left_anti",
            )
            .select(F.lit(relation).alias("relation"), "*")
        )

    current_customers = customers.filter("is_current").select("id").distinct()
    return union_by_name(
        [
            find_orphans(
                "order_customer",
                orders,
                "customer_id",
                to_money("total_amount"),
                current_customers,
            ),
            find_orphans("item_order", items, "order_id", line_amount(), orders),
            find_orphans("item_product", items, "product_id", line_amount(), products),
        ]
    )


def find_unreconciled_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose total differs from the sum of their lines, orders without lines, and lines without an order."""
    totals_by_order = (
        items.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"), F.sum(line_amount()).alias("lines_total")
        )
    )
    lines_total = F.zeroifnull("lines_total")
    difference = to_money("total_amount") - lines_total
    finding = (
        F.when(F.isnull("line_count"), "no_lines")
        .when(F.isnull("id"), "no_order")
        .when(difference != 0, "mismatch")
    )
    return (
        orders.join(totals_by_order, F.col("id") == F.col("order_id"), "full")
        .select(
            F.coalesce("id", "order_id").alias("order_id"),
            finding.alias("finding"),
            "total_amount",
            F.zeroifnull("line_count").alias("line_count"),
            lines_total.cast("double").alias("lines_total"),
            difference.cast("double").alias("difference"),
        )
        .filter("finding IS NOT NULL")
    )


def history_faults(
    dimension: DataFrame,
    keys: Sequence[str],
    skew_threshold_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Find SCD Type 2 keys with overlapping or inverted validity intervals, or incorrect ``is_current`` flags.

    Overlaps are detected in a single pass ordered by start time: a version overlaps another if an earlier one
    ends after it starts, or if the next one starts before it ends.
    """
    valid_intervals = dimension.select(*keys, *validity_interval_columns()).filter(
        "_from < _to"
    )
    ordering = Ordering(
        keys,
        ["_from", "_to"],
        slice_skewed_keys(valid_intervals, keys, "_from", skew_threshold_rows),
    )
    interval_counts = (
        ordering.gather(valid_intervals)
        .groupBy(*keys, "_from", "_to")
        .agg(F.count("*").alias("copies"))
    )
    windowed_intervals = with_lead(
        with_running_aggregates(interval_counts, ordering, reach=running_max("_to")),
        ordering,
        next_start="_from",
    )
    overlaps = windowed_intervals.filter(
        "copies > 1 OR reach > _from OR next_start < _to"
    )
    return (
        union_by_name(
            [dimension, overlaps.select(*keys, F.col("copies").alias("_overlapping"))]
        )
        .groupBy(*keys)
        .agg(
            F.count_if(F.isnull("_overlapping")).alias("versions"),
            F.count_if("is_current").alias("current_rows"),
            F.count_if(F.col("effective_to") < F.col("effective_from")).alias(
                "inverted"
            ),
            F.count_if(F.col("is_current") != F.isnull("effective_to")).alias(
                "flag_errors"
            ),
            sum_or_zero("_overlapping").alias("overlapping"),
        )
        .filter("current_rows > 1 OR inverted + flag_errors + overlapping > 0")
    )
