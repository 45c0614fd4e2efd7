"""Analyses of orders, sales and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changemill.reports.lifecycle import (
    compute_daily_backlog,
    get_order_milestones,
    compute_outcome_probabilities,
    transitions,
)
from changemill.reports.products import (
    find_product_pairs,
    compute_product_centrality,
    get_prices_at_sale,
)
from changemill.reports.sales import compute_cohort_metrics, build_sales_rollup
from changemill.sources.datasets import read_table, read_tables


def list_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order line's unit price and the product's list price as of that log position."""
    return get_prices_at_sale(
        *read_tables(spark, data_dir, "order_item_changes", "product_changes")
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each non-deleted order first reached each status."""
    return get_order_milestones(read_table(spark, data_dir, "order_changes"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each order status transition and the time spent in the previous status."""
    return transitions(read_table(spark, data_dir, "order_changes"))


def order_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an open order ends up delivered, cancelled, refunded or deleted."""
    return compute_outcome_probabilities(read_table(spark, data_dir, "order_changes"))


def daily_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 7, 1),
    last_day: date = date(2025, 9, 30),
) -> DataFrame:
    """Compute the count and total amount of open orders at the end of each day."""
    return compute_daily_backlog(
        read_table(spark, data_dir, "order_changes"), first_day, last_day
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, category and product, with subtotals at each level."""
    return build_sales_rollup(
        *read_tables(
            spark, data_dir, "silver_orders", "silver_order_items", "silver_products"
        )
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and lifetime value by cohort (month of first order)."""
    return compute_cohort_metrics(read_table(spark, data_dir, "silver_orders"))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return find_product_pairs(read_table(spark, data_dir, "silver_order_items"))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return compute_product_centrality(read_table(spark, data_dir, "silver_order_items"))
