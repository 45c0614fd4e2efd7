"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from changemill.lake import Lake
from changemill.plans.gold import write_mart
from changemill.reports.estimates import (
    estimate_changed_keys,
    build_daily_buyer_sketches,
    estimate_delivery_lag,
    find_hot_keys,
    estimate_rolling_buyers,
    estimate_value_deciles,
)
from changemill.shop import SHOP_TABLES
from changemill.sources.datasets import read_table, read_tables


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys per table and day, for sizing merges."""
    return estimate_changed_keys(read_table(spark, data_dir, "bronze_log"), SHOP_TABLES)


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers from one stored sketch per day."""
    sketches = build_daily_buyer_sketches(read_table(spark, data_dir, "silver_orders"))
    return estimate_rolling_buyers(
        write_mart(Lake.temporary(spark), "daily_buyer_sketches", sketches)
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of commit-to-arrival latency per topic and day."""
    return estimate_delivery_lag(read_table(spark, data_dir, "cdc_records"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 1% of their topic's records."""
    return find_hot_keys(read_table(spark, data_dir, "cdc_records"))


def approx_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime value deciles without ranking all customers."""
    return estimate_value_deciles(
        *read_tables(spark, data_dir, "silver_orders", "silver_customers")
    )
