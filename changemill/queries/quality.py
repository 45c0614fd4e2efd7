"""Queries for data quality rules, quarantine and the quality gate."""

from pyspark.sql import DataFrame, SparkSession

from changemill.functions.text import tidy
from changemill.lake import Lake
from changemill.operators.quality import with_dq_failures
from changemill.plans.gate import QUARANTINE_THRESHOLD_PCT, evaluate_runs
from changemill.plans.intake import quarantine_invalid
from changemill.plans.merge import merge_changes, replay_quarantine, with_replay_outcome
from changemill.reports.integrity import (
    find_orphan_references,
    find_unreconciled_orders,
)
from changemill.reports.rules import count_daily_rule_failures, find_stale_keys
from changemill.shop import CUSTOMERS, ORDERS, SHOP_TABLES
from changemill.sources.datasets import read_table, read_tables
from changemill.sources.versioned import CommitMarker
from changemill.spec import CHANGE_HEADER, POSITION_COLUMNS


def quality_gate(
    spark: SparkSession, data_dir: str, threshold_pct: float = QUARANTINE_THRESHOLD_PCT
) -> DataFrame:
    """Return PASS, FAIL or ERROR for each rebuild, based on its highest per-table quarantine rate."""
    return evaluate_runs(
        read_table(spark, data_dir, "rebuild_stats"), SHOP_TABLES, threshold_pct
    )


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order changes and return the stored rows with all their failed rules."""
    lake = Lake.temporary(spark)
    quarantine_invalid(
        lake,
        ORDERS,
        read_table(spark, data_dir, "order_changes"),
        CommitMarker(data_dir, 0),
    )
    return lake.quarantine(ORDERS).read().drop("image_json")


def customers_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer change with its list of failed rules."""
    validated_df = with_dq_failures(
        read_table(spark, data_dir, "customer_changes"), CUSTOMERS
    )
    return validated_df.select("id", *CHANGE_HEADER, "email", "dq_failures")


def rule_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected changes per table, rule and day."""
    changes = read_tables(
        spark,
        data_dir,
        "customer_changes",
        "product_changes",
        "order_changes",
        "order_item_changes",
    )
    return count_daily_rule_failures(changes, SHOP_TABLES)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ``status`` in quarantined order changes, replay them, and return the outcome of each."""
    lake = Lake.temporary(spark)
    merge_changes(lake, ORDERS, read_table(spark, data_dir, "order_changes"))
    replayed = replay_quarantine(lake, ORDERS, {"status": tidy("status")})
    return with_replay_outcome(lake, ORDERS, replayed).select(
        "id", *POSITION_COLUMNS, "status", "outcome", "dq_failures"
    )


def stale_silver_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are stale or missing in silver because their latest change was quarantined."""
    return find_stale_keys(read_table(spark, data_dir, "bronze_log"), SHOP_TABLES)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the silver tables, with the monetary amount affected."""
    return find_orphan_references(
        *read_tables(spark, data_dir, *(f"silver_{spec.name}" for spec in SHOP_TABLES))
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between order and line totals, orders without lines, and lines without an order."""
    return find_unreconciled_orders(
        *read_tables(spark, data_dir, "silver_orders", "silver_order_items")
    )
