"""Type 2 slowly changing dimension (SCD2) queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changemill.lake import Lake
from changemill.operators.history import build_dimension
from changemill.operators.quality import filter_applicable_changes
from changemill.plans.dimensions import ImportedDimension
from changemill.reports.customers import resolve_identity_groups, count_tier_transitions
from changemill.reports.integrity import history_faults
from changemill.reports.products import build_price_history
from changemill.shop import CUSTOMERS
from changemill.sources.datasets import read_table


def customers_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension from change events alone, skipping no-op updates."""
    return build_dimension(
        filter_applicable_changes(
            read_table(spark, data_dir, "customer_changes"), CUSTOMERS
        ),
        CUSTOMERS,
    )


def customers_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer dimension after merging each customer's latest pending change."""
    dimension = _import_customer_dimension(spark, data_dir)
    dimension.merge_last(read_table(spark, data_dir, "customer_changes"))
    return dimension.versions.read()


def customers_history_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer dimension after applying all pending changes, keeping intermediate versions."""
    dimension = _import_customer_dimension(spark, data_dir)
    dimension.extend(read_table(spark, data_dir, "customer_changes"))
    return dimension.versions.read()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price and category history as numbered versions."""
    return build_price_history(read_table(spark, data_dir, "product_changes"))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with overlapping or inverted validity intervals, or multiple current versions."""
    return history_faults(
        read_table(spark, data_dir, "silver_customers"), CUSTOMERS.keys
    )


def tier_migration(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 7, 1),
    months: int = 12,
) -> DataFrame:
    """Count customer transitions between tiers for each month."""
    return count_tier_transitions(
        read_table(spark, data_dir, "silver_customers"), first_month, months
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a current or past email address."""
    return resolve_identity_groups(read_table(spark, data_dir, "silver_customers"))


def _import_customer_dimension(spark: SparkSession, data_dir: str) -> ImportedDimension:
    dimension = ImportedDimension(Lake.temporary(spark), CUSTOMERS)
    dimension.versions.publish(read_table(spark, data_dir, "silver_customers"))
    return dimension
