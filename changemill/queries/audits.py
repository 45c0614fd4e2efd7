"""Audits of the change log and the streaming queries that process it."""

from pyspark.sql import DataFrame, SparkSession

from changemill.reports.delivery import (
    arrival_order_drift,
    compute_completeness_by_age,
    compute_freshness,
    count_late_arrivals,
    missing_offsets,
)
from changemill.reports.payloads import (
    find_before_image_mismatches,
    count_noop_updates,
    get_field_changes,
    detect_schema_drift,
)
from changemill.reports.streams import batch_costs, slow_spells, stream_health
from changemill.shop import SHOP_TABLES
from changemill.sources.datasets import read_table


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source fields that were added, went missing or changed type."""
    return detect_schema_drift(read_table(spark, data_dir, "bronze_log"), SHOP_TABLES)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing Kafka offset ranges, which would go unnoticed if ingestion tolerates data loss."""
    return missing_offsets(read_table(spark, data_dir, "cdc_records"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and out-of-order record counts and the maximum lateness per topic partition."""
    return count_late_arrivals(read_table(spark, data_dir, "bronze_log"))


def restatement_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of changes received by days of delay, to help size the backfill window."""
    return compute_completeness_by_age(
        read_table(spark, data_dir, "bronze_log"), SHOP_TABLES
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's hourly lag behind each source table, and periods when no changes arrived."""
    return compute_freshness(read_table(spark, data_dir, "bronze_log"), SHOP_TABLES)


def empty_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count no-op updates, which change nothing except ``updated_at``, per table and day."""
    return count_noop_updates(read_table(spark, data_dir, "bronze_log"), SHOP_TABLES)


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes whose before image indicates that an earlier change was lost."""
    return find_before_image_mismatches(
        read_table(spark, data_dir, "bronze_log"), SHOP_TABLES
    )


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of every field changed by an update."""
    return get_field_changes(read_table(spark, data_dir, "bronze_log"), SHOP_TABLES)


def stream_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that would be incorrect if changes were merged in arrival order instead of commit order."""
    return arrival_order_drift(read_table(spark, data_dir, "bronze_log"), SHOP_TABLES)


def stream_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's input volume, batch latency, restarts and failures."""
    return stream_health(read_table(spark, data_dir, "stream_progress"))


def stream_slow_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive micro-batches that exceeded the stream's trigger interval."""
    return slow_spells(read_table(spark, data_dir, "stream_progress"))


def batch_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's fixed and per-row batch cost, and how many rows it can process per trigger interval."""
    return batch_costs(read_table(spark, data_dir, "stream_progress"))
