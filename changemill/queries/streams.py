"""Streaming queries. Each processes all available input and returns the output it wrote."""

from pyspark.sql import DataFrame, SparkSession

from changemill.lake import Lake
from changemill.operators.changes import get_valid_changes
from changemill.operators.envelope import decode, decode_headers
from changemill.operators.quality import get_failed_rules_by_table
from changemill.plans.revenue import IncrementalRevenueMart
from changemill.reports.streams import compute_stream_totals
from changemill.settings import AVAILABLE_NOW_SETTINGS
from changemill.sources.datasets import read_table, stream_table
from changemill.streaming.enrichment import (
    get_enriched_orders_table,
    start_order_enrichment,
)
from changemill.streaming.matching import get_line_matches_table, start_line_matching
from changemill.streaming.metrics import StreamMonitor, run_monitored
from changemill.streaming.monitors import (
    get_change_rates_table,
    read_deduplicated_changes,
    get_hourly_quality_table,
    start_change_rates,
    start_dedupe,
    start_quality_alerts,
)
from changemill.streaming.payments import start_payment_clocks, get_unpaid_alerts
from changemill.streaming.revenue import start_daily_revenue
from changemill.streaming.runtime import start_stream
from changemill.streaming.sessions import get_edit_sessions_table, start_edit_sessions


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the changes in the bronze log."""
    lake = Lake.temporary(spark)
    run_monitored(
        lake,
        start_dedupe,
        stream_table(spark, data_dir, "bronze_log"),
        AVAILABLE_NOW_SETTINGS,
    )
    return read_deduplicated_changes(lake).select(
        "source_table", "id", "ts_ms", "lsn", "op"
    )


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creates, updates, deletes and snapshot reads per table in one-hour windows sliding every 15 minutes."""
    lake = Lake.temporary(spark)
    run_monitored(
        lake,
        start_change_rates,
        decode_headers(stream_table(spark, data_dir, "cdc_records")),
        AVAILABLE_NOW_SETTINGS,
    )
    return get_change_rates_table(lake).read()


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality status for each table and hour."""
    lake = Lake.temporary(spark)
    run_monitored(
        lake,
        start_quality_alerts,
        stream_table(spark, data_dir, "bronze_log"),
        AVAILABLE_NOW_SETTINGS,
    )
    return get_hourly_quality_table(lake).read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build the daily revenue mart incrementally, using only order changes."""
    lake = Lake.temporary(spark)
    run_monitored(
        lake,
        start_daily_revenue,
        stream_table(spark, data_dir, "order_changes", batches),
        AVAILABLE_NOW_SETTINGS,
    )
    return IncrementalRevenueMart(lake).read()


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each new order line to its order, matching only if they were created within ten minutes of each other."""
    lake = Lake.temporary(spark)
    items, orders = (
        stream_table(spark, data_dir, name)
        for name in ("order_item_changes", "order_changes")
    )
    run_monitored(lake, start_line_matching, items, orders, AVAILABLE_NOW_SETTINGS)
    return get_line_matches_table(lake).read()


def stream_order_enrichment(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Enrich new orders with the customer's tier and city as of order creation."""
    lake = Lake.temporary(spark)
    orders, customers = (
        stream_table(spark, data_dir, name, batches)
        for name in ("order_changes", "customer_changes")
    )
    dimension = read_table(spark, data_dir, "silver_customers")
    run_monitored(
        lake,
        start_order_enrichment,
        orders,
        customers,
        dimension,
        AVAILABLE_NOW_SETTINGS,
    )
    return get_enriched_orders_table(lake).read().drop("lsn")


def stream_unpaid_alerts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return orders that were still in 'placed' status 24 hours after creation."""
    lake = Lake.temporary(spark)
    run_monitored(
        lake,
        start_payment_clocks,
        stream_table(spark, data_dir, "order_changes", batches),
        AVAILABLE_NOW_SETTINGS,
    )
    return get_unpaid_alerts(lake)


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Sessionize each customer's changes, starting a new session after a gap of more than 30 minutes."""
    lake = Lake.temporary(spark)
    run_monitored(
        lake,
        start_edit_sessions,
        stream_table(spark, data_dir, "customer_changes", batches),
        AVAILABLE_NOW_SETTINGS,
    )
    return get_edit_sessions_table(lake).read()


def stream_metrics_capture(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Measure a dry run of the two ingestion streams, which decode and validate but persist only their metrics."""
    lake = Lake.temporary(spark)

    def validate_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validated_df = get_valid_changes(batch_df, lake.tables).withColumn(
            "dq_failures", get_failed_rules_by_table(lake.tables)
        )
        validated_df.write.format("noop").mode("append").save()

    writers = {
        "bronze_ingest": decode(
            stream_table(spark, data_dir, "cdc_records", batches)
        ).writeStream.format("noop"),
        "silver_upsert": stream_table(
            spark, data_dir, "bronze_log", batches
        ).writeStream.foreachBatch(validate_batch),
    }
    with StreamMonitor(lake):
        for query in [
            start_stream(writer, lake, name, AVAILABLE_NOW_SETTINGS)
            for name, writer in writers.items()
        ]:
            query.awaitTermination()
    return compute_stream_totals(lake.stream_progress.read())
