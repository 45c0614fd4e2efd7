"""Queries that build silver from CDC logs with truncates, re-snapshots and source transactions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemill.lake import Lake
from changemill.plans.merge import merge_bronze
from changemill.plans.rebuild import rebuild_silver
from changemill.plans.resync import reconcile_silver_with_snapshot
from changemill.queries.summaries import read_all_silver_rows
from changemill.settings import AVAILABLE_NOW_SETTINGS
from changemill.sources.datasets import read_tables, stream_table
from changemill.streaming.ingest import start_truncating_upsert
from changemill.streaming.metrics import run_monitored
from changemill.streaming.transactions import start_transaction_merge

END_OF_OUTAGE = datetime(2025, 9, 7, 12, tzinfo=UTC)


def truncate_events(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Stream a log with truncate events into silver and return the union of the four tables."""
    lake = Lake.temporary(spark)
    run_monitored(
        lake,
        start_truncating_upsert,
        stream_table(spark, data_dir, "resync_log", batches),
        AVAILABLE_NOW_SETTINGS,
    )
    return read_all_silver_rows(lake)


def snapshot_sweep(
    spark: SparkSession, data_dir: str, resumed_at: datetime = END_OF_OUTAGE
) -> DataFrame:
    """Delete rows missing from the connector's post-outage snapshots and return the union of the four silver tables."""
    lake, (bronze, chunks) = Lake.temporary(spark), read_tables(
        spark, data_dir, "resync_log", "snapshot_chunks"
    )
    arrived_before_resume = F.col("kafka_ts") < F.lit(resumed_at)
    rebuild_silver(lake, bronze.filter(arrived_before_resume))
    merge_bronze(lake, bronze.filter(~arrived_before_resume))
    reconcile_silver_with_snapshot(lake, chunks, bronze)
    return read_all_silver_rows(lake)


def transaction_consistent_merge(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Stream a log into silver, merging only complete transactions, and return the union of the four tables."""
    lake = Lake.temporary(spark)
    streams = (
        stream_table(spark, data_dir, name, batches)
        for name in ("transaction_log", "transaction_markers")
    )
    run_monitored(lake, start_transaction_merge, *streams, AVAILABLE_NOW_SETTINGS)
    return read_all_silver_rows(lake)
