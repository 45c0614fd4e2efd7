"""Gold marts and the end-to-end pipelines that build them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemill.lake import Lake
from changemill.plans.chains import run_batch_pipeline, run_nightly
from changemill.plans.gold import build_marts, write_mart
from changemill.plans.merge import merge_changes, compact_silver
from changemill.plans.revenue import IncrementalRevenueMart
from changemill.queries.bronze import ingest_records
from changemill.queries.summaries import compute_layer_counts, compute_mart_totals
from changemill.reports.sales import build_order_line_facts
from changemill.settings import AVAILABLE_NOW_SETTINGS
from changemill.shop import ORDERS, SHOP_TABLES
from changemill.sources.datasets import read_table
from changemill.sources.landing import write_landing
from changemill.streaming.ingest import start_silver_upsert
from changemill.streaming.metrics import run_monitored


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write every mart, and return the row count and monetary total of each."""
    return compute_mart_totals(
        build_marts(Lake.temporary(spark), _read_silver_tables(spark, data_dir))
    )


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of order counts and revenue per day and status."""
    return _build_mart(spark, data_dir, "gold_daily_revenue")


def gold_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of lifetime value and value decile per customer."""
    return _build_mart(spark, data_dir, "gold_customer_ltv")


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of product revenue rank and share within each category."""
    return _build_mart(spark, data_dir, "gold_top_products")


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order line fact table, with the customer's tier and city as of the order time."""
    return write_mart(
        Lake.temporary(spark),
        "order_line_facts",
        build_order_line_facts(*_read_silver_tables(spark, data_dir).values()),
    )


def daily_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending order changes, refresh the daily revenue mart, and return the restatement."""
    lake = Lake.temporary(spark)
    mart = IncrementalRevenueMart(lake)
    lake.silver(ORDERS).load(read_table(spark, data_dir, "silver_orders"))
    before_merge = mart.refresh()
    merge_changes(lake, ORDERS, read_table(spark, data_dir, "order_changes"))
    return mart.restatement(before_merge, mart.refresh())


def nightly_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline on the bronze log, and return table and mart counts with the quality gate status."""
    lake = Lake.temporary(spark)
    result = run_nightly(lake, read_table(spark, data_dir, "bronze_log"))
    return compute_layer_counts(lake, result.rebuild, result.marts).withColumn(
        "gate_status", F.lit(result.verdict.status)
    )


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CDC payloads to landing files, run the batch pipeline, and return counts for each layer."""
    lake = Lake.temporary(spark)
    write_landing(read_table(spark, data_dir, "cdc_records"), lake.landing)
    result = run_batch_pipeline(lake)
    return compute_layer_counts(
        lake, result.rebuild, result.marts, result.summary["bronze_rows"]
    )


def stream_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CDC records through bronze into silver, build the marts, and return customer lifetime value."""
    lake = Lake.temporary(spark)
    ingest_records(lake, data_dir)
    run_monitored(
        lake,
        start_silver_upsert,
        lake.bronze.stream(AVAILABLE_NOW_SETTINGS),
        AVAILABLE_NOW_SETTINGS,
    )
    compact_silver(lake)
    return build_marts(lake, lake.read_silver(missing_as_empty=True))[
        "gold_customer_ltv"
    ]


def _read_silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        spec.name: read_table(spark, data_dir, f"silver_{spec.name}")
        for spec in SHOP_TABLES
    }


def _build_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build_marts(
        Lake.temporary(spark), _read_silver_tables(spark, data_dir), only=[name]
    )[name]
