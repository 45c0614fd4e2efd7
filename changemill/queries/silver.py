"""Queries that build and merge the silver tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changemill.lake import Lake
from changemill.operators.changes import get_valid_changes
from changemill.operators.joins import union_by_name
from changemill.operators.quality import filter_applicable_changes
from changemill.operators.state import (
    apply_changes,
    get_latest_per_key,
    compute_net_changes,
)
from changemill.operators.temporal import get_state_as_of
from changemill.plans.dimensions import ImportedDimension
from changemill.plans.export import export_silver
from changemill.plans.merge import merge_changes, build_merge_report
from changemill.plans.rebuild import rebuild_silver, rebuild_table
from changemill.queries.summaries import read_all_silver_rows, union_shop_tables
from changemill.session import run_in_parallel
from changemill.settings import AVAILABLE_NOW_SETTINGS
from changemill.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from changemill.sources.datasets import read_table, read_tables, stream_table
from changemill.spec import CHANGE_HEADER, POSITION_COLUMNS, TableSpec
from changemill.streaming.ingest import start_silver_upsert
from changemill.streaming.metrics import run_monitored

AS_OF_DAYS = (date(2025, 9, 4), date(2025, 9, 8), date(2025, 9, 12))

_STATE_BATCHES = (
    (PRODUCTS, "product_changes"),
    (ORDERS, "order_changes"),
    (ORDER_ITEMS, "order_item_changes"),
)


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four silver tables from the full bronze log and return their union."""
    lake = Lake.temporary(spark)
    rebuild_silver(lake, read_table(spark, data_dir, "bronze_log"))
    return read_all_silver_rows(lake)


def silver_upsert_stream(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert the bronze log into the four silver tables in micro-batches and return their union."""
    lake = Lake.temporary(spark)
    run_monitored(
        lake,
        start_silver_upsert,
        stream_table(spark, data_dir, "bronze_log", batches),
        AVAILABLE_NOW_SETTINGS,
    )
    return read_all_silver_rows(lake)


def latest_per_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order line change per order and product, including deletes and invalid changes."""
    keys = ["order_id", "product_id"]
    latest = get_latest_per_key(
        read_table(spark, data_dir, "order_item_changes"),
        keys,
        [*POSITION_COLUMNS, "id"],
    )
    return latest.select(*keys, "id", *CHANGE_HEADER, "quantity", "unit_price")


def orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending order changes into the silver orders table and return the result."""
    lake = Lake.temporary(spark)
    lake.silver(ORDERS).load(read_table(spark, data_dir, "silver_orders"))
    merge_changes(lake, ORDERS, read_table(spark, data_dir, "order_changes"))
    return lake.silver(ORDERS).read()


def silver_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending changes and return insert, update, delete and quarantine counts per current-state table."""
    lake = Lake.temporary(spark)

    def merge_table(spec: TableSpec, changes_table: str) -> DataFrame:
        lake.silver(spec).load(read_table(spark, data_dir, f"silver_{spec.name}"))
        return build_merge_report(
            lake, merge_changes(lake, spec, read_table(spark, data_dir, changes_table))
        )

    return union_by_name(
        run_in_parallel(
            spark, [partial(merge_table, *batch) for batch in _STATE_BATCHES]
        )
    )


def silver_plain_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver before and after merging the pending changes, and read the second export as plain Parquet."""
    lake = Lake.temporary(spark)
    read_input = partial(read_table, spark, data_dir)
    customers = ImportedDimension(lake, CUSTOMERS)

    def export_tables() -> dict[str, str]:
        return export_silver(
            lake, lake.read_silver() | {CUSTOMERS.name: customers.versions.read()}
        )

    load_tasks = (
        partial(lake.silver(spec).load, read_input(f"silver_{spec.name}"))
        for spec, _ in _STATE_BATCHES
    )
    run_in_parallel(
        spark,
        [
            partial(customers.versions.publish, read_input("silver_customers")),
            *load_tasks,
        ],
    )
    export_tables()
    merge_tasks = (
        partial(merge_changes, lake, spec, read_input(changes_table))
        for spec, changes_table in _STATE_BATCHES
    )
    run_in_parallel(
        spark,
        [partial(customers.merge_last, read_input("customer_changes")), *merge_tasks],
    )
    return union_shop_tables(
        {name: spark.read.parquet(path) for name, path in export_tables().items()}
    )


def net_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal change set equivalent to applying all pending changes to the silver products."""
    products, changes = read_tables(
        spark, data_dir, "silver_products", "product_changes"
    )
    return compute_net_changes(
        products,
        apply_changes(products, filter_applicable_changes(changes, PRODUCTS), PRODUCTS),
        PRODUCTS,
    )


def orders_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = AS_OF_DAYS
) -> DataFrame:
    """Reconstruct the orders table from the bronze log as of the start of each given day."""
    changes = get_valid_changes(read_table(spark, data_dir, "bronze_log"), [ORDERS])
    return get_state_as_of(filter_applicable_changes(changes, ORDERS), ORDERS, days)


def silver_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver orders after adding two new source fields to the schema and backfilling them from bronze."""
    lake = Lake.temporary(spark)
    bronze = read_table(spark, data_dir, "bronze_log")
    rebuild_table(lake, ORDERS, bronze)
    upgraded_spec = ORDERS.with_fields(channel="string", gift_note="string")
    rebuild_table(lake, upgraded_spec, bronze)
    return lake.silver(upgraded_spec).read()
