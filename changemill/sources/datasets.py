"""Read a data directory with one Parquet file or folder ``<name>.parquet`` per table, using explicit schemas."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from changemill.operators.history import VERSION_FIELDS
from changemill.settings import AVAILABLE_NOW_SETTINGS, StreamSettings
from changemill.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from changemill.sources.bronze import BRONZE_FIELDS
from changemill.sources.files import HadoopFolder
from changemill.sources.parquet import JSON_PARQUET_OPTIONS, stream_parquet
from changemill.sources.records import REBUILD_STATS_FIELDS, STREAM_PROGRESS_FIELDS
from changemill.sources.rejected import with_origin
from changemill.sources.scratch import new_scratch_path
from changemill.sources.topics import TOPIC_RECORD_FIELDS
from changemill.spec import POSITION_COLUMNS, to_ddl

DATASETS = {
    "cdc_records": TOPIC_RECORD_FIELDS,
    "bronze_log": BRONZE_FIELDS,
    "customer_changes": CUSTOMERS.change_fields,
    "product_changes": PRODUCTS.change_fields,
    "order_changes": ORDERS.change_fields,
    "order_item_changes": ORDER_ITEMS.change_fields,
    "silver_customers": {**CUSTOMERS.fields, **VERSION_FIELDS},
    "silver_products": PRODUCTS.fields,
    "silver_orders": ORDERS.fields,
    "silver_order_items": ORDER_ITEMS.fields,
    "rebuild_stats": REBUILD_STATS_FIELDS,
    "stream_progress": STREAM_PROGRESS_FIELDS,
    "resync_log": BRONZE_FIELDS,
    "snapshot_chunks": {
        "source_table": "string",
        **dict.fromkeys(
            ("first_id", "last_id", *POSITION_COLUMNS, "row_count"), "bigint"
        ),
    },
    "transaction_log": {**BRONZE_FIELDS, "tx_id": "bigint", "tx_seq": "bigint"},
    "transaction_markers": {
        "tx_id": "bigint",
        "marker": "string",
        "event_count": "bigint",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.schema(to_ddl(DATASETS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def prepare_replay(
    spark: SparkSession, data_dir: str, name: str, min_batches: int = 1
) -> tuple[str, StreamSettings]:
    """Return the path and stream settings to replay a table in at least ``min_batches`` micro-batches.

    A file stream cannot split a file across batches, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < min_batches:
        return _copy_for_replay(df, min_batches)
    # A glob pattern lets the file stream read a single file as well as a folder.
    return f"{data_dir}/{{{name}.parquet}}", _build_replay_settings(
        num_files, min_batches
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, min_batches: int = 1
) -> DataFrame:
    """Read a table from the data directory as a stream."""
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < min_batches:
        return stream_rows(df, min_batches)
    return stream_parquet(
        spark, df.schema, *prepare_replay(spark, data_dir, name, min_batches)
    )


def stream_rows(df: DataFrame, min_batches: int) -> DataFrame:
    """Stream a copy of ``df`` in at least ``min_batches`` micro-batches, adding ``_origin`` to preserve lineage."""
    lineage_df = with_origin(df)
    return stream_parquet(
        df.sparkSession, lineage_df.schema, *_copy_for_replay(lineage_df, min_batches)
    )


def _copy_for_replay(df: DataFrame, min_batches: int) -> tuple[str, StreamSettings]:
    folder = HadoopFolder(df.sparkSession, new_scratch_path(df.sparkSession, "replay"))
    df.write.options(
        maxRecordsPerFile=_chunk_size(df.count(), min_batches), **JSON_PARQUET_OPTIONS
    ).parquet(folder.path)
    return folder.path, _build_replay_settings(
        len(folder.matches("*.parquet")), min_batches
    )


def _build_replay_settings(num_files: int, min_batches: int) -> StreamSettings:
    files_per_batch = min(
        _chunk_size(num_files, min_batches),
        AVAILABLE_NOW_SETTINGS.max_files_per_trigger,
    )
    return replace(AVAILABLE_NOW_SETTINGS, max_files_per_trigger=files_per_batch)


def _chunk_size(total: int, min_chunks: int) -> int:
    """Return a chunk size that splits ``total`` into at least ``min_chunks`` roughly equal chunks."""
    size = math.ceil(total / min_chunks)
    return max(size if size * (min_chunks - 1) < total else size - 1, 1)
