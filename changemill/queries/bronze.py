"""Jobs for ingesting CDC records and maintaining the bronze log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemill.lake import Lake
from changemill.operators.changes import get_change_keys, flatten
from changemill.operators.envelope import RECORD_FIELDS, decode, encode
from changemill.operators.payload import with_parsed_json
from changemill.plans.bronze import (
    compact_history,
    load_landing,
    write_dead_letters,
    write_bronze_copy,
    write_erased_lake,
)
from changemill.queries.summaries import SHOP_COLUMNS
from changemill.settings import AVAILABLE_NOW_SETTINGS, StreamSettings
from changemill.shop import CUSTOMERS, ORDERS, SOURCE_METADATA, SHOP_TABLES
from changemill.sources.datasets import read_table, prepare_replay
from changemill.sources.landing import read_landing, stream_landing, write_landing
from changemill.sources.scratch import new_scratch_path
from changemill.sources.topics import stream_archive
from changemill.spec import CHANGE_HEADER, to_ddl
from changemill.streaming.ingest import start_bronze_ingest
from changemill.streaming.metrics import StreamMonitor, run_monitored


def ingest_records(lake: Lake, data_dir: str) -> None:
    """Stream all topic records in ``data_dir`` into the lake's bronze log and wait for completion."""
    path, settings = prepare_replay(lake.spark, data_dir, "cdc_records")
    run_monitored(
        lake, start_bronze_ingest, stream_archive(lake.spark, path, settings), settings
    )


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's topics into bronze and return the log, including duplicate and undecodable records."""
    lake = Lake.temporary(spark)
    ingest_records(lake, data_dir)
    return lake.bronze.read(verbatim=True)


def bronze_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land record values as JSON Lines, load them into bronze, and count rows per partition and operation."""
    lake = Lake.temporary(spark)
    write_landing(read_table(spark, data_dir, "cdc_records"), lake.landing)
    load_landing(lake)
    return (
        lake.bronze.read(verbatim=True)
        .groupBy("source_table", "ingest_date", "op")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count("before_json").alias("with_before"),
            F.count("after_json").alias("with_after"),
            F.min("lsn").alias("min_lsn"),
            F.max("lsn").alias("max_lsn"),
        )
    )


def bronze_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze log after ingesting files that land before the stream starts, while it runs and while it is stopped."""
    lake = Lake.temporary(spark)
    records = read_table(spark, data_dir, "cdc_records")
    before_start, while_running, while_stopped = (
        records.filter(F.pmod("kafka_offset", 3) == bucket) for bucket in range(3)
    )
    write_landing(before_start, lake.landing)
    landing_stream = stream_landing(spark, lake.landing, AVAILABLE_NOW_SETTINGS)
    with StreamMonitor(lake):
        query = start_bronze_ingest(
            lake, landing_stream, StreamSettings(trigger_interval="200 milliseconds")
        )
        try:
            query.processAllAvailable()
            write_landing(while_running, lake.landing)
            query.processAllAvailable()
        finally:
            query.stop()
    write_landing(while_stopped, lake.landing)
    for _ in range(2):
        run_monitored(lake, start_bronze_ingest, landing_stream, AVAILABLE_NOW_SETTINGS)
    return lake.bronze.read(verbatim=True).drop(*RECORD_FIELDS)


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every bronze row of the shop's tables into a typed change event, without validation."""
    changes = flatten(read_table(spark, data_dir, "bronze_log"), SHOP_TABLES)
    return changes.select("source_table", *CHANGE_HEADER, *SHOP_COLUMNS)


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export order changes as replayable CDC envelope files, then read and decode them as ingestion would."""
    export_dir = new_scratch_path(spark, "envelopes")
    write_landing(
        encode(read_table(spark, data_dir, "order_changes"), ORDERS, SOURCE_METADATA),
        export_dir,
    )
    decoded = decode(read_landing(spark, export_dir), keep=["msg_value"])
    for image in ("before", "after"):
        decoded = with_parsed_json(
            decoded, image, f"{image}_json", f"struct<{to_ddl(ORDERS.fields)}>"
        )
    return decoded.selectExpr(
        "IF(op = 'd', before.id, after.id) AS id",
        "ts_ms",
        "lsn",
        "op",
        "before.status AS before_status",
        "before.total_amount AS before_amount",
        "after.status AS after_status",
        "after.total_amount AS after_amount",
        "msg_value",
    )


def envelope_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter the records that cannot be loaded into silver, and return each with its reason and raw value."""
    return write_dead_letters(
        Lake.temporary(spark), read_table(spark, data_dir, "cdc_records")
    )


def bronze_history_fold(
    spark: SparkSession, data_dir: str, keep_from: date = date(2025, 9, 8)
) -> DataFrame:
    """Return the changes in a compacted copy of the bronze log that rebuilds to the same silver tables."""
    bronze = read_table(spark, data_dir, "bronze_log")
    compacted_log = write_bronze_copy(
        compact_history(bronze, SHOP_TABLES, keep_from),
        new_scratch_path(spark, "folded"),
    )
    return get_change_keys(compacted_log.read(), SHOP_TABLES).select(
        "source_table", "id", "ts_ms", "lsn", "op"
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the lake, erasing all data on deleted customers except their ids, and return the copy's customer changes."""
    erased_lake = Lake.temporary(spark)
    write_erased_lake(read_table(spark, data_dir, "bronze_log"), CUSTOMERS, erased_lake)
    return flatten(erased_lake.bronze.read(), [CUSTOMERS]).select(
        *CUSTOMERS.change_fields
    )
