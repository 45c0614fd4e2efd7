"""Streams that deduplicate the change log and monitor its volume and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemill.functions.dates import HOUR_MS, floor_ms, from_epoch_ms
from changemill.lake import Lake
from changemill.operators.changes import (
    get_change_keys,
    is_valid_change,
    get_valid_changes,
)
from changemill.operators.quality import is_valid_by_table
from changemill.plans.gate import QUARANTINE_THRESHOLD_PCT, gate_status, quarantine_pct
from changemill.settings import StreamSettings
from changemill.spec import POSITION_COLUMNS, to_ddl, get_common_keys, get_union_fields
from changemill.streaming.runtime import UpsertTable, start_stream

IMAGE_COLUMNS = ("before_json", "after_json")

_COUNTED_OPS = {"creates": "c", "updates": "u", "deletes": "d", "snapshot_reads": "r"}


def start_dedupe(
    lake: Lake, bronze: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Append deduplicated changes with their before and after images, no matter how late duplicates arrive.

    State is partitioned by change rather than by source row, so a hot key is spread across all tasks.
    """
    dedup_keys = ["source_table", *get_common_keys(lake.tables), *POSITION_COLUMNS]
    deduplicated = (
        get_change_keys(bronze, lake.tables, keep=IMAGE_COLUMNS)
        .select(*dedup_keys, "op", *IMAGE_COLUMNS)
        .dropDuplicates(dedup_keys)
    )
    writer = deduplicated.writeStream.format("parquet").option(
        "path", lake.live("distinct_changes")
    )
    return start_stream(writer, lake, "dedupe", settings)


def read_deduplicated_changes(lake: Lake) -> DataFrame:
    """Read the changes written by ``start_dedupe``."""
    key_fields = get_union_fields(spec.only_keys() for spec in lake.tables)
    fields = {
        "source_table": "string",
        **key_fields,
        **dict.fromkeys(POSITION_COLUMNS, "bigint"),
    }
    schema = to_ddl(fields | dict.fromkeys(("op", *IMAGE_COLUMNS), "string"))
    return lake.spark.read.schema(schema).parquet(lake.live("distinct_changes"))


def get_change_rates_table(lake: Lake) -> UpsertTable:
    """Return the table of event counts, including duplicates, per table, operation and sliding event-time window."""
    key_fields = {"source_table": "string", "window_start": "timestamp"}
    return UpsertTable(
        lake,
        "change_rates",
        key_fields,
        dict.fromkeys([*_COUNTED_OPS, "max_lsn"], "bigint"),
    )


def start_change_rates(
    lake: Lake,
    bronze: DataFrame,
    settings: StreamSettings,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the change rates table. Late records are counted in their event-time windows."""
    counts = [
        F.count_if(F.col("op") == op).alias(name) for name, op in _COUNTED_OPS.items()
    ]
    rates = (
        bronze.filter(is_valid_change(lake.tables))
        .groupBy("source_table", F.window(from_epoch_ms("ts_ms"), length, slide))
        .agg(*counts, F.max("lsn").alias("max_lsn"))
        .withColumn("window_start", F.col("window.start"))
    )
    return start_stream(
        get_change_rates_table(lake).sink(rates), lake, "change_rates", settings
    )


def get_hourly_quality_table(lake: Lake) -> UpsertTable:
    """Return the table of quality gate results per source table and event-time hour."""
    key_fields = {"source_table": "string", "hour_start": "timestamp"}
    metric_fields = {
        "events": "bigint",
        "quarantined": "bigint",
        "quarantine_pct": "double",
        "status": "string",
    }
    return UpsertTable(lake, "hourly_verdicts", key_fields, metric_fields)


def start_quality_alerts(
    lake: Lake,
    bronze: DataFrame,
    settings: StreamSettings,
    threshold_pct: float = QUARANTINE_THRESHOLD_PCT,
) -> StreamingQuery:
    """Maintain the hourly quality table. A late row may change the status of its hour."""
    hourly_quality = (
        get_valid_changes(bronze, [spec.only_checked() for spec in lake.tables])
        .groupBy(
            "source_table",
            from_epoch_ms(floor_ms("ts_ms", HOUR_MS)).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(~is_valid_by_table(lake.tables)).alias("quarantined"),
        )
        .withColumns(
            {"quarantine_pct": quarantine_pct(), "status": gate_status(threshold_pct)}
        )
    )
    return start_stream(
        get_hourly_quality_table(lake).sink(hourly_quality),
        lake,
        "quality_alerts",
        settings,
    )
