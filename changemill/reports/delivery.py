"""Delivery reliability reports: missing, duplicate and late records, and their potential impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from changemill.functions.columns import is_delete, integer_divide
from changemill.functions.dates import HOUR_MS, floor_ms, from_epoch_ms, utc_date
from changemill.operators.changes import (
    is_valid_change,
    get_keyed_changes,
    get_valid_changes,
)
from changemill.operators.envelope import KAFKA_POSITION_COLUMNS
from changemill.operators.images import RowImageComparison
from changemill.operators.ordered import (
    Ordering,
    running_max,
    with_lag,
    with_running_aggregates,
)
from changemill.operators.quality import is_valid_by_table
from changemill.spec import POSITION_COLUMNS, TableSpec, get_common_keys

_TOPIC_PARTITION_KEYS = ("topic", "kafka_partition")
_SLICE_BITS = 15


def _build_offset_ordering() -> Ordering:
    """Order by offset within each topic partition. Partitions are few and large, so each is sliced by offset range."""
    return Ordering(
        _TOPIC_PARTITION_KEYS,
        ["kafka_offset"],
        F.shiftright("kafka_offset", _SLICE_BITS),
    )


def _group_by_offset(records: DataFrame) -> GroupedData:
    """Group records by topic, partition and offset, excluding file-sourced records, which have no Kafka position."""
    return records.filter(_build_offset_ordering().slice.isNotNull()).groupBy(
        *KAFKA_POSITION_COLUMNS
    )


def missing_offsets(records: DataFrame) -> DataFrame:
    """Find missing offset ranges, with the arrival times of the records before and after each gap."""
    received_offsets = _group_by_offset(records).agg(
        F.min("kafka_ts").alias("kafka_ts")
    )
    return (
        with_lag(
            received_offsets,
            _build_offset_ordering(),
            before_offset="kafka_offset",
            before_ts="kafka_ts",
        )
        .filter("kafka_offset - before_offset > 1")
        .selectExpr(
            *_TOPIC_PARTITION_KEYS,
            "before_offset + 1 AS first_missing",
            "kafka_offset - 1 AS last_missing",
            "kafka_offset - before_offset - 1 AS missing_records",
            "before_ts",
            "kafka_ts AS after_ts",
        )
    )


def count_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Count replayed records and late records (older than the maximum event time so far) per topic partition."""
    records = _group_by_offset(bronze).agg(
        F.max("ts_ms").alias("ts_ms"), F.count("*").alias("copies")
    )
    late_ms = F.greatest(F.col("newest_ms") - F.col("ts_ms"), F.lit(0))
    return (
        with_running_aggregates(
            records, _build_offset_ordering(), newest_ms=running_max("ts_ms")
        )
        .groupBy(*_TOPIC_PARTITION_KEYS)
        .agg(
            F.count("*").alias("records"),
            F.sum(F.col("copies") - 1).alias("replayed"),
            F.count_if(late_ms > 0).alias("late_records"),
            F.count_if(late_ms > HOUR_MS).alias("late_over_hour"),
            F.max(late_ms).alias("max_late_ms"),
        )
    )


def compute_completeness_by_age(
    bronze: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Count changes per table by days between event date and arrival, with the cumulative percentage received.

    This shows the lookback a backfill needs and when a day's metrics stabilize. Each change is counted at its
    first arrival, since redelivery does not affect any metric.
    """
    days_late = F.greatest(
        F.datediff(utc_date(F.unix_millis("kafka_ts")), utc_date("ts_ms")), F.lit(0)
    )
    table_window = Window.partitionBy("source_table")
    cumulative_share = F.sum("changes").over(table_window.orderBy("days_late")) / F.sum(
        "changes"
    ).over(table_window)
    return (
        get_valid_changes(
            _filter_delivered_changes(bronze, specs),
            [spec.only_keys() for spec in specs],
            keep=["kafka_ts"],
        )
        .groupBy("source_table", *get_common_keys(specs), *POSITION_COLUMNS)
        .agg(F.min("kafka_ts").alias("kafka_ts"))
        .groupBy("source_table", days_late.alias("days_late"))
        .agg(F.count("*").alias("changes"))
        .withColumn("complete_pct", 100 * cumulative_share)
    )


def compute_freshness(bronze: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Compute staleness and subsequent idle hours for each table and hour with arrivals.

    Staleness is the age of the latest known change at the end of the hour. Idle hours after a table's last
    arrival are counted up to the end of the whole log and flagged as ``still_silent``.
    """
    hour_ms = F.col("hour_ms")
    arrival_hour = floor_ms(F.unix_millis("kafka_ts"), HOUR_MS)
    table_window = Window.partitionBy("source_table").orderBy(hour_ms)
    next_arrival_ms = F.lead(hour_ms).over(table_window)
    log_end_ms = bronze.agg(F.max(arrival_hour) + HOUR_MS).scalar()
    idle_hours = (
        integer_divide(F.coalesce(next_arrival_ms, log_end_ms) - hour_ms, HOUR_MS) - 1
    )
    return (
        _filter_delivered_changes(bronze, specs)
        .groupBy("source_table", arrival_hour.alias("hour_ms"))
        .agg(F.count("*").alias("changes"), F.max("ts_ms").alias("newest_ms"))
        .select(
            "source_table",
            from_epoch_ms(hour_ms).alias("hour_start"),
            "changes",
            (hour_ms + HOUR_MS - F.max("newest_ms").over(table_window)).alias(
                "staleness_ms"
            ),
            idle_hours.alias("silent_hours"),
            (next_arrival_ms.isNull() & (idle_hours > 0)).alias("still_silent"),
        )
    )


def _filter_delivered_changes(
    bronze: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    return bronze.filter(is_valid_change(specs) & F.isnotnull("kafka_ts"))


def arrival_order_drift(bronze: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Find rows that merging in arrival order would resurrect, drop or leave stale.

    Full row images are decoded only for the few keys whose last committed and last received images differ as text.
    """
    row_keys = ["source_table", *get_common_keys(specs)]
    comparison = RowImageComparison(specs)
    after_image = F.when(~is_delete(), F.col("after_json")).alias("image")
    extra_columns = [
        F.struct(*POSITION_COLUMNS, after_image).alias("outcome"),
        F.struct("kafka_ts", *KAFKA_POSITION_COLUMNS).alias("arrival"),
    ]
    drift_candidates = (
        get_keyed_changes(
            bronze, [spec.only_checked() for spec in specs], extra_columns
        )
        .filter(is_valid_by_table(specs))
        .groupBy(*row_keys)
        .agg(
            F.max("outcome").alias("committed"),
            F.max_by("outcome", "arrival").alias("arrived"),
        )
        .filter("NOT committed.image <=> arrived.image")
    )
    drift_type = (
        F.when(F.isnull("old"), "revived")
        .when(F.isnull("new"), "lost")
        .otherwise("outdated")
    )
    position_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("committed", "arrived")
        for name in POSITION_COLUMNS
    ]
    return (
        comparison.with_images(
            drift_candidates, old="committed.image", new="arrived.image"
        )
        .filter(comparison.differing() != "")
        .select(*row_keys, drift_type.alias("drift"), *position_columns)
    )
