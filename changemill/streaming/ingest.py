"""Streaming ingestion of raw records into bronze, and upserts from bronze into silver."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemill.lake import Lake
from changemill.operators.envelope import decode
from changemill.plans.merge import merge_bronze
from changemill.plans.resync import merge_with_truncates
from changemill.settings import StreamSettings
from changemill.sources.rejected import with_origin
from changemill.sources.versioned import CommitMarker
from changemill.streaming.runtime import get_batch_marker, start_stream

BRONZE_INGEST = "bronze_ingest"
SILVER_UPSERT = "silver_upsert"


def start_bronze_ingest(
    lake: Lake, records: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Append each record to bronze exactly once.

    If the input has a ``topic`` column, only records that match ``settings.topic_pattern`` are kept.
    """
    if "topic" in records.columns:
        records = records.filter(
            F.col("topic").rlike(rf"\A(?:{settings.topic_pattern})\z")
        )
    return start_stream(
        lake.bronze.sink(decode(records)), lake, BRONZE_INGEST, settings
    )


def start_silver_upsert(
    lake: Lake, bronze: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Merge each batch of bronze rows into the silver tables.

    The result matches a full rebuild regardless of batch order and size, and replaying a batch after a
    crash is idempotent.
    """
    return _start_upsert(lake, bronze, settings, merge_bronze)


def start_truncating_upsert(
    lake: Lake, bronze: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Like ``start_silver_upsert``, but apply truncate events instead of rejecting them as invalid."""
    return _start_upsert(lake, bronze, settings, merge_with_truncates)


def _start_upsert(
    lake: Lake,
    bronze: DataFrame,
    settings: StreamSettings,
    merge_fn: Callable[[Lake, DataFrame, CommitMarker], object],
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(lake, batch_df, get_batch_marker(batch_df, batch_id))

    return start_stream(
        with_origin(bronze).writeStream.foreachBatch(upsert_batch),
        lake,
        SILVER_UPSERT,
        settings,
    )
