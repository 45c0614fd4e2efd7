"""Shared streaming utilities: query startup and output tables."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changemill.lake import Lake
from changemill.operators.joins import union_by_name
from changemill.session import is_local
from changemill.settings import StreamSettings
from changemill.sources.files import HadoopFolder
from changemill.sources.merged import CurrentStateTable
from changemill.sources.versioned import CommitMarker
from changemill.spec import POSITION_COLUMNS

_STREAM_CONF = {
    # State without a watermark grows unbounded, so keep it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Batches are only cached for seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# A plain rename is atomic on a local disk, and the default manager spawns several processes per rename.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_STREAM_START_LOCK = threading.Lock()
_POLL_INTERVAL_S = 0.05


def query_name(lake: Lake, stream_name: str) -> str:
    """Return the Spark query name, qualified with the lake root to keep it unique across lakes."""
    return f"{stream_name}@{lake.root}"


def start_stream(
    writer: DataStreamWriter, lake: Lake, stream_name: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint in the lake."""
    interval = settings.trigger_interval
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _STREAM_START_LOCK, _apply_conf_defaults(
        lake.spark, _get_stream_defaults(lake)
    ):
        return writer.start(
            queryName=query_name(lake, stream_name),
            checkpointLocation=lake.checkpoint(stream_name),
        )


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query as soon as it commits a batch or finds no input, propagating any error."""
    try:
        while query.lastProgress is None and not query.awaitTermination(
            _POLL_INTERVAL_S
        ):
            pass
    finally:
        query.stop()


def get_batch_marker(batch_df: DataFrame, batch_id: int) -> CommitMarker:
    """Return the current micro-batch's commit marker. A query with a new checkpoint counts as a new writer."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return CommitMarker(f"stream {query_id}", batch_id)


def get_change_journal(
    lake: Lake, name: str, key: str, fields: Mapping[str, str]
) -> CurrentStateTable:
    """Return the table of all distinct changes a stream has seen, optimized for selective lookups by ``key``."""
    return CurrentStateTable(
        lake.spark, lake.live(name), fields, (key, *POSITION_COLUMNS)
    )


class UpsertTable(CurrentStateTable):
    """A streaming output table into which each batch upserts rows by key."""

    def __init__(
        self, lake: Lake, name: str, keys: Mapping[str, str], values: Mapping[str, str]
    ) -> None:
        super().__init__(
            lake.spark,
            lake.live(name),
            {**keys, **values},
            tuple(keys),
            order=("revision",),
        )

    def put(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Atomically apply ``upserts`` (one row per key) and ``deletes``. The upsert wins if a key is in both."""
        revision = 2 * self.head().number
        if not revision:
            self.load(upserts)
            return
        changes = [
            upserts.withColumns({"op": F.lit("u"), "revision": F.lit(revision + 1)})
        ]
        if deletes is not None:
            changes.append(
                deletes.select(*self.keys).withColumns(
                    {"op": F.lit("d"), "revision": F.lit(revision)}
                )
            )
        self.merge(union_by_name(changes))

    def sink(self, aggregates: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the updated groups of a streaming aggregation."""
        return aggregates.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.put(batch_df)
        )


def _get_stream_defaults(lake: Lake) -> dict[str, str]:
    defaults = dict(_STREAM_CONF)
    if HadoopFolder(lake.spark, lake.root).scheme == "file":
        defaults |= _CHECKPOINT_MANAGER_CONF
    if is_local(lake.spark):
        # Each shuffle partition has its own state store, so limit partitions to the core count in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            lake.spark.sparkContext.defaultParallelism
        )
    return defaults


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
