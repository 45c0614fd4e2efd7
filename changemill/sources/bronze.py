"""The bronze log: all raw records, stored as Parquet and partitioned by source table and ingest date.

Ingestion writes small files (*arrivals*). Compaction writes a new *generation* of each partition that has new
arrivals, and updates the partition's pointer to it::

    <log>/source_table=<name>/ingest_date=<day>/                                   arrivals
    <log>/_compacted/layers/generation=<id>/source_table=<name>/ingest_date=<day>/   a generation

Readers combine each partition's current generation with the arrivals modified after the compaction high-water mark.
Any copy of the log must therefore preserve file modification times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from itertools import accumulate
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changemill.operators.envelope import RECORD_FIELDS
from changemill.operators.joins import lookup_join
from changemill.settings import StreamSettings
from changemill.sources.files import HadoopFolder
from changemill.sources.parquet import JSON_PARQUET_OPTIONS, stream_parquet
from changemill.sources.published import publish_folders
from changemill.sources.rejected import compute_origin_hash
from changemill.sources.versioned import (
    ConcurrentModificationError,
    CommitMarker,
    Version,
    VersionedTable,
)
from changemill.spec import to_ddl

Writer = TypeVar("Writer", DataFrameWriter, DataStreamWriter)

BRONZE_FIELDS = {
    **RECORD_FIELDS,
    "op": "string",
    "ts_ms": "bigint",
    "source_table": "string",
    "lsn": "bigint",
    "before_json": "string",
    "after_json": "string",
    "ingest_date": "date",
}
BRONZE_FIELDS_WITH_ORIGIN = {**BRONZE_FIELDS, "_origin": "bigint"}
PARTITION_COLUMNS = ("source_table", "ingest_date")
TARGET_FILE_BYTES = 128 << 20

_STORED_FIELDS = {
    **{
        name: data_type
        for name, data_type in BRONZE_FIELDS.items()
        if name not in PARTITION_COLUMNS
    },
    "unfiled_table": "string",
    "_origin": "bigint",
    **{name: BRONZE_FIELDS[name] for name in PARTITION_COLUMNS},
}
_PATH_SAFE_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,63}\z"
_ARRIVALS = "arrivals"


def table_partition_value() -> Column:
    """Return a row's ``source_table`` partition value.

    The table name in an envelope is untrusted input. Rows with a name that is not path-safe go to the null
    partition, and the name is stored in a separate column.
    """
    table = F.col("source_table")
    return F.when(table.rlike(_PATH_SAFE_PATTERN), table)


class BronzeLog:
    """A bronze log directory with a single writer: either the ingest stream or batch loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the log with the given bronze rows. The existing log is preserved if the write fails."""
        parent, _, name = self.path.rstrip("/").rpartition("/")
        publish_folders(
            self.spark,
            parent,
            {
                name: _configure_partitioned_writer(
                    _prepare_partitioned_rows(rows).write
                ).save
            },
        )

    def append(self, rows: DataFrame) -> None:
        """Append a batch of bronze rows."""
        if HadoopFolder(self.spark, self.path).exists("_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream, so readers would ignore appended files"
            )
        _configure_partitioned_writer(_prepare_partitioned_rows(rows).write).mode(
            "append"
        ).save(self.path)

    def sink(self, rows: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends bronze rows. Readers only see files from committed batches."""
        return _configure_partitioned_writer(
            _prepare_partitioned_rows(rows).writeStream
        ).option("path", self.path)

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the log does not exist."""
        if not HadoopFolder(self.spark, self.path).exists():
            raise FileNotFoundError(f"there is no bronze log at {self.path}")

    def read(self, verbatim: bool = False, traced: bool = False) -> DataFrame:
        """Read the log. ``verbatim`` restores path-unsafe table names but prevents partition pruning by table.

        ``traced`` adds each row's ``_origin``, which is stable across compactions.
        """
        rows = self._live(self._generations.head())
        if verbatim:
            rows = rows.withColumn(
                "source_table", F.coalesce("source_table", "unfiled_table")
            )
        return rows.select(*(BRONZE_FIELDS_WITH_ORIGIN if traced else BRONZE_FIELDS))

    def stream(self, settings: StreamSettings) -> DataFrame:
        """Stream the ingested files. The log need not exist yet, and compaction does not affect the stream."""
        HadoopFolder(self.spark, self.path).create()
        return stream_parquet(
            self.spark, to_ddl(_STORED_FIELDS), self.path, settings
        ).select(*BRONZE_FIELDS)

    def files(self) -> DataFrame:
        """List the active data files with ``file_path``, ``file_size`` and the partition columns."""
        return _get_file_metadata(self._live(self._generations.head())).drop(
            "arrived_ms"
        )

    def compacted_folders(self) -> list[str]:
        """Return the path of each compacted partition's current generation. These are plain Parquet directories."""
        return self._generations.folders(self._generations.head())

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact partitions with new arrivals to roughly the target file size; return the number of files replaced.

        This is a no-op unless it reduces the file count. All pointers are updated atomically, so a failure changes
        nothing and ingestion can run concurrently. Only one row per partition is collected to the driver.
        """
        base_version = self._generations.head()
        rows = self._live(base_version)
        partition_stats = (
            _get_file_metadata(rows)
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.ceil(F.sum("file_size") / target_bytes).alias("outputs"),
                F.count("*").alias("inputs"),
                F.count("arrived_ms").alias("arrivals"),
                F.max("arrived_ms").alias("newest_ms"),
            )
            .filter("arrivals > 0")
            .toArrow()
        )
        output_file_count, input_file_count, new_file_count = (
            sum(partition_stats[name].to_pylist())
            for name in ("outputs", "inputs", "arrivals")
        )
        if output_file_count >= input_file_count:
            return 0
        high_water_mark_ms = max(partition_stats["newest_ms"].to_pylist())

        def is_listing_complete() -> bool:
            """Check that the listing missed no files, since a batch append makes them visible one at a time."""
            if HadoopFolder(self.spark, self.path).exists("_temporary"):
                return False
            return (
                _get_file_metadata(self._live(base_version))
                .filter(F.col("arrived_ms") <= high_water_mark_ms)
                .count()
                == new_file_count
            )

        repartitioned_rows = _repartition_by_output_file(
            rows, partition_stats.select([*PARTITION_COLUMNS, "outputs"])
        )
        self._generations.add(
            repartitioned_rows,
            base_version,
            CommitMarker(_ARRIVALS, high_water_mark_ms),
            is_listing_complete,
        )
        return input_file_count

    def superseded(self, retention: timedelta) -> dict[str, object]:
        """Report what a storage cleanup job may delete: old generations, and arrivals once all streams have read them."""
        return {
            "generations": self._generations.unused_layers(retention),
            "arrivals_modified_until_ms": self._generations.head().marks.get(_ARRIVALS),
        }

    @property
    def _generations(self) -> _CompactedGenerations:
        return _CompactedGenerations(self.spark, f"{self.path}/_compacted")

    def _live(self, version: Version) -> DataFrame:
        """Read the active rows with file metadata, row index and ``arrived_ms`` (null for compacted rows)."""
        self.require()
        modified_ms = F.unix_millis("file_modification_time")
        ingested_rows = self._scan(self.path, [self.path]).withColumn(
            "arrived_ms", modified_ms
        )
        if not version.rows:
            return ingested_rows
        compacted_rows = self._scan(
            self._generations.root, self._generations.folders(version)
        )
        # Spark pushes file metadata filters down to the file listing, so already compacted arrivals are never opened.
        return ingested_rows.filter(modified_ms > version.marks[_ARRIVALS]).unionByName(
            compacted_rows, allowMissingColumns=True
        )

    def _scan(self, base_path: str, paths: list[str]) -> DataFrame:
        rows = (
            self.spark.read.schema(to_ddl(_STORED_FIELDS))
            .option("basePath", base_path)
            .parquet(*paths)
        )
        metadata_columns = (
            f"_metadata.{name}"
            for name in (
                "file_path",
                "file_size",
                "file_modification_time",
                "row_index",
            )
        )
        rows_with_origin = rows.withColumn(
            "_origin", F.coalesce("_origin", compute_origin_hash(F.col("_metadata")))
        )
        return rows_with_origin.select(*_STORED_FIELDS, *metadata_columns)


class _CompactedGenerations(VersionedTable):
    """Versioned storage for a log's compacted data. Each layer is one partition directory of one generation."""

    @property
    def root(self) -> str:
        return self._layer_path("")

    def folders(self, version: Version) -> list[str]:
        return [self._layer_path(layer.name) for layer in version.rows]

    def add(
        self,
        rows: DataFrame,
        based_on: Version,
        mark: CommitMarker,
        is_listing_complete: Callable[[], bool],
    ) -> None:
        generation = f"generation=g{uuid.uuid4().hex}"
        _configure_partitioned_writer(rows.write).save(self._layer_path(generation))
        rewritten_partitions = {
            "/".join(path.split("/")[-2:])
            for path in self._folder.matches(f"layers/{generation}/*/*")
        }
        new_layers = tuple(
            layer
            for name in sorted(rewritten_partitions)
            for layer in self._measured(f"{generation}/{name}")
        )

        def build_next_version(head: Version) -> Version:
            if head.number != based_on.number or not is_listing_complete():
                raise ConcurrentModificationError(
                    f"the log of {self.path} was loaded or compacted meanwhile; compact it again"
                )
            unchanged_layers = tuple(
                layer
                for layer in head.rows
                if layer.name.partition("/")[2] not in rewritten_partitions
            )
            return replace(head, rows=unchanged_layers + new_layers).marked(mark)

        self._commit(build_next_version)


def _prepare_partitioned_rows(rows: DataFrame) -> DataFrame:
    """Sanitize the table partition value and rebalance rows for a partitioned write.

    Late-arriving records would make every task write a small file to many date partitions. Rebalancing sends
    each small partition to one task and splits large partitions across as many tasks as needed.
    """
    unsafe_table_name = F.when(table_partition_value().isNull(), F.col("source_table"))
    sanitized_rows = rows.withColumns(
        {"unfiled_table": unsafe_table_name, "source_table": table_partition_value()}
    )
    return sanitized_rows.hint("rebalance", *PARTITION_COLUMNS)


def _configure_partitioned_writer(writer: Writer) -> Writer:
    return (
        writer.format("parquet")
        .options(**JSON_PARQUET_OPTIONS)
        .partitionBy(*PARTITION_COLUMNS)
    )


def _repartition_by_output_file(rows: DataFrame, partitions: pa.Table) -> DataFrame:
    """Distribute each given partition's rows evenly across ``outputs`` tasks, one per output file."""
    *task_offsets, task_count = accumulate(partitions["outputs"].to_pylist(), initial=0)
    task_assignments = rows.sparkSession.createDataFrame(
        partitions.append_column("first_task", [task_offsets])
    )
    ingest_date = F.col("ingest_date")
    candidate_rows = rows.filter(
        ingest_date.isNull()
        | ingest_date.isin(partitions["ingest_date"].unique().to_pylist())
    )
    task_id = (
        F.col("first_task") + F.pmod(F.xxhash64("file_path", "row_index"), "outputs")
    ).cast("int")
    return (
        lookup_join(candidate_rows, task_assignments, PARTITION_COLUMNS, "inner")
        .repartitionById(task_count, task_id)
        .select(*_STORED_FIELDS)
    )


def _get_file_metadata(rows: DataFrame) -> DataFrame:
    return rows.filter("row_index = 0").select(
        "file_path", "file_size", "arrived_ms", *PARTITION_COLUMNS
    )
