"""Quarantine tables for rejected rows, deduplicated across jobs at read time.

The stream, a rebuild and a backfill may all process the same bronze row. Each appends its rejected rows without
checking the table. Every row carries its ``_origin``, and readers keep the rows from only one write per origin.
"""

import secrets
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changemill.sources.versioned import CommitMarker, UnpartitionedTable

LINEAGE_FIELDS = {"_origin": "bigint", "_write_id": "bigint"}

_QUARANTINE_COLUMNS = ("dq_failures", "quarantined_at")


def compute_origin_hash(file_metadata: Column) -> Column:
    """Hash the Parquet file name and row index from Spark's file metadata column."""
    return F.xxhash64(file_metadata["file_name"], file_metadata["row_index"])


def with_origin(df: DataFrame) -> DataFrame:
    """Add an ``_origin`` column if it is missing. It is null unless ``df`` is read directly from Parquet files."""
    if "_origin" in df.columns:
        return df
    try:
        return df.withColumn(
            "_origin", compute_origin_hash(df.metadataColumn("_metadata"))
        )
    except AnalysisException:
        return df.withColumn("_origin", F.lit(None).cast("bigint"))


def build_lineage_columns(
    commit_marker: CommitMarker | None = None,
) -> dict[str, Column]:
    """Build the ``LINEAGE_FIELDS`` for one write. A null ``_origin`` falls back to the commit marker's hash, if any."""
    batch_origin = (
        F.xxhash64(*map(F.lit, commit_marker)) if commit_marker else F.lit(None)
    )
    return {
        "_origin": F.coalesce("_origin", batch_origin),
        "_write_id": F.lit(secrets.randbits(63)),
    }


class QuarantineTable(UnpartitionedTable):
    """A table of rejected rows, which are written with their ``LINEAGE_FIELDS`` and read without them."""

    def __init__(
        self, spark: SparkSession, path: str, fields: Mapping[str, str]
    ) -> None:
        super().__init__(spark, path, {**fields, **LINEAGE_FIELDS})

    def read(self, version: int | None = None) -> DataFrame:
        """Return the rejected rows, deduplicated across writes. Duplicates present in the input are preserved."""
        return self.read_traced(version).drop(*LINEAGE_FIELDS)

    def read_traced(self, version: int | None = None) -> DataFrame:
        """Return the same rows as ``read``, including the lineage columns needed to write them back."""
        quarantine_cols = [name for name in _QUARANTINE_COLUMNS if name in self.fields]
        dedup_keys = [
            name for name in self.fields if name not in (*quarantine_cols, "_write_id")
        ]
        counts_df = (
            super()
            .read(version)
            .groupBy(*self.fields)
            .agg(F.count("*").alias("_copies"))
        )
        deduped_df = counts_df.groupBy(*dedup_keys).agg(
            F.max(F.struct("_copies", *quarantine_cols, "_write_id")).alias("_write")
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))
        return (
            deduped_df.select(*dedup_keys, "_write.*")
            .withColumn("_copy", copies)
            .select(*self.fields)
        )
