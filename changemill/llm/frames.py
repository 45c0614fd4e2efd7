"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemill.sources.scratch import materialize

_HASH_RANGE = 1 << 40
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size for Python UDFs, unless already configured, and return ``docs`` unchanged.

    A task holds several off-heap copies of a batch, and by default a batch of documents is tens of megabytes.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return docs


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(
    rows: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing any original columns with the same names."""
    result_cols = result_cols or {}
    original_cols = [
        F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    # Select twice so that references to intermediate columns cannot resolve to unpacked columns of the same name.
    return rows.select(
        "row", *(column.alias(name) for name, column in result_cols.items())
    ).select(*original_cols, *result_cols)


def sample_at_most(
    rows: DataFrame, limit: int, row_count: int | None = None
) -> DataFrame:
    """Deterministically sample up to ``limit`` rows using the hash column ``draw``.

    Rows are prefiltered to about twice the limit, so the data gathered for the final sort does not grow with the input.
    """
    sample_key = F.pmod("draw", F.lit(_HASH_RANGE))
    fraction = 2 * limit / max(rows.count() if row_count is None else row_count, 1)
    return (
        rows.filter(sample_key < min(fraction, 1.0) * _HASH_RANGE)
        .orderBy(sample_key)
        .limit(limit)
    )


class ShuffledOrder:
    """Cumulative sums of ``length`` per ``key``, with rows ordered by the hash column ``draw``.

    The hash range is split into sections. Rows are sorted only within their section, and a second window accumulates
    the section lengths, so heavily skewed keys are supported. The key must not be null.
    """

    def __init__(self, rows: DataFrame, key: str, length: Column) -> None:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._rows = rows.withColumn(
            "section", F.shiftright("draw", 64 - n_partitions.bit_length())
        )
        self._key, self._length = key, length
        section_lengths = self._rows.groupBy(key, "section").agg(
            F.sum(length).alias("length")
        )
        self._sections = materialize(section_lengths, "sections")

    def totals(self) -> DataFrame:
        """Return the ``total`` row length for each key."""
        return self._sections.groupBy(self._key).agg(F.sum("length").alias("total"))

    def with_offsets(self) -> DataFrame:
        """Add ``offset``, the total length of the key's preceding rows. Ties on ``draw`` are ordered arbitrarily."""
        section_key = [self._key, "section"]
        key_window = Window.partitionBy(self._key).orderBy("section")
        section_offsets = self._sections.select(
            *section_key,
            (F.sum("length").over(key_window) - F.col("length")).alias("offset")
        )
        section_window = (
            Window.partitionBy(*section_key)
            .orderBy("draw")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        offset = (
            F.col("offset") + F.sum(self._length).over(section_window) - self._length
        )
        return (
            self._rows.join(section_offsets, section_key)
            .withColumn("offset", offset)
            .drop("section")
        )
