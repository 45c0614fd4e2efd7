"""Range-partition a large table by its first key column, so operations on a few keys can skip the other ranges.

Each range is stored as a layer covering the keys from its ``low`` up to the next layer's. The first range has no
lower bound and also holds null keys. A table with a non-integral key stays in a single range.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from changemill.functions.columns import count_at_most, long_array
from changemill.sources.schemas import conform_to_schema
from changemill.sources.versioned import (
    Layer,
    Layers,
    Version,
    VersionedTable,
    StagedData,
    total_size,
)

# The target range size is the larger of this size and this fraction of the table, keeping the count in the thousands.
RANGE_BYTES = 128 << 20
_RANGE_SIZE_FRACTION = 1 / 2048


def get_range_index(key: str, lower_bounds: Sequence[int | None]) -> Column:
    """Return the index of the range that contains each row's key."""
    return count_at_most(long_array(lower_bounds[1:]), key)


def find_affected_ranges(ranges: Layers, df: DataFrame, key: str) -> Layers:
    """Return the ranges that cover any key in ``df``."""
    if len(ranges) < 2:
        return ranges
    indices = (
        df.select(get_range_index(key, [layer.low for layer in ranges]))
        .distinct()
        .collect()
    )
    return tuple(ranges[index] for (index,) in sorted(indices))


def get_target_range_count(layer_bytes: int, table_bytes: int, range_bytes: int) -> int:
    """Return the number of ranges to split a layer into. It exceeds one once the layer is twice the target size."""
    return int(layer_bytes // max(range_bytes, table_bytes * _RANGE_SIZE_FRACTION))


def compute_split_points(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return the keys that split ``df`` into roughly equal ranges: the lower bound of each range after the first."""
    if not isinstance(df.schema[key].dataType, IntegralType):
        return []
    quantiles = F.percentile_approx(
        key, [index / num_ranges for index in range(1, num_ranges)], 100 * num_ranges
    )
    min_key, max_key, split_points = df.agg(F.min(key), F.max(key), quantiles).first()
    # Quantiles are computed as doubles, so rounding can push a large key outside the data's min/max bounds.
    return sorted({point for point in split_points or [] if min_key < point <= max_key})


class RangePartitionedTable(VersionedTable):
    """A versioned table that is range-partitioned by the first of its ``keys``."""

    range_bytes = RANGE_BYTES

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, path)
        self.fields = fields
        self.keys = keys
        self._row_fields = fields

    def _rewritten(
        self, ranges: Layers, affected_ranges: Layers, df: DataFrame
    ) -> Layers:
        """Rewrite the affected ranges with the contents of ``df`` and return all ranges."""
        if ranges and not affected_ranges:
            return ranges
        new_ranges = self._write_ranges(df, [layer.low for layer in affected_ranges])
        return self._evened(
            new_ranges, tuple(layer for layer in ranges if layer not in affected_ranges)
        )

    def _evened(self, new_ranges: Layers, unaffected_ranges: Layers = ()) -> Layers:
        """Split any oversized ``new_ranges``, which must still be uncommitted, and return all ranges in key order."""

        def split_if_oversized(layer: Layer) -> Layers:
            if (
                num_ranges := get_target_range_count(
                    layer.size, table_bytes, self.range_bytes
                )
            ) < 2:
                return (layer,)
            df = self._scan((layer,), self._row_fields)
            if not (split_points := compute_split_points(df, self.keys[0], num_ranges)):
                return (layer,)
            ranges = self._write_ranges(df, [layer.low, *split_points])
            self._folder.discard(f"layers/{layer.name}")
            return ranges

        table_bytes = total_size(new_ranges + unaffected_ranges)
        ranges = [
            *unaffected_ranges,
            *(
                subrange
                for layer in new_ranges
                for subrange in split_if_oversized(layer)
            ),
        ]
        return tuple(
            sorted(ranges, key=lambda layer: (layer.low is not None, layer.low))
        )

    def _write_ranges(
        self, df: DataFrame, lower_bounds: Sequence[int | None]
    ) -> Layers:
        """Write ``df`` as one layer per lower bound, sorted by key within each partition."""
        key, staging_name = self.keys[0], uuid.uuid4().hex
        if len(lower_bounds) < 2:
            (layer,) = self._write(df.sortWithinPartitions(key), self._row_fields)
            return (layer._replace(low=lower_bounds[0] if lower_bounds else None),)
        indexed_df = conform_to_schema(df, self._row_fields).withColumn(
            "_range", get_range_index(key, lower_bounds)
        )
        rebalanced_df = indexed_df.hint("rebalance", "_range").sortWithinPartitions(
            "_range", key
        )
        layers = []
        try:
            rebalanced_df.write.partitionBy("_range").parquet(
                self._layer_path(staging_name)
            )
            for index, lower_bound in enumerate(lower_bounds):
                self._folder.create(f"layers/{staging_name}/_range={index}")
                (layer,) = self._write(
                    StagedData(self._layer_path(f"{staging_name}/_range={index}")),
                    self._row_fields,
                )
                layers.append(layer._replace(low=lower_bound))
        finally:
            self._folder.discard(f"layers/{staging_name}")
        return tuple(layers)


class CopyOnWriteTable(RangePartitionedTable):
    """A single-writer table that is updated by rewriting whole ranges. Reads as empty until the first write."""

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version (by default, the latest)."""
        return self._scan(self.version(version).rows, self.fields)

    def publish(self, df: DataFrame) -> Version:
        """Overwrite the table with ``df``."""
        ranges = self._evened(self._write(df, self.fields))
        return self._commit(
            lambda head: replace(head, rows=ranges, replaced_in=head.number + 1)
        )

    def revise(
        self, batch_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> Version:
        """Rewrite the ranges affected by ``batch_df`` using ``transform``, which must not add keys outside the batch."""
        snapshot = self.head()
        affected_ranges = find_affected_ranges(snapshot.rows, batch_df, self.keys[0])
        ranges = self._rewritten(
            snapshot.rows,
            affected_ranges,
            transform(self._scan(affected_ranges, self.fields)),
        )
        return self._succeed(snapshot.number, ranges)
