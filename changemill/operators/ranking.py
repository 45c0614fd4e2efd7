"""Exact order statistics for groups that are too large to sort in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemill.operators.joins import lookup_join

_BUCKETS_PER_LOG_UNIT = 256


def get_values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    **places: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's numeric values at the given 1-based ascending ranks, ignoring nulls.

    ``places`` maps each output column to a function that computes a rank from the group's value count. Values
    are counted in a few thousand log-scale buckets. The counts identify the bucket containing each rank, and
    only the distinct values in those buckets are sorted.
    """
    bucket = (
        F.signum(value)
        * F.log1p(F.abs(F.col(value).cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    histogram = (
        rows.filter(F.isnotnull(value))
        .groupBy(*keys, value)
        .count()
        .withColumn("_band", bucket.cast("int"))
    )

    window = Window.partitionBy(*keys)
    size = F.col("_size")
    rank_offset = F.col("_below")
    ranks = {name: rank_fn(F.col("_total")) for name, rank_fn in places.items()}
    target_buckets = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_below": F.sum(size).over(window.orderBy("_band")) - size,
                "_total": F.sum(size).over(window),
            }
        )
        .filter(
            F.exists(
                F.array(*ranks.values()),
                lambda rank: (rank - rank_offset).between(1, size),
            )
        )
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value)
    return (
        lookup_join(histogram, target_buckets, [*keys, "_band"], "inner")
        .withColumn("_reached", rank_offset + F.sum("count").over(bucket_window))
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
