"""Join helpers for data with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_KEY_BLOCK_BITS = 22
_MAX_KEY_RANGES = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A side that was just aggregated by the join key
    does not qualify. Null-safe equality hashes different expressions than the aggregation, so each side gets
    its own shuffle and hot keys can be split. Spark still broadcasts a side that is small enough.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    renamed = lookup_df.toDF(*(aliases.get(name, name) for name in lookup_df.columns))
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(renamed, join_condition, how).drop(*aliases.values())


def filter_by_keys(table_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table to the rows whose ``key`` appears in a small batch.

    Sequential ids cluster in time, so a batch usually covers only a few id ranges. These are pushed down to the
    scan for data skipping with Parquet statistics. Beyond ``_MAX_KEY_RANGES``, the oldest ranges are merged into one.
    """
    batch_keys = batch_df.select(key)
    key_col = F.col(key)
    if isinstance(batch_keys.schema[key].dataType, IntegralType):
        blocks = batch_keys.groupBy(F.shiftright(key, _KEY_BLOCK_BITS)).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        ranges = blocks.orderBy(F.desc_nulls_first("high")).take(_MAX_KEY_RANGES + 1)
        in_range = (
            key_col <= ranges.pop().high
            if len(ranges) > _MAX_KEY_RANGES
            else F.lit(False)
        )
        for block in ranges:
            in_range |= (
                key_col.isNull()
                if block.low is None
                else key_col.between(block.low, block.high)
            )
        table_df = table_df.filter(in_range)
    return lookup_join(table_df, batch_keys.distinct(), [key], "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
