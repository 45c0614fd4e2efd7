"""Lake-wide summaries shared by several queries."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.functions.money import total
from changemill.lake import Lake
from changemill.operators.history import VERSION_FIELDS
from changemill.operators.joins import union_by_name
from changemill.plans.gold import get_row_counts
from changemill.plans.rebuild import RebuildResult
from changemill.shop import SHOP_TABLES
from changemill.spec import get_union_fields

# The columns of all four tables, with the two audit timestamps last.
SHOP_COLUMNS = sorted(
    get_union_fields(SHOP_TABLES), key=lambda name: name.endswith("_at")
)

MONEY_COLUMN_BY_MART = {
    "gold_customer_ltv": "lifetime_value",
    "gold_daily_revenue": "revenue",
    "gold_top_products": "gross_revenue",
}

_LAYER_COUNTS_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "table_name": pa.string(),
        "events": pa.int64(),
        "quarantined": pa.int64(),
        "row_count": pa.int64(),
        "total": pa.float64(),
    }
)


def read_all_silver_rows(lake: Lake) -> DataFrame:
    """Read the shop's silver tables and return their union."""
    return union_shop_tables(lake.read_silver(missing_as_empty=True))


def union_shop_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the shop's four tables, tagging each row with its source table and filling missing columns with null."""
    tagged_dfs = (
        df.withColumn("source_table", F.lit(name)) for name, df in tables.items()
    )
    return union_by_name(tagged_dfs).select(
        "source_table", *SHOP_COLUMNS, *VERSION_FIELDS
    )


def compute_mart_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and monetary total of each of the shop's marts."""
    return union_by_name(
        mart.agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("mart_rows"),
            total(MONEY_COLUMN_BY_MART[name]).alias("total"),
        )
        for name, mart in marts.items()
    )


def compute_layer_counts(
    lake: Lake,
    rebuild_result: RebuildResult,
    marts: Mapping[str, DataFrame],
    bronze_rows: int | None = None,
) -> DataFrame:
    """Return one row per table and mart in a run, with its stored row count (null for marts that were not built)."""
    row_counts = get_row_counts(lake, lake.read_silver())
    summary_rows = [
        dict(
            layer="silver",
            table_name=name,
            events=stats.events,
            quarantined=stats.quarantined,
            row_count=row_counts[name],
        )
        for name, stats in rebuild_result.tables.items()
    ]
    summary_rows += [
        dict(layer="gold", table_name=name)
        for name in MONEY_COLUMN_BY_MART
        if name not in marts
    ]
    if bronze_rows is not None:
        summary_rows.append(
            dict(layer="bronze", table_name="bronze", row_count=bronze_rows)
        )
    summary_dfs = [
        lake.spark.createDataFrame(
            pa.Table.from_pylist(summary_rows, _LAYER_COUNTS_SCHEMA)
        )
    ]
    if marts:
        summary_dfs.append(
            compute_mart_totals(marts)
            .toDF("table_name", "row_count", "total")
            .withColumn("layer", F.lit("gold"))
        )
    return union_by_name(summary_dfs)
