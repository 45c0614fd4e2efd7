"""Stream-stream join of new order lines to new orders, keeping lines with no match within the tolerance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemill.functions.columns import is_delete, integer_divide
from changemill.functions.dates import MINUTE_MS
from changemill.functions.money import line_amount
from changemill.lake import Lake
from changemill.operators.joins import union_by_name
from changemill.operators.quality import filter_applicable_changes
from changemill.settings import StreamSettings
from changemill.shop import ORDER_ITEMS, ORDERS
from changemill.spec import POSITION_COLUMNS, TableSpec
from changemill.streaming.runtime import UpsertTable, start_stream

TOLERANCE_MS = 10 * MINUTE_MS

_LINE_COLUMNS = ("item_id", "item_ts_ms", "item_lsn")
_ORDER_COLUMNS = ("order_ts_ms", "order_lsn")


def get_line_matches_table(lake: Lake) -> UpsertTable:
    """Return the table with one row per line and matching order. Unmatched lines have null order columns."""
    value_fields = {
        "order_id": "bigint",
        "customer_id": "bigint",
        "line_amount": "double",
    }
    return UpsertTable(
        lake,
        "line_matches",
        dict.fromkeys(_LINE_COLUMNS + _ORDER_COLUMNS, "bigint"),
        value_fields,
    )


def start_line_matching(
    lake: Lake,
    item_changes: DataFrame,
    order_changes: DataFrame,
    settings: StreamSettings,
    tolerance_ms: int = TOLERANCE_MS,
) -> StreamingQuery:
    """Maintain the line matches table. A line matches its order if created within ``tolerance_ms`` of it.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the most recent ones.
    Instead, every line is written as unmatched immediately, and an inner join retracts that row on a match.
    """
    amount = line_amount().cast("double").alias("line_amount")
    lines = _get_valid_creates(item_changes, ORDER_ITEMS, "item").select(
        *_LINE_COLUMNS, "order_id", amount
    )
    orders = _get_valid_creates(order_changes, ORDERS, "order").select(
        "order_id", *_ORDER_COLUMNS, "customer_id"
    )

    # The time bucket in the join key reduces skew from hot order IDs and avoids comparing rows far apart in time.
    bucket_ms = 16 * tolerance_ms + 1
    order_ts_ms = F.col("order_ts_ms")
    buckets = F.sequence(
        integer_divide(order_ts_ms - tolerance_ms, bucket_ms),
        integer_divide(order_ts_ms + tolerance_ms, bucket_ms),
    )
    matches = (
        lines.distinct()
        .withColumn("period", integer_divide("item_ts_ms", bucket_ms))
        .join(
            orders.distinct().withColumn("period", F.explode(buckets)),
            ["order_id", "period"],
        )
        .filter(F.abs(F.col("item_ts_ms") - order_ts_ms) <= tolerance_ms)
    )

    unmatched = lines.withColumns({"op": F.lit("u"), "revision": F.lit(0)})
    matches_and_retractions = (
        matches.withColumn("op", F.explode(F.lit(["u", "d"])))
        .withColumn("revision", F.lit(1))
        .withColumns(
            {
                name: F.when(~is_delete(), F.col(name))
                for name in (*_ORDER_COLUMNS, "customer_id")
            }
        )
    )
    table = get_line_matches_table(lake)
    writer = union_by_name(
        [unmatched, matches_and_retractions]
    ).writeStream.foreachBatch(lambda batch_df, _: table.merge(batch_df))
    return start_stream(writer, lake, "line_matching", settings)


def _get_valid_creates(changes: DataFrame, spec: TableSpec, prefix: str) -> DataFrame:
    """Return the valid create events, with their ID and commit position columns prefixed."""
    renames = {name: f"{prefix}_{name}" for name in ("id", *POSITION_COLUMNS)}
    return (
        filter_applicable_changes(changes, spec)
        .filter("op = 'c'")
        .withColumnsRenamed(renames)
    )
