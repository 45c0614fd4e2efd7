"""Daily revenue, updated incrementally from the order change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changemill.lake import Lake
from changemill.operators.quality import filter_applicable_changes
from changemill.plans.revenue import IncrementalRevenueMart
from changemill.settings import StreamSettings
from changemill.shop import ORDERS
from changemill.streaming.runtime import start_stream


def start_daily_revenue(
    lake: Lake, order_changes: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Merge each batch into the silver orders and apply the resulting deltas to ``IncrementalRevenueMart``.

    Quarantining invalid rows is left to the silver stream, which may run concurrently.
    """
    mart = IncrementalRevenueMart(lake)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        mart.orders.merge(batch_df)
        mart.refresh()

    return start_stream(
        filter_applicable_changes(order_changes, ORDERS).writeStream.foreachBatch(
            process_batch
        ),
        lake,
        "daily_revenue",
        settings,
    )
