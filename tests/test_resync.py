"""Test truncates, snapshot reconciliation and source transactions on synthetic change logs."""

from changemill import Lake
from changemill.plans.merge import merge_bronze
from changemill.plans.rebuild import rebuild_table
from changemill.plans.resync import merge_with_truncates, reconcile_silver_with_snapshot
from changemill.settings import AVAILABLE_NOW_SETTINGS
from changemill.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from changemill.sources.datasets import DATASETS
from changemill.sources.versioned import CommitMarker
from changemill.streaming.transactions import (
    get_open_transaction_buffer,
    start_transaction_merge,
)
from tests.builders import (
    START_MS,
    DataFolder,
    make_bronze_df,
    make_bronze_row,
    make_customer,
    frame,
    item,
    order,
)
from tests.comparison import assert_same_rows


def read_silver_ids(lake, spec):
    return sorted(
        row.id for row in lake.read_silver(missing_as_empty=True)[spec.name].collect()
    )


def read_validity_intervals(lake):
    bound_exprs = (
        f"unix_millis(effective_{bound}) - {START_MS}" for bound in ("from", "to")
    )
    return lake.silver(CUSTOMERS).read().selectExpr("id", *bound_exprs)


def test_late_truncate_keeps_newer_rows_and_late_changes_do_not_restore_truncated_rows(
    spark, lake
):
    initial_batch = [("orders", "c", 1, order(1)), ("orders", "c", 9, order(2))]
    late_batch = [
        ("orders", "u", 2, order(1)),
        ("orders", "c", 3, order(3)),
        ("orders", "c", 5, order(3, status="paid")),
    ]
    for batch_id, batch in enumerate(
        [initial_batch, [("orders", "t", 5, None)] * 2, late_batch]
    ):
        merge_with_truncates(
            Lake(spark, lake.root),
            make_bronze_df(spark, *batch),
            CommitMarker("stream", batch_id),
        )
    assert read_silver_ids(lake, ORDERS) == [2, 3] and not lake.unsound.exists()
    assert (
        rebuild_table(
            lake, ORDERS, make_bronze_df(spark, *initial_batch, *late_batch)
        ).silver_rows
        == 2
    )


def test_truncate_closes_scd2_versions_open_at_its_timestamp(spark, lake):
    identical_updates = [
        ("customers", "u", elapsed_ms, make_customer(1)) for elapsed_ms in (1, 4, 8)
    ]
    late_batch = [("customers", "t", 3, None), ("customers", "T", 9, None)]
    for batch in ([*identical_updates, ("customers", "t", 8, None)], late_batch):
        merge_with_truncates(lake, make_bronze_df(spark, *batch))
    assert_same_rows(
        read_validity_intervals(lake), [(1, 1, 3), (1, 4, 8), (1, 8, None)]
    )
    assert lake.unsound.read().count() == 1


def test_reconciliation_deletes_only_older_rows_missing_from_complete_chunks(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path), [CUSTOMERS, ORDERS])
    large_id = 2**62
    bronze_df = make_bronze_df(
        spark,
        *(
            ("orders", "c", 1, order(key))
            for key in (-large_id, 1, 2, 3, 4, 11, 12, large_id)
        ),
        *[("orders", "r", 5, order(1))] * 2,
        ("orders", "r", 5, order(2, status="invalid, but there")),
        ("orders", "u", 5, order(4, status="paid")),
        ("orders", "r", 6, order(11)),
        ("customers", "c", 1, make_customer(1)),
    )
    ranges = [
        ("orders", 1, 10, 5, 2),
        ("orders", 11, 20, 6, 2),
        ("orders", 21, 2**63 - 1, 7, 0),
    ]
    ranges += [("orders", -(2**63), 0, 8, None), ("customers", 1, 1, 9, 0)]
    chunks_df = frame(
        spark,
        DATASETS["snapshot_chunks"],
        [
            (*x, START_MS + position, position, row_count)
            for *x, position, row_count in ranges
        ],
    )
    merge_bronze(lake, bronze_df)
    for _ in range(2):
        reconcile_silver_with_snapshot(lake, chunks_df, bronze_df)
        assert read_silver_ids(lake, ORDERS) == [-large_id, 1, 2, 4, 11, 12]
        assert_same_rows(read_validity_intervals(lake), [(1, 1, 9)])


def test_transaction_is_visible_only_when_complete_across_restarts(
    spark, lake, tmp_path
):
    def make_tx_event(tx_id, tx_seq, *change):
        return make_bronze_row(*change) | {"tx_id": tx_id, "tx_seq": tx_seq}

    def append_and_merge(changes, markers):
        data.add("transaction_log", changes)
        data.add("transaction_markers", markers)
        streams = map(data.stream, ("transaction_log", "transaction_markers"))
        start_transaction_merge(
            lake, *streams, AVAILABLE_NOW_SETTINGS
        ).awaitTermination()

    data = DataFolder(spark, tmp_path)
    order_insert = make_tx_event(1, 1, "orders", "c", 1, order(1))
    item_insert = make_tx_event(1, 2, "order_items", "c", 2, item(1))
    payment = make_tx_event(2, 1, "orders", "u", 9, order(1, status="paid"))
    non_tx_event = make_tx_event(None, None, "orders", "r", 0, order(5))
    append_and_merge(
        [order_insert, order_insert, item_insert, payment, non_tx_event],
        [(1, "END", 3), (2, "END", 1)],
    )
    assert (read_silver_ids(lake, ORDERS), read_silver_ids(lake, ORDER_ITEMS)) == (
        [5],
        [],
    )

    append_and_merge(
        [make_tx_event(1, 3, "order_items", "c", 3, item(2, quantity=0))],
        [(3, "BEGIN", None)],
    )
    assert_same_rows(
        lake.silver(ORDERS).read().select("id", "status"), [(1, "paid"), (5, "placed")]
    )
    assert (
        read_silver_ids(lake, ORDER_ITEMS) == [1]
        and lake.quarantine(ORDER_ITEMS).read().count() == 1
    )
    assert (
        get_open_transaction_buffer(lake)
        .table.read()
        .filter("record IS NOT NULL")
        .isEmpty()
    )
