"""Tests for the silver layer. All records, including the invalid ones, are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from changemill import Lake, TableSpec
from changemill.functions.dates import DAY_MS
from changemill.functions.text import tidy
from changemill.plans.export import export_silver
from changemill.plans.merge import (
    backfill,
    merge_bronze,
    merge_changes,
    build_merge_report,
    merge_tables,
    replay_quarantine,
    diff_versions,
)
from changemill.plans.rebuild import rebuild_silver, rebuild_table
from changemill.plans.revenue import IncrementalRevenueMart
from changemill.settings import AVAILABLE_NOW_SETTINGS
from changemill.shop import ORDERS, PRODUCTS
from changemill.sources.versioned import CommitMarker
from changemill.streaming.ingest import start_silver_upsert
from tests.builders import (
    make_bronze_df,
    make_change,
    make_customer,
    frame,
    item,
    order,
)
from tests.comparison import assert_same_rows

CHANGE_LOG = [
    ("customers", "c", 1, make_customer(1)),
    ("customers", "u", 2, make_customer(1, city="Rome")),
    ("orders", "c", 3, order(1)),
    ("orders", "u", 4, order(1, status=" Paid", channel="app")),
    ("orders", "c", 5, order(2, channel="web")),
    ("orders", "d", 6, None),
    ("orders", "x", 7, order(3)),
    ("audit", "c", 8, {"id": 1}),
]


def read_order_statuses(lake):
    return lake.silver(ORDERS).read().select("id", "status")


def test_repeated_rebuild_creates_no_duplicates(spark, lake):
    for _ in range(2):
        run = rebuild_silver(lake, make_bronze_df(spark, *CHANGE_LOG))
    counts = {
        name: (stats.events, stats.quarantined, stats.silver_rows)
        for name, stats in run.tables.items()
    }
    assert counts == {
        "customers": (2, 0, 2),
        "products": (0, 0, 0),
        "orders": (4, 1, 2),
        "order_items": (0, 0, 0),
    }
    assert_same_rows(read_order_statuses(lake), [(1, "placed"), (2, "placed")])
    (rejected,) = lake.quarantine(ORDERS).read().collect()
    assert (rejected.dq_failures, json.loads(rejected.image_json)) == (
        "status_known",
        CHANGE_LOG[3][3],
    )
    assert_same_rows(lake.unsound.read().select("lsn"), [(7,), (8,)])
    assert lake.rebuild_stats.read().count() == 8
    assert not any(Path(lake.incoming).iterdir())


def test_rebuild_counts_all_duplicates_and_quarantines_invalid_ones(spark, lake):
    stats = rebuild_table(
        lake, ORDERS, make_bronze_df(spark, *CHANGE_LOG * 5).repartition(2)
    )
    assert (stats.events, stats.quarantined, stats.silver_rows) == (20, 5, 2)
    assert_same_rows(
        lake.quarantine(ORDERS).read().select("id", "dq_failures"),
        [(1, "status_known")] * 5,
    )


def test_diff_detects_values_moved_between_columns_or_rows(spark, lake):
    unchanged_rows = [order(key) for key in range(10, 500)]
    old_rows = [order(1, created_at="x"), order(2, status="paid"), order(3), order(4)]
    new_rows = [
        order(1, created_at=None, updated_at="x"),
        order(2),
        order(3, status="paid"),
        order(5),
    ]
    for rows in (old_rows, new_rows):
        lake.silver(ORDERS).load(frame(spark, ORDERS.fields, rows + unchanged_rows))
    expected = [(1, "u"), (2, "u"), (3, "u"), (4, "d"), (5, "c")]
    assert_same_rows(diff_versions(lake, ORDERS, 1).select("id", "op"), expected)
    assert diff_versions(lake, ORDERS, 2).isEmpty()


def test_batch_replay_is_idempotent_and_skips_unaffected_tables(spark, lake):
    for _ in range(2):
        merges = merge_bronze(
            lake, make_bronze_df(spark, *CHANGE_LOG), CommitMarker("stream", 0)
        )
    counts = [(merge.spec.name, merge.events, merge.quarantined) for merge in merges]
    assert counts == [("customers", 2, 0), ("orders", 4, 1)]
    assert {name: df.count() for name, df in lake.read_silver().items()} == {
        "customers": 2,
        "orders": 2,
    }
    assert (lake.quarantine(ORDERS).read().count(), lake.unsound.read().count()) == (
        1,
        2,
    )


def test_merge_report_is_all_zeros_for_empty_batch(spark, lake):
    merge = merge_changes(lake, PRODUCTS, frame(spark, PRODUCTS.change_fields, []))
    assert not lake.silver(PRODUCTS).exists()
    assert_same_rows(build_merge_report(lake, merge), [("products", *[0] * 8)])


def test_merge_report_counts_keys_by_outcome(spark, lake):
    lake.silver(ORDERS).load(frame(spark, ORDERS.fields, map(order, (1, 2, 3, 4))))
    batch = [
        ("u", order(1)),
        ("u", order(2, status="paid")),
        ("d", order(3)),
        ("c", order(5)),
        ("c", order(6)),
    ]
    batch += [("d", order(6)), ("c", order(7)), ("c", order(None))]
    changes_df = frame(
        spark,
        ORDERS.change_fields,
        [
            make_change(op, elapsed_ms, image)
            for elapsed_ms, (op, image) in enumerate(batch)
        ],
    )
    report = build_merge_report(lake, merge_changes(lake, ORDERS, changes_df)).first()
    assert tuple(report) == ("orders", 8, 1, 2, 1, 1, 1, 1, 5)
    assert lake.silver(ORDERS).read().count() == report.silver_rows


def test_backfill_preserves_newer_updates_and_deletes(spark, lake):
    missed = [("orders", "c", DAY_MS + key, order(key)) for key in (1, 2, 3)]
    applied = [
        ("orders", "u", 2 * DAY_MS, order(1, status="paid")),
        ("orders", "d", 2 * DAY_MS, {"id": 2}),
    ]
    rebuild_table(lake, ORDERS, make_bronze_df(spark, *applied))
    lake.bronze.overwrite(
        make_bronze_df(spark, *missed, *applied, ("orders", "c", 0, order(4)))
    )
    for _ in range(2):
        assert backfill(lake, ORDERS, date(2025, 9, 2), date(2025, 9, 2)).events == 3
    assert_same_rows(read_order_statuses(lake), [(1, "paid"), (3, "placed")])


def count_quarantined_rows(lake):
    return lake.quarantine(ORDERS).read().count(), lake.unsound.read().count()


def test_rows_are_quarantined_exactly_once_across_jobs(spark, lake):
    def append_invalid_changes():
        invalid = [
            ("orders", "u", day * DAY_MS, order(1, status="?")) for day in (0, 1, 1, 2)
        ]
        lake.bronze.append(make_bronze_df(spark, *invalid, ("orders", "x", 1, None)))

    def run_upsert_stream():
        start_silver_upsert(
            lake, lake.bronze.stream(AVAILABLE_NOW_SETTINGS), AVAILABLE_NOW_SETTINGS
        ).awaitTermination()

    append_invalid_changes()
    rebuild_silver(Lake(spark, lake.root, [ORDERS]))
    run_upsert_stream()
    assert count_quarantined_rows(lake) == (4, 1)

    append_invalid_changes()
    lake.bronze.compact()
    for first_day, expected_count in ((3, 5), (2, 7), (2, 7)):
        backfill(lake, ORDERS, date(2025, 9, first_day), date(2025, 9, 3))
        assert count_quarantined_rows(lake) == (expected_count, 1)
    run_upsert_stream()
    assert count_quarantined_rows(lake) == (8, 2)


def test_repeated_merge_leaves_quarantine_unchanged(spark, lake):
    for _ in range(2):
        merge_changes(
            lake,
            ORDERS,
            frame(spark, ORDERS.change_fields, [make_change("c", 1, order(None))] * 3),
        )
    assert count_quarantined_rows(lake) == (3, 0)


def test_batch_commits_atomically_across_tables(spark, lake):
    def count_visible_rows():
        return {
            name: df.count()
            for name, df in Lake(spark, lake.root).read_silver().items()
        }

    def make_sale_df(key):
        return make_bronze_df(
            spark,
            ("orders", "c", key, order(key)),
            ("order_items", "c", key, item(key)),
        )

    merge_bronze(lake, make_sale_df(1), CommitMarker("stream", 0))
    with pytest.raises(InterruptedError), lake.writing_silver(
        CommitMarker("stream", 1)
    ):
        merge_tables(
            lake,
            make_sale_df(2).filter("source_table = 'orders'"),
            CommitMarker("stream", 1),
        )
        assert count_visible_rows() == {"orders": 1, "order_items": 1}
        raise InterruptedError
    assert count_visible_rows() == {"orders": 1, "order_items": 1}
    merge_bronze(lake, make_sale_df(2), CommitMarker("stream", 1))
    assert count_visible_rows() == {"orders": 2, "order_items": 2}


def test_rebuild_supersedes_pending_write_from_failed_writer(spark, lake):
    with pytest.raises(InterruptedError), lake.writing_silver(None):
        raise InterruptedError
    with lake.silver_group.writing("rebuild", replaces_all=True):
        lake.silver(ORDERS).load(frame(spark, ORDERS.fields, [order(1)]))
        assert lake.read_silver(patience_s=0.1) == {}
    assert list(lake.read_silver()) == ["orders"]


def test_export_writes_plain_parquet_and_survives_later_failed_export(spark, lake):
    merge_bronze(
        lake, make_bronze_df(spark, *CHANGE_LOG[2:5], ("orders", "d", 9, order(2)))
    )
    export_paths = export_silver(lake)
    with pytest.raises(PySparkException):
        export_silver(
            lake,
            {
                "orders": spark.range(5),
                "products": spark.range(5).selectExpr("1 div id AS id"),
            },
        )
    assert pq.read_table(export_paths["orders"]).to_pylist() == [
        order(1, updated_at=None)
    ]
    assert pq.read_table(export_paths["products"]).to_pydict() == dict.fromkeys(
        PRODUCTS.fields, []
    )


def test_repaired_changes_are_applied_and_removed_from_quarantine(spark, lake):
    rebuild_table(
        lake,
        ORDERS,
        make_bronze_df(spark, *CHANGE_LOG, ("orders", "u", 9, order(2, status="LOST"))),
    )
    replay_quarantine(lake, ORDERS, {"status": tidy("status")})
    assert_same_rows(read_order_statuses(lake), [(1, "paid"), (2, "placed")])
    assert_same_rows(lake.quarantine(ORDERS).read().select("status"), [("LOST",)])


def test_schema_upgrade_backfills_new_columns_and_supports_old_readers(spark, lake):
    upgraded_spec = ORDERS.with_fields(channel="string")
    rebuild_table(lake, upgraded_spec, make_bronze_df(spark, *CHANGE_LOG))
    assert_same_rows(
        lake.silver(upgraded_spec).read().select("id", "channel"),
        [(1, None), (2, "web")],
    )
    assert_same_rows(
        lake.silver(ORDERS).read(), frame(spark, ORDERS.fields, [order(1), order(2)])
    )


def test_lake_supports_custom_table_specs(spark, tmp_path):
    stock = TableSpec(
        "stock",
        {"site": "string", "id": "int", "units": "int"},
        ("site", "id"),
        {"held": "units >= 0"},
    )
    tags = TableSpec("tags", {"id": "string", "shown": "boolean"}, tracked=("shown",))
    lake = Lake(spark, str(tmp_path), [stock, tags])
    stock_updates = [(1, "a", 5), (2, "b", 6), (3, "a", -1)]
    changes = [
        *(
            ("stock", "u", elapsed_ms, dict(site=site, id=1, units=units))
            for elapsed_ms, site, units in stock_updates
        ),
        *(
            ("tags", "u", elapsed_ms, dict(id="new", shown=shown))
            for elapsed_ms, shown in [(4, True), (5, False)]
        ),
    ]
    rebuild_silver(lake, make_bronze_df(spark, *changes))
    assert_same_rows(lake.silver(stock).read(), [("a", 1, 5), ("b", 1, 6)])
    assert_same_rows(
        lake.silver(tags).read().select("shown", "is_current"),
        [(True, False), (False, True)],
    )


def test_incremental_revenue_applies_retractions_idempotently(spark, lake):
    mart = IncrementalRevenueMart(lake)
    day = date(2025, 9, 1)
    initial_version = lake.silver(ORDERS).load(
        frame(spark, ORDERS.fields, [order(1), order(2)])
    )
    mart.refresh()
    batch = [
        make_change("u", 1, order(1, status="paid", total_amount=2.5)),
        make_change("d", 2, {"id": 2}),
    ]
    for _ in range(2):
        merge_changes(lake, ORDERS, frame(spark, ORDERS.change_fields, batch))
        mart.refresh()
        assert_same_rows(mart.read(), [(day, "paid", 1, 2.5, 2.5)])
    lake.silver(ORDERS).restore(initial_version.number)
    mart.refresh()
    assert_same_rows(mart.read(), [(day, "placed", 2, 20.0, 10.0)])
