"""Test that streaming results match a single batch run, given out-of-order micro-batches and a restart."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from changemill.functions.dates import DAY_MS, HOUR_MS
from changemill.operators.changes import get_valid_changes
from changemill.operators.quality import filter_applicable_changes
from changemill.operators.state import apply_changes
from changemill.plans.revenue import IncrementalRevenueMart
from changemill.queries import silver_sql, streams_sql
from changemill.queries.summaries import read_all_silver_rows
from changemill.reports.streams import compute_stream_totals
from changemill.settings import AVAILABLE_NOW_SETTINGS
from changemill.shop import ORDERS
from changemill.sources.datasets import read_table, prepare_replay
from changemill.sources.merged import CurrentStateTable
from changemill.streaming.enrichment import (
    get_enriched_orders_table,
    start_order_enrichment,
)
from changemill.streaming.ingest import start_bronze_ingest, start_silver_upsert
from changemill.streaming.matching import get_line_matches_table, start_line_matching
from changemill.streaming.metrics import run_monitored
from changemill.streaming.monitors import (
    get_change_rates_table,
    read_deduplicated_changes,
    get_hourly_quality_table,
    start_change_rates,
    start_dedupe,
    start_quality_alerts,
)
from changemill.streaming.payments import start_payment_clocks, get_unpaid_alerts
from changemill.streaming.revenue import start_daily_revenue
from changemill.streaming.sessions import get_edit_sessions_table, start_edit_sessions
from tests.builders import (
    START_MS,
    DataFolder,
    make_bronze_df,
    make_bronze_row,
    make_customer,
    make_envelope,
    ms_to_datetime,
    order,
    generate_shop_changes,
)
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture(scope="module")
def bronze_log(small_data):
    return pq.read_table(f"{small_data}/bronze_log.parquet").to_pylist()


def run_in_two_increments(lake, data, start_stream, tables, *args):
    """Write two thirds of each table and run the stream, then append the last third and restart it."""
    for slice_offsets in ([0, 1], [2]):
        for name, rows in tables.items():
            for offset in slice_offsets:
                data.add(name, rows[offset::3])
        run_monitored(
            lake, start_stream, *map(data.stream, tables), *args, AVAILABLE_NOW_SETTINGS
        )


def record(offset, topic="shop.public.orders"):
    value = make_envelope("orders", "c", offset, order(offset))
    return dict(
        topic=topic,
        kafka_partition=0,
        kafka_offset=offset,
        kafka_ts=ms_to_datetime(offset),
        msg_value=value,
    )


def test_ingest_stores_records_from_subscribed_topics_exactly_once_across_restarts(
    spark, lake, data
):
    other_topic_records = [
        record(8, "shop.public.orders_archive"),
        record(9, "shopXpublic.orders"),
    ]
    run_in_two_increments(
        lake,
        data,
        start_bronze_ingest,
        {"cdc_records": [*map(record, (1, 2, 2, 3)), *other_topic_records]},
    )
    data_file = next(Path(lake.bronze.path).glob("*/*/*.parquet"))
    data_file.with_name("part-of-a-failed-batch.parquet").write_bytes(
        data_file.read_bytes()
    )
    run_monitored(
        lake, start_bronze_ingest, data.stream("cdc_records"), AVAILABLE_NOW_SETTINGS
    )
    assert_same_rows(
        lake.bronze.read().select("kafka_offset"), [(1,), (2,), (2,), (3,)]
    )
    assert lake.bronze.compact() == 3
    assert_same_rows(
        lake.bronze.read().select("kafka_offset"), [(1,), (2,), (2,), (3,)]
    )
    with pytest.raises(ValueError, match="written by a stream"):
        lake.bronze.append(make_bronze_df(spark))


def test_silver_can_start_before_bronze_exists(lake, data):
    run_monitored(
        lake,
        start_silver_upsert,
        lake.bronze.stream(AVAILABLE_NOW_SETTINGS),
        AVAILABLE_NOW_SETTINGS,
    )
    data.add("cdc_records", [record(1)])
    run_monitored(
        lake, start_bronze_ingest, data.stream("cdc_records"), AVAILABLE_NOW_SETTINGS
    )
    run_monitored(
        lake,
        start_silver_upsert,
        lake.bronze.stream(AVAILABLE_NOW_SETTINGS),
        AVAILABLE_NOW_SETTINGS,
    )
    assert_same_rows(lake.silver(ORDERS).read().select("id"), [(1,)])


def test_silver_upsert(lake, data, bronze_log):
    run_in_two_increments(lake, data, start_silver_upsert, {"bronze_log": bronze_log})
    assert_matches_sql(read_all_silver_rows(lake), data.path, silver_sql.SILVER_TABLES)


def test_crash_between_writes_is_logged_and_recovers_without_duplicates(
    lake, data, monkeypatch
):
    def crash(*_args):
        raise RuntimeError("power cut")

    data.add(
        "bronze_log",
        [
            make_bronze_row("orders", "c", 1, order(1)),
            make_bronze_row("orders", "c", 2, order(None)),
        ],
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(CurrentStateTable, "merge", crash)
        run_monitored(
            lake, start_silver_upsert, data.stream("bronze_log"), AVAILABLE_NOW_SETTINGS
        )
    assert (
        lake.silver(ORDERS).read().count(),
        lake.quarantine(ORDERS).read().count(),
    ) == (0, 1)
    run_monitored(
        lake, start_silver_upsert, data.stream("bronze_log"), AVAILABLE_NOW_SETTINGS
    )
    assert (
        lake.silver(ORDERS).read().count(),
        lake.quarantine(ORDERS).read().count(),
    ) == (1, 1)
    totals = compute_stream_totals(lake.stream_progress.read()).first()
    assert (
        totals.starts,
        totals.terminations,
        totals.failures,
        totals.batches,
        totals.input_rows,
    ) == (2, 2, 1, 1, 2)


def test_dedupe(lake, data, bronze_log):
    run_in_two_increments(
        lake, data, start_dedupe, {"bronze_log": bronze_log + bronze_log[::-2]}
    )
    assert_matches_sql(
        read_deduplicated_changes(lake).drop("before_json", "after_json"),
        data.path,
        streams_sql.STREAM_DEDUPE,
    )
    orders_df = apply_changes(
        None,
        filter_applicable_changes(
            get_valid_changes(read_deduplicated_changes(lake), [ORDERS]), ORDERS
        ),
        ORDERS,
    )
    expected_sql = f"SELECT {', '.join(ORDERS.fields)} FROM ({silver_sql.SILVER_TABLES}) WHERE source_table = 'orders'"
    assert_matches_sql(orders_df, data.path, expected_sql)


def test_quality_alerts(lake, data, bronze_log):
    run_in_two_increments(lake, data, start_quality_alerts, {"bronze_log": bronze_log})
    assert_matches_sql(
        get_hourly_quality_table(lake).read(),
        data.path,
        streams_sql.STREAM_QUALITY_ALERTS,
    )


def test_change_rates_count_late_records_in_their_event_time_windows(lake, data):
    rows = [
        make_bronze_row("orders", op, elapsed_ms, None)
        for op, elapsed_ms in [("c", 0), ("u", 9 * DAY_MS), ("d", HOUR_MS // 4)]
    ]
    run_in_two_increments(lake, data, start_change_rates, {"bronze_log": rows})
    expected = [
        (ms_to_datetime(START_MS + step * HOUR_MS // 4), int(step < 1), int(step > -3))
        for step in range(-3, 2)
    ]
    early_windows_df = get_change_rates_table(lake).read().filter("updates = 0")
    assert_same_rows(
        early_windows_df.select("window_start", "creates", "deletes"), expected
    )


def test_daily_revenue(lake, data):
    run_in_two_increments(
        lake,
        data,
        start_daily_revenue,
        {"order_changes": generate_shop_changes("orders", 1, 150, DAY_MS)},
    )
    assert_matches_sql(
        IncrementalRevenueMart(lake).read(), data.path, streams_sql.STREAM_DAILY_REVENUE
    )


def test_unpaid_alerts(lake, data):
    run_in_two_increments(
        lake,
        data,
        start_payment_clocks,
        {"order_changes": generate_shop_changes("orders", 2, 200, 5 * DAY_MS)},
    )
    assert not get_unpaid_alerts(lake).isEmpty()
    assert_matches_sql(
        get_unpaid_alerts(lake), data.path, streams_sql.STREAM_UNPAID_ALERTS
    )


def test_edit_sessions(lake, data):
    changes = generate_shop_changes("customers", 3, 120, 15 * HOUR_MS)
    run_in_two_increments(
        lake, data, start_edit_sessions, {"customer_changes": changes}
    )
    assert_matches_sql(
        get_edit_sessions_table(lake).read(),
        data.path,
        streams_sql.STREAM_EDIT_SESSIONS,
    )


def test_line_matching(lake, data):
    tables = {
        "order_item_changes": generate_shop_changes("order_items", 4, 300, 5 * HOUR_MS),
        "order_changes": generate_shop_changes("orders", 5, 500, 5 * HOUR_MS),
    }
    run_in_two_increments(lake, data, start_line_matching, tables)
    assert_matches_sql(
        get_line_matches_table(lake).read(),
        data.path,
        streams_sql.STREAM_ORDER_ITEM_MATCH,
    )


def test_order_enrichment(spark, lake, data):
    existing_customers = [
        make_customer(key, city=city, effective_from=ms_to_datetime(0), is_current=True)
        for key in (1, 7)
        for city in "ab"
    ]
    data.add("silver_customers", existing_customers)
    tables = {
        "order_changes": generate_shop_changes("orders", 6, 150, DAY_MS),
        "customer_changes": generate_shop_changes("customers", 7, 90, DAY_MS),
    }
    run_in_two_increments(
        lake,
        data,
        start_order_enrichment,
        tables,
        read_table(spark, data.path, "silver_customers"),
    )
    assert_matches_sql(
        get_enriched_orders_table(lake).read().drop("lsn"),
        data.path,
        streams_sql.STREAM_ORDER_ENRICHMENT,
    )


@pytest.mark.parametrize("files", [1, 4])
def test_replay_includes_all_rows_and_meets_min_batches(spark, data, files):
    for _ in range(files):
        data.add("cdc_records", map(record, range(4)))
    path, settings = prepare_replay(spark, data.path, "cdc_records", min_batches=3)
    replay_df = spark.read.parquet(path)
    assert replay_df.count() == 4 * files
    assert len(replay_df.inputFiles()) > 2 * settings.max_files_per_trigger
