"""Test reports on small synthetic datasets against hand-computed results."""

import json
from datetime import date

import pytest

from changemill.functions.dates import DAY_MS, HOUR_MS, midnight_ms
from changemill.queries import audits, history, quality
from tests.builders import (
    START_MS,
    DataFolder,
    make_bronze_row,
    make_customer,
    ms_to_datetime,
    order,
    product,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def report(spark, tmp_path):
    def run(query, table, rows, *args):
        DataFolder(spark, tmp_path).add(table, rows)
        return query(spark, str(tmp_path), *args)

    return run


def make_kafka_metadata(partition, offset):
    return {
        "topic": "t",
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_ts": ms_to_datetime(offset),
    }


def arrived(elapsed_ms, *change):
    return make_bronze_row(*change) | {
        "kafka_ts": ms_to_datetime(START_MS + elapsed_ms)
    }


def test_offset_gaps_are_detected_per_partition(report):
    rows = [make_kafka_metadata(0, offset) for offset in (3, 4, 4, 8, 100_000)] + [
        make_kafka_metadata(1, 6)
    ]
    expected = [
        ("t", 0, 5, 7, 3, ms_to_datetime(4), ms_to_datetime(8)),
        ("t", 0, 9, 99_999, 99_991, ms_to_datetime(8), ms_to_datetime(100_000)),
    ]
    assert_same_rows(report(audits.offset_gaps, "cdc_records", rows), expected)


def test_lateness_is_measured_against_max_preceding_event_time(report):
    event_times = [2 * HOUR_MS, 2 * HOUR_MS, HOUR_MS, None, HOUR_MS - 1, 3 * HOUR_MS]
    rows = [
        make_kafka_metadata(0, offset) | {"ts_ms": ts_ms}
        for offset, ts_ms in enumerate(event_times)
    ]
    actual_df = report(
        audits.late_arrival_report,
        "bronze_log",
        [*rows, rows[2], make_kafka_metadata(1, 0)],
    )
    assert_same_rows(
        actual_df, [("t", 0, 6, 1, 2, 1, HOUR_MS + 1), ("t", 1, 1, 0, 0, 0, 0)]
    )


def test_before_image_mismatch_detects_missing_change(report):
    def make_update(elapsed_ms, before, after):
        return make_bronze_row("orders", "u", elapsed_ms, after) | {
            "before_json": json.dumps(before)
        }

    rows = [
        make_bronze_row("orders", "c", 1, order(1)),
        make_update(2, order(1, updated_at="ignored"), order(1, status="paid")),
        make_update(
            4, order(1, status="shipped", total_amount=5), order(1, status="delivered")
        ),
        make_bronze_row("orders", "d", 5, order(1, status="delivered")),
        make_update(6, order(1, status="after a delete"), order(1)),
    ]
    expected = [("orders", 1, 4, "u", START_MS + 4, 2, "status,total_amount")]
    assert_same_rows(report(audits.before_image_breaks, "bronze_log", rows), expected)


def test_key_is_stale_or_missing_if_latest_change_was_rejected(report):
    prices = {1: [5, 0, -1], 2: [0], 3: [0, 5]}
    images = [
        (elapsed_ms, product(key, price=price))
        for key in prices
        for elapsed_ms, price in enumerate(prices[key])
    ]
    rows = [make_bronze_row("products", "u", *image) for image in images]
    assert_same_rows(
        report(quality.stale_silver_keys, "bronze_log", rows * 2),
        [
            ("products", 1, START_MS + 2, "price_positive", START_MS, 2, "stale"),
            ("products", 2, START_MS, "price_positive", None, 1, "missing"),
        ],
    )


def test_tiers_are_compared_at_month_start(report):
    def make_version(key, tier, start, end=None):
        bounds = [
            x and ms_to_datetime(midnight_ms(date(2024, *x))) for x in (start, end)
        ]
        return make_customer(
            key,
            tier=tier,
            effective_from=bounds[0],
            effective_to=bounds[1],
            is_current=not end,
        )

    july, august = date(2024, 7, 1), date(2024, 8, 1)
    rows = [
        make_version(1, "a", (6, 1), (7, 9)),
        make_version(1, "b", (7, 9), (8, 1)),
        make_version(1, "c", (8, 1)),
    ]
    actual_df = report(
        history.tier_migration,
        "silver_customers",
        [*rows, make_version(2, None, (7, 2), (8, 2))],
        july,
        2,
    )
    transitions = [
        (july, "a", "c"),
        (july, "(absent)", "(none)"),
        (august, "c", "c"),
        (august, "(none)", "(absent)"),
    ]
    assert_same_rows(actual_df, [(*transition, 1) for transition in transitions])


def test_slow_run_requires_at_least_three_consecutive_slow_batches(report):
    durations_s = [11, 12, 10, 11, 15, None, 12, 1, 20]
    progress = {"query_id": "q", "log_event": "query_progress"}
    rows = [
        progress | {"logged_at": ms_to_datetime(ts_ms), "trigger_ms": x and 1000 * x}
        for ts_ms, x in enumerate(durations_s)
    ]
    actual_df = report(audits.stream_slow_spells, "stream_progress", rows + rows[:2])
    assert_same_rows(
        actual_df, [("q", ms_to_datetime(3), ms_to_datetime(6), 3, 15_000, 8_000)]
    )


def test_source_freshness_reports_ongoing_outage(report):
    hours = {"orders": (0, 2), "products": (7,)}
    rows = [
        arrived(x * HOUR_MS, table, "d", x * HOUR_MS, {"id": 1})
        for table in hours
        for x in hours[table]
    ]
    actual_df = report(audits.source_freshness, "bronze_log", rows).select(
        "source_table", "silent_hours", "still_silent"
    )
    assert_same_rows(
        actual_df, [("orders", 1, False), ("orders", 5, True), ("products", 0, False)]
    )


def test_restatement_horizon_ignores_redelivered_changes(report):
    rows = [
        arrived(days_late * DAY_MS, "orders", "c", 1, order(key))
        for key, days_late in [(1, 0), (2, 0), (3, 0), (4, 2)]
    ]
    redelivered = [
        row | {"kafka_ts": ms_to_datetime(START_MS + 20 * DAY_MS)} for row in rows
    ]
    actual_df = report(audits.restatement_horizon, "bronze_log", rows + redelivered)
    assert_same_rows(actual_df, [("orders", 0, 3, 75.0), ("orders", 2, 1, 100.0)])


def test_schema_drift_counts_fields_per_source_table(report):
    images = [
        '{"id":1,"coupon":"A"}',
        '{"id":"2","coupon":[],"coupon":null}',
        "{}",
        "made-up junk",
    ]
    rows = [
        make_bronze_row("orders", "c", elapsed_ms, image)
        for elapsed_ms, image in enumerate(images)
    ]
    actual_df = report(
        audits.schema_drift_report,
        "bronze_log",
        [*rows, make_bronze_row("products", "c", 9, '{"id":true}')],
    )
    expected = [
        ("orders", "id", True, 2, 1, 0, 1, 1, 0),
        ("orders", "coupon", False, 2, 1, 1, 0, 1, 0),
        ("products", "id", True, 1, 0, 0, 0, 0, 1),
    ]
    assert_same_rows(actual_df.drop("first_ts_ms", "last_ts_ms"), expected)
