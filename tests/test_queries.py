"""End-to-end query tests that compare results on a data folder with DuckDB."""

import json
from datetime import datetime

import numpy as np
import pytest

from changemill.queries import (
    audits,
    audits_sql,
    bronze,
    bronze_sql,
    drills,
    drills_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    quality,
    quality_sql,
    resync,
    resync_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
    trade,
    trade_sql,
)
from changemill.shop import OPEN_STATUSES, ORDERS
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_rows,
    running,
)
from tests.plain import reference_pagerank

EXACT_QUERIES = {
    bronze.bronze_load_files: bronze_sql.BRONZE_LOAD_FILES,
    bronze.flatten_changes: bronze_sql.FLATTEN_CHANGES,
    bronze.envelope_dead_letters: bronze_sql.ENVELOPE_DEAD_LETTERS,
    bronze.bronze_history_fold: bronze_sql.BRONZE_HISTORY_FOLD,
    bronze.customer_erasure: bronze_sql.CUSTOMER_ERASURE,
    silver.silver_rebuild: silver_sql.SILVER_TABLES,
    silver.silver_upsert_stream: silver_sql.SILVER_TABLES,
    silver.latest_per_composite_key: silver_sql.LATEST_PER_COMPOSITE_KEY,
    silver.orders_merge: silver_sql.ORDERS_MERGE,
    silver.silver_merge_batch: silver_sql.SILVER_MERGE_BATCH,
    silver.silver_plain_export: silver_sql.MERGED_SILVER_TABLES,
    resync.truncate_events: resync_sql.SILVER_AFTER_TRUNCATES,
    resync.snapshot_sweep: resync_sql.SILVER_AFTER_RECONCILIATION,
    resync.transaction_consistent_merge: resync_sql.SILVER_FROM_COMPLETE_TRANSACTIONS,
    silver.net_change_feed: silver_sql.NET_CHANGE_FEED,
    silver.orders_as_of: silver_sql.ORDERS_AS_OF,
    silver.silver_schema_upgrade: silver_sql.SILVER_SCHEMA_UPGRADE,
    history.customers_history_rebuild: history_sql.CUSTOMERS_HISTORY_REBUILD,
    history.customers_history_merge: history_sql.CUSTOMERS_HISTORY_MERGE,
    history.customers_history_extend: history_sql.CUSTOMERS_HISTORY_EXTEND,
    history.product_price_history: history_sql.PRODUCT_PRICE_HISTORY,
    history.history_integrity_audit: history_sql.HISTORY_INTEGRITY_AUDIT,
    history.tier_migration: history_sql.TIER_MIGRATION,
    history.customer_identity_groups: history_sql.CUSTOMER_IDENTITY_GROUPS,
    gold.gold_build: gold_sql.GOLD_BUILD,
    gold.gold_daily_revenue: gold_sql.GOLD_DAILY_REVENUE,
    gold.gold_customer_ltv: gold_sql.GOLD_CUSTOMER_LTV,
    gold.gold_top_products: gold_sql.GOLD_TOP_PRODUCTS,
    gold.order_line_facts: gold_sql.ORDER_LINE_FACTS,
    gold.daily_revenue_refresh: gold_sql.DAILY_REVENUE_REFRESH,
    gold.nightly_convergence: gold_sql.NIGHTLY_CONVERGENCE,
    gold.landing_to_gold: gold_sql.LANDING_TO_GOLD,
    gold.stream_to_gold: gold_sql.STREAM_TO_GOLD,
    quality.quality_gate: quality_sql.QUALITY_GATE,
    quality.customers_validation: quality_sql.CUSTOMERS_VALIDATION,
    quality.rule_failure_report: quality_sql.RULE_FAILURE_REPORT,
    quality.quarantine_replay: quality_sql.QUARANTINE_REPLAY,
    quality.stale_silver_keys: quality_sql.STALE_SILVER_KEYS,
    quality.orphan_references: quality_sql.ORPHAN_REFERENCES,
    quality.order_total_reconciliation: quality_sql.ORDER_TOTAL_RECONCILIATION,
    audits.schema_drift_report: audits_sql.SCHEMA_DRIFT_REPORT,
    audits.offset_gaps: audits_sql.OFFSET_GAPS,
    audits.late_arrival_report: audits_sql.LATE_ARRIVAL_REPORT,
    audits.restatement_horizon: audits_sql.RESTATEMENT_HORIZON,
    audits.source_freshness: audits_sql.SOURCE_FRESHNESS,
    audits.empty_update_report: audits_sql.EMPTY_UPDATE_REPORT,
    audits.before_image_breaks: audits_sql.BEFORE_IMAGE_BREAKS,
    audits.column_change_audit: audits_sql.COLUMN_CHANGE_AUDIT,
    audits.stream_rebuild_drift: audits_sql.STREAM_REBUILD_DRIFT,
    audits.stream_health_report: audits_sql.STREAM_HEALTH_REPORT,
    audits.stream_slow_spells: audits_sql.STREAM_SLOW_SPELLS,
    trade.list_price_at_sale: trade_sql.LIST_PRICE_AT_SALE,
    trade.order_milestones: trade_sql.ORDER_MILESTONES,
    trade.daily_order_backlog: trade_sql.DAILY_ORDER_BACKLOG,
    trade.revenue_rollup: trade_sql.REVENUE_ROLLUP,
    streams.stream_dedupe: streams_sql.STREAM_DEDUPE,
    streams.stream_change_rates: streams_sql.STREAM_CHANGE_RATES,
    streams.stream_quality_alerts: streams_sql.STREAM_QUALITY_ALERTS,
    streams.stream_daily_revenue: streams_sql.STREAM_DAILY_REVENUE,
    streams.stream_order_item_match: streams_sql.STREAM_ORDER_ITEM_MATCH,
    streams.stream_order_enrichment: streams_sql.STREAM_ORDER_ENRICHMENT,
    streams.stream_unpaid_alerts: streams_sql.STREAM_UNPAID_ALERTS,
    streams.stream_edit_sessions: streams_sql.STREAM_EDIT_SESSIONS,
    drills.bronze_ingest_restart: drills_sql.BRONZE_INGEST_RESTART,
    drills.silver_upsert_restart: drills_sql.SILVER_UPSERT_RESTART,
    drills.nightly_gate_stop: drills_sql.NIGHTLY_GATE_STOP,
    drills.silver_range_backfill: drills_sql.SILVER_RANGE_BACKFILL,
    drills.silver_version_diff: drills_sql.SILVER_VERSION_DIFF,
    drills.silver_stream_handover: drills_sql.SILVER_STREAM_HANDOVER,
    drills.silver_publish_rollback: drills_sql.SILVER_PUBLISH_ROLLBACK,
    drills.concurrent_silver_writers: drills_sql.CONSISTENT_SNAPSHOTS,
}

UNROUNDED_QUERIES = {
    audits.batch_cost_model: audits_sql.BATCH_COST_MODEL,
    trade.status_transitions: trade_sql.STATUS_TRANSITIONS,
    trade.cohort_lifetime_value: trade_sql.COHORT_LIFETIME_VALUE,
    trade.product_pairs: trade_sql.PRODUCT_PAIRS,
}

INGEST_QUERIES = {
    bronze.bronze_ingest_stream: bronze_sql.BRONZE_INGEST_STREAM,
    bronze.bronze_landing_stream: bronze_sql.BRONZE_OF_LANDED_LINES,
}

OTHER_QUERIES = (
    bronze.envelope_encode,
    quality.orders_quarantine,
    trade.order_outcome_odds,
    trade.product_centrality,
    streams.stream_metrics_capture,
    drills.bronze_file_compaction,
)


@pytest.fixture(scope="module")
def result_of(spark, small_data):
    with running(
        spark,
        small_data,
        [*EXACT_QUERIES, *UNROUNDED_QUERIES, *INGEST_QUERIES, *OTHER_QUERIES],
    ) as futures:
        yield lambda query: futures[query].result()


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_matches_reference_sql(result_of, small_data, query):
    assert_matches_sql(result_of(query), small_data, EXACT_QUERIES[query])


@pytest.mark.parametrize("query", UNROUNDED_QUERIES)
def test_matches_reference_sql_within_float_tolerance(result_of, small_data, query):
    assert_matches_sql(
        result_of(query), small_data, UNROUNDED_QUERIES[query], tolerance=1e-9
    )


@pytest.mark.parametrize("query", INGEST_QUERIES)
def test_ingest_stores_every_record_with_its_images(result_of, small_data, query):
    def normalize_json(table):
        for row in table.to_pylist():
            for column in ("before_json", "after_json"):
                row[column] = json.dumps(
                    json.loads(row[column] or "null"), sort_keys=True
                )
            yield tuple(row.values())

    assert_same_rows(
        normalize_json(result_of(query)),
        normalize_json(run_duckdb_query(small_data, INGEST_QUERIES[query])),
    )


def test_exported_envelopes_round_trip(result_of, small_data):
    exported = result_of(bronze.envelope_encode)
    assert_matches_sql(
        exported.drop_columns("msg_value"), small_data, bronze_sql.ENVELOPE_FIELDS
    )
    for row in exported.to_pylist():
        envelope = json.loads(row["msg_value"])
        assert list(envelope["before" if row["op"] == "d" else "after"]) == list(
            ORDERS.fields
        )
        assert (
            envelope["source"].items()
            >= {"table": "orders", "ts_ms": row["ts_ms"], "lsn": row["lsn"]}.items()
        )


def test_quarantine_stores_every_invalid_change_with_timestamp(result_of, small_data):
    quarantined = result_of(quality.orders_quarantine)
    assert_matches_sql(
        quarantined.drop_columns("quarantined_at"),
        small_data,
        quality_sql.QUARANTINED_ORDERS,
    )
    assert all(
        isinstance(timestamp, datetime)
        for timestamp in quarantined["quarantined_at"].to_pylist()
    )


def test_outcome_probabilities_match_iterated_markov_chain(result_of, small_data):
    transitions = collect_sorted_rows(
        run_duckdb_query(
            small_data, f"SELECT from_state, to_state FROM ({trade_sql.ORDER_MOVES})"
        )
    )
    successors = {
        state: [end for start, end in transitions if start == state]
        for state in OPEN_STATUSES
    }
    expected = []
    for start in OPEN_STATUSES:
        distribution = {start: 1.0}
        for _ in range(100):
            previous, distribution = distribution, {}
            for state, probability in previous.items():
                next_states = successors.get(state) or [state]
                for end in next_states:
                    distribution[end] = distribution.get(end, 0.0) + probability / len(
                        next_states
                    )
        outcomes = ("delivered", "cancelled", "refunded", "deleted")
        expected += [
            (start, end, distribution.get(end, 0.0), len(successors[start]))
            for end in outcomes
        ]
    assert_same_rows(result_of(trade.order_outcome_odds), expected, tolerance=1e-9)


def test_centrality_matches_reference_pagerank(result_of, small_data):
    ranked = result_of(trade.product_centrality)
    assert_same_rows(
        ranked,
        reference_pagerank(
            collect_sorted_rows(run_duckdb_query(small_data, trade_sql.BASKETS)),
            steps=20,
        ),
        tolerance=1e-9,
    )
    assert np.isclose(sum(ranked["score"].to_pylist()), 1)


def test_metrics_count_every_input_row_once(result_of, small_data):
    summary = {
        row["query_name"]: row
        for row in result_of(streams.stream_metrics_capture).to_pylist()
    }
    assert set(summary) == {"bronze_ingest", "silver_upsert"}
    for name, table in (
        ("bronze_ingest", "cdc_records"),
        ("silver_upsert", "bronze_log"),
    ):
        row = summary[name]
        assert [(row["input_rows"],)] == collect_sorted_rows(
            run_duckdb_query(small_data, f"SELECT count(*) FROM {table}")
        )
        assert (row["starts"], row["terminations"], row["failures"]) == (1, 1, 0)
        assert row["batches"] >= 2
        assert 0 <= row["add_batch_ms"] <= row["trigger_ms"]


def test_compaction_preserves_rows_in_one_file_per_partition(result_of, small_data):
    partitions = result_of(drills.bronze_file_compaction)
    contents = partitions.drop_columns(["files_before", "files_after"])
    assert_matches_sql(contents, small_data, drills_sql.BRONZE_FOLDER_CONTENTS)
    assert max(partitions["files_before"].to_pylist()) >= 4
    assert set(partitions["files_after"].to_pylist()) == {1}
