"""Smoke test that each report can read its inputs from a lake. Report values are tested elsewhere."""

from datetime import date
from functools import partial

from changemill.plans.rebuild import rebuild_silver
from changemill.plans.reporting import REPORTS, store_report
from changemill.queries.bronze import ingest_records
from changemill.session import run_in_parallel

# These reports list anomalies or need a longer history, so they may be empty for a new, healthy lake.
MAY_BE_EMPTY = {
    "history_faults",
    "slow_spells",
    "batch_costs",
    "arrival_order_drift",
    "missing_offsets",
}


def test_every_report_runs_on_a_lake(spark, lake, small_data):
    ingest_records(lake, small_data)
    rebuild_silver(lake)
    report_dfs = run_in_parallel(
        spark, [partial(store_report, lake, name, date(2025, 9, 8)) for name in REPORTS]
    )
    assert {
        name for name, df in zip(REPORTS, report_dfs, strict=True) if df.isEmpty()
    } <= MAY_BE_EMPTY
