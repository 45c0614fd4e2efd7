"""Tests for the CLI. All records, including the malformed ones, are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changemill import cli
from changemill.queries.bronze_sql import ENVELOPE_DEAD_LETTERS
from changemill.shop import ORDERS
from tests.builders import make_customer, make_envelope, item, order, product
from tests.comparison import run_duckdb_query, collect_sorted_rows


@pytest.fixture
def command(spark, lake, capsys):
    """Provide a function that runs a CLI command on the lake and returns its exit code and parsed JSON output."""

    def run(name, *args):
        exit_code = cli.run(
            spark, cli.build_parser().parse_args([name, lake.root, *map(str, args)])
        )
        return exit_code, json.loads(capsys.readouterr().out)

    return run


def write_landing_file(lake, filename, *lines):
    Path(lake.landing).mkdir(parents=True, exist_ok=True)
    Path(lake.landing, filename).write_text("\n".join(lines))


def write_sale_to_landing(lake):
    rows = {
        "customers": make_customer(1),
        "products": product(1),
        "orders": order(1),
        "order_items": item(1),
    }
    write_landing_file(
        lake,
        "sale.jsonl",
        *(make_envelope(table, "c", 1, image) for table, image in rows.items()),
    )


def test_batch_pipeline_commands_with_nightly_quality_gate_failure(lake, command):
    write_sale_to_landing(lake)
    exit_code, summary = command("route")
    assert (exit_code, summary["bronze_rows"], list(summary["gold_rows"].values())) == (
        0,
        4,
        [1, 1, 1],
    )
    assert set(lake.route_summaries.read().first().seconds) == {
        "bronze",
        "silver",
        "gold",
    }
    assert command("gate")[0] == 0
    published_paths = sorted(Path(lake.root, "gold").rglob("*"))

    write_landing_file(
        lake,
        "more.jsonl",
        make_envelope("orders", "c", 2, order(2)),
        make_envelope("orders", "c", 3, order(3, status="?")),
    )
    assert command("load") == (0, {"bronze_rows": 6})
    exit_code, nightly_summary = command("nightly")
    assert (
        exit_code,
        nightly_summary["status"],
        nightly_summary["worst_table"],
        nightly_summary["marts"],
    ) == (1, "FAIL", "orders", {})
    assert sorted(Path(lake.root, "gold").rglob("*")) == published_paths
    assert lake.silver(ORDERS).read().count() == 2
    assert command("gate", "--threshold", 34)[0] == 0

    assert [
        version["number"] for version in command("versions", "orders")[1]["versions"]
    ] == [2, 1]
    assert command("diff", "orders", 1)[1]["rows"] == 1
    assert command("rollback", "orders", 1) == (0, {"version": 3})
    assert lake.silver(ORDERS).read().count() == 1
    assert command("backfill", "orders", "2025-09-01", "2025-09-01")[1]["events"] == 3
    assert lake.silver(ORDERS).read().count() == 2
    assert command("replay", "orders", "--set", "status", "'paid'") == (
        0,
        {"repaired": 1, "still_invalid": 0},
    )
    assert command("settle")[0] == 0
    assert lake.silver(ORDERS).read().count() == 3
    assert not any(command("unused")[1].values())
    _, unused = command("unused", "--days", 0)
    assert unused["layers"] and len(unused["folders"]) == 1


def test_streaming_pipeline_commands(lake, command, tmp_path):
    write_sale_to_landing(lake)
    assert command("ingest", "--landing", "--to-end")[0] == 0
    assert command("upsert", "--to-end")[0] == 0
    assert pq.read_table(
        command("export")[1]["folders"]["orders"]
    ).column_names == list(ORDERS.fields)
    assert command("watch", "line-matching", "--to-end")[0] == 0
    assert command("gold") == (
        0,
        {
            "marts": {
                "gold_customer_ltv": 1,
                "gold_daily_revenue": 1,
                "gold_top_products": 1,
            }
        },
    )
    assert command("compact") == (0, {"replaced_files": 0})
    assert command("fold", "2025-09-08", tmp_path / "folded") == (0, {"bronze_rows": 4})
    assert command("erase", "customers", tmp_path / "erased") == (0, {"bronze_rows": 4})
    assert command("report", "stream_health") == (
        0,
        {"path": lake.gold("stream_health"), "rows": 3},
    )


def test_triage_counts_dead_letters_by_reason(command, small_data):
    expected = run_duckdb_query(
        small_data,
        f"SELECT reason, count(*) FROM ({ENVELOPE_DEAD_LETTERS}) GROUP BY reason",
    )
    assert command("triage", f"{small_data}/cdc_records.parquet")[1]["reasons"] == dict(
        collect_sorted_rows(expected)
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["gate"],
        ["gold"],
        ["load"],
        ["rebuild"],
        ["versions", "nothing"],
        ["rollback", "orders", 5],
    ],
)
def test_missing_input_is_reported_as_error(command, arguments):
    exit_code, output = command(*arguments)
    assert (exit_code, output["status"]) == (1, "ERROR")
