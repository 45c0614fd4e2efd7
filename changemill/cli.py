"""The command line. A command prints its outcome as JSON on standard output, and logs to standard error."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemill.lake import Lake
from changemill.logs import LOGGER
from changemill.plans.bronze import (
    compact_history,
    load_landing,
    write_dead_letters,
    write_bronze_copy,
    write_erased_lake,
)
from changemill.plans.chains import Retries, run_batch_pipeline, run_nightly
from changemill.plans.export import export_silver
from changemill.plans.gate import QUARANTINE_THRESHOLD_PCT, check_run
from changemill.plans.gold import (
    SHOP_MARTS_DIR,
    MissingSilverTable,
    build_marts,
    get_row_counts,
    write_mart,
)
from changemill.plans.intake import extract_table_changes
from changemill.plans.merge import (
    backfill,
    replay_quarantine,
    compact_silver,
    diff_versions,
)
from changemill.plans.rebuild import rebuild_silver
from changemill.plans.reporting import REPORTS, store_report
from changemill.plans.resync import reconcile_silver_with_snapshot
from changemill.session import KAFKA_CONNECTOR_CONF, build_session
from changemill.settings import StreamSettings
from changemill.shop import CUSTOMERS, ORDER_ITEMS, ORDERS
from changemill.sources.datasets import DATASETS
from changemill.sources.landing import stream_landing
from changemill.sources.parquet import stream_parquet
from changemill.sources.published import list_expired_folders
from changemill.sources.topics import read_archive, stream_archive, stream_kafka
from changemill.spec import TableSpec, to_ddl
from changemill.streaming.enrichment import start_order_enrichment
from changemill.streaming.ingest import (
    start_bronze_ingest,
    start_silver_upsert,
    start_truncating_upsert,
)
from changemill.streaming.matching import start_line_matching
from changemill.streaming.metrics import run_monitored
from changemill.streaming.monitors import (
    start_change_rates,
    start_dedupe,
    start_quality_alerts,
)
from changemill.streaming.payments import start_payment_clocks
from changemill.streaming.revenue import start_daily_revenue
from changemill.streaming.sessions import start_edit_sessions
from changemill.streaming.transactions import start_transaction_merge

# The streams of the `watch` command, each with the tables whose typed changes it reads; none means bronze rows.
WATCH_JOBS = {
    "dedupe": (start_dedupe, ()),
    "change-rates": (start_change_rates, ()),
    "quality-alerts": (start_quality_alerts, ()),
    "daily-revenue": (start_daily_revenue, (ORDERS,)),
    "payment-clocks": (start_payment_clocks, (ORDERS,)),
    "edit-sessions": (start_edit_sessions, (CUSTOMERS,)),
    "line-matching": (start_line_matching, (ORDER_ITEMS, ORDERS)),
    "order-enrichment": (start_order_enrichment, (ORDERS, CUSTOMERS)),
}

JobResult = dict[str, object]
Job = Callable[[Lake, argparse.Namespace], JobResult]
AddCommand = Callable[[Job], argparse.ArgumentParser]


class UnknownTable(LookupError):
    """A command names a table that is not declared."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a session of its own, and return the exit code."""
    options = build_parser().parse_args(argv)
    LOGGER.addHandler(logging.StreamHandler())
    LOGGER.setLevel(logging.INFO)
    from_kafka = options.job is _ingest and not (options.landing or options.archive)
    spark = build_session(
        f"changemill {options.command}",
        options.master,
        KAFKA_CONNECTOR_CONF if from_kafka else None,
    )
    try:
        return run(spark, options)
    finally:
        spark.stop()


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command and print its outcome. The code is 1 if that has a status other than PASS."""
    try:
        outcome = options.job(Lake(spark, options.lake, options.tables), options)
    except (
        FileExistsError,
        FileNotFoundError,
        MissingSilverTable,
        UnknownTable,
    ) as error:
        outcome = {"status": "ERROR", "error": str(error)}
    print(json.dumps(outcome, default=str))
    return int(outcome.get("status", "PASS") != "PASS")


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    root = argparse.ArgumentParser(
        prog="changemill", description="Change data capture on Spark."
    )
    commands = root.add_subparsers(dest="command", required=True, metavar="command")

    def command(job: Job) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.strip("_"), help=job.__doc__, description=job.__doc__
        )
        sub.add_argument("lake", help="the lake's root folder")
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        sub.add_argument(
            "--tables",
            type=pkgutil.resolve_name,
            default="changemill.shop:SHOP_TABLES",
            metavar="MODULE:NAME",
            help="the table declarations (default: %(default)s)",
        )
        sub.set_defaults(job=job)
        return sub

    for add_group in (_add_streams, _add_batch_jobs, _add_repairs, _add_upkeep):
        add_group(command)
    return root


def _add_streams(command: AddCommand) -> None:
    ingest, upsert, transactions, watch = map(
        command, (_ingest, _upsert, _transactions, _watch)
    )
    source = ingest.add_mutually_exclusive_group()
    source.add_argument(
        "--landing",
        action="store_true",
        help="read the lake's landing folder instead of Kafka",
    )
    source.add_argument(
        "--archive",
        metavar="FOLDER",
        help="read Parquet files of topic records instead of Kafka",
    )
    upsert.add_argument(
        "--truncates", action="store_true", help="let op 't' empty its table"
    )
    transactions.add_argument(
        "log", help="a folder of Parquet files of bronze rows with tx_id and tx_seq"
    )
    transactions.add_argument(
        "markers", help="a folder of Parquet files of the transactions' markers"
    )
    watch.add_argument("stream", choices=WATCH_JOBS)
    for sub in (ingest, upsert, transactions, watch):
        sub.add_argument(
            "--to-end", action="store_true", help="stop at the end of the present input"
        )


def _add_batch_jobs(command: AddCommand) -> None:
    command(_load)
    command(_rebuild)
    command(_export)
    gate = command(_gate)
    gold = command(_gold)
    nightly = command(_nightly)
    route = command(_route)
    gate.add_argument(
        "--run-id", type=int, help="the rebuild to check (default: the latest)"
    )
    nightly.add_argument(
        "--retries", type=int, default=Retries.times, help="further attempts per stage"
    )
    nightly.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        metavar="SECONDS",
        help="default: %(default)s",
    )
    for sub in (gate, nightly):
        sub.add_argument(
            "--threshold",
            type=float,
            default=QUARANTINE_THRESHOLD_PCT,
            help="in percent (default: %(default)s)",
        )
    for sub in (gold, nightly, route):
        sub.add_argument(
            "--marts",
            type=Path,
            default=SHOP_MARTS_DIR,
            metavar="FOLDER",
            help="the marts' SQL files",
        )

    report = command(_report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    report.add_argument(
        "--day",
        type=date.fromisoformat,
        help="where periods end and predictions start (today)",
    )


def _add_repairs(command: AddCommand) -> None:
    repair, replay, versions, diff, rollback = map(
        command, (_backfill, _replay, _versions, _diff, _rollback)
    )
    for sub in (repair, replay, versions, diff, rollback):
        sub.add_argument("table")
    repair.add_argument("first_day", type=date.fromisoformat)
    repair.add_argument("last_day", type=date.fromisoformat)
    replay.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("FIELD", "SQL"),
        help="a repair",
    )
    versions.add_argument("--last", type=int, default=20, help="how many to show")
    diff.add_argument("old", type=int)
    diff.add_argument("new", type=int, nargs="?", help="default: the newest version")
    rollback.add_argument("version", type=int)
    command(_sweep).add_argument(
        "chunks", help="Parquet files of the ranges in which the snapshot was read"
    )


def _add_upkeep(command: AddCommand) -> None:
    command(_compact)
    command(_settle)
    command(_triage).add_argument(
        "archive", help="a folder of Parquet files of topic records"
    )
    fold, erase = command(_fold), command(_erase)
    fold.add_argument(
        "keep_from", type=date.fromisoformat, help="the first day that stays complete"
    )
    erase.add_argument("table")
    for sub in (fold, erase):
        sub.add_argument("target", help="a new folder")
    command(_unused).add_argument(
        "--days", type=float, default=7, help="how long versions stay readable"
    )


def _ingest(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Stream change records into bronze."""
    settings = _get_stream_settings(options)
    if options.landing:
        records = stream_landing(lake.spark, lake.landing, settings)
    elif options.archive:
        records = stream_archive(lake.spark, options.archive, settings)
    else:
        records = stream_kafka(lake.spark, settings)
    run_monitored(lake, start_bronze_ingest, records, settings)
    return {"stopped": "bronze_ingest"}


def _upsert(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Stream bronze into the silver tables."""
    settings = _get_stream_settings(options)
    start = start_truncating_upsert if options.truncates else start_silver_upsert
    run_monitored(lake, start, lake.bronze.stream(settings), settings)
    return {"stopped": "silver_upsert"}


def _transactions(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Stream changes into the silver tables by whole source transactions."""
    settings = _get_stream_settings(options)
    folders = {"transaction_log": options.log, "transaction_markers": options.markers}
    streams = (
        stream_parquet(lake.spark, to_ddl(DATASETS[name]), path, settings)
        for name, path in folders.items()
    )
    run_monitored(lake, start_transaction_merge, *streams, settings)
    return {"stopped": "transaction_merge"}


def _watch(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Keep one of the live tables up to date from bronze."""
    settings, (start, specs) = _get_stream_settings(options), WATCH_JOBS[options.stream]
    inputs: list[DataFrame] = [
        extract_table_changes(lake.bronze.stream(settings), spec) for spec in specs
    ]
    if start is start_order_enrichment:
        inputs.append(lake.silver(CUSTOMERS).read())
    run_monitored(lake, start, *(inputs or [lake.bronze.stream(settings)]), settings)
    return {"stopped": options.stream}


def _load(lake: Lake, _options: argparse.Namespace) -> JobResult:
    """Replace bronze by the contents of the landing folder."""
    load_landing(lake)
    return {"bronze_rows": lake.bronze.read().count()}


def _rebuild(lake: Lake, _options: argparse.Namespace) -> JobResult:
    """Rebuild all silver tables from bronze."""
    return asdict(rebuild_silver(lake))


def _export(lake: Lake, _options: argparse.Namespace) -> JobResult:
    """Write the silver tables as plain Parquet folders."""
    return {"folders": export_silver(lake)}


def _gate(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Check a rebuild's data quality; exit with 0 only on PASS."""
    return asdict(check_run(lake, options.run_id, options.threshold))


def _gold(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Build all marts from silver."""
    return {"marts": get_row_counts(lake, build_marts(lake, definitions=options.marts))}


def _nightly(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Rebuild, gate and build the marts; exit with 0 only if they were built."""
    retries = Retries(options.retries, options.retry_delay)
    night = run_nightly(
        lake,
        threshold_pct=options.threshold,
        definitions=options.marts,
        retries=retries,
    )
    return {
        **asdict(night.verdict),
        **asdict(night.rebuild),
        "marts": get_row_counts(lake, night.marts),
    }


def _route(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Take the landing folder through bronze and silver to gold."""
    return run_batch_pipeline(lake, options.marts).summary


def _report(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Compute an audit, an analysis or a model, and store it beside the marts."""
    stored = store_report(lake, options.name, options.day or datetime.now(UTC).date())
    return {"path": lake.gold(options.name), "rows": stored.count()}


def _backfill(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Merge a range of days from bronze into a silver table."""
    merge = backfill(
        lake, _get_table_spec(lake, options), options.first_day, options.last_day
    )
    return {
        "events": merge.events,
        "quarantined": merge.quarantined,
        "version": merge.after,
    }


def _replay(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Repair a table's quarantined changes, and merge those that are then valid."""
    replayed = replay_quarantine(
        lake,
        _get_table_spec(lake, options),
        {field: F.expr(sql) for field, sql in options.set},
    )
    counts = replayed.selectExpr(
        "count_if(dq_failures IS NULL) AS repaired",
        "count(dq_failures) AS still_invalid",
    )
    return counts.first().asDict()


def _versions(lake: Lake, options: argparse.Namespace) -> JobResult:
    """List a silver table's newest versions."""
    table = lake.silver(_get_table_spec(lake, options))
    versions = map(table.version, range(table.head().number, 0, -1)[: options.last])
    shown = ("number", "committed_ms", "replaced_in")
    return {
        "versions": [
            {name: getattr(version, name) for name in shown} for version in versions
        ]
    }


def _diff(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Store the rows in which two versions of a current-state table differ."""
    name = f"{options.table}_diff"
    stored = write_mart(
        lake,
        name,
        diff_versions(lake, _get_table_spec(lake, options), options.old, options.new),
    )
    return {"path": lake.gold(name), "rows": stored.count()}


def _rollback(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Return a silver table to an earlier version."""
    return {
        "version": lake.silver(_get_table_spec(lake, options))
        .restore(options.version)
        .number
    }


def _sweep(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Remove the silver rows that a new snapshot of the source did not find."""
    reconcile_silver_with_snapshot(
        lake,
        lake.spark.read.schema(to_ddl(DATASETS["snapshot_chunks"])).parquet(
            options.chunks
        ),
    )
    return {"versions": lake.silver_group.versions()}


def _compact(lake: Lake, _options: argparse.Namespace) -> JobResult:
    """Merge bronze's small files."""
    return {"replaced_files": lake.bronze.compact()}


def _settle(lake: Lake, _options: argparse.Namespace) -> JobResult:
    """Write the pending changes into the silver tables, which makes reading them cheaper."""
    compact_silver(lake)
    return {
        "versions": {spec.name: lake.silver(spec).head().number for spec in lake.tables}
    }


def _triage(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Store the archived records that can never reach silver as dead letters, by reason."""
    letters = write_dead_letters(lake, read_archive(lake.spark, options.archive))
    return {
        "path": lake.dead_letters,
        "reasons": dict(letters.groupBy("reason").count().collect()),
    }


def _fold(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Write a shorter copy of bronze from which a rebuild gives the same tables."""
    copy = write_bronze_copy(
        compact_history(lake.bronze.read(), lake.tables, options.keep_from),
        options.target,
    )
    return {"bronze_rows": copy.read().count()}


def _erase(lake: Lake, options: argparse.Namespace) -> JobResult:
    """Write a new lake that holds nothing but the key of a table's deleted rows."""
    copy = Lake(lake.spark, options.target, lake.tables)
    write_erased_lake(
        lake.bronze.read(verbatim=True), _get_table_spec(lake, options), copy
    )
    return {"bronze_rows": copy.bronze.read().count()}


def _unused(lake: Lake, options: argparse.Namespace) -> JobResult:
    """List the files and folders that are no longer needed. Nothing is removed."""
    retention = timedelta(days=options.days)
    parents = (lake.root, lake.marts, lake.exports)
    return {
        "layers": [
            path
            for table in lake.versioned_tables()
            for path in table.unused_layers(retention)
        ],
        "folders": [
            path
            for parent in parents
            for path in list_expired_folders(lake.spark, parent, retention)
        ],
        **lake.bronze.superseded(retention),
    }


def _get_stream_settings(options: argparse.Namespace) -> StreamSettings:
    settings = StreamSettings.from_environment()
    return replace(settings, trigger_interval=None) if options.to_end else settings


def _get_table_spec(lake: Lake, options: argparse.Namespace) -> TableSpec:
    declared = {spec.name: spec for spec in lake.tables}
    if options.table not in declared:
        raise UnknownTable(
            f"{options.table} is not among the declared tables: {', '.join(declared)}"
        )
    return declared[options.table]
