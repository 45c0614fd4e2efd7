"""Recovery drills: each simulates an incident on an isolated lake and returns the resulting state."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changemill.functions.dates import DAY_MS, midnight_ms
from changemill.functions.money import line_amount, total
from changemill.lake import Lake
from changemill.operators.changes import is_from_tables, is_valid_change
from changemill.operators.envelope import KAFKA_POSITION_COLUMNS
from changemill.operators.joins import lookup_join, union_by_name
from changemill.operators.state import apply_changes, compare_states
from changemill.plans.chains import run_nightly
from changemill.plans.gold import build_marts
from changemill.plans.intake import extract_table_changes
from changemill.plans.merge import backfill, merge_changes, merge_tables, diff_versions
from changemill.plans.rebuild import rebuild_silver, rebuild_table
from changemill.queries.summaries import compute_mart_totals
from changemill.session import run_in_parallel
from changemill.settings import AVAILABLE_NOW_SETTINGS
from changemill.shop import CUSTOMERS, ORDERS
from changemill.sources.bronze import PARTITION_COLUMNS, table_partition_value
from changemill.sources.datasets import (
    read_table,
    prepare_replay,
    stream_rows,
    stream_table,
)
from changemill.sources.rejected import with_origin
from changemill.sources.scratch import materialize
from changemill.sources.topics import stream_archive
from changemill.spec import TableSpec
from changemill.streaming.ingest import (
    SILVER_UPSERT,
    start_bronze_ingest,
    start_silver_upsert,
)
from changemill.streaming.metrics import run_monitored
from changemill.streaming.runtime import (
    get_batch_marker,
    start_stream,
    stop_after_first_batch,
)

SECOND_WEEK_START = date(2025, 9, 8)


class StagedFailure(RuntimeError):
    """Raised deliberately by a drill to simulate a failure."""


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion with records pending, resume it, restart it with no new data, and count the bronze rows."""
    lake = Lake.temporary(spark)
    path, settings = prepare_replay(spark, data_dir, "cdc_records", min_batches=2)
    records = stream_archive(spark, path, settings)
    stop_after_first_batch(
        start_bronze_ingest(lake, records, replace(settings, trigger_interval="1 day"))
    )
    for _ in range(2):
        run_monitored(lake, start_bronze_ingest, records, settings)
    aggregations = [
        F.count("*").alias("bronze_rows"),
        F.count_distinct("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count_if(F.isnull("ingest_date")).alias("undated_rows"),
    ]
    return lake.bronze.read().groupBy("topic", "kafka_partition").agg(*aggregations)


def silver_upsert_restart(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Crash the silver stream between table writes in its second batch, resume it, and count the stored rows."""
    lake = Lake.temporary(spark)
    bronze = stream_table(spark, data_dir, "bronze_log", batches)
    try:
        run_monitored(lake, _start_crashing_upsert, bronze)
    except StreamingQueryException as error:
        if StagedFailure.__name__ not in str(error):
            raise
    run_monitored(lake, start_silver_upsert, bronze, AVAILABLE_NOW_SETTINGS)
    return union_by_name(_get_stored_counts(lake, spec) for spec in lake.tables)


def nightly_gate_stop(
    spark: SparkSession,
    data_dir: str,
    first_run_date: date = SECOND_WEEK_START,
    threshold_pct: float = 1.0,
) -> DataFrame:
    """Return the daily revenue mart after a nightly run with a strict quality gate; it is unchanged if the gate fails."""
    lake = Lake.temporary(spark)
    bronze = read_table(spark, data_dir, "bronze_log")
    rebuild_silver(lake, bronze.filter(F.col("ingest_date") < first_run_date))
    schema = build_marts(lake)["gold_daily_revenue"].schema
    nightly_result = run_nightly(lake, bronze, threshold_pct)
    silver_row_count = F.lit(lake.silver(ORDERS).read().count()).cast("bigint")
    mart = spark.read.schema(schema).parquet(lake.gold("gold_daily_revenue"))
    return mart.withColumns(
        {
            "gate_status": F.lit(nightly_result.verdict.status),
            "silver_orders_rows": silver_row_count,
        }
    )


def silver_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 9, 5),
    last_day: date = date(2025, 9, 7),
) -> DataFrame:
    """Build silver orders with a date range missing, backfill that range, and report the repairs."""
    lake = Lake.temporary(spark)
    bronze = read_table(spark, data_dir, "bronze_log")
    in_backfill_range = F.col("ingest_date").between(first_day, last_day)
    rebuild_table(
        lake, ORDERS, bronze.filter(~in_backfill_range | F.isnull("ingest_date"))
    )
    merge_result = backfill(lake, ORDERS, first_day, last_day, bronze)
    table = lake.silver(ORDERS)
    return compare_states(
        table.read(merge_result.before), table.read(), ORDERS
    ).selectExpr("id", "new.*", "effect AS repair")


def silver_version_diff(
    spark: SparkSession, data_dir: str, day: date = SECOND_WEEK_START
) -> DataFrame:
    """Diff silver orders as of the start of ``day``, before and after merging late-arriving earlier changes."""
    lake = Lake.temporary(spark)
    bronze = read_table(spark, data_dir, "bronze_log")
    is_before_cutoff = _arrived_before(midnight_ms(day))
    rebuild_table(lake, ORDERS, bronze.filter(is_before_cutoff))
    late_arrivals = bronze.filter(~is_before_cutoff & (F.col("ingest_date") < day))
    return diff_versions(
        lake,
        ORDERS,
        merge_changes(
            lake, ORDERS, extract_table_changes(late_arrivals, ORDERS)
        ).before,
    )


def silver_stream_handover(
    spark: SparkSession,
    data_dir: str,
    cutover_date: date = SECOND_WEEK_START,
    overlap_ms: int = DAY_MS,
    batches: int = 3,
) -> DataFrame:
    """Return the customer dimension after rebuilding up to the cutover and streaming from ``overlap_ms`` before it."""
    lake = Lake.temporary(spark)
    bronze = read_table(spark, data_dir, "bronze_log").filter(
        is_from_tables([CUSTOMERS])
    )
    rebuild_table(
        lake, CUSTOMERS, bronze.filter(_arrived_before(midnight_ms(cutover_date)))
    )
    stream_input = bronze.filter(
        ~_arrived_before(midnight_ms(cutover_date) - overlap_ms)
    )
    run_monitored(
        lake,
        start_silver_upsert,
        stream_rows(stream_input, batches),
        AVAILABLE_NOW_SETTINGS,
    )
    return lake.silver(CUSTOMERS).read()


def silver_publish_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders visible to readers after an initial load, an aborted overwrite, a bad overwrite and a rollback."""
    table = Lake.temporary(spark).silver(ORDERS)
    initial_version = table.load(read_table(spark, data_dir, "silver_orders"))
    snapshots = {"initial": table.read()}

    with suppress(StagedFailure):
        table.load(table.read().filter("status <> 'cancelled'"), audit=_veto)
    snapshots["aborted"] = table.read()

    table.load(
        apply_changes(
            table.read(), read_table(spark, data_dir, "order_changes"), ORDERS
        )
    )
    snapshots["replaced"] = table.read()

    table.restore(initial_version.number)
    snapshots["rolled_back"] = table.read()

    stages = union_by_name(
        df.withColumn("stage", F.lit(stage)) for stage, df in snapshots.items()
    )
    return stages.groupBy("stage", "status").agg(
        F.count("*").alias("orders"), total("total_amount").alias("revenue")
    )


def bronze_file_compaction(
    spark: SparkSession, data_dir: str, num_appends: int = 4
) -> DataFrame:
    """Write the log with one append per time-of-day bucket, compact it, and count rows and files per partition."""
    bronze_log = Lake.temporary(spark).bronze
    bronze = read_table(spark, data_dir, "bronze_log")
    time_bucket = F.floor(F.hour("kafka_ts") * num_appends / 24)
    for bucket in range(num_appends):
        bronze_log.append(bronze.filter(time_bucket == bucket))
    files_before = bronze_log.files()
    bronze_log.compact()

    payload_bytes = sum(
        F.zeroifnull(F.octet_length(image)).cast("bigint")
        for image in ("before_json", "after_json")
    )
    aggregations = [
        F.count("*").alias("bronze_rows"),
        F.count_distinct(*KAFKA_POSITION_COLUMNS).alias("records"),
        F.sum(payload_bytes).alias("payload_bytes"),
    ]
    normalized = bronze_log.read(verbatim=True).withColumn(
        "source_table", F.nullif("source_table", F.lit(""))
    )
    report = (
        normalized.groupBy(*PARTITION_COLUMNS)
        .agg(*aggregations)
        .withColumn("folder", table_partition_value())
    )
    join_keys = ["folder", "ingest_date"]
    for name, files in (
        ("files_before", files_before),
        ("files_after", bronze_log.files()),
    ):
        report = lookup_join(
            report,
            files.groupBy(*PARTITION_COLUMNS).count().toDF(*join_keys, name),
            join_keys,
        )
    return report.drop("folder")


def concurrent_silver_writers(
    spark: SparkSession, data_dir: str, cutoff_date: date = SECOND_WEEK_START
) -> DataFrame:
    """Return the silver and mart totals visible to readers while a rebuild overlaps a micro-batch, and afterwards.

    Neither write may be visible mid-batch, and both must be fully visible afterwards.
    """
    lake = Lake.temporary(spark)
    bronze = read_table(spark, data_dir, "bronze_log")
    is_before_cutoff = _arrived_before(midnight_ms(cutoff_date))
    snapshots = []

    def capture_snapshot(stage: str) -> None:
        silver = Lake(spark, lake.root).read_silver(missing_as_empty=True)
        counts = (
            table.agg(F.lit(name), F.count("*"), F.lit(None))
            for name, table in silver.items()
        )
        totals = reduce(
            DataFrame.union, counts, compute_mart_totals(build_marts(lake, silver))
        )
        snapshot = totals.toDF("table_name", "row_count", "total").select(
            F.lit(stage).alias("moment"), "*"
        )
        snapshots.append(materialize(snapshot, stage))

    def upsert_with_concurrent_rebuild(batch: DataFrame, batch_id: int) -> None:
        marker = get_batch_marker(batch, batch_id)
        in_first_merge = is_valid_change(lake.tables[::2]).eqNullSafe(True)
        with lake.writing_silver(marker):
            merge_tables(lake, batch.filter(in_first_merge), marker)
            if not snapshots:
                run_in_parallel(
                    spark,
                    [
                        partial(rebuild_silver, Lake(spark, lake.root)),
                        partial(capture_snapshot, "mid_batch"),
                    ],
                )
            merge_tables(lake, batch.filter(~in_first_merge), marker)

    lake.bronze.append(bronze.filter(is_before_cutoff))
    bronze_stream = with_origin(lake.bronze.stream(AVAILABLE_NOW_SETTINGS))
    run_monitored(lake, start_silver_upsert, bronze_stream, AVAILABLE_NOW_SETTINGS)
    lake.bronze.append(bronze.filter(~is_before_cutoff))
    start_stream(
        bronze_stream.writeStream.foreachBatch(upsert_with_concurrent_rebuild),
        lake,
        SILVER_UPSERT,
        AVAILABLE_NOW_SETTINGS,
    ).awaitTermination()
    capture_snapshot("afterwards")
    return union_by_name(snapshots)


def _arrived_before(cutoff_ms: int) -> Column:
    return F.col("kafka_ts") < F.timestamp_millis(F.lit(cutoff_ms))


def _veto(_staged: DataFrame) -> None:
    raise StagedFailure("the replacement is written, but must not be published")


def _start_crashing_upsert(lake: Lake, bronze: DataFrame) -> StreamingQuery:
    """Start a silver upsert stream whose second batch fails after writing only every second table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        should_succeed = batch_id == 0
        marker = get_batch_marker(batch, batch_id)
        with lake.writing_silver(marker):
            merge_tables(
                lake,
                (
                    batch
                    if should_succeed
                    else batch.filter(is_valid_change(lake.tables[::2]))
                ),
                marker,
            )
            if not should_succeed:
                raise StagedFailure(f"batch {batch_id} is half written")

    return start_stream(
        with_origin(bronze).writeStream.foreachBatch(upsert),
        lake,
        SILVER_UPSERT,
        AVAILABLE_NOW_SETTINGS,
    )


def _get_stored_counts(lake: Lake, spec: TableSpec) -> DataFrame:
    amount_columns = {
        "products": F.col("price"),
        "orders": F.col("total_amount"),
        "order_items": line_amount(),
    }
    is_current = F.col("is_current") if spec.tracked else F.lit(True)
    silver = (
        lake.silver(spec)
        .read()
        .select(
            is_current.alias("live"),
            amount_columns.get(spec.name, F.lit(None)).alias("money"),
        )
    )
    return union_by_name(
        [silver, lake.quarantine(spec).read().select("dq_failures")]
    ).agg(
        F.lit(spec.name).alias("source_table"),
        F.count("dq_failures").alias("quarantined"),
        F.count("live").alias("silver_rows"),
        F.count_if("live").alias("live_ids"),
        total("money").alias("total"),
    )
