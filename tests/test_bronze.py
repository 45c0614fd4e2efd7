"""Tests for the bronze layer. All records, including the malformed ones, are synthetic."""

import json
import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changemill.functions.dates import DAY_MS
from changemill.plans.bronze import (
    erase_deleted_records,
    compact_history,
    load_landing,
    write_dead_letters,
    write_bronze_copy,
    write_erased_lake,
)
from changemill.plans.intake import extract_table_changes
from changemill.shop import CUSTOMERS, ORDERS, SHOP_TABLES
from changemill.sources.bronze import BRONZE_FIELDS
from changemill.sources.files import HadoopFolder
from changemill.sources.landing import write_landing
from changemill.sources.topics import TOPIC_RECORD_FIELDS
from tests.builders import (
    make_bronze_df,
    make_bronze_row,
    make_customer,
    make_envelope,
    frame,
    order,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def fragmented(spark, lake):
    """Return a bronze log built from three appends to the same three partitions."""
    for i in range(3):
        rows = [
            ("orders", "c", i, order(i)),
            ("orders", "c", DAY_MS, order(9)),
            (None, None, i, None),
        ]
        lake.bronze.append(make_bronze_df(spark, *rows))
    return lake.bronze


def test_load_landing_is_idempotent_and_writes_one_row_per_line(spark, lake):
    valid_envelope = make_envelope("orders", "c", 1, order(1))
    messages = [valid_envelope, valid_envelope.replace(", ", ",\r\n"), "", "junk", None]
    write_landing(
        frame(spark, "msg_value string", [(message,) for message in messages]),
        lake.landing,
    )
    load_landing(lake)
    load_landing(lake)
    assert_same_rows(lake.bronze.read().select("lsn"), [(1,), (1,), (None,), (None,)])


def test_failed_overwrite_preserves_existing_log(spark, lake):
    original_df = make_bronze_df(spark, ("orders", "c", 1, order(1)))
    lake.bronze.overwrite(original_df)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        lake.bronze.overwrite(
            lake.bronze.read().withColumn("lsn", F.expr("1 div (lsn - 1)"))
        )
    assert_same_rows(lake.bronze.read(), original_df)


def test_unsafe_table_names_are_not_used_in_partition_paths(spark, lake):
    names = [
        "orders",
        "../../up",
        "",
        "x" * 500,
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    lake.bronze.overwrite(
        make_bronze_df(spark, *((name, "c", 1, None) for name in names))
    )
    assert len(list(Path(lake.bronze.path).glob("source_table=*"))) == 3
    assert_same_rows(
        lake.bronze.read(verbatim=True).select("source_table"),
        [(name,) for name in names],
    )


def test_table_scan_prunes_partitions_and_columns(fragmented):
    plan = get_physical_plan(extract_table_changes(fragmented.read(), ORDERS))
    scan = dict(line.split(": ", 1) for line in plan.splitlines() if ": " in line)
    assert "= orders)" in scan["PartitionFilters"]
    assert "kafka_offset" not in scan["ReadSchema"]


def test_compaction_writes_one_file_per_partition_and_merges_late_files(
    spark, fragmented
):
    before = collect_sorted_rows(fragmented.read())
    assert (fragmented.compact(), fragmented.compact()) == (9, 0)
    late_df = make_bronze_df(spark, ("orders", "u", 5, order(1)))
    fragmented.append(late_df)
    assert_same_rows(fragmented.read(), before + collect_sorted_rows(late_df))
    assert fragmented.compact() == 2
    compacted_files = [
        file
        for folder in fragmented.compacted_folders()
        for file in Path(folder).glob("*.parquet")
    ]
    assert (
        len(compacted_files)
        == len(fragmented.compacted_folders())
        == fragmented.files().count()
        == 3
    )

    # Deliberately corrupt the superseded small files so that the read fails if it still opens any of them.
    cutoff_ms = fragmented.superseded(timedelta(0))["arrivals_modified_until_ms"]
    for small_file in Path(fragmented.path).glob("source_table=*/*/*.parquet"):
        small_file.write_bytes(b"gone")
        os.utime(small_file, ns=(0, cutoff_ms * 1_000_000))
    assert_same_rows(fragmented.read(), before + collect_sorted_rows(late_df))


def test_compaction_preserves_row_lineage(fragmented):
    before = collect_sorted_rows(fragmented.read(traced=True))
    fragmented.compact()
    assert_same_rows(fragmented.read(traced=True), before)
    assert len(set(before)) == len(before)


def test_failed_compaction_does_not_lose_or_duplicate_rows(fragmented, monkeypatch):
    def raise_storage_error(*_args):
        raise OSError("storage is away")

    before = collect_sorted_rows(fragmented.read())
    monkeypatch.setattr(HadoopFolder, "rename", raise_storage_error)
    with pytest.raises(OSError, match="away"):
        fragmented.compact()
    assert_same_rows(fragmented.read(), before)


def test_compact_history_keeps_tracked_history_recent_changes_and_latest_before_cutoff(
    spark, tmp_path
):
    retained = [
        ("customers", "c", 1, make_customer(1)),
        ("customers", "u", 2, make_customer(1)),
        ("orders", "d", 4, order(1)),
        ("orders", "c", DAY_MS, order(1)),
        ("orders", "u", DAY_MS + 1, order(1)),
    ]
    dropped = [
        ("orders", "c", 3, order(1)),
        ("orders", "u", 5, order(1, status="?")),
        ("orders", "x", 6, order(2)),
    ]
    cutoff_date = date(2025, 9, 2)
    path = str(tmp_path / "copy")
    compacted_df = write_bronze_copy(
        compact_history(
            make_bronze_df(spark, *retained, *dropped, *retained),
            SHOP_TABLES,
            cutoff_date,
        ),
        path,
    ).read()
    assert_same_rows(compacted_df, make_bronze_df(spark, *retained))
    assert_same_rows(
        compact_history(compacted_df, SHOP_TABLES, cutoff_date), compacted_df
    )
    with pytest.raises(FileExistsError):
        write_bronze_copy(compacted_df, path)


def test_erasure_leaves_key_only_tombstone_and_preserves_other_records(spark):
    to_erase = [
        ("customers", op, i, make_customer(1))
        for i, op in enumerate(["c", "d", "c", "?", "d"])
    ]
    recreated = [
        ("customers", "d", 1, make_customer(2)),
        ("customers", "c", 2, make_customer(2, email=None)),
    ]
    unaffected = [
        *recreated,
        ("orders", "u", 3, "no json"),
        ("orders", "d", 4, order(1)),
        (None, None, 5, None),
    ]
    truncated_update_df = make_bronze_df(
        spark, ("customers", "d", 1, make_customer(1))
    ).withColumn("op", F.lit("u"))
    remaining_df = erase_deleted_records(
        make_bronze_df(spark, *to_erase, *unaffected).union(truncated_update_df),
        CUSTOMERS,
    )
    assert_same_rows(
        remaining_df,
        make_bronze_df(spark, ("customers", "d", 4, '{"id":1}'), *unaffected),
    )


def test_new_lake_contains_no_pii_of_erased_customer(spark, lake):
    erased_customer = make_customer(7, name="Secret Name", email="secret@example.org")
    bronze_rows = [
        make_bronze_row("customers", "c", 1, erased_customer),
        make_bronze_row("customers", "u", 2, erased_customer | {"email": "secret"}),
        make_bronze_row("customers", "u", 3, json.dumps(erased_customer)[:-9]),
        make_bronze_row("customers", "u", 4, erased_customer | {"id": "7"}),
        make_bronze_row(None, "u", 5, erased_customer)
        | {"topic": "shop.public.customers"},
        make_bronze_row(None, None, 6, erased_customer),
        make_bronze_row("Customers ", "u", 7, erased_customer),
        make_bronze_row("customers", "u", 8, make_customer(8))
        | {"before_json": json.dumps(erased_customer)},
        make_bronze_row("customers", "d", 9, erased_customer),
    ]
    write_erased_lake(frame(spark, BRONZE_FIELDS, bronze_rows), CUSTOMERS, lake)
    lake_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(lake.root).rglob("*.parquet")
        ]
    )
    assert "secret" not in lake_contents.lower()
    assert_same_rows(lake.silver(CUSTOMERS).read().select("id", "name"), [(8, "Kim")])


def test_write_dead_letters_is_idempotent(spark, lake):
    records_df = frame(
        spark,
        TOPIC_RECORD_FIELDS,
        [dict(topic="t", kafka_partition=0, kafka_offset=1, msg_value="junk")],
    )
    write_dead_letters(lake, records_df)
    assert_same_rows(
        write_dead_letters(lake, records_df), [("t", 0, 1, "not_json_object", "junk")]
    )
