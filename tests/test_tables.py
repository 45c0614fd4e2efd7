from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changemill.session import run_in_parallel
from changemill.sources.merged import HistoryTable, CurrentStateTable
from changemill.sources.versioned import (
    MAX_LAYERS,
    ConcurrentModificationError,
    CommitMarker,
    UnpartitionedTable,
)
from tests.builders import CITIES, generate_city_changes, frame
from tests.comparison import assert_same_rows, get_physical_plan
from tests.plain import city_state, city_versions


@pytest.fixture
def table(spark, tmp_path):
    return UnpartitionedTable(spark, str(tmp_path / "table"), {"id": "bigint"})


@pytest.fixture(params=["state", "history"])
def merged(request, spark, tmp_path):
    """Return a merge target table and the reference implementation that computes its expected rows."""
    if request.param == "state":
        return (
            CurrentStateTable(spark, str(tmp_path), CITIES.fields, CITIES.keys),
            city_state,
        )
    return HistoryTable(spark, str(tmp_path), CITIES), city_versions


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def make_single_row_df(spark, row_id):
    return spark.range(row_id, row_id + 1, numPartitions=1)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert collect_ids(table.read()) == []


def test_failed_write_preserves_existing_data(spark, table):
    table.publish(spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("no")).alias("id")
    )
    with pytest.raises(PySparkException):
        table.publish(failing_df)
    assert collect_ids(table.read()) == [0, 1, 2]


def test_self_overwrite_preserves_reader_snapshot_and_can_be_rolled_back(spark, table):
    first_version = table.publish(spark.range(2))
    snapshot_df = table.read()
    table.update(snapshot_df.selectExpr("id + 10 AS id"), based_on=first_version.number)
    assert (collect_ids(snapshot_df), collect_ids(table.read())) == ([0, 1], [10, 11])
    assert table.restore(first_version.number).rows == first_version.rows
    assert collect_ids(table.read()) == [0, 1]


def test_update_from_stale_version_is_rejected(spark, table):
    first_version = table.publish(make_single_row_df(spark, 1))
    table.append(make_single_row_df(spark, 2))
    with pytest.raises(ConcurrentModificationError):
        table.update(make_single_row_df(spark, 3), based_on=first_version.number)
    assert collect_ids(table.read()) == [1, 2]


def test_concurrent_appends_commit_exactly_once_within_layer_limit(spark, table):
    def append(writer_id):
        UnpartitionedTable(spark, table.path, table.fields).append(
            make_single_row_df(spark, writer_id), CommitMarker(f"writer {writer_id}", 0)
        )

    writer_ids = list(range(MAX_LAYERS + 4))
    run_in_parallel(
        spark, [partial(append, writer_id) for writer_id in sorted(writer_ids[1:] * 2)]
    )
    append(0)
    assert collect_ids(table.read()) == writer_ids
    assert len(table.head().rows) <= MAX_LAYERS


def test_unused_layers_respects_retention_period(spark, table):
    (old_layer,) = table.publish(make_single_row_df(spark, 1)).rows
    table.publish(make_single_row_df(spark, 2))
    assert table.unused_layers(timedelta(hours=1)) == []
    assert table.unused_layers(timedelta(0)) == [
        f"{table.path}/layers/{old_layer.name}"
    ]


def test_out_of_order_batches_give_same_result_before_and_after_compaction(
    spark, merged
):
    table, compute_expected = merged
    changes = generate_city_changes(7, count=4000, keys=2000)
    make_batch_df = partial(frame, spark, CITIES.change_fields)
    assert table.rebuild(make_batch_df(changes[60:])) == len(
        compute_expected(changes[60:])
    )
    base_layers = table.head().rows
    for batch in (changes[:30], changes[20:60]):
        table.merge(make_batch_df(batch).coalesce(1))
    assert table.head().rows == base_layers, "a small batch must not rewrite the table"
    assert_same_rows(table.read(), compute_expected(changes))
    table.settle()
    assert not table.head().pending
    assert_same_rows(table.read(), compute_expected(changes))


def test_merge_shuffles_and_rewrites_only_affected_key_ranges(
    spark, merged, monkeypatch
):
    monkeypatch.setattr("changemill.sources.merged.BROADCAST_BYTES", 0)
    table, compute_expected = merged
    table.range_bytes = 4_000
    initial_changes = generate_city_changes(11, count=4000, keys=2000)
    new_changes = [("u", 10**7, key, key, "Lima", None) for key in (-5, 1999, 2**40)]
    table.rebuild(frame(spark, CITIES.change_fields, initial_changes))
    first_range, *middle_ranges, last_range = table.head().rows
    table.merge(frame(spark, CITIES.change_fields, new_changes).coalesce(1))

    *_, passthrough_plan = (
        get_physical_plan(table.read()).split("\n\n")[0].rpartition("\n   +- ")
    )
    assert (
        len(middle_ranges) > 1
        and "Scan parquet" in passthrough_plan
        and "Exchange" not in passthrough_plan
    )
    assert_same_rows(table.read(), compute_expected(initial_changes + new_changes))
    del table.range_bytes
    table.settle()
    assert list(table.head().rows[1:-1]) == middle_ranges and not {
        first_range,
        last_range,
    } & set(table.head().rows)
    assert_same_rows(table.read(), compute_expected(initial_changes + new_changes))


def test_lookup_scans_only_matching_key_ranges(spark, tmp_path):
    table = CurrentStateTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.range_bytes = 20_000
    table.load(spark.range(20_000).selectExpr("IF(id > 0, xxhash64(id), NULL) AS id"))
    lookup_keys = [
        (None,),
        tuple(
            table.read()
            .filter(F.col("id") >= table.head().rows[3].low)
            .agg(F.min("id"))
            .first()
        ),
    ]
    result_df = table.read_for(frame(spark, "id bigint", lookup_keys))
    assert_same_rows(result_df, lookup_keys)
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        table.head().rows[i].name for i in (0, 3)
    }


def test_compacting_empty_batch_leaves_key_ranges_unchanged(spark, tmp_path):
    table = CurrentStateTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.range_bytes = 20_000
    ranges = table.load(spark.range(20_000).selectExpr("xxhash64(id) AS id")).rows
    table.merge(frame(spark, table.change_fields, []))
    table.settle()
    assert len(ranges) > 2 and (table.head().rows, table.head().pending) == (ranges, ())


def test_exceeding_layer_limit_triggers_compaction(spark, merged):
    table, compute_expected = merged
    changes = generate_city_changes(8)
    num_batches = MAX_LAYERS + 2
    for batch_index in range(num_batches):
        table.merge(
            frame(
                spark, CITIES.change_fields, changes[batch_index::num_batches]
            ).coalesce(1)
        )
    assert len(table.head().pending) == 1
    assert_same_rows(table.read(), compute_expected(changes))


def test_second_large_batch_triggers_compaction(spark, merged, monkeypatch):
    monkeypatch.setattr("changemill.sources.merged.SMALL_BYTES", 1)
    table, compute_expected = merged
    changes = generate_city_changes(10)
    for batch, expected_pending in ((changes[::2], 1), (changes[1::2], 0)):
        table.merge(frame(spark, CITIES.change_fields, batch).coalesce(1))
        assert len(table.head().pending) == expected_pending
    assert_same_rows(table.read(), compute_expected(changes))


def test_audit_validates_written_rows_and_blocks_publish_on_failure(spark, tmp_path):
    def check_min_row_count(df):
        if df.count() < 3:
            raise ValueError("too few rows")

    table = CurrentStateTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.load(spark.range(3), audit=check_min_row_count)
    with pytest.raises(ValueError, match="too few"):
        table.load(spark.range(2), audit=check_min_row_count)
    assert collect_ids(table.read()) == [0, 1, 2]


def test_rebuild_preserves_concurrent_merges_and_discards_earlier_ones(spark, merged):
    table, compute_expected = merged
    make_batch_df = partial(frame, spark, CITIES.change_fields)
    stale_changes = [("c", 1, 1, 7, "Bern", None)]
    history = generate_city_changes(9)
    concurrent_changes = [("u", 10**6, 1, 0, "Lima", None)]
    table.merge(make_batch_df(stale_changes))
    start_version = table.head().number
    table.merge(make_batch_df(concurrent_changes))
    table.settle()
    table.rebuild(make_batch_df(history), keep_after=start_version)
    assert_same_rows(table.read(), compute_expected(history + concurrent_changes))
    assert table.changes_between(start_version, table.head().number) is None
