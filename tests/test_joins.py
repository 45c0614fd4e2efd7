import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from changemill.functions.dates import DAY_MS
from changemill.operators.joins import lookup_join, filter_by_keys, union_by_name
from changemill.operators.ordered import build_commit_ordering
from changemill.operators.temporal import (
    get_state_as_of,
    join_latest_change_as_of,
    join_point_in_time,
)
from tests.builders import CITIES, generate_city_changes, frame, ms_to_datetime
from tests.comparison import assert_same_rows, get_physical_plan


def test_lookup_join_splits_skewed_key_even_with_aggregated_lookup(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "adaptive.advisoryPartitionSizeInBytes": "64k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(200_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 10 > 0, 0, id)")
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).withColumn("task", F.spark_partition_id())
    partition_stats = (
        joined_df.groupBy("task")
        .agg(F.count("count").alias("rows"), F.max("id"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_stats) == 200_000
    assert max(partition.rows for partition in partition_stats) < 60_000


def test_filter_by_keys_pushes_down_key_range(spark, tmp_path):
    frame(spark, "id bigint", [(1,), (2,), (3,), (2**40,), (None,)]).write.parquet(
        str(tmp_path / "stored")
    )
    keys_df = frame(spark, "id bigint", [(1,), (1,), (3,), (None,)])
    filtered_df = filter_by_keys(
        spark.read.parquet(str(tmp_path / "stored")), keys_df, "id"
    )
    assert "LessThanOrEqual(id,3)" in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, [(1,), (3,), (None,)])


def test_filter_by_keys_matches_all_sparse_keys(spark):
    df = spark.range(0, 1000 << 30, 1 << 30)
    assert filter_by_keys(df, df.filter("id > 0"), "id").count() == 999


@pytest.mark.parametrize("crowded_from", [100, 10**6], ids=["sliced", "whole"])
def test_as_of_join_finds_latest_change_at_or_before_each_row(spark, crowded_from):
    changes = generate_city_changes(5)
    probes = [
        (key, ts_ms, lsn)
        for _, ts_ms, lsn, key, _, _ in changes[:50] + generate_city_changes(6)
    ]
    probes += [(None, 1, 1), (99, 1, 1)]
    probes_df = frame(spark, "id bigint, ts_ms bigint, lsn bigint", probes)
    changes_df = frame(spark, CITIES.change_fields, changes)
    ordering = build_commit_ordering(
        union_by_name([probes_df, changes_df]), ["id"], limit=crowded_from
    )

    def get_latest_change(key, *position):
        return max(
            (
                (x[1], x[2], x[4])
                for x in set(changes)
                if x[3] == key and x[1:3] <= position
            ),
            default=None,
        )

    assert_same_rows(
        join_latest_change_as_of(probes_df, changes_df, ordering, "last", ["city"]),
        [(*x, get_latest_change(*x)) for x in probes],
    )


@pytest.mark.parametrize("short_history", [5, 1000], ids=["index", "arrays"])
def test_point_in_time_join_handles_overlaps_and_gaps(spark, short_history):
    rng = random.Random(2)
    starts = [(key, rng.randrange(1000)) for key in [1] * 40 + [2] * 3]
    spans = [
        (
            key,
            start,
            rng.choice([start, start - 5, start + 3, start + 90]),
            rng.choice("ab"),
        )
        for key, start in starts
    ]
    spans.append((1, 900, None, "open"))
    probes = [(key, ts_ms) for key in (1, 2, 3) for ts_ms in range(-1, 1100)]

    def get_effective_version(key, ts_ms):
        matches = [
            (ms_to_datetime(start), tier)
            for k, start, end, tier in spans
            if k == key and start <= ts_ms and (end is None or ts_ms < end)
        ]
        return max(matches, default=None)

    versions = [
        (key, ms_to_datetime(start), ms_to_datetime(end), tier)
        for key, start, end, tier in spans
    ]
    dimension_df = frame(
        spark,
        "id int, effective_from timestamp, effective_to timestamp, tier string",
        versions,
    )
    probes_df = frame(
        spark,
        "id int, at timestamp",
        [*((key, ms_to_datetime(ts_ms)) for key, ts_ms in probes), (1, None)],
    )
    assert_same_rows(
        join_point_in_time(
            probes_df, dimension_df, ["id"], "at", ["tier"], short_history
        ),
        [
            *(
                (key, ms_to_datetime(ts_ms), get_effective_version(key, ts_ms))
                for key, ts_ms in probes
            ),
            (1, None, None),
        ],
    )


def test_state_as_of_includes_only_changes_before_midnight(spark):
    changes = [
        ("c", DAY_MS - 1, 1, 1, "Oslo", None),
        ("u", DAY_MS, 2, 1, "Rome", None),
        ("d", 2 * DAY_MS, 3, 1, None, None),
    ]
    days = [date(1970, 1, day) for day in (1, 2, 3, 4)]
    states_df = get_state_as_of(
        frame(spark, CITIES.change_fields, changes), CITIES, days
    )
    assert_same_rows(
        states_df.select("as_of", "city"), [(days[1], "Oslo"), (days[2], "Rome")]
    )
