import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from changemill.functions.columns import integer_divide
from changemill.operators.ordered import (
    Ordering,
    slice_skewed_keys,
    find_run_starts,
    running_max,
    running_sum,
    with_lead,
    with_lag,
    with_running_aggregates,
)
from changemill.operators.ranking import get_values_at_ranks
from tests.builders import frame
from tests.comparison import assert_same_rows

_rng = random.Random(0)
SERIES = {
    key: [
        (key, position, _rng.choice([1, 1, 1, 2, -7, None]))
        for position in sorted(_rng.sample(range(-100, 200), length))
    ]
    for key, length in [*enumerate([200, 60, 7, 2, 1]), (None, 30)]
}


@pytest.fixture(scope="module")
def rows(spark):
    return frame(
        spark,
        "key int, at bigint, value int",
        [row for series in SERIES.values() for row in series],
    )


@pytest.fixture(params=[None, "at div 8", "at", "IF(key = 0, at div 3, NULL)"])
def ordering(request, spark):
    return Ordering(["key"], ["at"], request.param and F.expr(request.param))


def test_lag_and_lead_cross_slice_boundaries(rows, ordering):
    expected = [
        (
            *row,
            series[i - 1][2] if i else None,
            series[i + 1][1] if row != series[-1] else None,
        )
        for series in SERIES.values()
        for i, row in enumerate(series)
    ]
    assert_same_rows(
        with_lead(with_lag(rows, ordering, before="value"), ordering, until="at"),
        expected,
    )


def test_running_aggregates_cover_all_preceding_rows(rows, ordering):
    expected = []
    for series in SERIES.values():
        for i, row in enumerate(series):
            preceding_values = [
                value for _, _, value in series[:i] if value is not None
            ]
            expected.append(
                (*row, sum(preceding_values), max(preceding_values, default=None))
            )
    assert_same_rows(
        with_running_aggregates(
            rows, ordering, sum=running_sum("value"), max=running_max("value")
        ),
        expected,
    )


def test_runs_continue_across_slices_and_ignore_duplicates(rows, ordering):
    expected = []
    for series in SERIES.values():
        starts = [next(run) for _, run in groupby(series, key=lambda row: row[2])]
        ends = [(position,) for _, position, _ in starts[1:]] + [None]
        expected += [
            (*row, end, row == starts[0]) for row, end in zip(starts, ends, strict=True)
        ]
    assert_same_rows(
        find_run_starts(rows.union(rows), ordering, F.col("value"), ["at"]), expected
    )


def test_only_skewed_keys_are_sliced(spark):
    uniform_df = spark.range(900_000).withColumn("key", integer_divide("id", 5))
    assert slice_skewed_keys(uniform_df, ["key"], "id") is None
    skewed_df = uniform_df.withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN key END")
    )
    sliced_df = skewed_df.filter(
        slice_skewed_keys(skewed_df, ["key"], "id").isNotNull()
    )
    assert_same_rows(sliced_df.select("key").distinct(), [(-1,), (None,)])


def test_slices_preserve_order_and_stay_small_for_bursty_data(spark):
    position_expr = "CASE WHEN id = 0 THEN NULL WHEN id < 1000 THEN (id - 500) * 1000000000 ELSE id END AS at"
    df = spark.range(400_000).selectExpr("0 AS key", position_expr)
    grouped = df.groupBy(
        slice_skewed_keys(df, ["key"], "at", limit=2_000).alias("slice")
    )
    slice_stats_df = grouped.agg(
        F.count("*").alias("rows"), F.min("at").alias("low"), F.max("at").alias("high")
    )
    sorted_slices = slice_stats_df.orderBy("slice").collect()
    assert sorted_slices[0].slice is not None
    assert all(
        left.high is None or left.high < right.low
        for left, right in pairwise(sorted_slices)
    )
    assert len(sorted_slices) > 150
    assert max(stats.rows for stats in sorted_slices) < 20_000


def test_all_keys_are_sliced_when_too_many_are_skewed(spark):
    df = spark.range(5_000)
    assert df.filter(slice_skewed_keys(df, ["id"], "id", limit=1).isNull()).isEmpty()


def test_values_at_ranks_match_full_sort(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.randrange(-(10**15), 10**15) for _ in range(500)],
        "close": [10**9 + rng.randrange(50) for _ in range(301)],
        "one": [0],
    }
    input_rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    ranks = dict(
        first=lambda n: F.lit(1),
        middle=lambda n: integer_divide(n + 1, 2),
        last=lambda n: n,
    )
    result_df = get_values_at_ranks(
        frame(spark, "name string, value bigint", input_rows),
        ["name"],
        "value",
        **ranks,
    )
    assert_same_rows(
        result_df,
        [
            (name, min(x), sorted(x)[(len(x) - 1) // 2], max(x))
            for name, x in groups.items()
        ],
    )
