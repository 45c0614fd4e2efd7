"""Compare approximate query results with exact results computed by DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from changemill.queries import estimates, estimates_sql
from tests.comparison import run_duckdb_query, collect_sorted_rows


def near(count):
    return pytest.approx(count, rel=0.05, abs=2)


def get_rank_bounds(value, sorted_values):
    """Return the first and last 1-based ranks of a value in an ascending list."""
    return bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)


def test_changed_keys(spark, large_data):
    exact = collect_sorted_rows(
        run_duckdb_query(large_data, estimates_sql.CHANGED_KEYS)
    )
    assert collect_sorted_rows(estimates.approx_changed_keys(spark, large_data)) == [
        (*row[:3], near(row[3])) for row in exact
    ]


def test_rolling_buyers(spark, large_data):
    exact = collect_sorted_rows(
        run_duckdb_query(large_data, estimates_sql.ROLLING_BUYERS)
    )
    assert collect_sorted_rows(estimates.approx_rolling_buyers(spark, large_data)) == [
        (*row[:2], *map(near, row[2:])) for row in exact
    ]


def test_delivery_lag(spark, large_data):
    exact = {
        (topic, day): lags
        for topic, day, lags in collect_sorted_rows(
            run_duckdb_query(large_data, estimates_sql.SORTED_LAGS)
        )
    }
    for topic, day, record_count, max_lag, *percentiles in collect_sorted_rows(
        estimates.approx_delivery_lag(spark, large_data)
    ):
        lags = exact.pop((topic, day))
        assert (record_count, max_lag) == (len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            (min_rank, max_rank), tolerance = (
                get_rank_bounds(lag, lags),
                0.002 * record_count + 1,
            )
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * record_count <= max_rank + tolerance
            )
    assert not exact


def test_hot_keys(spark, large_data):
    exact = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            run_duckdb_query(large_data, estimates_sql.KEY_COUNTS)
        )
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_hot_keys(spark, large_data))
    }
    assert estimated.keys() >= {
        key
        for key, (topic_total, count) in exact.items()
        if count >= 0.01 * topic_total
    }
    for key, (topic_total, estimated_count) in estimated.items():
        assert exact[key] == (
            topic_total,
            pytest.approx(estimated_count, abs=0.005 * topic_total),
        )
        assert exact[key][1] >= 0.005 * topic_total


def test_value_deciles(spark, large_data):
    estimated = collect_sorted_rows(estimates.approx_value_deciles(spark, large_data))
    assert sorted(row[:2] for row in estimated) == sorted(
        collect_sorted_rows(run_duckdb_query(large_data, estimates_sql.LIFETIME_VALUES))
    )
    negated_values = sorted(-value for _, value, _ in estimated)
    tolerance = 0.005 * len(estimated) + 2
    for _, value, decile in estimated:
        min_rank, max_rank = get_rank_bounds(-value, negated_values)
        assert max_rank >= (decile - 1) * len(estimated) / 10 - tolerance
        assert min_rank <= decile * len(estimated) / 10 + tolerance
