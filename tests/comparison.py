"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a query in an in-process DuckDB with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def running(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Iterator[dict[Callable, Future]]:
    """Yield a future for each query. Queries run concurrently because on small data they are mostly idle."""

    def run_query(query: Callable[[SparkSession, str], DataFrame]) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {query: pool.submit(run_query, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on the same DataFrame, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that both inputs have the same rows, counting duplicates. Doubles may differ by a relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        rows_match = len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert (
            rows_match
        ), f"{left} instead of {right}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, tolerance: float = 0.0
) -> None:
    """Assert that a result has the same columns, types and rows as a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb_query(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected, tolerance)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("<")[0].split("[")[0])
        for field in table.schema
    ]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([x for x in row if not isinstance(x, float)]), repr(
        [x + 0.0 for x in row if isinstance(x, float)]
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return left == right
