"""Column expression helpers shared across operators."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from changemill.spec import POSITION_COLUMNS


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def commit_position() -> Column:
    """Return a struct that sorts changes in commit order. Structs compare field by field, with nulls first."""
    return F.struct(*POSITION_COLUMNS)


def is_delete() -> Column:
    """Check whether a change is a delete operation."""
    return F.expr("op = 'd'")


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def is_one_of(column_name: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for strings that need no SQL escaping.

    This takes one JVM call, whereas ``isin`` takes several per value. Streaming jobs rebuild it every micro-batch.
    """
    in_list = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"{column_name} IN ({in_list})" if in_list else "false")


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_or_zero(value: Column | str) -> Column:
    """Sum over a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    first_case, *remaining_cases = cases
    result = F.when(*first_case)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def case_by_source_table(branches: Mapping[str, Column]) -> Column:
    """Select the expression mapped to the row's ``source_table``, or null if there is none."""
    table = F.col("source_table")
    return first_match((table == name, value) for name, value in branches.items())


def long_array(values: Iterable[float]) -> Column:
    """Build a constant bigint array, sending all values to the JVM in a single call."""
    return F.from_json(
        F.lit(str([min(int(value), 2**63 - 1) for value in values])), "array<bigint>"
    )


def count_at_most(sorted_array: Column, value: Column | str) -> Column:
    """Count the elements <= ``value`` in an ascending array using binary search. Return 0 for a null value."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, candidate - 1) <= as_column(value), candidate
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )
