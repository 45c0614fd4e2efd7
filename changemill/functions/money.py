"""Exact monetary arithmetic. Amounts are doubles, cast to decimal so that sums do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from changemill.functions.columns import as_column, integer_divide


def to_money(amount: Column | str) -> Column:
    """Cast an amount to a decimal with two decimal places."""
    return as_column(amount).cast("decimal(18, 2)")


def line_amount() -> Column:
    """Compute the exact amount of an order line as quantity times unit price."""
    return F.col("quantity") * to_money("unit_price")


def total(amount: Column | str) -> Column:
    """Sum an amount over a group using decimal arithmetic and return a double."""
    return F.sum(as_column(amount).cast("decimal(28, 2)")).cast("double")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Divide two exact numbers, rounding half away from zero. Return null if the denominator is zero.

    Truncating the quotient to ``places + 1`` decimal places before rounding gives the exact result. Decimal division
    would cause double rounding, which could round up a value just below the midpoint.
    """
    scale = 10 ** (places + 1)
    denominator = as_column(denominator)
    truncated = integer_divide(
        as_column(numerator).cast("decimal(30, 2)") * scale,
        F.when(denominator != 0, denominator),
    )
    return F.round(truncated * (Decimal(1) / scale), places).cast("double")
