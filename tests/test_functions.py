from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from changemill.functions.dates import instant, utc_date, written_date
from changemill.functions.money import rounded_ratio, total
from changemill.functions.text import tidy
from tests.builders import frame
from tests.comparison import assert_same_rows


def assert_maps(spark, column_func, data_type, cases):
    df = frame(spark, f"value {data_type}", [(value,) for value in cases])
    assert_same_rows(df.select("value", column_func("value")), cases.items())


@pytest.fixture
def far_east(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


def test_written_date_ignores_utc_offset_and_returns_null_for_invalid_input(spark):
    cases = {
        "2025-03-01T23:30:00-05:00": date(2025, 3, 1),
        "2024-02-29 and so on": date(2024, 2, 29),
    }
    invalid_values = ["2025-02-30", "2025-3-1", " 2025-03-01", "2025", "", None]
    assert_maps(spark, written_date, "string", cases | dict.fromkeys(invalid_values))


def test_instant_requires_and_applies_utc_offset(far_east):
    cases = {
        "2025-03-01T23:30:00-05:00": datetime(2025, 3, 2, 4, 30, tzinfo=UTC),
        "2025-03-01T10:00:00.25Z": datetime(2025, 3, 1, 10, 0, 0, 250_000, tzinfo=UTC),
    }
    invalid_values = [
        "2025-03-01T10:00:00",
        "2025-03-01T25:00:00Z",
        "2025-03-01T10:00:00Z\n",
        None,
    ]
    assert_maps(far_east, instant, "string", cases | dict.fromkeys(invalid_values))


def test_utc_date_rounds_down_and_returns_null_when_out_of_range(far_east):
    cases = {-1: date(1969, 12, 31), 0: date(1970, 1, 1), 86_399_999: date(1970, 1, 1)}
    assert_maps(
        far_east, utc_date, "bigint", cases | dict.fromkeys([2**63 - 1, -(2**63), None])
    )


def test_tidy_only_trims_spaces_and_lowercases_ascii(spark):
    assert_maps(spark, tidy, "string", {"  PAID ": "paid", "\tÄB": "\tÄb", None: None})


def test_total_is_exact(spark):
    assert (
        frame(spark, "amount double", [(0.1,)] * 3).agg(total("amount")).first()[0]
        == 0.3
    )


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("2.01", 2, 1.01),
        ("-2.01", 2, -1.01),
        ("4999999999999.99", 10**15, 0.0),
        ("1.00", 0, None),
    ]
    df = frame(
        spark,
        "top decimal(28, 2), bottom bigint",
        [(Decimal(numerator), denominator) for numerator, denominator, _ in cases],
    )
    assert [
        ratio for (ratio,) in df.select(rounded_ratio("top", "bottom", 2)).collect()
    ] == [x[2] for x in cases]
