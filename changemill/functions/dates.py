"""Date and time helpers. All use UTC regardless of the session time zone and return null on invalid input."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from changemill.functions.columns import as_column, integer_divide

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_DATE_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = (
    _DATE_PREFIX_PATTERN + r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def midnight_ms(day: date) -> int:
    """Return the start of a day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def from_epoch_ms(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.timestamp_micros(F.try_multiply(epoch_ms, F.lit(1000)))


def floor_ms(epoch_ms: Column | str, interval_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_ms``."""
    return F.try_subtract(epoch_ms, F.pmod(epoch_ms, interval_ms))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    in_range = as_column(epoch_ms).between(
        midnight_ms(date.min), midnight_ms(date.max) + DAY_MS - 1
    )
    return F.when(
        in_range,
        F.date_from_unix_date(integer_divide(floor_ms(epoch_ms, DAY_MS), DAY_MS)),
    )


def written_date(text: Column | str) -> Column:
    """Parse the date at the start of a string, ignoring any time and UTC offset."""
    return F.regexp_substr(text, F.lit(_DATE_PREFIX_PATTERN)).try_cast("date")


def instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp. Seconds and a UTC offset are required."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))
