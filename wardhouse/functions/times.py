"""ISO 8601 parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_NAIVE_TIMESTAMP_PATTERN = (
    r"^\d{4}(?:-\d\d(?:-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)?)?\z"
)
_MIN_TIMESTAMP = "0001-01-01T00:00:00"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null if it is invalid.

    A year, month or date resolves to the start of that period. Times without an offset are UTC.
    """
    # A plain cast would use the session time zone and assign today's date to time-only values,
    # so normalize the string first. Most values are already complete and are detected without a regex.
    has_offset = (F.instr(text, ":") == 14) & (
        text.endswith("Z") | text.contains("+") | (F.locate("-", text, 17) > 0)
    )
    has_seconds = F.locate(":", text, 15) == 17
    has_invalid_year = (F.instr(text, "-") > 5) | (text < "0001")
    padded_utc = F.concat(F.overlay(F.lit(_MIN_TIMESTAMP), text, 1), F.lit("Z"))
    normalized = (
        F.when(has_invalid_year, None)
        .when(has_offset & has_seconds, text)
        .when(has_offset, F.overlay(text, F.lit(":00"), 17, 0))
        .when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), padded_utc)
    )
    return normalized.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse the date part of a valid ISO 8601 string without applying its UTC offset."""
    return F.when(parse_instant(text).isNotNull(), text.substr(1, 10).try_cast("date"))


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_microseconds(duration))


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the unrounded time from ``start`` to ``end``, in multiples of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_microseconds(unit)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "month")
