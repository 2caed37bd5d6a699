"""UTC timestamp conversions and calendar fields.

Timestamps are ``timestamp_ntz``. This module avoids Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
because they convert through the session time zone and shift values that fall in a daylight-saving gap.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    dayname,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    pmod,
    substring_index,
    timestamp_add,
    unix_micros,
    weekday,
    weekofyear,
    when,
    year,
)

from starloom.functions import ColumnOrName, as_column
from starloom.functions.numbers import floor_div, floor_to

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Epoch milliseconds for the start of year 1 and the end of year 9999, both inclusive.
FIRST_CALENDAR_MS = -62_135_596_800_000
LAST_CALENDAR_MS = 253_402_300_799_999

_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000
_OFFSET = r"[+-][0-9]{2}(:?[0-9]{2})?"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_ISO_INSTANT = rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_TIME_OF_DAY}(Z|{_OFFSET})\z"


class WeekdayFormat(Enum):
    """Day-of-week formats used by time dimensions."""

    MONDAY_ZERO = "mon0"
    SUNDAY_ZERO = "sun0"
    NAME = "name"

    def of(self, time: ColumnOrName) -> Column:
        """Return the weekday of a timestamp or date in this format."""
        if self is WeekdayFormat.MONDAY_ZERO:
            return weekday(time)
        if self is WeekdayFormat.SUNDAY_ZERO:
            return dayofweek(time) - 1
        return dayname(time)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC timestamp; return null if out of range."""
    millis = as_column(millis)
    valid_millis = when(millis.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), millis)
    return timestamp_add("MILLISECOND", valid_millis, _epoch())


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    seconds = (as_column(time) - _epoch()).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("bigint")


def floor_time(time: ColumnOrName, period_ms: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return from_epoch_micros(floor_to(epoch_micros(time), period_ms * 1000))


def utc_date(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def utc_hour(millis: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(floor_div(millis, HOUR_MS), lit(24)).cast("int")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def calendar_parts(time: ColumnOrName) -> list[Column]:
    """Return columns for the hour, day of month, ISO 8601 week, month and calendar year."""
    return [
        hour(time).alias("hour"),
        dayofmonth(time).alias("day"),
        weekofyear(time).alias("week"),
        month(time).alias("month"),
        year(time).alias("year"),
    ]


def format_seconds(time: ColumnOrName) -> Column:
    """Format a timestamp like ``2018-11-01 21:05:09``, dropping fractional seconds."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string with date, time and zone as an instant; return null for any other string."""
    text = as_column(text)
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a date or datetime as UTC, allowing a space or ``T``, fractional seconds and optional ``Z`` or offset."""
    text = as_column(text)
    utc_timestamp = from_epoch_micros(unix_micros(text.try_cast("timestamp")))
    return when(text.rlike(rf"{_TIME_OF_DAY}{_OFFSET}\z"), utc_timestamp).otherwise(
        text.try_cast("timestamp_ntz")
    )
