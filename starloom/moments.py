"""Date and time helpers for job parameters. All values are in UTC, regardless of the system time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

TimeLike = str | date | datetime


def to_datetime(timestamp: TimeLike) -> datetime:
    """Convert a date, datetime or ISO 8601 string to a naive UTC datetime."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if not isinstance(timestamp, datetime):
        return datetime.combine(timestamp, time())
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def current_hour() -> datetime:
    """Return the current time truncated to the hour."""
    return to_datetime(datetime.now(UTC)).replace(minute=0, second=0, microsecond=0)


def to_millis(timestamp: TimeLike) -> int:
    """Convert a timestamp to epoch milliseconds."""
    return (to_datetime(timestamp) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def time_literal(timestamp: TimeLike) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` literal."""
    return lit(to_datetime(timestamp).isoformat()).cast("timestamp_ntz")


def add_months(timestamp: TimeLike, months: int) -> datetime:
    """Add ``months`` to ``timestamp`` and truncate to the start of the month."""
    start = to_datetime(timestamp)
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return datetime(year, month + 1, 1)


def fill_template(template: str, timestamp: TimeLike) -> str:
    """Fill ``{year}``, ``{month}``, ``{day}``, ``{hour}`` and ``{date}`` with a timestamp's zero-padded parts."""
    dt = to_datetime(timestamp)
    parts = {"month": f"{dt.month:02}", "day": f"{dt.day:02}", "hour": f"{dt.hour:02}"}
    return template.format(year=f"{dt.year:04}", date=dt.date().isoformat(), **parts)
