"""UTC timestamp, date and week helpers, independent of the Spark session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Accepted client timestamps: ISO 8601 with a UTC offset, in the years 1900 to 2999.
CLIENT_TIME_PATTERN = (
    r"\A(19|2[0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
    r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(value: datetime | date) -> int:
    """Return microseconds since the Unix epoch. Dates are treated as midnight, and naive values as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return to_micros(value - EPOCH)


def timestamp_literal(value: datetime | date) -> Column:
    """Build a timestamp literal, interpreting ``value`` as in ``epoch_micros``."""
    return from_micros(epoch_micros(value))


def from_micros(micros: int | None) -> Column:
    """Build a timestamp literal from microseconds since the Unix epoch. None becomes null."""
    return timestamp_micros(lit(micros).cast("bigint"))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Adding an interval instead would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole milliseconds, rounded toward negative infinity."""
    elapsed = unix_micros(end) - unix_micros(start)
    return unix_millis(timestamp_micros(elapsed))


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def log_date() -> Column:
    """Return the UTC date on which a record was logged, aliased as ``log_date``."""
    return utc_date("record_ts").alias("log_date")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def parse_client_time(text: Column) -> Column:
    """Parse a client timestamp, returning null if it is malformed, has no time zone or is an invalid date."""
    return when(text.rlike(CLIENT_TIME_PATTERN), text.try_cast("timestamp"))
