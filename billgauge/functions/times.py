"""Strict timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATETIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_UTC_PATTERN = rf"\A(?!0000){_DATETIME_PATTERN}Z\z"
_RFC_3339_PATTERN = (
    rf"\A{_DATETIME_PATTERN}(?:\.[0-9]+)?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ssZ`` timestamp, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_UTC_PATTERN), text.try_cast("timestamp"))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with any offset, truncated to microseconds. Null if invalid."""
    return F.when(text.rlike(_RFC_3339_PATTERN), text.try_cast("timestamp"))


def format_rfc3339(timestamp: datetime) -> str:
    """Format a datetime as an RFC 3339 string in UTC."""
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def floor_micros(micros: Column, step: int) -> Column:
    """Round ``micros`` down to a multiple of ``step``, including negative (pre-epoch) values."""
    return micros - F.pmod(micros, F.lit(step))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_micros(floor_micros(F.unix_micros(timestamp), MICROS_PER_HOUR))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (floor_micros(F.unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_DAY).cast(
            "int"
        )
    )


def week_number(timestamp: Column) -> Column:
    """Return the number of whole weeks since the Unix epoch."""
    return F.floor(
        F.unix_seconds(timestamp) / (7 * MICROS_PER_DAY // MICROS_PER_SECOND)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)
