"""Billing period names (``START-END``, both ``yyyyMMddHHmmss`` in UTC) and report keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_SUFFIX = ".csv"
_PERIOD_PATTERN = r"\A(?!0000)[0-9]{14}-(?!0000)[0-9]{14}\z"
_REPORT_KEY_PATTERN = r"\A[0-9]{14}-[0-9]{14}\.csv\z"


def _parse_compact_timestamp(digits: Column) -> Column:
    return F.try_to_timestamp(F.concat(digits, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))


def period_start(period: Column) -> Column:
    """Parse the start timestamp from a well-formed period name."""
    return _parse_compact_timestamp(period.substr(1, 14))


def period_end(period: Column) -> Column:
    """Parse the end timestamp from a well-formed period name."""
    return _parse_compact_timestamp(period.substr(16, 14))


def period_start_day(period: Column) -> Column:
    """Return the start date as ``yyyyMMdd``, which is non-decreasing in period name order."""
    return period.substr(1, 8)


def is_period(text: Column) -> Column:
    """Check whether a string is exactly two valid timestamps joined by a hyphen. Never null."""
    return (
        text.rlike(_PERIOD_PATTERN)
        & period_start(text).isNotNull()
        & period_end(text).isNotNull()
    )


def period_from_key(key: Column) -> Column:
    """Strip the ``.csv`` suffix from an object key, returning null if the suffix is missing."""
    return F.when(
        key.endswith(REPORT_SUFFIX), F.left(key, F.length(key) - len(REPORT_SUFFIX))
    )


def report_key(period: Column) -> Column:
    """Return the object key of a period's report."""
    return F.concat(period, F.lit(REPORT_SUFFIX))


def period_partition_value(report_file: Column) -> Column:
    """Return a path-safe partition value: the period, or a hash of a nonstandard file name."""
    period = report_file.substr(1, 29)
    return F.when(report_file.rlike(_REPORT_KEY_PATTERN), period).otherwise(
        F.sha2(report_file, 256)
    )


def period_label(start: Column, end: Column) -> Column:
    """Build a gauge's ``period`` label from the raw start and end, or null if either is null."""
    return F.concat(start, F.lit("-"), end)
