"""Time bucketing, date conversion and timestamp formatting. Durations are `timedelta`s."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned bucket of length `interval`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp` using only epoch arithmetic."""
    epoch_seconds = unix_seconds(timestamp)
    return date_from_unix_date(floor(epoch_seconds / DAY.total_seconds()).cast("int"))


def zone_or_utc(timezone_col: str) -> Column:
    """Return the time zone in `timezone_col`, falling back to UTC if it is null or invalid."""
    probe_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_valid = try_make_timestamp(*probe_parts, col(timezone_col)).isNotNull()
    return when(is_valid, col(timezone_col)).otherwise("UTC")


def local_date(timestamp: Column | str, timezone_col: str) -> Column:
    """Return the date of `timestamp` in the time zone given by `timezone_col`."""
    return utc_date(from_utc_timestamp(timestamp, col(timezone_col)))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO 8601 UTC with the fewest fractional digits (0, 3 or 6) that are lossless."""
    epoch_micros = unix_micros(timestamp)

    def format_with_fraction(fraction_pattern: str) -> Column:
        return date_format(timestamp, f"yyyy-MM-dd'T'HH:mm:ss{fraction_pattern}XXX")

    return (
        when(epoch_micros % 1_000_000 == 0, format_with_fraction(""))
        .when(epoch_micros % 1_000 == 0, format_with_fraction(".SSS"))
        .otherwise(format_with_fraction(".SSSSSS"))
    )
