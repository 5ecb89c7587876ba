"""Time expressions: event-time parsing, epoch arithmetic and partition values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, 'T' or blank, hours and minutes, optional seconds
# and fraction, optional zone ('Z' or an offset).
ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?$"
)
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_event_time(text: Column) -> Column:
    """Read an ISO-8601 date-time as a UTC instant; null when it does not parse.

    Text with 'Z' or an offset is that instant; text without a zone is read as
    UTC, whatever the session zone.  Null, empty, ``n/a``, bare dates and bare
    clock times give null, and nothing raises.
    """
    t = F.trim(text)
    with_zone = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME), with_zone.try_cast("timestamp"))


def elapsed_seconds(later: Column, earlier: Column) -> Column:
    """Difference of whole epoch seconds, each side truncated first, as a double."""
    return (F.unix_seconds(later) - F.unix_seconds(earlier)).cast("double")


def exact_seconds(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def partition_date(ts: Column) -> Column:
    """``yyyy-MM-dd`` of an instant in UTC, as text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd")


def partition_hour(ts: Column) -> Column:
    """Two-digit hour (00 to 23) of an instant in UTC, as text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "HH")


def hour_of(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def local_naive_to_utc(text: Column, offset_hours: int = -3) -> Column:
    """Read naive local ISO text (no zone) recorded at a fixed UTC offset.

    The feed's collection stamp is local time at UTC-3 without a zone; the
    result is that instant in UTC.
    """
    sign = "+" if offset_hours >= 0 else "-"
    zone = f"{sign}{abs(offset_hours):02d}:00"
    t = F.trim(text)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"),
        F.concat(t, F.lit(zone)).try_cast("timestamp"),
    )
