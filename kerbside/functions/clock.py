"""Time arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    weekday,
)

from kerbside.rules import LOCAL_ZONE

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timetable periods in local time, both bounds inclusive. All other times fall into OTHER_PERIOD.
PERIODS = {
    "AM peak": (timedelta(hours=6, minutes=30), timedelta(hours=8, minutes=30)),
    "AM off-peak": (timedelta(hours=8, minutes=31), timedelta(hours=16, minutes=59)),
    "PM peak": (timedelta(hours=17), timedelta(hours=19)),
}
OTHER_PERIOD = "PM off-peak"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return to_micros(
        dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    )


def timestamp_literal(dt: datetime) -> Column:
    return timestamp_micros(lit(epoch_micros(dt)).cast("long"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Adding an interval would follow the session time zone's DST changes."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def _rounded_minutes_sql(microseconds: str) -> str:
    micros_per_tenth = MINUTE // 10
    tenths = f"({microseconds} + if({microseconds} < 0, -1, 1) * {micros_per_tenth // 2}) div {micros_per_tenth}"
    return f"cast(cast({tenths} AS decimal(14,0)) * 0.1BD AS decimal(12,1))"


def rounded_minutes(microseconds: str) -> Column:
    """Convert microseconds to ``decimal(12,1)`` minutes, rounding half away from zero in integer arithmetic."""
    return expr(_rounded_minutes_sql(microseconds))


def minutes_between_sql(start: str, end: str) -> str:
    return _rounded_minutes_sql(f"unix_micros({end}) - unix_micros({start})")


def minutes_between(start: str, end: str) -> Column:
    """Return the signed, rounded difference in minutes between two SQL timestamp expressions."""
    return expr(minutes_between_sql(start, end))


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the epoch-aligned, fixed-width bucket that contains the timestamp."""
    return floor(unix_micros(timestamp) / width_micros)


def _local_micros(timestamp: Column | str, zone: str) -> Column:
    return unix_micros(from_utc_timestamp(timestamp, zone))


def to_local_timestamp(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    return timestamp_add(
        "MICROSECOND",
        _local_micros(timestamp, zone),
        expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
    )


def local_date(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return date_from_unix_date(floor(_local_micros(timestamp, zone) / DAY).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def local_hour(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return pmod(floor(_local_micros(timestamp, zone) / HOUR), lit(24)).cast("int")


def is_weekday(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return weekday(local_date(timestamp, zone)) < 5


def local_instant(
    date: Column | str, minutes: Column, zone: str = LOCAL_ZONE
) -> Column:
    """Convert a local ``date`` and wall-clock ``minutes`` from the start of that date to a UTC timestamp."""
    local_micros = unix_date(date).cast("long") * DAY + minutes.cast("long") * MINUTE
    return to_utc_timestamp(timestamp_micros(local_micros), zone)


def service_period(timestamp: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the timetable period. Bounds are published in whole minutes, so 08:30:30 matches none of ``PERIODS``."""
    time_of_day = f"pmod(unix_micros(from_utc_timestamp({timestamp}, '{zone}')), {DAY})"
    when_clauses = [
        f"WHEN {time_of_day} BETWEEN {to_micros(start)} AND {to_micros(end)} THEN '{name}'"
        for name, (start, end) in PERIODS.items()
    ]
    return expr(f"CASE {' '.join(when_clauses)} ELSE '{OTHER_PERIOD}' END")
