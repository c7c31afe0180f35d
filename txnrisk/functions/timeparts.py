"""UTC calendar arithmetic on timestamps.

All parts are computed from the instant's microseconds since the epoch, so the
results are UTC whatever the session time zone is, and no ``datediff`` date
boundary counting sneaks in: elapsed days are whole 24-hour periods.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Weekday names, Monday first, as weekday numbers 0 to 6 are named in reports.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since the epoch of an instant (NTZ values read as UTC)."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def unix_day(ts) -> Column:
    """Whole days since 1970-01-01 of the UTC date of an instant."""
    return F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(unix_day(ts))


def utc_hour(ts) -> Column:
    """Hour 0-23 of an instant in UTC."""
    return F.floor(F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts) -> Column:
    """Weekday of an instant in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(unix_day(ts) + F.lit(3), F.lit(7)).cast("int")


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts) -> Column:
    return F.month(utc_date(ts))


def utc_day_of_month(ts) -> Column:
    return F.dayofmonth(utc_date(ts))


def week_start(ts) -> Column:
    """Monday (UTC date) of the week holding an instant."""
    return F.date_from_unix_date(unix_day(ts) - utc_weekday(ts))


def elapsed_days(later, earlier) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later``, floored.

    Twelve hours before gives -1, not 0; 47 hours gives 1, not 2.
    """
    return F.floor((micros(later) - micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("int")


def plus_hours(ts, hours: int) -> Column:
    """An instant moved by a whole number of hours (no calendar or DST logic)."""
    return F.timestamp_micros(micros(ts) + F.lit(hours * MICROS_PER_HOUR))
