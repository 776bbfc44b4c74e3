"""Wall-clock time arithmetic that never consults the session time zone.

Stored times are ``TIMESTAMP_NTZ``. Spark's ``timestampdiff``, ``date_trunc``,
``date_format`` and ``unix_*`` functions cast such values to a zoned
``TIMESTAMP`` first, so a session in a daylight-saving zone would move 02:30
on a spring-forward day. Subtracting two NTZ values, adding a day-time
interval to one, extracting a field and casting one to a date are zone-free;
everything here is built from those.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_MILLI_HOUR_MICROS = 1_800_000
MILLI_HOUR_MICROS = 3_600_000


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A wall-clock literal. ``lit(datetime)`` would be a zoned timestamp."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def parse_wall_clock(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """Normalise a user-supplied time parameter to a naive ``datetime``."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(value)


def parse_day(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def epoch() -> Column:
    """1970-01-01 00:00:00 as a wall-clock literal."""
    return ntz("1970-01-01 00:00:00")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as decimal(20,6)."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return (seconds_between(start, end) * F.lit(1_000_000)).cast("bigint")


def epoch_seconds(t: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time."""
    return F.floor(seconds_between(epoch(), t)).cast("bigint")


def epoch_micros(t: Column) -> Column:
    return micros_between(epoch(), t)


def cut_to_seconds(t: Column) -> Column:
    """Drop the fraction of a second."""
    frac = F.extract(F.lit("SECOND"), t) % F.lit(1)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), frac)


def add_days(t: Column, days: Column | int) -> Column:
    """``t`` plus a whole number of 24-hour days (negative allowed)."""
    d = days if isinstance(days, Column) else F.lit(days)
    return t + F.make_dt_interval(d.cast("int"))


def add_hours(t: Column, hours: Column | float) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), h * F.lit(3600))


def milli_hours(start: Column, end: Column) -> Column:
    """Thousandths of an hour from ``start`` to ``end``, rounded half up, never negative.

    ``floor((micros + 1_800_000) / 3_600_000)`` in integer arithmetic: the
    dividend and divisor are integers far below 2**53, so the double quotient
    is exact enough that ``floor`` never rounds across an integer.
    """
    m = micros_between(start, end)
    return F.greatest(
        F.lit(0).cast("bigint"),
        F.floor((m + F.lit(HALF_MILLI_HOUR_MICROS)) / F.lit(MILLI_HOUR_MICROS)).cast("bigint"),
    )


def add_milli_hours(hours: Column, milli: Column) -> Column:
    """Add thousandths of an hour to logged hours; null hours stay null."""
    return (F.round(hours * F.lit(1000)) + milli) / F.lit(1000.0)


def day_start(t: Column) -> Column:
    """Midnight of the calendar day of a wall-clock time."""
    return t.cast("date").cast("timestamp_ntz")


def event_time(t: Column) -> Column:
    """A zoned TIMESTAMP whose UTC instant spells the same wall-clock digits.

    Watermarks need a zoned timestamp; built this way the value is
    independent of the session time zone.
    """
    return F.timestamp_micros(epoch_micros(t))


def date_label(d: Column) -> Column:
    """``MM/dd/yyyy`` of a date, without going through a zoned timestamp."""
    return F.concat_ws(
        "/",
        F.lpad(F.month(d).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )
