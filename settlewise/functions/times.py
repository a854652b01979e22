"""Time arithmetic on zoneless timestamps, in whole microseconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
OPEN_MICROS = 9 * 3_600_000_000     # business hours open at 09:00
CLOSE_MICROS = 18 * 3_600_000_000   # and close at 18:00
BUSINESS_SPAN_MICROS = CLOSE_MICROS - OPEN_MICROS


def as_timestamp(value) -> dt.datetime:
    """Parse an as-of value given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_lit(value) -> Column:
    """A zoneless timestamp literal."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def add_micros(ts: Column, micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros.cast("long"), ts)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's date, still zoneless."""
    return ts.cast("date").cast("timestamp_ntz")


def business_time(ts: Column, u: Column) -> Column:
    """Keep the date of ``ts`` and set its time uniformly in [09:00, 18:00)."""
    offset = F.lit(OPEN_MICROS) + F.floor(u * F.lit(BUSINESS_SPAN_MICROS))
    return add_micros(day_start(ts), offset)


def window_instant(ts: Column, min_days: int, max_days: int, u: Column) -> Column:
    """Instant uniform in [ts + min_days, ts + max_days) days; exactly ts + min_days when equal."""
    span = (max_days - min_days) * MICROS_PER_DAY
    return add_micros(ts, F.lit(min_days * MICROS_PER_DAY) + F.floor(u * F.lit(span)))


def update_instant(origin: Column, as_of, safe_days: int, u1: Column, u2: Column, u3: Column) -> Column:
    """Last-update instant after ``origin``, pulled towards the recent year when stale.

    First t is uniform between origin and as_of. When as_of - t is more than ``safe_days``
    whole days, with probability 1/2 t is redrawn uniformly in the ``safe_days`` days before
    as_of.
    """
    end = ts_lit(as_of)
    first = add_micros(origin, F.floor(u1 * micros_between(origin, end)))
    whole_days = F.floor(micros_between(first, end) / F.lit(MICROS_PER_DAY))
    recent_start = add_micros(end, F.lit(-safe_days * MICROS_PER_DAY))
    redrawn = add_micros(recent_start, F.floor(u3 * F.lit(safe_days * MICROS_PER_DAY)))
    return F.when((whole_days > safe_days) & (u2 > F.lit(0.5)), redrawn).otherwise(first)


def days_until(ts: Column, as_of) -> Column:
    """Calendar dates from as_of's date to ts's date (negative when ts is earlier)."""
    return F.datediff(ts.cast("date"), F.lit(as_date(as_of)))
