"""Calendars, day spines and uniform weekday draws.

A uniform weekday draw needs no calendar table or join: weekdays are numbered by a closed
formula (five per week counted from a Monday), an index is drawn between the numbers of
the first and last weekday of the range, and turned back into a date by the inverse
formula. The draw is one projection inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.functions.times import as_date

# A Monday from which weekdays are numbered.
EPOCH_MONDAY = dt.date(1970, 1, 5)


def months_before(d: dt.date, months: int) -> dt.date:
    """The same day ``months`` calendar months earlier, clamped to month end."""
    total = d.year * 12 + (d.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    for day in (d.day, 31, 30, 29, 28):
        try:
            return dt.date(year, month, min(d.day, day))
        except ValueError:
            continue
    raise ValueError(d)


def weekday_number(d: dt.date) -> int:
    """Index of a weekday counted from EPOCH_MONDAY, five per week."""
    days = (d - EPOCH_MONDAY).days
    return 5 * (days // 7) + min(days % 7, 5)


def weekday_bounds(start: dt.date, end: dt.date) -> tuple[int, int]:
    """Numbers of the first and last Monday-Friday dates in [start, end]; empty when lo > hi."""
    while start.weekday() >= 5:
        start += dt.timedelta(days=1)
    while end.weekday() >= 5:
        end -= dt.timedelta(days=1)
    return weekday_number(start), weekday_number(end)


def weekday_from_number(n: Column) -> Column:
    """Date of weekday number ``n`` (inverse of :func:`weekday_number`)."""
    days = F.floor(n / 5) * 7 + F.pmod(n, F.lit(5))
    return F.date_add(F.lit(EPOCH_MONDAY), days.cast("int"))


def draw_weekday(start: dt.date, end: dt.date, u: Column) -> Column:
    """A Monday-Friday date drawn uniformly from [start, end] by the uniform ``u``."""
    lo, hi = weekday_bounds(start, end)
    if lo > hi:
        return F.lit(None).cast("date")
    return weekday_from_number(F.lit(lo) + F.floor(u * F.lit(hi - lo + 1)))


def business_calendar_range(as_of, months: int = 60) -> tuple[dt.date, dt.date]:
    end = as_date(as_of)
    return months_before(end, months), end


def business_calendar(spark: SparkSession, as_of, months: int = 60) -> DataFrame:
    """Monday-Friday dates from ``as_of`` minus ``months`` months to ``as_of``, both included."""
    start, end = business_calendar_range(as_of, months)
    days = spark.range(0, (end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("business_day"))
    return days.filter(F.weekday("business_day") < 5)


def day_spine(spark: SparkSession, start, days_ahead: int = 60) -> DataFrame:
    """Every date from ``start`` to ``start + days_ahead``: (day_index, day), weekends included."""
    s = as_date(start)
    return spark.range(0, days_ahead + 1).select(
        F.col("id").cast("int").alias("day_index"), F.date_add(F.lit(s), F.col("id").cast("int")).alias("day")
    )
