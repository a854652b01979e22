"""Parsing of the text columns of the extracts, with checks that fail a job on bad text.

Each parser comes as a validity test (used by the parse report) and a strict parse (used
by the conform steps). The strict parse raises through ``raise_error`` inside the plan, so a
bad row stops the job whether or not ANSI mode is on, and nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Register timestamps: ISO text with an optional millisecond part and a trailing Z.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$"

# Booked trade dates: month-day-two-digit-year, zero padding optional.
MDY_PATTERN = r"^\d{1,2}-\d{1,2}-\d{2}$"
MDY_FORMAT = "M-d-yy"

# Two-digit years from this value up belong to the 1900s (70-99), the rest to the 2000s.
CENTURY_PIVOT = 70

INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def blank(c: Column) -> Column:
    """NULL or empty text."""
    return c.isNull() | (c == F.lit(""))


def fail_if(bad: Column, value: Column, message: str) -> Column:
    """``value``, or stop the job with ``message`` on a row where ``bad`` holds."""
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)


def try_iso_timestamp(c: Column) -> Column:
    ok = c.rlike(ISO_PATTERN)
    return F.when(ok, F.rtrim(c, F.lit("Z")).try_cast("timestamp_ntz"))


def iso_ok(c: Column) -> Column:
    return F.coalesce(try_iso_timestamp(c).isNotNull(), F.lit(False))


def iso_timestamp(c: Column, name: str) -> Column:
    """Zoneless timestamp of ISO text; NULL or '' gives NULL, other unparseable text fails."""
    return fail_if(
        ~blank(c) & ~iso_ok(c),
        F.when(~blank(c), try_iso_timestamp(c)),
        f"unparseable ISO timestamp in {name}",
    )


def try_mdy_date(c: Column) -> Column:
    """Date of 'M-D-YY' text (70-99 are the 1900s), NULL when it is not a real date."""
    parsed = F.when(c.rlike(MDY_PATTERN), F.try_to_timestamp(c, F.lit(MDY_FORMAT)).cast("date"))
    yy = F.year(parsed) % 100
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    return F.make_date(year, F.month(parsed), F.dayofmonth(parsed))


def mdy_ok(c: Column) -> Column:
    return F.coalesce(try_mdy_date(c).isNotNull(), F.lit(False))


def mdy_timestamp(c: Column, name: str) -> Column:
    """Midnight of an 'M-D-YY' trade date; NULL, '' or a non-date fails the job."""
    return fail_if(~mdy_ok(c), try_mdy_date(c).cast("timestamp_ntz"), f"unparseable date in {name}")


def integer_ok(c: Column) -> Column:
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def decimal_ok(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN) & c.try_cast("double").isNotNull(), F.lit(False))


def strict_int(c: Column, name: str) -> Column:
    return fail_if(~integer_ok(c), F.trim(c).try_cast("int"), f"not an integer in {name}")


def strict_double(c: Column, name: str, allow_null: bool = False) -> Column:
    bad = ~decimal_ok(c)
    if allow_null:
        bad = bad & c.isNotNull()
    return fail_if(bad, F.trim(c).try_cast("double"), f"not a decimal number in {name}")
