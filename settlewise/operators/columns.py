"""Drawn columns: registration dates, business-hours times, ids, measures and labels.

Every draw is a keyed uniform (see ``functions.draws``) of the row key, so a column is a
pure projection: no shuffle, stable under retries, and reproduced by a rerun with the
same seed. Each call site passes its own ``tag`` so columns are drawn independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.functions.draws import rnd, uniform
from settlewise.functions.ids import SYSTEM_ID_PREFIXES, scrambled
from settlewise.functions.times import as_date, business_time, update_instant, window_instant
from settlewise.operators.calendars import business_calendar_range, draw_weekday, months_before
from settlewise.operators.numbering import number_rows

# Pass threshold of the day-of-month gate: a drawn percentage below this plus the day passes.
GATE_BASE = 70


def business_day(seed: int, tag: str, key, as_of, months: int = 60) -> Column:
    """A weekday drawn uniformly from the ``months`` months up to ``as_of``."""
    start, end = business_calendar_range(as_of, months)
    return draw_weekday(start, end, uniform(seed, tag, key))


def next_year_business_day(seed: int, tag: str, key, as_of, months: int = 12) -> Column:
    """A weekday drawn uniformly from as_of to as_of plus ``months`` months."""
    start = as_date(as_of)
    end = months_before(start, -months)
    return draw_weekday(start, end, uniform(seed, tag, key))


def business_time_of(ts: Column, seed: int, tag: str, key) -> Column:
    """``ts``'s date with a time drawn uniformly in [09:00, 18:00)."""
    return business_time(ts, uniform(seed, tag, key))


def window_day(ts: Column, min_days: int, max_days: int, seed: int, tag: str, key) -> Column:
    """An instant drawn uniformly between ts + min_days and ts + max_days days."""
    return window_instant(ts, min_days, max_days, uniform(seed, tag, key))


def update_day(origin: Column, as_of, seed: int, tag: str, key, safe_days: int = 365) -> Column:
    """A last-update instant after ``origin``, stale ones half redrawn into the recent year."""
    return update_instant(
        origin, as_of, safe_days,
        uniform(seed, f"{tag}:t", key), uniform(seed, f"{tag}:coin", key), uniform(seed, f"{tag}:recent", key),
    )


def with_system_ids(df: DataFrame, seed: int, key: Column, odd: bool = False) -> DataFrame:
    """Add the five system ids: prefix plus 12 upper-case hex digits each, never twice the same.

    Rows are numbered by ``key`` and the numbers scrambled one to one. Two tables whose ids must
    differ take even and ``odd`` numbers.
    """
    numbered = number_rows(df.withColumn("__key", key), ["__key"], name="__number")
    number = F.col("__number") * 2 + int(odd)
    return numbered.withColumns({
        col: F.concat(F.lit(prefix), scrambled(number, seed, f"sysid:{col}")) for col, prefix in SYSTEM_ID_PREFIXES.items()
    }).drop("__key", "__number")


def repeated_ids(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, rows) for every non-NULL value occurring more than once.

    All columns are checked in one aggregation over stacked (column, value) pairs.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("s")).select("s.*").filter(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def require_unique(df: DataFrame, cols: list[str], what: str) -> None:
    """Fail with an error naming the first repeated value of any of ``cols``."""
    first = repeated_ids(df, cols).limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"repeated {what} {r['value']!r} in {r['column_name']} ({r['rows']} rows)")


def trade_measures_block(seed: int, key) -> dict[str, Column]:
    """Block amount rnd(1000u), price rnd(10^7 u)/10^4 and value amount x price."""
    amount = rnd(F.lit(1000.0) * uniform(seed, "block:amount", key))
    price = rnd(F.lit(1e7) * uniform(seed, "block:price", key)) / F.lit(1e4)
    return {"amount": amount.cast("double"), "price": price.cast("double"), "value": (amount * price).cast("double")}


def trade_measures_allocation(seed: int, key) -> dict[str, Column]:
    """Allocation amount rnd(10^5 u)/100 and price rnd(10^9 u)/10^4."""
    amount = rnd(F.lit(1e5) * uniform(seed, "alloc:amount", key)) / F.lit(100.0)
    price = rnd(F.lit(1e9) * uniform(seed, "alloc:price", key)) / F.lit(1e4)
    return {"amount": amount.cast("double"), "price": price.cast("double")}


def trade_labels(seed: int, key, asset_class: Column, base_product: Column, sub_product: Column) -> dict[str, Column]:
    """Side (B when rnd(100u) < 50), underlying 'Asset <rnd(100u)>', upi, type and location."""
    side = F.when(rnd(F.lit(100.0) * uniform(seed, "label:side", key)) < 50, F.lit("B")).otherwise(F.lit("S"))
    asset = F.concat(F.lit("Asset "), rnd(F.lit(100.0) * uniform(seed, "label:asset", key)).cast("long").cast("string"))
    return {
        "buy_or_sell": side,
        "underlying_asset": asset,
        "upi": F.concat(asset_class, base_product, sub_product),
        "trade_type": F.lit("Block"),
        "transaction_location": F.lit("custom"),
    }


def confirmation(ts: Column, seed: int, key) -> dict[str, Column]:
    """Confirmation number rnd(10^7 u) and a business-hours time 1 to 5 days after ``ts``."""
    number = rnd(F.lit(1e7) * uniform(seed, "confirm:number", key)).cast("int")
    when = business_time_of(window_day(ts, 1, 5, seed, "confirm:day", key), seed, "confirm:time", key)
    return {"settlement_confirm_number": number, "settlement_confirm_date": when}


def gate_passes(ts: Column, seed: int, tag: str, key) -> Column:
    """Day-of-month gate: rnd(100u) < 70 + day of month; pass rate min(1, (69.5 + d) / 100)."""
    return rnd(F.lit(100.0) * uniform(seed, tag, key)) < (F.lit(GATE_BASE) + F.dayofmonth(ts))
