"""Settlement reports over the served allocations: netting, weekend dates and open notional."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.operators.lookups import left_lookup


def notional() -> Column:
    return F.col("price") * F.col("amount")


def with_netting_reason(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each different allocation with side, currency and notional, and the ``reason`` why it can't be netted (else NULL)."""
    terms = blocks.filter("block_trade_id IS NOT NULL").select("block_trade_id", F.struct("buy_or_sell", "currency").alias("terms")).distinct()
    terms = terms.groupBy("block_trade_id").agg(F.count("*").alias("versions"), F.min("terms").alias("terms"))
    joined = left_lookup(allocations.distinct(), terms, "block_trade_id", "block_trade_id")
    joined = joined.select(*allocations.columns, "versions", F.col("terms.buy_or_sell").alias("buy_or_sell"),
                           F.col("terms.currency").alias("currency"), notional().alias("notional"))
    reason = (F.when(F.col("versions").isNull(), "no block").when(F.col("versions") > 1, "block versions disagree")
              .when(F.col("buy_or_sell").isNull() | ~F.col("buy_or_sell").isin("B", "S"), "no side").when(F.col("currency").isNull(), "no currency")
              .when(F.col("notional").isNull(), "no amount").when(F.col("allocation_lei").isNull() | (F.col("allocation_lei") == ""), "no counterparty"))
    return joined.withColumn("reason", reason).drop("versions")


def net(allocations: DataFrame) -> DataFrame:
    """One amount per counterparty, settlement day and currency, from allocations that can be netted."""
    side = lambda s: F.sum(F.when(F.col("buy_or_sell") == s, F.col("notional")).otherwise(0.0))
    sums = allocations.groupBy("allocation_lei", F.col("settlement_date").cast("date").alias("settlement_day"), "currency").agg(
        F.count("*").alias("allocations"), side("B").alias("bought"), side("S").alias("sold"))
    return sums.withColumn("net", F.col("bought") - F.col("sold"))


def weekend_settlements(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Allocations and notional due on Saturdays and Sundays, per date and trading desk of their block.

    Allocations are summed per block and date first, so a block with very many is a few rows.
    """
    due = allocations.filter(F.dayofweek("settlement_date").isin(1, 7)).groupBy(
        "block_trade_id", F.col("settlement_date").cast("date").alias("settlement_day")).agg(
        F.count("*").alias("n"), F.sum(notional()).alias("notional"))
    desks = blocks.select("block_trade_id", "trading_desk").distinct()
    return due.join(desks, "block_trade_id", "left").groupBy("settlement_day", "trading_desk").agg(
        F.sum("n").alias("allocations"), F.sum("notional").alias("notional"))


def peak_open(allocations: DataFrame) -> DataFrame:
    """The largest notional each counterparty has open at one time, from when, and over how many allocations.

    An allocation opens at its trade time and closes at settlement. Changes are added up day by
    day: within a day in order of time, and across days from daily totals. So the trades of one
    very busy counterparty are spread over as many tasks as it has days.
    """
    cents = F.coalesce(F.round(notional(), 2), F.lit(0.0)).cast("decimal(38,2)")
    ever = allocations.distinct().filter("allocation_lei <> '' AND settlement_date > allocation_tradedatetime")
    change = lambda at, sign: F.struct(F.col(at).alias("at"), (cents * sign).cast("decimal(38,2)").alias("notional"), F.lit(sign).alias("open"))
    changes = ever.select("allocation_lei", F.explode(F.array(change("allocation_tradedatetime", 1), change("settlement_date", -1))).alias("c")).select(
        "allocation_lei", "c.*").groupBy("allocation_lei", "at").agg(F.sum("notional").cast("decimal(38,2)").alias("notional"), F.sum("open").alias("open"))
    changes = changes.withColumn("day", F.col("at").cast("date"))
    earlier = Window.partitionBy("allocation_lei").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = changes.groupBy("allocation_lei", "day").agg(F.sum("notional").alias("notional"), F.sum("open").alias("open")).select(
        "allocation_lei", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("notional", "open")])
    so_far = Window.partitionBy("allocation_lei", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.select("allocation_lei", "day", "at", *[F.sum(c).over(so_far).alias(c) for c in ("notional", "open")])
    level = running.join(totals, ["allocation_lei", "day"]).select(
        "allocation_lei", "at", (F.col("notional") + F.col("notional_before")).alias("notional"), (F.col("open") + F.col("open_before")).alias("open"))
    # Of equal peaks the earliest: the one with the longest time to a far date.
    peak = level.filter("open > 0").groupBy("allocation_lei").agg(F.max(F.struct(
        "notional", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("early"), "at", "open")).alias("p"))
    return peak.select("allocation_lei", F.col("p.notional").cast("double").alias("peak_notional"), F.col("p.at").alias("peak_from"),
                       F.col("p.open").alias("open_allocations"))
