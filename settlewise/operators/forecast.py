"""How likely allocations stay unconfirmed, learned from those whose settlement is already due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.operators.lookups import left_lookup
from settlewise.operators.skew import salted_join

# Block attributes that narrow the comparison step by step: first where a trade came from, then its desk.
ATTRIBUTES = ("transaction_location", "trading_desk")
# A group's own share counts as much as the wider group's when it has this many allocations.
STRENGTH = 100.0


def _groups(attributes: tuple[str, ...]) -> list[Column]:
    """A key for each level: the first attribute, the first two and so on; NULL is a value."""
    return [F.to_json(F.struct("has_block", *attributes[:i + 1]), {"ignoreNullFields": "false"}).alias(f"level_{i}") for i in range(len(attributes))]


def forecast_unconfirmed(allocations: DataFrame, blocks: DataFrame, as_of: str, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """``allocation_id``, ``settlement_date`` and ``probability`` of each allocation that settles from ``as_of`` on.

    The probability is the share of unconfirmed allocations in its group among those due before,
    drawn towards the share of the wider group the fewer they are. If those due are all confirmed,
    all unconfirmed or none, every row gets the overall share. A block id booked in several
    versions counts with its least attributes. Confirmations of the returned rows are never read.
    """
    known = blocks.filter("block_trade_id IS NOT NULL").groupBy("block_trade_id").agg(
        F.min(F.struct(F.lit(True).alias("has_block"), *attributes)).alias("block"))
    due = F.coalesce(F.col("settlement_date").cast("date") < F.lit(as_of).cast("date"), F.lit(False))
    rows = left_lookup(allocations.select("block_trade_id", "allocation_id", "settlement_date", due.alias("due"),
                                          F.when(due, F.col("settlement_confirm_number").isNull().cast("int")).alias("open")),
                       known, "block_trade_id", "block_trade_id")
    rows = rows.select("allocation_id", "settlement_date", "due", "open", "block.*").select("allocation_id", "settlement_date", "due", "open", *_groups(attributes))
    levels = [f"level_{i}" for i in range(len(attributes))]
    counted = rows.filter("due").groupBy(*levels).agg(F.count("*").alias("n"), F.sum("open").alias("open"))
    overall = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all_n"), F.coalesce(F.sum("open"), F.lit(0)).alias("all_open")).select(
        ((F.col("all_open") + 0.5) / (F.col("all_n") + 1)).alias("overall"), ((F.col("all_open") > 0) & (F.col("all_open") < F.col("all_n"))).alias("mixed"))
    # One row: the overall share, and whether the groups can tell anything.
    result = rows.filter("NOT due").crossJoin(overall).withColumn("probability", F.col("overall"))
    for level in levels:
        share = counted.groupBy(level).agg(F.sum("n").alias("group_n"), F.sum("open").alias("group_open"))
        result = salted_join(result, share, level, "left")
        nearer = (F.col("group_open") + STRENGTH * F.col("probability")) / (F.col("group_n") + STRENGTH)
        result = result.withColumn("probability", F.when(F.col("mixed") & F.col("group_n").isNotNull(), nearer).otherwise(F.col("probability")))
        result = result.drop("group_n", "group_open")
    return result.select("allocation_id", "settlement_date", "probability")
