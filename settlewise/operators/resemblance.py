"""How closely one set of trades resembles another, attribute by attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pieces that the values of a number are cut into; each is added up by a task of its own.
PIECES = 200


def value_counts(booked: DataFrame, generated: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``value`` and how many rows of either side have it."""
    pair = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
    side = lambda df, b, g: df.select(F.explode(F.array(*map(pair, columns))).alias("v"), F.lit(b).alias("b"), F.lit(g).alias("g"))
    both = side(booked, 1, 0).unionByName(side(generated, 0, 1))
    return both.groupBy("v.column_name", "v.value").agg(F.sum("b").alias("booked"), F.sum("g").alias("generated"))


def share_gap(counts: DataFrame) -> DataFrame:
    """``counts`` with ``gap``: the share of booked rows minus that of generated ones; NULL if a side has no rows."""
    totals = counts.groupBy("column_name").agg(F.sum("rows_booked").alias("all_booked"), F.sum("rows_generated").alias("all_generated"))
    gap = F.try_divide(F.col("booked"), F.col("all_booked")) - F.try_divide(F.col("generated"), F.col("all_generated"))
    return counts.join(totals, "column_name").withColumn("gap", gap)


def running(counts: DataFrame) -> DataFrame:
    """``counts`` of numbers with ``booked`` and ``generated`` replaced by the rows with at most that value.

    Values are cut into pieces at approximate quantiles; sums run within a piece and start from the total of the earlier ones.
    """
    borders = counts.groupBy("column_name").agg(F.percentile_approx("value", [i / PIECES for i in range(1, PIECES)], 10_000).alias("borders"))
    cut = counts.join(borders, "column_name").withColumn("piece", F.size(F.filter("borders", lambda b: b < F.col("value")))).drop("borders")
    before = Window.partitionBy("column_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("column_name", "piece").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sides = ["booked", "generated"]
    pieces = cut.groupBy("column_name", "piece").agg(*[F.sum(c).alias(c) for c in sides]).select(
        "column_name", "piece", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sides])
    summed = cut.withColumns({c: F.sum(c).over(within) for c in sides}).join(pieces, ["column_name", "piece"])
    return summed.withColumns({c: F.col(c) + F.col(f"{c}_before") for c in sides}).select(*counts.columns)


def resemblance(booked: DataFrame, generated: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """One row per column: distance of its values on both sides (0 to 1) and how many values only one side has.

    For texts it is half the sum of the differences between the shares of each value, NULL being a
    value. For numbers it is the greatest difference between the shares of rows up to any value;
    NULL and NaN are left out. It is NULL if a side has no values.
    """
    kept = lambda counts: counts.withColumns({"rows_booked": F.col("booked"), "rows_generated": F.col("generated")})
    alone = [F.count_if(F.col("rows_generated") == 0).alias("missing_values"), F.count_if(F.col("rows_booked") == 0).alias("new_values")]
    text = share_gap(kept(value_counts(booked, generated, texts))).groupBy("column_name").agg((F.sum(F.abs("gap")) / 2).alias("distance"), *alone)
    usable = value_counts(booked, generated, numbers).filter("value IS NOT NULL AND NOT isnan(value)")
    number = share_gap(running(kept(usable))).groupBy("column_name").agg(F.max(F.abs("gap")).alias("distance"), *alone)
    names = booked.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, texts + numbers))).alias("column_name"))
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("missing_values", "new_values")]
    return names.join(text.unionByName(number), "column_name", "left").select("column_name", F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"), *zero)
