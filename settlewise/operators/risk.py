"""Settlement (DK, "don't know") risk scoring of allocations.

Four factors are multiplied into one score:

* value risk     - bands of the allocation notional, price x amount;
* counterparty   - 2 when the allocation's counterparty has no bank registration time, else 1;
* product risk   - a fixed weight of the block's base product, 0 when unknown;
* due-date risk  - bands of the calendar days left until settlement.

Factors are held as exact decimals, so the product is exact before it is turned into a
double. Table-wide statistics are computed from per-block partial sums: allocations are
aggregated by block id before the join, so the hot block collapses to one row on the map
side and no allocation row is shuffled to compute them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.functions.times import as_date, days_until
from settlewise.operators.skew import salted_join

# Inclusive upper bounds of the notional (price x amount) and the value risk of each band;
# a notional above the last bound scores 7, a NULL notional 0.
VALUE_BANDS = [
    (100, "1"),
    (1_000, "1.2"),
    (10_000, "1.5"),
    (100_000, "2"),
    (1_000_000, "3"),
    (10_000_000, "4"),
    (100_000_000, "5"),
    (1_000_000_000, "6"),
]
VALUE_ABOVE_BANDS = "7"

# Risk weight of each base product, matched exactly (case, spaces and punctuation count);
# any other product, or none, weighs 0.
PRODUCT_WEIGHTS = {
    "Spot": "1.0",
    "Single Name": "1.1",
    "Index Tranche": "1.2",
    "Index": "1.3",
    "Total Return Swap": "1.4",
    "Total Return Swap Index": "1.5",
    "Swaptions": "1.6",
    "Exotic": "1.7",
    "IR Swap": "1.8",
    "FRA": "1.9",
    "CapFloor": "2.0",
    "Cross Currency": "2.1",
    "Option": "2.2",
    "Forward": "2.3",
    "Metals": "2.4",
    "Energy": "2.5",
    "Agricultural": "2.6",
    "Environmental": "2.7",
    "Freight": "2.8",
    "Multi Commodity Exotic": "2.9",
    "NDF": "3.1",
    "NDO": "3.2",
    "Vanilla Option": "3.3",
    "Simple Exotic": "3.4",
    "Complex Exotic": "3.5",
    "Swap": "3.6",
    "Portfolio Swap": "3.7",
    "Contract For Difference": "3.8",
    "Other": "3.9",
}

# Due-date risk by calendar days left to settlement: overdue 6, today 5, tomorrow 4,
# two or three days 3, later (or no settlement date) 1.
DUE_OVERDUE, DUE_TODAY, DUE_TOMORROW, DUE_SOON, DUE_LATER = 6, 5, 4, 3, 1

# Normalised scores run from 0 to this value.
REPORT_SCALE = 20

FACTOR_TYPE = "decimal(4,1)"


def _dec(text: str) -> str:
    return f"CAST({text} AS {FACTOR_TYPE.upper()})"


def notional(price: Column, amount: Column) -> Column:
    return price * amount


# Each factor is one SQL expression built from the tables above, so Spark parses and
# analyses it once per use instead of once per nested Column call.

def value_risk_sql(price: str = "price", amount: str = "amount") -> str:
    n = f"(({price}) * ({amount}))"
    bands = " ".join(f"WHEN {n} <= {bound} THEN {_dec(score)}" for bound, score in VALUE_BANDS)
    return f"CASE WHEN {n} IS NULL THEN {_dec('0')} {bands} ELSE {_dec(VALUE_ABOVE_BANDS)} END"


def ctpty_risk_sql(gmei_entered: str = "gmei_entered") -> str:
    return f"CASE WHEN ({gmei_entered}) IS NULL THEN 2 ELSE 1 END"


def product_risk_sql(base_product: str = "base_product") -> str:
    entries = ", ".join("'{}', {}".format(name.replace("'", "''"), _dec(w)) for name, w in PRODUCT_WEIGHTS.items())
    return (f"CASE WHEN ({base_product}) IS NULL THEN {_dec('0')} "
            f"ELSE coalesce(try_element_at(map({entries}), {base_product}), {_dec('0')}) END")


def due_date_risk_sql(settlement_date: str, as_of) -> str:
    return due_days_risk_sql(f"datediff(CAST(({settlement_date}) AS DATE), DATE'{as_date(as_of).isoformat()}')")


def due_days_risk_sql(d: str) -> str:
    """The due-date risk of ``d`` calendar days left to settlement."""
    return (f"CASE WHEN {d} < 0 THEN {DUE_OVERDUE} WHEN {d} = 0 THEN {DUE_TODAY} WHEN {d} = 1 THEN {DUE_TOMORROW} "
            f"WHEN {d} IN (2, 3) THEN {DUE_SOON} ELSE {DUE_LATER} END")


def value_risk_col(price: str = "price", amount: str = "amount") -> Column:
    """Value risk of the notional ``price * amount`` (SQL expressions of the row)."""
    return F.expr(value_risk_sql(price, amount))


def ctpty_risk_col(gmei_entered: str = "gmei_entered") -> Column:
    return F.expr(ctpty_risk_sql(gmei_entered))


def product_risk_col(base_product: str = "base_product") -> Column:
    return F.expr(product_risk_sql(base_product))


def due_date_risk_col(settlement_date: str, as_of) -> Column:
    return F.expr(due_date_risk_sql(settlement_date, as_of))


def _alloc_side(allocations: DataFrame, as_of) -> DataFrame:
    return allocations.select(
        "allocation_id",
        "block_trade_id",
        value_risk_col("price", "amount").alias("__v"),
        ctpty_risk_col("gmei_entered").alias("ctpty_risk"),
        due_date_risk_col("settlement_date", as_of).alias("due_date_risk"),
    )


def _block_side(blocks: DataFrame) -> DataFrame:
    return blocks.select("block_trade_id", product_risk_col("base_product").alias("__p"))


def risk_factors(allocations: DataFrame, blocks: DataFrame, as_of, keep_block_id: bool = False) -> DataFrame:
    """Four risk factors of every (allocation, block) pair joined on ``block_trade_id``.

    Inner join: allocations without a block are dropped; a repeated block id repeats the
    allocation. A NULL id matches nothing.
    """
    joined = salted_join(_alloc_side(allocations, as_of), _block_side(blocks), "block_trade_id")
    cols = [
        "allocation_id",
        F.col("__v").cast("double").alias("value_risk"),
        F.col("ctpty_risk").cast("int").alias("ctpty_risk"),
        F.col("__p").cast("double").alias("product_risk"),
        F.col("due_date_risk").cast("int").alias("due_date_risk"),
        (F.col("__v") * F.col("__p") * F.col("due_date_risk") * F.col("ctpty_risk")).cast("double").alias("dk_risk"),
    ]
    if keep_block_id:
        cols.append("block_trade_id")
    return joined.select(*cols)


def score_pairs(pairs: DataFrame, as_of, keep: list[str] | None = None) -> DataFrame:
    """Score rows that already carry both sides: price, amount, gmei_entered, settlement_date
    and base_product. Returns the factor columns and ``dk_risk`` (plus ``keep``)."""
    v = value_risk_col("price", "amount")
    c = ctpty_risk_col("gmei_entered")
    p = product_risk_col("base_product")
    d = due_date_risk_col("settlement_date", as_of)
    return pairs.select(
        "allocation_id",
        v.cast("double").alias("value_risk"),
        c.cast("int").alias("ctpty_risk"),
        p.cast("double").alias("product_risk"),
        d.cast("int").alias("due_date_risk"),
        (v * p * d * c).cast("double").alias("dk_risk"),
        *[F.col(k) for k in keep or []],
    )


def stats_of_scored(scored: DataFrame) -> DataFrame:
    """One row of min, max, mean and sample deviation of ``dk_risk`` over scored rows."""
    return scored.agg(
        F.min("dk_risk").alias("min_dk_risk"),
        F.max("dk_risk").alias("max_dk_risk"),
        F.avg("dk_risk").alias("avg_dk_risk"),
        F.stddev_samp("dk_risk").alias("stddev_risk"),
    )


def dk_risk(allocations: DataFrame, blocks: DataFrame, as_of, keep_block_id: bool = False) -> DataFrame:
    """Risk factors plus ``dk_risk``, their product (0 to 327.6)."""
    return risk_factors(allocations, blocks, as_of, keep_block_id)


def risk_stats(allocations: DataFrame, blocks: DataFrame, as_of) -> DataFrame:
    """One row: min, max, mean and sample standard deviation of ``dk_risk`` over all pairs.

    dk = w * x, with w the block's product weight and x the allocation's other three
    factors. Sums of x and x^2 are taken per block id before the join (partial
    aggregation, so the hot block costs one row per map task), then weighted per block
    row. Sums stay exact decimals; only the final mean and deviation are doubles.
    """
    x = _alloc_side(allocations, as_of).select(
        "block_trade_id",
        (F.col("__v") * F.col("ctpty_risk") * F.col("due_date_risk")).cast("decimal(12,1)").alias("__x"),
    )
    per_block = x.groupBy("block_trade_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("__x").alias("__sx"),
        F.sum(F.col("__x") * F.col("__x")).alias("__sxx"),
        F.min("__x").alias("__minx"),
        F.max("__x").alias("__maxx"),
    )
    w = F.col("__p")
    totals = per_block.join(_block_side(blocks), "block_trade_id").agg(
        F.sum("__n").alias("n"),
        F.sum(w * F.col("__sx")).alias("s"),
        F.sum(w * w * F.col("__sxx")).alias("ss"),
        F.min(w * F.col("__minx")).alias("mn"),
        F.max(w * F.col("__maxx")).alias("mx"),
    )
    n = F.col("n").cast("double")
    s = F.col("s").cast("double")
    ss = F.col("ss").cast("double")
    var = F.greatest((ss - s * s / n) / (n - F.lit(1.0)), F.lit(0.0))
    return totals.select(
        F.col("mn").cast("double").alias("min_dk_risk"),
        F.col("mx").cast("double").alias("max_dk_risk"),
        F.when(F.col("n") > 0, s / n).alias("avg_dk_risk"),
        F.when(F.col("n") > 1, F.sqrt(var)).alias("stddev_risk"),
    )


def normalise(scored: DataFrame, stats: DataFrame, scale: int = REPORT_SCALE) -> DataFrame:
    """Attach the statistics to every scored row and rescale dk_risk to 0..scale.

    ``stats`` is a one-row table, so broadcasting it is bounded by construction.
    """
    span = F.col("max_dk_risk") - F.col("min_dk_risk")
    return scored.crossJoin(F.broadcast(stats)).select(
        *scored.columns,
        "avg_dk_risk",
        "stddev_risk",
        F.when(span != 0, (F.col("dk_risk") - F.col("min_dk_risk")) / span * F.lit(float(scale))).alias("min_max_dk_risk"),
    )


def risk_report(allocations: DataFrame, blocks: DataFrame, as_of, scale: int = REPORT_SCALE) -> DataFrame:
    """The published report: every scored pair with mean, deviation and 0..scale score."""
    return normalise(dk_risk(allocations, blocks, as_of), risk_stats(allocations, blocks, as_of), scale)


RISK_VIEW_NAMES = {
    "factors": "trade_allocations_risk_view",
    "score": "trade_allocations_dk_risk_view",
    "stats": "trade_allocations_dk_risk_stat",
    "report": "trade_allocations_future_risk",
}


def register_risk_views(allocations: DataFrame, blocks: DataFrame, as_of) -> dict[str, str]:
    """Publish the four risk layers as temporary views, replacing earlier ones.

    ``as_of`` is fixed when the views are published. Returns layer -> view name.
    """
    factors = dk_risk(allocations, blocks, as_of)
    factors.drop("dk_risk").createOrReplaceTempView(RISK_VIEW_NAMES["factors"])
    factors.createOrReplaceTempView(RISK_VIEW_NAMES["score"])
    stats = risk_stats(allocations, blocks, as_of)
    stats.createOrReplaceTempView(RISK_VIEW_NAMES["stats"])
    normalise(factors, stats).createOrReplaceTempView(RISK_VIEW_NAMES["report"])
    return dict(RISK_VIEW_NAMES)
