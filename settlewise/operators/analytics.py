"""Reports built on the risk scores and the served tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.times import days_until
from settlewise.operators import risk

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def risk_by_desk_product(allocations: DataFrame, blocks: DataFrame, as_of) -> DataFrame:
    """Risk per (trading_desk, base_product) of the block, NULL a group value.

    Allocation-side factors are summed per block id first (partial aggregation, so the hot
    block is one row per map task), then joined to the blocks and rolled up. dk = w * x
    with w the block's product weight, so the total is w times the block's sum of x.
    """
    a = allocations.select(
        "block_trade_id",
        (risk.value_risk_col("price", "amount")
         * risk.ctpty_risk_col("gmei_entered")
         * risk.due_date_risk_col("settlement_date", as_of)).alias("__x"),
        risk.ctpty_risk_col("gmei_entered").alias("__c"),
        risk.due_date_risk_col("settlement_date", as_of).alias("__d"),
    )
    per_block = a.groupBy("block_trade_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("__x").alias("__sx"),
        F.count_if(F.col("__c") == 2).alias("__unknown"),
        F.count_if(F.col("__d") == risk.DUE_OVERDUE).alias("__overdue"),
    )
    b = blocks.select(
        "block_trade_id", "trading_desk", "base_product",
        risk.product_risk_col("base_product").alias("__w"),
    )
    rolled = per_block.join(b, "block_trade_id").groupBy("trading_desk", "base_product").agg(
        F.sum("__n").alias("allocations"),
        F.sum(F.col("__w") * F.col("__sx")).alias("__total"),
        F.sum("__unknown").alias("unknown_ctpty"),
        F.sum("__overdue").alias("overdue"),
    )
    return rolled.select(
        "trading_desk",
        "base_product",
        F.col("allocations").cast("long"),
        F.col("__total").cast("double").alias("total_dk_risk"),
        (F.col("__total").cast("double") / F.col("allocations")).alias("avg_dk_risk"),
        F.col("unknown_ctpty").cast("long"),
        F.col("overdue").cast("long"),
    )


def dk_risk_quantiles(scored: DataFrame, quantiles=None, accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles of dk_risk, each a score present in the data.

    ``percentile_approx`` keeps a mergeable sketch per partition (no sort, no single task);
    its rank error is at most n / accuracy.
    """
    qs = list(quantiles or QUANTILES)
    arr = F.percentile_approx(F.col("dk_risk"), F.array(*[F.lit(q) for q in qs]), accuracy)
    values = scored.filter(F.col("dk_risk").isNotNull()).agg(arr.alias("__v"))
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__v").alias("v")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.v").cast("double").alias("value"))


def distinct_counterparties(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty allocation LEIs under each block trading desk.

    Counted exactly in steps that never hold a group of values in one task: allocations
    are reduced to distinct (block, lei) pairs first (the hot block collapses to its
    distinct LEIs on the map side), joined to the blocks' desks, reduced to distinct
    (desk, lei) pairs and counted. A desk whose allocations carry no usable LEI counts 0.
    """
    lei = F.when(F.col("allocation_lei") != "", F.col("allocation_lei"))
    a = allocations.select("block_trade_id", lei.alias("allocation_lei")).distinct()
    pairs = a.join(blocks.select("block_trade_id", "trading_desk"), "block_trade_id")
    pairs = pairs.select("trading_desk", "allocation_lei").distinct()
    return pairs.groupBy("trading_desk").agg(F.count("allocation_lei").cast("long").alias("counterparties"))


def top_risk(scored: DataFrame, k: int = 100) -> DataFrame:
    """The k riskiest pairs: dk_risk descending, allocation_id (NULL last), block_trade_id.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end, so only
    k rows per partition move.
    """
    order = [F.col("dk_risk").desc(), F.col("allocation_id").asc_nulls_last(), F.col("block_trade_id").asc_nulls_last()]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "allocation_id", "block_trade_id", "dk_risk",
    )


def unconfirmed_due_soon(allocations: DataFrame, as_of, horizon_days: int = 3) -> DataFrame:
    """Unconfirmed allocations settling within ``horizon_days`` calendar days, or overdue."""
    d = days_until(F.col("settlement_date"), as_of)
    return allocations.filter(F.col("settlement_confirm_number").isNull() & (d <= horizon_days)).select(
        "allocation_id", "block_trade_id", "allocation_lei", "settlement_date",
        d.cast("int").alias("days_left"), (d < 0).alias("overdue"),
    )


def attach_global_stats(allocations: DataFrame) -> DataFrame:
    """Every allocation with its notional and table-wide notional statistics.

    The statistics are one aggregated row, broadcast to all rows (bounded by construction).
    """
    with_notional = allocations.select("allocation_id", risk.notional(F.col("price"), F.col("amount")).alias("notional"))
    stats = with_notional.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("notional").alias("min_notional"),
        F.max("notional").alias("max_notional"),
        F.avg("notional").alias("avg_notional"),
    )
    return with_notional.crossJoin(F.broadcast(stats))


def _rollup_via_blocks(allocations: DataFrame, blocks: DataFrame, as_of, keys: list, names: list[str]) -> DataFrame:
    """Risk rolled up by allocation-side ``keys``: allocation rows are summed per
    (block id, keys) before the block join, so a hot block is a handful of rows per key."""
    v = risk.value_risk_col("price", "amount")
    c = risk.ctpty_risk_col("gmei_entered")
    d = risk.due_date_risk_col("settlement_date", as_of)
    a = allocations.select(
        "block_trade_id", *[k.alias(n) for k, n in zip(keys, names)],
        (v * c * d).alias("__x"),
        risk.notional(F.col("price"), F.col("amount")).alias("__notional"),
        (c == 2).alias("__unknown"), (d == risk.DUE_OVERDUE).alias("__overdue"),
        F.col("settlement_confirm_number").isNull().alias("__unconfirmed"),
    )
    per = a.groupBy("block_trade_id", *names).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("__x").alias("__sx"), F.sum("__notional").alias("__sn"),
        F.count_if("__unknown").alias("__u"), F.count_if("__overdue").alias("__o"),
        F.count_if("__unconfirmed").alias("__c"),
    )
    b = blocks.select("block_trade_id", risk.product_risk_col("base_product").alias("__w"))
    return per.join(b, "block_trade_id").groupBy(*names).agg(
        F.sum("__n").cast("long").alias("allocations"),
        F.sum("__sn").alias("total_notional"),
        F.sum(F.col("__w") * F.col("__sx")).cast("double").alias("total_dk_risk"),
        F.sum("__u").cast("long").alias("unknown_ctpty"),
        F.sum("__o").cast("long").alias("overdue"),
        F.sum("__c").cast("long").alias("unconfirmed"),
    ).withColumn("avg_dk_risk", F.col("total_dk_risk") / F.col("allocations"))


def counterparty_exposure(allocations: DataFrame, blocks: DataFrame, as_of) -> DataFrame:
    """Per allocation LEI (NULL and '' are groups): rows, notional, DK risk and follow-ups."""
    out = _rollup_via_blocks(allocations, blocks, as_of, [F.col("allocation_lei")], ["allocation_lei"])
    return out.select("allocation_lei", "allocations", "total_notional", "total_dk_risk", "avg_dk_risk",
                      "unknown_ctpty", "unconfirmed")


def risk_by_settlement_day(allocations: DataFrame, blocks: DataFrame, as_of) -> DataFrame:
    """Per settlement date: rows, DK risk, overdue and unconfirmed allocations."""
    out = _rollup_via_blocks(allocations, blocks, as_of, [F.col("settlement_date").cast("date")], ["settlement_day"])
    return out.select("settlement_day", "allocations", "total_dk_risk", "avg_dk_risk", "overdue", "unconfirmed")


def imputation_audit(imputed: DataFrame, ts_col: str = "allocation_tradedatetime") -> DataFrame:
    """Per day of month: rows with an empty account LEI, how many were imputed, and the rate
    beside the gate's expected pass rate min(1, (69.5 + day) / 100).

    ``imputed`` is the output of counterparty imputation with ``was_empty`` marking rows
    whose LEI was '' before it.
    """
    day = F.dayofmonth(F.col(ts_col))
    empty = imputed.filter(F.col("was_empty"))
    out = empty.groupBy(day.alias("day_of_month")).agg(
        F.count(F.lit(1)).cast("long").alias("empty_rows"),
        F.count_if("manual_lei").cast("long").alias("imputed"),
    )
    return out.select(
        "day_of_month", "empty_rows", "imputed",
        (F.col("imputed") / F.col("empty_rows")).alias("imputed_share"),
        F.least(F.lit(1.0), (F.lit(69.5) + F.col("day_of_month")) / F.lit(100.0)).alias("expected_share"),
    )


def confirmation_lag(allocations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Calendar days from allocation to settlement confirmation per block desk and product.

    Confirmed allocations only. Days are summed per (block id, lag) on the allocation side
    first, so the hot block is a few rows per map task before the join to the blocks.
    """
    lag = F.datediff(F.col("settlement_confirm_date").cast("date"), F.col("allocation_tradedatetime").cast("date"))
    per = allocations.filter(F.col("settlement_confirm_date").isNotNull()).groupBy(
        "block_trade_id", lag.alias("__lag")).agg(F.count(F.lit(1)).alias("__n"))
    b = blocks.select("block_trade_id", "trading_desk", "base_product")
    rolled = per.join(b, "block_trade_id").groupBy("trading_desk", "base_product").agg(
        F.sum("__n").cast("long").alias("confirmed"),
        F.sum(F.col("__n") * F.col("__lag")).alias("__total"),
        F.min("__lag").cast("int").alias("min_lag_days"),
        F.max("__lag").cast("int").alias("max_lag_days"),
    )
    return rolled.select(
        "trading_desk", "base_product", "confirmed",
        (F.col("__total") / F.col("confirmed")).cast("double").alias("avg_lag_days"),
        "min_lag_days", "max_lag_days",
    )


def counterparty_concentration(allocations: DataFrame, blocks: DataFrame, top: int = 5) -> DataFrame:
    """Per block desk: total notional and the share held by its ``top`` largest counterparties.

    Notional is summed per (block id, LEI) before the join, then per (desk, LEI); the
    ``row_number() <= top`` ranking per desk is cut to ``top`` rows inside each map task
    before its shuffle. Allocations with a NULL or empty LEI count in the total only.
    """
    lei = F.when(F.col("allocation_lei") != "", F.col("allocation_lei"))
    per = allocations.select("block_trade_id", lei.alias("lei"), risk.notional(F.col("price"), F.col("amount")).alias("__x"))
    per = per.groupBy("block_trade_id", "lei").agg(F.sum("__x").alias("__x"))
    by_desk = per.join(blocks.select("block_trade_id", "trading_desk"), "block_trade_id").groupBy("trading_desk", "lei").agg(
        F.sum("__x").alias("__x"))
    totals = by_desk.groupBy("trading_desk").agg(F.sum("__x").alias("total_notional"))
    ranked = by_desk.filter(F.col("lei").isNotNull() & F.col("__x").isNotNull()).withColumn(
        "__r", F.row_number().over(Window.partitionBy("trading_desk").orderBy(F.col("__x").desc(), F.col("lei"))))
    tops = ranked.filter(F.col("__r") <= top).groupBy("trading_desk").agg(F.sum("__x").alias("__top"))
    joined = totals.join(tops, totals["trading_desk"].eqNullSafe(tops["trading_desk"]), "left").select(
        totals["trading_desk"], "total_notional", F.coalesce("__top", F.lit(0.0)).alias("top_notional"))
    return joined.withColumn("top_share", F.when(F.col("total_notional") != 0, F.col("top_notional") / F.col("total_notional")))
