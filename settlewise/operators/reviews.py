"""Reviews of booked and served trades: completeness of allocations, names, columns and risk over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.functions.parsing import try_iso_timestamp, try_mdy_date
from settlewise.functions.times import as_date
from settlewise.operators import analytics, risk
from settlewise.operators.hierarchy import ultimate_parent
from settlewise.operators.lookups import left_lookup

# Amounts as they are delivered: digits with an optional sign and point.
AMOUNT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Amounts closer than this are the same.
AMOUNT_TOLERANCE = 0.005


def name_drift(blocks: DataFrame, register: DataFrame) -> DataFrame:
    """Every spelling of the names booked for an LEI where at least one is not the register's."""
    usable = lambda lei: F.col(lei).isNotNull() & (F.col(lei) != "")
    latest = F.struct(try_iso_timestamp(F.col("lastupdatedate")), try_iso_timestamp(F.col("publicationdatetime")),
                      F.col("ns1_legalname").alias("name"))
    names = register.filter(usable("ns1_lei")).groupBy(F.col("ns1_lei").alias("lei")).agg(F.max(latest)["name"].alias("register_name"))
    booked = blocks.filter(usable("block_lei") & F.col("legal_name").isNotNull()).groupBy(
        F.col("block_lei").alias("lei"), F.col("legal_name").alias("booked_name")).agg(F.count("*").alias("blocks"))
    out = booked.join(names, "lei").withColumn("differs", ~F.col("booked_name").eqNullSafe(F.col("register_name")))
    out = out.withColumn("drifts", F.max("differs").over(Window.partitionBy("lei"))).filter("drifts")
    return out.select("lei", "register_name", "booked_name", "blocks", "differs")


def reconcile(blocks: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per block id, the booked against the allocated amount. Rows sent twice count once.

    Allocations are summed per block id and LEI first, so a block with very many is a few rows.
    """
    amount = F.when(F.col("amount").rlike(AMOUNT_TEXT), F.col("amount").try_cast("decimal(30,8)"))
    known = lambda df: df.distinct().filter(F.col("block_trade_id").isNotNull()).select("block_trade_id", "block_lei", amount.alias("amount"))
    booked = known(blocks).groupBy("block_trade_id", "block_lei").agg(F.min("amount").alias("least"), F.max("amount").alias("most"))
    parts = known(allocations).groupBy("block_trade_id", "block_lei").agg(
        F.count("*").alias("n"), F.sum("amount").alias("total"), F.count_if(F.col("amount").isNull()).alias("missing"))
    b, a = booked.alias("b"), parts.alias("a")
    same = (F.col("a.block_trade_id") == F.col("b.block_trade_id")) & F.col("a.block_lei").eqNullSafe(F.col("b.block_lei"))
    both = a.join(b, same, "full").select(
        F.coalesce("a.block_trade_id", "b.block_trade_id").alias("block_trade_id"), "n", "total", "missing", "least", "most",
        F.col("b.block_trade_id").isNotNull().alias("booked"))
    sums = both.groupBy("block_trade_id").agg(
        F.when(F.min("least") == F.max("most"), F.min("least")).alias("stated"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("allocations"), F.coalesce(F.sum("total"), F.lit(0)).alias("allocated"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("missing"), F.bool_or("booked").alias("booked"),
        F.coalesce(F.sum(F.when(~F.col("booked"), F.col("n"))), F.lit(0)).alias("breaks"))
    status = (F.when(~F.col("booked"), "no_block").when(F.col("allocations") == 0, "no_allocation")
              .when(F.col("stated").isNull() | (F.col("missing") > 0), "unclear")
              .when(F.abs(F.col("stated") - F.col("allocated")) < F.lit(str(AMOUNT_TOLERANCE)).cast("decimal(4,3)"), "matched")
              .when(F.col("allocated") < F.col("stated"), "under").otherwise("over"))
    return sums.select(
        "block_trade_id", F.col("stated").cast("double").alias("block_amount"), "allocations",
        F.col("allocated").cast("double").alias("allocated_amount"),
        F.when(F.col("booked"), F.col("breaks")).otherwise(0).alias("lei_breaks"), status.alias("status"))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing and distinct values, lengths, range and most frequent value of every text column.

    Equal values are counted first, so the summary reads one row per distinct value.
    """
    cells = [df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in df.columns])).alias("cell")).select("cell.*") for name, df in tables.items()]
    values = reduce(DataFrame.unionByName, cells).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    value, n = F.col("value"), F.col("n")
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), "value")))
    found = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(value.isNull(), n)).alias("nulls"), F.sum(F.when(value == "", n)).alias("empties"),
        F.count("value").alias("distinct_values"), F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"),
        F.min("value").alias("least_value"), F.max("value").alias("greatest_value"), top.alias("top"))
    # Columns of empty tables are listed too.
    spark = values.sparkSession
    listed = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return listed.join(found, ["table_name", "column_name"], "left").na.fill(0, ["rows", "nulls", "empties", "distinct_values"]).select(
        *found.columns[:-1], F.col("top.value").alias("top_value"), (-F.col("top.n")).alias("top_count"))


def group_risk(allocations: DataFrame, blocks: DataFrame, register: DataFrame, as_of) -> DataFrame:
    """Notional and DK risk per corporate group; counterparties without a known group are one with a NULL LEI."""
    exposure = analytics.counterparty_exposure(allocations, blocks, as_of)
    parents = ultimate_parent(register).select(F.col("lei").alias("allocation_lei"), F.col("ultimate_lei").alias("group_lei"))
    return exposure.join(parents, "allocation_lei", "left").groupBy("group_lei").agg(
        F.count_if(F.col("allocation_lei") != "").alias("counterparties"), F.sum("allocations").alias("allocations"),
        F.sum("total_notional").alias("notional"), F.sum("total_dk_risk").alias("total_dk_risk"))


def outlook(allocations: DataFrame, blocks: DataFrame, as_of, days_ahead: int) -> DataFrame:
    """Total DK risk on each day from ``as_of`` on, if nothing but the date changes.

    Only the due-date factor depends on the day, so the other factors are summed per settlement
    date first, and each of these sums is weighed once for every day.
    """
    fixed = (risk.value_risk_col() * risk.ctpty_risk_col()).alias("x")
    unconfirmed = F.col("settlement_confirm_number").isNull()
    per_block = allocations.select("block_trade_id", F.col("settlement_date").cast("date").alias("settles"), fixed, unconfirmed.alias("open")).groupBy(
        "block_trade_id", "settles").agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum(F.when(F.col("open"), F.col("x"))).alias("open_x"))
    weights = blocks.select("block_trade_id", risk.product_risk_col().alias("w"))
    dates = per_block.join(weights, "block_trade_id").groupBy("settles").agg(
        F.sum("n").alias("n"), F.sum(F.col("w") * F.col("x")).alias("x"), F.sum(F.col("w") * F.col("open_x")).alias("open_x"))
    first = F.lit(as_date(as_of))
    days = allocations.sparkSession.range(days_ahead + 1).select(F.date_add(first, F.col("id").cast("int")).alias("day"))
    weighed = dates.withColumn("day", F.explode(F.sequence(first, F.date_add(first, days_ahead)))).withColumn(
        "due", F.expr(risk.due_days_risk_sql("datediff(settles, day)")))
    sums = weighed.groupBy("day").agg(
        F.sum(F.col("x") * F.col("due")).cast("double").alias("total_dk_risk"),
        F.sum(F.col("open_x") * F.col("due")).cast("double").alias("unconfirmed_dk_risk"),
        F.sum(F.when(F.col("settles") < F.col("day"), F.col("n"))).alias("overdue"),
        F.sum(F.when(F.col("settles") == F.col("day"), F.col("n"))).alias("due"))
    return days.join(sums, "day", "left").na.fill(0)


def trader_deviation(allocations: DataFrame, blocks: DataFrame, as_of, population: bool) -> DataFrame:
    """Each trader's mean DK risk against the mean and deviation of all rows of the desk.

    ``population`` divides the squares by the number of rows, otherwise by one less.
    """
    x = (risk.value_risk_col() * risk.ctpty_risk_col() * risk.due_date_risk_col("settlement_date", as_of)).cast("decimal(6,1)")
    per_block = allocations.select("block_trade_id", x.alias("x")).groupBy("block_trade_id").agg(
        F.count("*").alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    weights = blocks.select("block_trade_id", "trading_desk", "trader_name", risk.product_risk_col().alias("w"))
    w = F.col("w")
    traders = per_block.join(weights, "block_trade_id").groupBy("trading_desk", "trader_name").agg(
        F.sum("n").alias("n"), F.sum(w * F.col("s")).alias("s"), F.sum(w * w * F.col("q")).alias("q"),
        F.min(w * F.col("lo")).alias("lo"), F.max(w * F.col("hi")).alias("hi"))
    desk = Window.partitionBy("trading_desk")
    over = lambda c: F.sum(c).over(desk).cast("double")
    rows, mean = over("n"), over("s") / over("n")
    divisor = rows if population else rows - 1
    deviation = F.when(divisor > 0, F.sqrt(F.greatest(F.lit(0.0), over("q") - rows * mean * mean) / divisor))
    even = F.min("lo").over(desk) == F.max("hi").over(desk)
    return traders.select(
        "trading_desk", "trader_name", F.col("n").alias("allocations"), (F.col("s").cast("double") / F.col("n")).alias("avg_dk_risk"),
        mean.alias("desk_avg_dk_risk"), F.when(even & (divisor > 0), 0.0).otherwise(deviation).alias("desk_stddev_risk"), even.alias("even"),
    ).select("trading_desk", "trader_name", "allocations", "avg_dk_risk", "desk_avg_dk_risk", "desk_stddev_risk",
             F.when(~F.col("even"), (F.col("avg_dk_risk") - F.col("desk_avg_dk_risk")) / F.col("desk_stddev_risk")).alias("deviation"))


def as_registered(blocks: DataFrame, register: DataFrame) -> DataFrame:
    """Each booked block with its counterparty's register record in force on the trade day, and today's name.

    Records are looked up once per LEI and trade day, so a busy counterparty costs one lookup a day.
    Equally late records are told apart by name, then status; the greater wins.
    """
    start = F.coalesce(try_iso_timestamp(F.col("lastupdatedate")), try_iso_timestamp(F.col("publicationdatetime")))
    versions = register.filter("ns1_lei <> ''").select(F.col("ns1_lei").alias("block_lei"), F.struct(
        start.alias("valid_from"), F.col("ns1_legalname").alias("name"), F.col("ns1_entitystatus").alias("status")).alias("version")).filter(
        "version.valid_from IS NOT NULL")
    booked = blocks.select("block_trade_id", "block_lei", try_mdy_date(F.col("tradedatetime")).alias("trade_day"))
    booked = booked.withColumn("lookup", F.when(F.col("block_lei").isNotNull(), F.to_json(F.struct("block_lei", "trade_day"))))
    asked = booked.filter("lookup IS NOT NULL").select("lookup", "block_lei", "trade_day").distinct()
    in_force = F.when(F.col("version.valid_from").cast("date") <= F.col("trade_day"), F.col("version"))
    found = asked.join(versions, "block_lei").groupBy("lookup").agg(F.max(in_force).alias("then"), F.max("version").alias("now"))
    standing = F.when(F.col("now").isNull(), "unregistered").when(F.col("then").isNull(), "not_in_force").otherwise("in_force")
    return left_lookup(booked, found, "lookup", "lookup").select(
        "block_trade_id", "block_lei", "trade_day", F.col("then.name").alias("name_then"), F.col("then.status").alias("status_then"),
        F.col("then.valid_from").alias("valid_from"), F.col("now.name").alias("name_now"), standing.alias("standing"))


def backtest(allocations: DataFrame, blocks: DataFrame, as_of) -> DataFrame:
    """How well the DK risk score ranks unconfirmed allocations above confirmed ones, at every score.

    Rows are counted per block and factor before the join, so a block with very many allocations is a few rows.
    There are only as many different scores as the factors allow, so the running shares are over a short table.
    """
    own = risk.value_risk_col() * risk.ctpty_risk_col() * risk.due_date_risk_col("settlement_date", as_of)
    left = allocations.select("block_trade_id", own.alias("own"), F.col("settlement_confirm_number").isNull().alias("open")).groupBy(
        "block_trade_id", "own", "open").agg(F.count("*").alias("n"))
    right = blocks.select("block_trade_id", risk.product_risk_col().alias("product")).groupBy("block_trade_id", "product").agg(F.count("*").alias("m"))
    score = F.round((F.col("own") * F.col("product")).cast("double"), 2).cast("decimal(5,2)")
    pairs = F.col("n") * F.col("m")
    scores = left.join(right, "block_trade_id").groupBy(score.alias("dk_risk")).agg(
        F.sum(pairs).alias("allocations"), F.sum(F.when(F.col("open"), pairs).otherwise(0)).alias("unconfirmed"))
    scores = scores.withColumn("confirmed", F.col("allocations") - F.col("unconfirmed"))
    everything, higher = Window.partitionBy(), Window.orderBy(F.desc("dk_risk")).rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: F.sum(c).over(higher) / F.nullif(F.sum(c).over(everything), F.lit(0))
    shares = scores.select("*", share("unconfirmed").alias("caught"), share("confirmed").alias("false_alarms"))
    # An unconfirmed row beats the confirmed rows below its score, and half of those at it.
    beaten = 1 - F.col("false_alarms") + F.col("confirmed") / F.nullif(F.sum("confirmed").over(everything), F.lit(0)) / 2
    shares = shares.withColumn("won", F.col("unconfirmed") * beaten)
    auc = F.sum("won").over(everything) / F.nullif(F.sum("unconfirmed").over(everything), F.lit(0))
    return shares.select("dk_risk", "allocations", "unconfirmed", "caught", "false_alarms", auc.alias("auc"))
