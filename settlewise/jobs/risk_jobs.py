"""Risk scoring jobs over the served future tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds ``served_allocations``
and ``served_blocks`` as parquet. The ``*_SQL`` constants state the same results in plain
SQL over those tables (as views of the same names); the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise import DEFAULT_AS_OF
from settlewise.functions.parsing import mdy_timestamp
from settlewise.jobs.common import served_tables, served_tables_by_position
from settlewise.operators import analytics, conform, lookups, risk
from settlewise.operators.skew import salted_join
from settlewise.sources.tables import read_table

# ---------------------------------------------------------------------------------------
# SQL statements of the results. The scored CTE scores every (allocation, block) pair as of 2017-03-12.
# ---------------------------------------------------------------------------------------

VALUE_RISK_CASE = """
    CASE
      WHEN a.price * a.amount IS NULL THEN 0.0
      WHEN a.price * a.amount <= 100 THEN 1.0
      WHEN a.price * a.amount <= 1000 THEN 1.2
      WHEN a.price * a.amount <= 10000 THEN 1.5
      WHEN a.price * a.amount <= 100000 THEN 2.0
      WHEN a.price * a.amount <= 1000000 THEN 3.0
      WHEN a.price * a.amount <= 10000000 THEN 4.0
      WHEN a.price * a.amount <= 100000000 THEN 5.0
      WHEN a.price * a.amount <= 1000000000 THEN 6.0
      ELSE 7.0
    END"""

PRODUCT_RISK_CASE = """
    CASE b.base_product
      WHEN 'Spot' THEN 1.0 WHEN 'Single Name' THEN 1.1 WHEN 'Index Tranche' THEN 1.2
      WHEN 'Index' THEN 1.3 WHEN 'Total Return Swap' THEN 1.4
      WHEN 'Total Return Swap Index' THEN 1.5 WHEN 'Swaptions' THEN 1.6 WHEN 'Exotic' THEN 1.7
      WHEN 'IR Swap' THEN 1.8 WHEN 'FRA' THEN 1.9 WHEN 'CapFloor' THEN 2.0
      WHEN 'Cross Currency' THEN 2.1 WHEN 'Option' THEN 2.2 WHEN 'Forward' THEN 2.3
      WHEN 'Metals' THEN 2.4 WHEN 'Energy' THEN 2.5 WHEN 'Agricultural' THEN 2.6
      WHEN 'Environmental' THEN 2.7 WHEN 'Freight' THEN 2.8 WHEN 'Multi Commodity Exotic' THEN 2.9
      WHEN 'NDF' THEN 3.1 WHEN 'NDO' THEN 3.2 WHEN 'Vanilla Option' THEN 3.3
      WHEN 'Simple Exotic' THEN 3.4 WHEN 'Complex Exotic' THEN 3.5 WHEN 'Swap' THEN 3.6
      WHEN 'Portfolio Swap' THEN 3.7 WHEN 'Contract For Difference' THEN 3.8 WHEN 'Other' THEN 3.9
      ELSE 0.0
    END"""

DUE_DATE_RISK_CASE = """
    CASE
      WHEN date_diff('day', DATE '2017-03-12', CAST(a.settlement_date AS DATE)) < 0 THEN 6
      WHEN date_diff('day', DATE '2017-03-12', CAST(a.settlement_date AS DATE)) = 0 THEN 5
      WHEN date_diff('day', DATE '2017-03-12', CAST(a.settlement_date AS DATE)) = 1 THEN 4
      WHEN date_diff('day', DATE '2017-03-12', CAST(a.settlement_date AS DATE)) IN (2, 3) THEN 3
      ELSE 1
    END"""

SCORED_CTE = f"""
WITH factors AS (
  SELECT a.allocation_id, a.block_trade_id,
    {VALUE_RISK_CASE} AS v,
    CASE WHEN a.gmei_entered IS NULL THEN 2 ELSE 1 END AS c,
    {PRODUCT_RISK_CASE} AS p,
    {DUE_DATE_RISK_CASE} AS d
  FROM served_allocations a JOIN served_blocks b ON a.block_trade_id = b.block_trade_id
),
scored AS (
  SELECT allocation_id, block_trade_id,
    CAST(v AS DOUBLE) AS value_risk, CAST(c AS INTEGER) AS ctpty_risk,
    CAST(p AS DOUBLE) AS product_risk, CAST(d AS INTEGER) AS due_date_risk,
    CAST(v * p * d * c AS DOUBLE) AS dk_risk
  FROM factors
)
"""

VALUE_RISK_SQL = f"""
SELECT a.allocation_id, a.price * a.amount AS notional, CAST({VALUE_RISK_CASE} AS DOUBLE) AS value_risk
FROM served_allocations a
"""

CTPTY_RISK_SQL = """
SELECT allocation_id, CAST(CASE WHEN gmei_entered IS NULL THEN 2 ELSE 1 END AS INTEGER) AS ctpty_risk
FROM served_allocations
"""

PRODUCT_RISK_SQL = f"""
SELECT b.block_trade_id, b.base_product, CAST({PRODUCT_RISK_CASE} AS DOUBLE) AS product_risk
FROM served_blocks b
"""

DUE_DATE_RISK_SQL = f"""
SELECT a.allocation_id,
  CAST(date_diff('day', DATE '2017-03-12', CAST(a.settlement_date AS DATE)) AS INTEGER) AS days_left,
  CAST({DUE_DATE_RISK_CASE} AS INTEGER) AS due_date_risk
FROM served_allocations a
"""

RISK_FACTORS_SQL = SCORED_CTE + """
SELECT allocation_id, value_risk, ctpty_risk, product_risk, due_date_risk FROM scored
"""

DK_RISK_SQL = SCORED_CTE + """
SELECT allocation_id, value_risk, ctpty_risk, product_risk, due_date_risk, dk_risk FROM scored
"""

RISK_STATS_SQL = SCORED_CTE + """
SELECT min(dk_risk) AS min_dk_risk, max(dk_risk) AS max_dk_risk,
       avg(dk_risk) AS avg_dk_risk, stddev_samp(dk_risk) AS stddev_risk
FROM scored
"""

RISK_REPORT_SQL = SCORED_CTE + """
, stats AS (
  SELECT min(dk_risk) AS mn, max(dk_risk) AS mx, avg(dk_risk) AS av, stddev_samp(dk_risk) AS sd FROM scored
)
SELECT allocation_id, value_risk, ctpty_risk, product_risk, due_date_risk, dk_risk,
       av AS avg_dk_risk, sd AS stddev_risk,
       CASE WHEN mx <> mn THEN (dk_risk - mn) / (mx - mn) * 20 END AS min_max_dk_risk
FROM scored, stats
"""

REGISTER_RISK_VIEWS_SQL = SCORED_CTE + """
SELECT 'trade_allocations_risk_view' AS view_name, count(*) AS rows FROM scored
UNION ALL SELECT 'trade_allocations_dk_risk_view', count(*) FROM scored
UNION ALL SELECT 'trade_allocations_dk_risk_stat', 1
UNION ALL SELECT 'trade_allocations_future_risk', count(*) FROM scored
"""

TOP_RISK_ALLOCATIONS_SQL = SCORED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY dk_risk DESC, allocation_id ASC NULLS LAST, block_trade_id ASC NULLS LAST) AS INTEGER) AS rank,
       allocation_id, block_trade_id, dk_risk
FROM scored
ORDER BY dk_risk DESC, allocation_id ASC NULLS LAST, block_trade_id ASC NULLS LAST
LIMIT 100
"""

RISK_BY_DESK_PRODUCT_SQL = SCORED_CTE + """
SELECT b.trading_desk, b.base_product, count(*) AS allocations, sum(s.dk_risk) AS total_dk_risk,
       avg(s.dk_risk) AS avg_dk_risk, count(*) FILTER (WHERE s.ctpty_risk = 2) AS unknown_ctpty,
       count(*) FILTER (WHERE s.due_date_risk = 6) AS overdue
FROM served_allocations a
JOIN served_blocks b ON a.block_trade_id = b.block_trade_id
JOIN LATERAL (
  SELECT CAST({v} * {p} * {d} * (CASE WHEN a.gmei_entered IS NULL THEN 2 ELSE 1 END) AS DOUBLE) AS dk_risk,
         CASE WHEN a.gmei_entered IS NULL THEN 2 ELSE 1 END AS ctpty_risk,
         {d} AS due_date_risk
) s ON TRUE
GROUP BY b.trading_desk, b.base_product
""".format(v=VALUE_RISK_CASE, p=PRODUCT_RISK_CASE, d=DUE_DATE_RISK_CASE)

APPROX_DISTINCT_COUNTERPARTIES_SQL = """
SELECT b.trading_desk,
       count(DISTINCT CASE WHEN a.allocation_lei <> '' THEN a.allocation_lei END) AS counterparties
FROM served_allocations a JOIN served_blocks b ON a.block_trade_id = b.block_trade_id
GROUP BY b.trading_desk
"""

UNCONFIRMED_DUE_SOON_SQL = """
SELECT allocation_id, block_trade_id, allocation_lei, settlement_date,
       CAST(date_diff('day', DATE '2017-03-12', CAST(settlement_date AS DATE)) AS INTEGER) AS days_left,
       date_diff('day', DATE '2017-03-12', CAST(settlement_date AS DATE)) < 0 AS overdue
FROM served_allocations
WHERE settlement_confirm_number IS NULL
  AND date_diff('day', DATE '2017-03-12', CAST(settlement_date AS DATE)) <= 3
"""

ATTACH_GLOBAL_STATS_SQL = """
SELECT allocation_id, price * amount AS notional,
       count(*) OVER () AS total_rows,
       min(price * amount) OVER () AS min_notional,
       max(price * amount) OVER () AS max_notional,
       avg(price * amount) OVER () AS avg_notional
FROM served_allocations
"""

ATTACH_BLOCK_SQL = """
SELECT a.allocation_id, a.block_trade_id, b.tradedatetime, b.base_product, a.settlement_date
FROM served_allocations a JOIN served_blocks b ON a.block_trade_id = b.block_trade_id
"""

# ---------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------


def value_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each served allocation's notional and its value-risk band."""
    a, _ = served_tables(spark, tables_dir)
    return a.select(
        "allocation_id",
        risk.notional(F.col("price"), F.col("amount")).alias("notional"),
        risk.value_risk_col("price", "amount").cast("double").alias("value_risk"),
    )


def ctpty_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """2 when an allocation's own counterparty has no bank registration time, else 1."""
    a, _ = served_tables(spark, tables_dir)
    return a.select("allocation_id", risk.ctpty_risk_col("gmei_entered").cast("int").alias("ctpty_risk"))


def product_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each served block's base-product weight (0 for unknown products)."""
    _, b = served_tables(spark, tables_dir)
    return b.select(
        "block_trade_id", "base_product",
        risk.product_risk_col("base_product").cast("double").alias("product_risk"),
    )


def due_date_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar days left to settlement and the due-date risk band."""
    a, _ = served_tables(spark, tables_dir)
    return a.select(
        "allocation_id",
        risk.days_until(F.col("settlement_date"), as_of).cast("int").alias("days_left"),
        risk.due_date_risk_col("settlement_date", as_of).cast("int").alias("due_date_risk"),
    )


def risk_factors(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four risk factors of every allocation joined to its block."""
    a, b = served_tables(spark, tables_dir)
    return risk.risk_factors(a, b, as_of).drop("dk_risk")


def dk_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four factors and their product, the DK risk score."""
    a, b = served_tables(spark, tables_dir)
    return risk.dk_risk(a, b, as_of)


def risk_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Table-wide min, max, mean and sample deviation of the DK risk score."""
    a, b = served_tables(spark, tables_dir)
    return risk.risk_stats(a, b, as_of)


def risk_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scored allocations with mean, deviation and the score rescaled to 0-20."""
    a, b = served_tables(spark, tables_dir)
    return risk.risk_report(a, b, as_of)


def register_risk_views(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the factor, score, statistics and report views; return each view's row count."""
    a, b = served_tables(spark, tables_dir)
    names = risk.register_risk_views(a, b, as_of)
    counts = [
        spark.table(names[layer]).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(names[layer]).alias("view_name"), "rows")
        for layer in ("factors", "score", "stats", "report")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def risk_publish(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Read both served tables by column position, publish the four views, return the report."""
    a, b = served_tables_by_position(spark, tables_dir)
    names = risk.register_risk_views(a, b, as_of)
    return spark.table(names["report"])


def top_risk_allocations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The k riskiest served allocations by DK risk score."""
    a, b = served_tables(spark, tables_dir)
    return analytics.top_risk(risk.dk_risk(a, b, as_of, keep_block_id=True), k)


def risk_by_desk_product(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk totals per trading desk and base product."""
    a, b = served_tables(spark, tables_dir)
    return analytics.risk_by_desk_product(a, b, as_of)


def dk_risk_quantiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate percentiles of the DK risk score."""
    a, b = served_tables(spark, tables_dir)
    return analytics.dk_risk_quantiles(risk.dk_risk(a, b, as_of))


def approx_distinct_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct counterparty LEIs allocated under each trading desk."""
    a, b = served_tables(spark, tables_dir)
    return analytics.distinct_counterparties(a, b)


def unconfirmed_due_soon(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unconfirmed allocations settling within three days or overdue."""
    a, _ = served_tables(spark, tables_dir)
    return analytics.unconfirmed_due_soon(a, as_of)


def attach_global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each allocation's notional with table-wide notional statistics."""
    a, _ = served_tables(spark, tables_dir)
    return analytics.attach_global_stats(a)


def attach_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served allocation paired with its parent block (orphans dropped)."""
    a, b = served_tables(spark, tables_dir)
    return salted_join(
        a.select("allocation_id", "block_trade_id", "settlement_date"),
        b.select("block_trade_id", "tradedatetime", "base_product"), "block_trade_id",
    ).select("allocation_id", "block_trade_id", "tradedatetime", "base_product", "settlement_date")


RISK_REPORT_FROM_EXTRACTS_SQL = """
WITH blocks AS (
  SELECT block_trade_id, base_product,
         CAST(make_date(
           CASE WHEN CAST(split_part(tradedatetime, '-', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END
             + CAST(split_part(tradedatetime, '-', 3) AS INTEGER),
           CAST(split_part(tradedatetime, '-', 1) AS INTEGER),
           CAST(split_part(tradedatetime, '-', 2) AS INTEGER)) AS TIMESTAMP) + INTERVAL 11 MONTH AS shifted
  FROM block_extract
),
firsts AS (
  SELECT ns1_lei, min(coalesce(try_strptime(publicationdatetime, '%Y-%m-%dT%H:%M:%S.%gZ'),
                               try_strptime(publicationdatetime, '%Y-%m-%dT%H:%M:%SZ'))) AS pub
  FROM entity_extract WHERE ns1_lei IS NOT NULL GROUP BY ns1_lei
),
a AS (
  SELECT x.allocation_id, b.base_product, CAST(trim(x.amount) AS DOUBLE) AS amount,
         abs(CAST(trim(x.price) AS DOUBLE)) AS price, b.shifted + INTERVAL 3 DAY AS settlement_date,
         f.pub AS gmei_entered
  FROM allocation_extract x JOIN blocks b ON x.block_trade_id = b.block_trade_id
  LEFT JOIN firsts f ON x.allocation_lei = f.ns1_lei
),
factors AS (
  SELECT allocation_id,
    CASE
      WHEN price * amount IS NULL THEN 0.0 WHEN price * amount <= 100 THEN 1.0
      WHEN price * amount <= 1000 THEN 1.2 WHEN price * amount <= 10000 THEN 1.5
      WHEN price * amount <= 100000 THEN 2.0 WHEN price * amount <= 1000000 THEN 3.0
      WHEN price * amount <= 10000000 THEN 4.0 WHEN price * amount <= 100000000 THEN 5.0
      WHEN price * amount <= 1000000000 THEN 6.0 ELSE 7.0 END AS v,
    CASE WHEN gmei_entered IS NULL THEN 2 ELSE 1 END AS c,
    CASE base_product
      WHEN 'Spot' THEN 1.0 WHEN 'Single Name' THEN 1.1 WHEN 'Index Tranche' THEN 1.2
      WHEN 'Index' THEN 1.3 WHEN 'Total Return Swap' THEN 1.4
      WHEN 'Total Return Swap Index' THEN 1.5 WHEN 'Swaptions' THEN 1.6 WHEN 'Exotic' THEN 1.7
      WHEN 'IR Swap' THEN 1.8 WHEN 'FRA' THEN 1.9 WHEN 'CapFloor' THEN 2.0
      WHEN 'Cross Currency' THEN 2.1 WHEN 'Option' THEN 2.2 WHEN 'Forward' THEN 2.3
      WHEN 'Metals' THEN 2.4 WHEN 'Energy' THEN 2.5 WHEN 'Agricultural' THEN 2.6
      WHEN 'Environmental' THEN 2.7 WHEN 'Freight' THEN 2.8 WHEN 'Multi Commodity Exotic' THEN 2.9
      WHEN 'NDF' THEN 3.1 WHEN 'NDO' THEN 3.2 WHEN 'Vanilla Option' THEN 3.3
      WHEN 'Simple Exotic' THEN 3.4 WHEN 'Complex Exotic' THEN 3.5 WHEN 'Swap' THEN 3.6
      WHEN 'Portfolio Swap' THEN 3.7 WHEN 'Contract For Difference' THEN 3.8 WHEN 'Other' THEN 3.9
      ELSE 0.0 END AS p,
    CASE
      WHEN date_diff('day', DATE '2017-04-30', CAST(settlement_date AS DATE)) < 0 THEN 6
      WHEN date_diff('day', DATE '2017-04-30', CAST(settlement_date AS DATE)) = 0 THEN 5
      WHEN date_diff('day', DATE '2017-04-30', CAST(settlement_date AS DATE)) = 1 THEN 4
      WHEN date_diff('day', DATE '2017-04-30', CAST(settlement_date AS DATE)) IN (2, 3) THEN 3
      ELSE 1 END AS d
  FROM a
),
scored AS (
  SELECT allocation_id, CAST(v AS DOUBLE) AS value_risk, CAST(c AS INTEGER) AS ctpty_risk,
         CAST(p AS DOUBLE) AS product_risk, CAST(d AS INTEGER) AS due_date_risk,
         CAST(v * p * d * c AS DOUBLE) AS dk_risk
  FROM factors
),
stats AS (SELECT min(dk_risk) AS mn, max(dk_risk) AS mx, avg(dk_risk) AS av, stddev_samp(dk_risk) AS sd FROM scored)
SELECT allocation_id, value_risk, ctpty_risk, product_risk, due_date_risk, dk_risk,
       av AS avg_dk_risk, sd AS stddev_risk,
       CASE WHEN mx <> mn THEN (dk_risk - mn) / (mx - mn) * 20 END AS min_max_dk_risk
FROM scored, stats
"""

# As-of instant of the report scored straight from the booked extracts.
EXTRACTS_AS_OF = "2017-04-30 12:00:00"


def risk_report_from_extracts(spark: SparkSession, tables_dir: str, as_of=EXTRACTS_AS_OF, months: int = 11, days: int = 3) -> DataFrame:
    """Deterministic risk report from the raw extracts, shifted ``months`` months forward.

    Blocks keep their booked date at midnight, shifted by whole months; allocations are
    typed with non-negative prices, settle ``days`` days after the shifted trade, and take
    the earliest register publication of their account LEI as registration time.
    """
    booked = read_table(spark, tables_dir, "block_extract").select(
        "block_trade_id", "base_product", mdy_timestamp(F.col("tradedatetime"), "tradedatetime").alias("tradedatetime")
    )
    booked = conform.shift_months(booked, "tradedatetime", months)
    allocs = conform.fix_negative_price(
        conform.conform_allocations(read_table(spark, tables_dir, "allocation_extract"))
    ).select("allocation_id", "block_trade_id", "amount", "price", "allocation_lei")
    pairs = salted_join(allocs, booked, "block_trade_id").withColumn("settlement_date", conform.add_days("tradedatetime", days))
    firsts = lookups.earliest_publication(read_table(spark, tables_dir, "entity_extract"))
    pairs = lookups.left_lookup(pairs, firsts.withColumnRenamed("publication", "gmei_entered"), "allocation_lei", "ns1_lei")
    scored = risk.score_pairs(pairs, as_of)
    return risk.normalise(scored, risk.stats_of_scored(scored))


_ROLLUP_BASE = f"""
SELECT a.allocation_lei, CAST(a.settlement_date AS DATE) AS settlement_day, a.price * a.amount AS notional,
       a.settlement_confirm_number IS NULL AS unconfirmed,
       CAST({VALUE_RISK_CASE} * {PRODUCT_RISK_CASE} * {DUE_DATE_RISK_CASE} * (CASE WHEN a.gmei_entered IS NULL THEN 2 ELSE 1 END) AS DOUBLE) AS dk_risk,
       a.gmei_entered IS NULL AS unknown, {DUE_DATE_RISK_CASE} = 6 AS overdue
FROM served_allocations a JOIN served_blocks b ON a.block_trade_id = b.block_trade_id
"""

COUNTERPARTY_EXPOSURE_SQL = f"""
SELECT allocation_lei, count(*) AS allocations, sum(notional) AS total_notional, sum(dk_risk) AS total_dk_risk,
       avg(dk_risk) AS avg_dk_risk, count(*) FILTER (WHERE unknown) AS unknown_ctpty,
       count(*) FILTER (WHERE unconfirmed) AS unconfirmed
FROM ({_ROLLUP_BASE}) GROUP BY allocation_lei
"""

RISK_BY_SETTLEMENT_DAY_SQL = f"""
SELECT settlement_day, count(*) AS allocations, sum(dk_risk) AS total_dk_risk, avg(dk_risk) AS avg_dk_risk,
       count(*) FILTER (WHERE overdue) AS overdue, count(*) FILTER (WHERE unconfirmed) AS unconfirmed
FROM ({_ROLLUP_BASE}) GROUP BY settlement_day
"""


def counterparty_exposure(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Settlement follow-up per counterparty: allocations, notional, DK risk, open items."""
    a, b = served_tables(spark, tables_dir)
    return analytics.counterparty_exposure(a, b, as_of)


def risk_by_settlement_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """DK risk and open items per settlement date, to plan the settlement desk's days."""
    a, b = served_tables(spark, tables_dir)
    return analytics.risk_by_settlement_day(a, b, as_of)


CONFIRMATION_LAG_SQL = """
SELECT b.trading_desk, b.base_product, count(*) AS confirmed,
       avg(date_diff('day', CAST(a.allocation_tradedatetime AS DATE), CAST(a.settlement_confirm_date AS DATE))) AS avg_lag_days,
       CAST(min(date_diff('day', CAST(a.allocation_tradedatetime AS DATE), CAST(a.settlement_confirm_date AS DATE))) AS INTEGER) AS min_lag_days,
       CAST(max(date_diff('day', CAST(a.allocation_tradedatetime AS DATE), CAST(a.settlement_confirm_date AS DATE))) AS INTEGER) AS max_lag_days
FROM served_allocations a JOIN served_blocks b ON a.block_trade_id = b.block_trade_id
WHERE a.settlement_confirm_date IS NOT NULL
GROUP BY b.trading_desk, b.base_product
"""


def confirmation_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from allocation to confirmation per desk and product, to find trailing desks."""
    a, b = served_tables(spark, tables_dir)
    return analytics.confirmation_lag(a, b)


COUNTERPARTY_CONCENTRATION_SQL = """
WITH by_desk AS (
  SELECT b.trading_desk, CASE WHEN a.allocation_lei <> '' THEN a.allocation_lei END AS lei, sum(a.price * a.amount) AS x
  FROM served_allocations a JOIN served_blocks b ON a.block_trade_id = b.block_trade_id
  GROUP BY 1, 2
),
ranked AS (
  SELECT trading_desk, x, row_number() OVER (PARTITION BY trading_desk ORDER BY x DESC, lei) AS r
  FROM by_desk WHERE lei IS NOT NULL AND x IS NOT NULL
),
totals AS (SELECT trading_desk, sum(x) AS total_notional FROM by_desk GROUP BY 1),
tops AS (SELECT trading_desk, sum(x) AS top_notional FROM ranked WHERE r <= 5 GROUP BY 1)
SELECT t.trading_desk, t.total_notional, coalesce(p.top_notional, 0.0) AS top_notional,
       CASE WHEN t.total_notional <> 0 THEN coalesce(p.top_notional, 0.0) / t.total_notional END AS top_share
FROM totals t LEFT JOIN tops p ON t.trading_desk IS NOT DISTINCT FROM p.trading_desk
"""


def counterparty_concentration(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Share of each desk's notional held by its largest counterparties."""
    a, b = served_tables(spark, tables_dir)
    return analytics.counterparty_concentration(a, b, top)
