"""Review reports as jobs, each beside the plain SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise import DEFAULT_AS_OF
from settlewise.jobs.common import served_tables
from settlewise.jobs.risk_jobs import PRODUCT_RISK_CASE, SCORED_CTE, VALUE_RISK_CASE
from settlewise.functions.parsing import decimal_ok
from settlewise.operators import firms, resemblance, reviews
from settlewise.sources.tables import read_extract, read_table

OUTLOOK_DAYS = 60

COMPARED_TEXTS = ["tier", "underlying_asset", "asset_class", "base_product", "sub_product", "buy_or_sell", "execution_type",
                  "trader_name", "salesperson_name", "settlement_depository", "currency", "trading_desk"]
COMPARED_NUMBERS = ["amount", "price", "value"]

ENTITY_NAME_DRIFT_SQL = """
WITH names AS (
  SELECT ns1_lei AS lei, ns1_legalname AS register_name FROM entity_extract WHERE ns1_lei <> ''
  QUALIFY row_number() OVER (PARTITION BY ns1_lei ORDER BY TRY_CAST(replace(lastupdatedate, 'Z', '') AS TIMESTAMP) DESC NULLS LAST,
    TRY_CAST(replace(publicationdatetime, 'Z', '') AS TIMESTAMP) DESC NULLS LAST, ns1_legalname DESC NULLS LAST) = 1),
booked AS (
  SELECT block_lei AS lei, legal_name AS booked_name, count(*) AS blocks FROM block_extract
  WHERE block_lei <> '' AND legal_name IS NOT NULL GROUP BY ALL)
SELECT lei, register_name, booked_name, blocks, booked_name IS DISTINCT FROM register_name AS differs
FROM booked JOIN names USING (lei) QUALIFY bool_or(booked_name IS DISTINCT FROM register_name) OVER (PARTITION BY lei)
"""

RECONCILE_ALLOCATIONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM block_extract WHERE block_trade_id IS NOT NULL),
a AS (SELECT DISTINCT * FROM allocation_extract WHERE block_trade_id IS NOT NULL),
bs AS (SELECT block_trade_id, CASE WHEN count(DISTINCT TRY_CAST(amount AS DECIMAL(30,8))) = 1 THEN min(TRY_CAST(amount AS DECIMAL(30,8))) END AS stated
  FROM b GROUP BY 1),
sums AS (SELECT block_trade_id, count(*) AS n, coalesce(sum(TRY_CAST(amount AS DECIMAL(30,8))), 0) AS total,
    count(*) FILTER (WHERE TRY_CAST(amount AS DECIMAL(30,8)) IS NULL) AS missing,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.block_trade_id = a.block_trade_id AND b.block_lei IS NOT DISTINCT FROM a.block_lei)) AS breaks
  FROM a GROUP BY 1)
SELECT coalesce(bs.block_trade_id, sums.block_trade_id) AS block_trade_id, CAST(stated AS DOUBLE) AS block_amount,
  coalesce(n, 0) AS allocations, CAST(coalesce(total, 0) AS DOUBLE) AS allocated_amount,
  CASE WHEN bs.block_trade_id IS NULL THEN 0 ELSE coalesce(breaks, 0) END AS lei_breaks,
  CASE WHEN bs.block_trade_id IS NULL THEN 'no_block' WHEN n IS NULL THEN 'no_allocation' WHEN stated IS NULL OR missing > 0 THEN 'unclear'
    WHEN abs(stated - total) < 0.005 THEN 'matched' WHEN total < stated THEN 'under' ELSE 'over' END AS status
FROM bs FULL JOIN sums ON bs.block_trade_id = sums.block_trade_id
"""

RISK_OUTLOOK_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2017-03-12', DATE '2017-05-12', INTERVAL 1 DAY) r(d)),
scored AS (
  SELECT CAST(a.settlement_date AS DATE) AS settles, a.settlement_confirm_number IS NULL AS unconfirmed,
    {VALUE_RISK_CASE} * {PRODUCT_RISK_CASE} * (CASE WHEN a.gmei_entered IS NULL THEN 2 ELSE 1 END) AS x
  FROM served_allocations a JOIN served_blocks b ON a.block_trade_id = b.block_trade_id),
daily AS (
  SELECT day, settles, unconfirmed, x * CASE WHEN settles < day THEN 6 WHEN settles = day THEN 5 WHEN settles = day + 1 THEN 4
    WHEN settles <= day + 3 THEN 3 ELSE 1 END AS dk FROM days, scored)
SELECT day, CAST(sum(dk) AS DOUBLE) AS total_dk_risk, CAST(coalesce(sum(dk) FILTER (WHERE unconfirmed), 0) AS DOUBLE) AS unconfirmed_dk_risk,
  count(*) FILTER (WHERE settles < day) AS overdue, count(*) FILTER (WHERE settles = day) AS due FROM daily GROUP BY day
"""

TRADER_RISK_DEVIATION_SQL = f"""
WITH
rows AS (SELECT b.trading_desk, b.trader_name, CAST({VALUE_RISK_CASE} * {PRODUCT_RISK_CASE} * (CASE WHEN a.gmei_entered IS NULL THEN 2 ELSE 1 END)
    * (CASE WHEN a.settlement_date < DATE '2017-03-12' THEN 6 WHEN a.settlement_date < DATE '2017-03-13' THEN 5
       WHEN a.settlement_date < DATE '2017-03-14' THEN 4 WHEN a.settlement_date < DATE '2017-03-16' THEN 3 ELSE 1 END) AS DOUBLE) AS dk
  FROM served_allocations a JOIN served_blocks b ON a.block_trade_id = b.block_trade_id),
desk AS (SELECT trading_desk, avg(dk) AS mean, stddev_pop(dk) AS dev, min(dk) = max(dk) AS even FROM rows GROUP BY 1)
SELECT r.trading_desk, r.trader_name, count(*) AS allocations, avg(dk) AS avg_dk_risk, any_value(mean) AS desk_avg_dk_risk,
  any_value(dev) AS desk_stddev_risk, CASE WHEN NOT any_value(even) THEN (avg(dk) - any_value(mean)) / any_value(dev) END AS deviation
FROM rows r JOIN desk d ON r.trading_desk IS NOT DISTINCT FROM d.trading_desk GROUP BY 1, 2
"""


def entity_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register LEIs whose booked legal names differ from the register's, with the count of each spelling."""
    return reviews.name_drift(read_table(spark, tables_dir, "block_extract"), read_table(spark, tables_dir, "entity_extract"))


def reconcile_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked blocks against their allocations: amounts left over or exceeded, missing counterparts, other LEIs."""
    return reviews.reconcile(read_table(spark, tables_dir, "block_extract"), read_table(spark, tables_dir, "allocation_extract"))


def extract_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column of the delivered extracts, to see at once what a delivery lacks or changed."""
    return reviews.profile({t: read_table(spark, tables_dir, t) for t in ("entity_extract", "block_extract", "allocation_extract")})


def group_settlement_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Notional and DK risk of the served allocations per corporate group."""
    a, b = served_tables(spark, tables_dir)
    return reviews.group_risk(a, b, read_table(spark, tables_dir, "entity_extract"), as_of)


def risk_outlook(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days_ahead: int = OUTLOOK_DAYS) -> DataFrame:
    """Total DK risk day by day as settlement dates draw near and pass."""
    a, b = served_tables(spark, tables_dir)
    return reviews.outlook(a, b, as_of, days_ahead)


def trader_risk_deviation(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, population: bool = True) -> DataFrame:
    """Traders whose allocations carry unusual DK risk for their desk."""
    a, b = served_tables(spark, tables_dir)
    return reviews.trader_deviation(a, b, as_of, population)


BLOCKS_AS_REGISTERED_SQL = """
WITH v AS (
  SELECT ns1_lei AS lei, ns1_legalname AS name, ns1_entitystatus AS status,
    coalesce(TRY_CAST(rtrim(lastupdatedate, 'Z') AS TIMESTAMP), TRY_CAST(rtrim(publicationdatetime, 'Z') AS TIMESTAMP)) AS valid_from
  FROM (SELECT DISTINCT * FROM entity_extract) WHERE ns1_lei <> ''),
b AS (
  SELECT row_number() OVER () AS id, block_trade_id, block_lei, CAST(try_strptime(tradedatetime, '%m-%d-%y') AS DATE) AS trade_day FROM block_extract),
dated AS (
  SELECT b.*, name, status, valid_from, coalesce(CAST(valid_from AS DATE) <= trade_day, false) AS past
  FROM b LEFT JOIN (SELECT * FROM v WHERE valid_from IS NOT NULL) v ON lei = block_lei),
ranked AS (
  SELECT *, first_value(name) OVER (PARTITION BY id ORDER BY valid_from DESC NULLS LAST, name DESC NULLS LAST, status DESC NULLS LAST) AS name_now
  FROM dated QUALIFY row_number() OVER (PARTITION BY id ORDER BY past DESC, valid_from DESC NULLS LAST, name DESC NULLS LAST, status DESC NULLS LAST) = 1)
SELECT block_trade_id, block_lei, trade_day, CASE WHEN past THEN name END AS name_then, CASE WHEN past THEN status END AS status_then,
  CASE WHEN past THEN valid_from END AS valid_from, name_now,
  CASE WHEN past THEN 'in_force' WHEN valid_from IS NULL THEN 'unregistered' ELSE 'not_in_force' END AS standing
FROM ranked
"""

DK_RISK_BACKTEST_SQL = SCORED_CTE.replace("a.block_trade_id,", "a.block_trade_id, a.settlement_confirm_number IS NULL AS open,", 1).replace(
    "SELECT allocation_id, block_trade_id,", "SELECT allocation_id, block_trade_id, open,", 1) + """
, s AS (SELECT CAST(round(dk_risk, 2) AS DECIMAL(5,2)) AS dk_risk, count(*) AS n, count(*) FILTER (open) AS u FROM scored GROUP BY 1),
pairs AS (
  SELECT sum(x.u * (y.n - y.u) * CASE WHEN x.dk_risk > y.dk_risk THEN 1 WHEN x.dk_risk = y.dk_risk THEN 0.5 ELSE 0 END)
    / nullif(sum(x.u * (y.n - y.u)), 0) AS auc FROM s x, s y)
SELECT dk_risk, n AS allocations, u AS unconfirmed,
  (SELECT sum(u) FROM s h WHERE h.dk_risk >= s.dk_risk) / nullif((SELECT sum(u) FROM s), 0) AS caught,
  (SELECT sum(n - u) FROM s h WHERE h.dk_risk >= s.dk_risk) / nullif((SELECT sum(n - u) FROM s), 0) AS false_alarms, auc
FROM s, pairs
"""


def blocks_as_registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booked block with its counterparty's register record on the trade day, beside today's name."""
    return reviews.as_registered(read_extract(spark, tables_dir, "block_extract"), read_extract(spark, tables_dir, "entity_extract"))


def dk_risk_backtest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How well the DK risk score warns of allocations that stay unconfirmed."""
    return reviews.backtest(*served_tables(spark, tables_dir), as_of)


def link_register_firms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each register LEI with the least LEI of its firm; records are linked by shared LEIs and names."""
    return firms.link_firms(read_extract(spark, tables_dir, "entity_extract"))


def generated_resemblance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the attributes of generated future blocks lie from those of the booked ones."""
    booked = read_extract(spark, tables_dir, "block_extract").withColumns(
        {c: F.when(decimal_ok(F.col(c)), F.trim(c).try_cast("double")) for c in COMPARED_NUMBERS})
    generated = read_table(spark, tables_dir, "served_blocks").filter("transaction_location = 'custom'").withColumns(
        {c: F.col(c).cast("double") for c in COMPARED_NUMBERS})
    return resemblance.resemblance(booked, generated, COMPARED_TEXTS, COMPARED_NUMBERS)
