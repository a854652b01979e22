"""Settlement reports and name resolution as jobs, each beside the plain SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlewise.jobs.common import served_tables
from settlewise.jobs.pipeline_jobs import pipeline_root
from settlewise.operators import forecast, names, settlement
from settlewise.sources import stage
from settlewise.sources.tables import read_extract, read_table

MAX_DISTANCE = 2
FORECAST_DAY = "2017-04-10"

SETTLEMENT_NETTING_SQL = """
WITH terms AS (
  SELECT block_trade_id, min(buy_or_sell) AS side, min(currency) AS currency FROM served_blocks WHERE block_trade_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT (coalesce(buy_or_sell, '?'), coalesce(currency, '?'))) = 1),
netted AS (
  SELECT allocation_lei, CAST(settlement_date AS DATE) AS settlement_day, currency, side, price * amount AS notional
  FROM (SELECT DISTINCT * FROM served_allocations) JOIN terms USING (block_trade_id)
  WHERE side IN ('B', 'S') AND currency IS NOT NULL AND price * amount IS NOT NULL AND allocation_lei <> '')
SELECT allocation_lei, settlement_day, currency, count(*) AS allocations,
  sum(CASE WHEN side = 'B' THEN notional ELSE 0 END) AS bought, sum(CASE WHEN side = 'S' THEN notional ELSE 0 END) AS sold,
  sum(CASE WHEN side = 'B' THEN notional ELSE 0 END) - sum(CASE WHEN side = 'S' THEN notional ELSE 0 END) AS net
FROM netted GROUP BY 1, 2, 3
"""

SETTLEMENT_CALENDAR_GAPS_SQL = """
SELECT CAST(settlement_date AS DATE) AS settlement_day, trading_desk, count(*) AS allocations, sum(price * amount) AS notional
FROM served_allocations a LEFT JOIN (SELECT DISTINCT block_trade_id, trading_desk FROM served_blocks) b USING (block_trade_id)
WHERE isodow(settlement_date) >= 6 GROUP BY 1, 2
"""

PEAK_OPEN_NOTIONAL_SQL = """
WITH ever AS (
  SELECT allocation_lei AS lei, allocation_tradedatetime AS opened, settlement_date AS closed,
    coalesce(CAST(round(price * amount, 2) AS DECIMAL(38,2)), 0) AS notional
  FROM (SELECT DISTINCT * FROM served_allocations) WHERE allocation_lei <> '' AND settlement_date > allocation_tradedatetime),
changes AS (
  SELECT lei, moment, sum(notional) AS notional, sum(n) AS n FROM (
    SELECT lei, opened AS moment, notional, 1 AS n FROM ever UNION ALL SELECT lei, closed, -notional, -1 FROM ever) GROUP BY 1, 2),
levels AS (
  SELECT lei, moment, sum(notional) OVER w AS notional, sum(n) OVER w AS n FROM changes WINDOW w AS (PARTITION BY lei ORDER BY moment))
SELECT lei AS allocation_lei, CAST(notional AS DOUBLE) AS peak_notional, moment AS peak_from, CAST(n AS BIGINT) AS open_allocations
FROM levels WHERE n > 0 QUALIFY row_number() OVER (PARTITION BY lei ORDER BY notional DESC, moment) = 1
"""


def settlement_netting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net amount per counterparty, settlement day and currency.

    Allocations that cannot be netted are written, with the reason, to the stage table ``not_netted``.
    """
    judged = settlement.with_netting_reason(*served_tables(spark, tables_dir))
    stage.replace_table(judged.filter("reason IS NOT NULL"), pipeline_root(spark, tables_dir), "not_netted")
    return settlement.net(judged.filter("reason IS NULL"))


def settlement_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocations due to settle on a weekend, per date and trading desk."""
    return settlement.weekend_settlements(*served_tables(spark, tables_dir))


def peak_open_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest notional each counterparty has open at one time, to set its credit limit."""
    return settlement.peak_open(read_table(spark, tables_dir, "served_allocations"))


def resolve_unregistered_names(spark: SparkSession, tables_dir: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """A proposed register LEI for each counterparty name booked without a registered one."""
    return names.resolve_unregistered(read_extract(spark, tables_dir, "block_extract"),
                                      read_extract(spark, tables_dir, "entity_extract"), max_distance)


def confirmation_forecast(spark: SparkSession, tables_dir: str, as_of: str = FORECAST_DAY) -> DataFrame:
    """How likely each allocation still to settle stays unconfirmed, so that the doubtful ones are chased first."""
    return forecast.forecast_unconfirmed(*served_tables(spark, tables_dir), as_of)
