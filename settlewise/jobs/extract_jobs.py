"""Jobs over the raw extracts: conforming, checking, and relating trades to the register.

Each job takes ``(spark, tables_dir)``; ``tables_dir`` holds ``entity_extract``,
``block_extract``, ``allocation_extract`` (all text, as delivered) and the served tables
as parquet. ``*_SQL`` constants state the same results in plain SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.operators import conform, domains, lookups, quality
from settlewise.schemas import RAW_ENTITY_COLUMNS
from settlewise.session import work_root
from settlewise.sources import stage
from settlewise.sources.tables import read_table

# Generation starts on this date in the served snapshot.
DEFAULT_START = "2017-03-08"

ISO_SQL = """CASE WHEN {c} IS NULL OR {c} = '' THEN NULL
  ELSE coalesce(try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ')) END"""

MDY_SQL = """CAST(make_date(
    CASE WHEN CAST(split_part({c}, '-', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END + CAST(split_part({c}, '-', 3) AS INTEGER),
    CAST(split_part({c}, '-', 1) AS INTEGER), CAST(split_part({c}, '-', 2) AS INTEGER)) AS TIMESTAMP)"""

CONFORM_ENTITIES_SQL = f"""
SELECT {ISO_SQL.format(c='publicationdatetime')} AS gmei_publicationdatetime,
       {ISO_SQL.format(c='lastupdatedate')} AS gmei_lastupdatedate,
       ns1_lei AS lei, ns1_legalname AS legalname, ns1_othername AS othername,
       ns1_addresslineone AS addresslineone, ns1_addresslinetwo AS addresslinetwo,
       ns1_addresslinethree AS addresslinethree, ns1_addresslinefour AS addresslinefour,
       ns1_city AS city, ns1_state AS state, ns1_country AS country, ns1_postcode AS postcode,
       ns1_entitystatus AS entitystatus, ns1_relatedlei AS parent_lei
FROM entity_extract
"""

CONFORM_BLOCKS_SQL = f"""
SELECT {MDY_SQL.format(c='tradedatetime')} AS tradedatetime,
       block_trade_id, block_lei, legal_name, trade_type, tier, underlying_asset, asset_class,
       base_product, sub_product, upi, buy_or_sell,
       CAST(trim(amount) AS INTEGER) AS amount, CAST(trim(price) AS DOUBLE) AS price,
       CAST(trim(value) AS DOUBLE) AS value,
       execution_type, trader_name, salesperson_name, settlement_depository, currency, trading_desk,
       '' AS transaction_location
FROM block_extract
"""

CONFORM_ALLOCATIONS_SQL = """
SELECT block_trade_id, CAST(trim(amount) AS DOUBLE) AS amount, CAST(trim(price) AS DOUBLE) AS price,
       allocation_id, trade_type, settlement_depository, block_lei, allocation_lei, false AS manual_lei
FROM allocation_extract
"""

FILTER_VALID_KEYS_SQL = """
SELECT ns1_lei, ns1_legalname FROM entity_extract WHERE ns1_lei IS NOT NULL AND ns1_lei <> ''
"""

DEDUPE_ENTITIES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ns1_lei, ns1_legalname
    ORDER BY {ISO_SQL.format(c='lastupdatedate')} DESC NULLS LAST,
             {ISO_SQL.format(c='publicationdatetime')} DESC NULLS LAST,
             {', '.join(c + ' DESC NULLS LAST' for c in RAW_ENTITY_COLUMNS)}) AS rn
  FROM entity_extract WHERE ns1_lei IS NOT NULL AND ns1_legalname IS NOT NULL
)
SELECT {', '.join(RAW_ENTITY_COLUMNS)} FROM ranked WHERE rn = 1
UNION ALL
SELECT {', '.join(RAW_ENTITY_COLUMNS)} FROM entity_extract WHERE ns1_lei IS NULL OR ns1_legalname IS NULL
"""

MOST_RECENT_ENTITIES_SQL = f"""
WITH ranked AS (
  SELECT row_number() OVER (
    ORDER BY lastupdatedate DESC NULLS FIRST, publicationdatetime DESC NULLS FIRST, ns1_lei ASC NULLS LAST,
             {', '.join(c + ' ASC NULLS FIRST' for c in RAW_ENTITY_COLUMNS)}) AS rank,
    ns1_lei, lastupdatedate
  FROM entity_extract
)
SELECT rank, ns1_lei, lastupdatedate FROM ranked
WHERE rank <= (SELECT floor(count(*) * 0.9 + 0.5) FROM entity_extract)
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH checks AS (
  SELECT 'not_null' AS rule, 'publicationdatetime' AS column_name, count(*) FILTER (WHERE publicationdatetime IS NULL) AS violations FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_lei', count(*) FILTER (WHERE length(ns1_lei) > 50) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_legalname', count(*) FILTER (WHERE length(ns1_legalname) > 500) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_othername', count(*) FILTER (WHERE length(ns1_othername) > 500) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_addresslineone', count(*) FILTER (WHERE length(ns1_addresslineone) > 100) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_addresslinetwo', count(*) FILTER (WHERE length(ns1_addresslinetwo) > 100) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_addresslinethree', count(*) FILTER (WHERE length(ns1_addresslinethree) > 100) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_addresslinefour', count(*) FILTER (WHERE length(ns1_addresslinefour) > 100) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_city', count(*) FILTER (WHERE length(ns1_city) > 100) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_state', count(*) FILTER (WHERE length(ns1_state) > 100) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_country', count(*) FILTER (WHERE length(ns1_country) > 100) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_postcode', count(*) FILTER (WHERE length(ns1_postcode) > 20) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_entitystatus', count(*) FILTER (WHERE length(ns1_entitystatus) > 100) FROM entity_extract
  UNION ALL SELECT 'max_length', 'ns1_relatedlei', count(*) FILTER (WHERE length(ns1_relatedlei) > 50) FROM entity_extract
  UNION ALL SELECT 'unique', 'ns1_lei', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM entity_extract WHERE ns1_lei IS NOT NULL GROUP BY ns1_lei HAVING count(*) > 1)
)
SELECT rule, column_name, CAST(violations AS BIGINT) AS violations FROM checks WHERE violations > 0
"""

STAGE_ROW_COUNTS_SQL = """
SELECT 'entities' AS stage, count(*) AS rows FROM entity_extract
UNION ALL SELECT 'blocks', count(*) FROM block_extract
UNION ALL SELECT 'allocations', count(*) FROM allocation_extract a JOIN block_extract b ON a.block_trade_id = b.block_trade_id
"""

SHIFT_MONTHS_SQL = """
SELECT block_trade_id, tradedatetime, tradedatetime + INTERVAL 11 MONTH AS shifted FROM served_blocks
"""

ADD_SETTLEMENT_DATE_SQL = """
SELECT block_trade_id, tradedatetime, tradedatetime + INTERVAL 3 DAY AS settlement_date FROM served_blocks
"""

FIX_NEGATIVE_PRICE_SQL = """
SELECT allocation_id, CASE WHEN CAST(trim(price) AS DOUBLE) < 0 THEN -CAST(trim(price) AS DOUBLE)
                           ELSE CAST(trim(price) AS DOUBLE) END AS price
FROM allocation_extract
"""

DISTINCT_DOMAINS_SQL = """
SELECT DISTINCT 'desk' AS domain, trading_desk AS value1, NULL::VARCHAR AS value2, NULL::VARCHAR AS value3 FROM block_extract
UNION ALL SELECT DISTINCT 'trader', trader_name, NULL, NULL FROM block_extract
UNION ALL SELECT DISTINCT 'desk_product', trading_desk, base_product, NULL FROM block_extract
UNION ALL SELECT DISTINCT 'product', base_product, asset_class, sub_product FROM block_extract
UNION ALL SELECT DISTINCT 'tier', tier, NULL, NULL FROM block_extract
UNION ALL SELECT DISTINCT 'execution_type', execution_type, NULL, NULL FROM block_extract
UNION ALL SELECT DISTINCT 'salesperson', salesperson_name, NULL, NULL FROM block_extract
UNION ALL SELECT DISTINCT 'depository', settlement_depository, NULL, NULL FROM block_extract
UNION ALL SELECT DISTINCT 'currency', currency, NULL, NULL FROM block_extract
"""

DESK_PRODUCT_GRID_SQL = """
SELECT CAST(d.day AS DATE) AS day, p.trading_desk, p.base_product
FROM (SELECT DISTINCT trading_desk, base_product FROM block_extract WHERE trading_desk IS NOT NULL) p,
     generate_series(DATE '2017-03-08', DATE '2017-05-07', INTERVAL 1 DAY) AS d(day)
"""

GENERATED_COUNTS_SQL = """
SELECT 'blocks' AS what, count(*) AS rows FROM served_blocks WHERE transaction_location = 'custom'
UNION ALL
SELECT 'allocations', count(*) FROM served_allocations a
JOIN served_blocks b ON a.block_trade_id = b.block_trade_id WHERE b.transaction_location = 'custom'
"""

LOOKUP_ENTITY_ENTERED_SQL = f"""
SELECT b.block_trade_id, b.block_lei, {ISO_SQL.format(c='e.publicationdatetime')} AS gmei_entered
FROM block_extract b LEFT JOIN entity_extract e ON b.block_lei = e.ns1_lei
"""

UNMATCHED_TRADES_SQL = """
SELECT b.block_trade_id, b.block_lei, b.legal_name FROM block_extract b
WHERE NOT EXISTS (SELECT 1 FROM entity_extract e WHERE e.ns1_lei = b.block_lei)
"""

ORPHAN_COUNTS_SQL = """
SELECT 'blocks' AS table_name, count(*) AS orphans FROM block_extract b
WHERE NOT EXISTS (SELECT 1 FROM entity_extract e WHERE e.ns1_lei = b.block_lei)
UNION ALL
SELECT 'allocations', count(*) FROM allocation_extract a JOIN block_extract b ON a.block_trade_id = b.block_trade_id
WHERE NOT EXISTS (SELECT 1 FROM entity_extract e WHERE e.ns1_lei = a.allocation_lei)
"""

REFRESH_FROM_LOOKUP_SQL = f"""
WITH firsts AS (
  SELECT ns1_lei, min({ISO_SQL.format(c='publicationdatetime')}) AS pub FROM entity_extract
  WHERE ns1_lei IS NOT NULL GROUP BY ns1_lei
)
SELECT a.allocation_id, a.allocation_lei, CASE WHEN f.ns1_lei IS NOT NULL THEN f.pub ELSE a.gmei_entered END AS gmei_entered
FROM served_allocations a LEFT JOIN firsts f ON a.allocation_lei = f.ns1_lei
"""

UPDATE_BY_KEYS_SQL = """
WITH k AS (SELECT DISTINCT allocation_id FROM served_allocations WHERE settlement_confirm_number IS NULL AND allocation_id IS NOT NULL)
SELECT a.allocation_id,
       CASE WHEN k.allocation_id IS NULL THEN a.settlement_confirm_number END AS settlement_confirm_number,
       CASE WHEN k.allocation_id IS NULL THEN a.settlement_confirm_date END AS settlement_confirm_date
FROM served_allocations a LEFT JOIN k ON a.allocation_id = k.allocation_id
"""

RECONSTRUCT_MISSING_ENTITIES_SQL = """
SELECT b.block_lei AS lei, min(b.legal_name) AS legalname,
       '!min-out-of-' || CAST(count(b.legal_name) AS VARCHAR) || '-lei-names!' AS othername,
       '' AS city, NULL::VARCHAR AS parent_lei
FROM block_extract b
WHERE NOT EXISTS (SELECT 1 FROM entity_extract e WHERE e.ns1_lei = b.block_lei)
GROUP BY b.block_lei
"""

APPEND_ROWS_SQL = """
SELECT allocation_id, block_trade_id, amount, price, allocation_lei, settlement_date FROM served_allocations
UNION ALL
SELECT allocation_id, block_trade_id, CAST(trim(amount) AS DOUBLE), CAST(trim(price) AS DOUBLE), allocation_lei, NULL::TIMESTAMP
FROM allocation_extract
"""

_DEC = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
_INT = r"^\s*[+-]?\d+\s*$"
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$"
_MDY = r"^\d{1,2}-\d{1,2}-\d{2}$"

EXTRACT_PARSE_CHECK_SQL = f"""
WITH checks AS (
  SELECT 'block_extract' AS table_name, 'tradedatetime' AS column_name, tradedatetime AS v,
         coalesce(regexp_full_match(tradedatetime, '{_MDY}')
           AND try(make_date(2000 + CAST(split_part(tradedatetime, '-', 3) AS INTEGER),
                             CAST(split_part(tradedatetime, '-', 1) AS INTEGER),
                             CAST(split_part(tradedatetime, '-', 2) AS INTEGER))) IS NOT NULL, false) AS ok
  FROM block_extract
  UNION ALL SELECT 'block_extract', 'amount', amount,
         coalesce(regexp_full_match(amount, '{_INT}') AND try_cast(trim(amount) AS INTEGER) IS NOT NULL, false) FROM block_extract
  UNION ALL SELECT 'block_extract', 'price', price, coalesce(regexp_full_match(price, '{_DEC}'), false) FROM block_extract
  UNION ALL SELECT 'block_extract', 'value', value, coalesce(regexp_full_match(value, '{_DEC}'), false) FROM block_extract
  UNION ALL SELECT 'allocation_extract', 'amount', amount, coalesce(regexp_full_match(amount, '{_DEC}'), false) FROM allocation_extract
  UNION ALL SELECT 'allocation_extract', 'price', price, coalesce(regexp_full_match(price, '{_DEC}'), false) FROM allocation_extract
  UNION ALL SELECT 'entity_extract', 'publicationdatetime', publicationdatetime,
         coalesce(regexp_full_match(publicationdatetime, '{_ISO}') AND {ISO_SQL.format(c='publicationdatetime')} IS NOT NULL, false)
  FROM entity_extract
  UNION ALL SELECT 'entity_extract', 'lastupdatedate', lastupdatedate,
         lastupdatedate IS NULL OR lastupdatedate = ''
         OR coalesce(regexp_full_match(lastupdatedate, '{_ISO}') AND {ISO_SQL.format(c='lastupdatedate')} IS NOT NULL, false)
  FROM entity_extract
)
SELECT table_name, column_name, count(*) AS failures, min(v) AS example
FROM checks WHERE NOT ok GROUP BY table_name, column_name
"""


def _extracts(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "entity_extract"),
        read_table(spark, tables_dir, "block_extract"),
        read_table(spark, tables_dir, "allocation_extract"),
    )


def conform_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register extract typed: two parsed timestamps, prefix dropped, parent_lei."""
    return conform.conform_entities(read_table(spark, tables_dir, "entity_extract"))


def conform_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block extract typed: trade date at midnight, int amount, double price and value."""
    return conform.conform_blocks(read_table(spark, tables_dir, "block_extract"))


def conform_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allocation extract typed: double amount and price, manual_lei false."""
    return conform.conform_allocations(read_table(spark, tables_dir, "allocation_extract"))


def filter_valid_keys(spark: SparkSession, tables_dir: str, allow_empty: bool = False) -> DataFrame:
    """Register rows with a usable LEI: not NULL and (strict form) not ''."""
    e = read_table(spark, tables_dir, "entity_extract")
    return quality.filter_valid_keys(e, "ns1_lei", allow_empty).select("ns1_lei", "ns1_legalname")


def dedupe_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One register record per LEI and legal name, the latest update winning."""
    return quality.dedupe_entities(read_table(spark, tables_dir, "entity_extract"))


def most_recent_entities(spark: SparkSession, tables_dir: str, fraction: float = 0.9) -> DataFrame:
    """Register records by last-update text, newest first, the leading fraction kept."""
    return quality.most_recent_entities(read_table(spark, tables_dir, "entity_extract"), fraction)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows breaking the master's not-null, length and uniqueness rules."""
    return quality.constraint_violations(read_table(spark, tables_dir, "entity_extract"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage boundary of the base build: entities, blocks, joined allocations."""
    e, b, a = _extracts(spark, tables_dir)
    ents = e.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit("entities").alias("stage"), "rows")
    blks = b.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit("blocks").alias("stage"), "rows")
    allocs = lookups.join_pair_count(a.select("block_trade_id"), b.select("block_trade_id"), "block_trade_id")
    return ents.unionByName(blks).unionByName(allocs.select(F.lit("allocations").alias("stage"), "rows"))


def shift_months(spark: SparkSession, tables_dir: str, months: int = 11) -> DataFrame:
    """Served block times moved forward by whole calendar months."""
    b = read_table(spark, tables_dir, "served_blocks").select("block_trade_id", "tradedatetime")
    return conform.shift_months(b, "tradedatetime", months, name="shifted")


def add_settlement_date(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Served block settlement dates: trade time plus three calendar days."""
    b = read_table(spark, tables_dir, "served_blocks").select("block_trade_id", "tradedatetime")
    return b.withColumn("settlement_date", conform.add_days("tradedatetime", days))


def fix_negative_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocation prices read as double with negatives flipped."""
    a = conform.conform_allocations(read_table(spark, tables_dir, "allocation_extract"))
    return conform.fix_negative_price(a.select("allocation_id", "price"))


def distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct value domains future blocks are drawn from."""
    return domains.distinct_domains(read_table(spark, tables_dir, "block_extract"))


def desk_product_grid(spark: SparkSession, tables_dir: str, start=DEFAULT_START, days_ahead: int = 60) -> DataFrame:
    """Day x desk x traded-product grid of future block generation."""
    b = read_table(spark, tables_dir, "block_extract")
    return domains.desk_product_grid(b, start, days_ahead).drop("day_index")


def generated_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated future blocks and the served allocations that belong to them."""
    a = read_table(spark, tables_dir, "served_allocations")
    b = read_table(spark, tables_dir, "served_blocks").filter(F.col("transaction_location") == "custom")
    blocks = b.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit("blocks").alias("what"), "rows")
    allocs = lookups.join_pair_count(a.select("block_trade_id"), b.select("block_trade_id"), "block_trade_id")
    return blocks.unionByName(allocs.select(F.lit("allocations").alias("what"), "rows"))


def lookup_entity_entered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booked block with its counterparty's register publication time (left join)."""
    e, b, _ = _extracts(spark, tables_dir)
    return lookups.lookup_entity_entered(b, e)


def unmatched_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked blocks whose counterparty LEI is not in the register."""
    e, b, _ = _extracts(spark, tables_dir)
    return lookups.unmatched(b.select("block_trade_id", "block_lei", "legal_name"), "block_lei", e)


def orphan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block rows and allocation pairs whose counterparty LEI is missing from the register."""
    e, b, a = _extracts(spark, tables_dir)
    return lookups.orphan_counts(b.select("block_trade_id", "block_lei"), a.select("block_trade_id", "allocation_lei"), e)


def refresh_from_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served allocations' registration times refreshed from the register where found."""
    e = read_table(spark, tables_dir, "entity_extract")
    a = read_table(spark, tables_dir, "served_allocations").select("allocation_id", "allocation_lei", "gmei_entered")
    firsts = lookups.earliest_publication(e)
    return lookups.refresh_from_lookup(a, firsts, "allocation_lei", "ns1_lei", "gmei_entered", "publication")


def update_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear confirmations on every allocation sharing its id with an unconfirmed one."""
    a = read_table(spark, tables_dir, "served_allocations").select(
        "allocation_id", "settlement_confirm_number", "settlement_confirm_date"
    )
    keys = a.filter(F.col("settlement_confirm_number").isNull()).select("allocation_id")
    return lookups.update_by_keys(a, keys, "allocation_id", {
        "settlement_confirm_number": F.lit(None).cast("int"),
        "settlement_confirm_date": F.lit(None).cast("timestamp_ntz"),
    })


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served allocations followed by the conformed base allocations, by column name."""
    cols = ["allocation_id", "block_trade_id", "amount", "price", "allocation_lei", "settlement_date"]
    served = read_table(spark, tables_dir, "served_allocations").select(*cols)
    base = conform.conform_allocations(read_table(spark, tables_dir, "allocation_extract"))
    base = base.select(*[c for c in cols if c != "settlement_date"])
    return served.unionByName(base, allowMissingColumns=True).select(*cols)


def extract_parse_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows that would stop the conform jobs, per table and column.

    The failing rows are also written, with the names of the checks they fail, as a new
    run of the ``parse_quarantine`` stage table in the work folder.
    """
    e, b, a = _extracts(spark, tables_dir)
    failures = quality.parse_failures(b, a, e)
    root = work_root(spark)
    path = stage.publish(failures, root, "parse_quarantine")
    return quality.parse_report(spark.read.parquet(path))


# Every column that holds an LEI, by table.
LEI_COLUMNS = [
    ("entity_extract", "ns1_lei"), ("entity_extract", "ns1_relatedlei"),
    ("block_extract", "block_lei"),
    ("allocation_extract", "block_lei"), ("allocation_extract", "allocation_lei"),
    ("served_blocks", "block_lei"),
    ("served_allocations", "block_lei"), ("served_allocations", "allocation_lei"),
]


def lei_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed LEIs (pattern or check digits) per table and column of every LEI column."""
    return quality.lei_format_report([(t, c, read_table(spark, tables_dir, t)) for t, c in LEI_COLUMNS])
