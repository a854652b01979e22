"""Jobs that draw random columns and samples, repeatably for a fixed seed.

Each job takes ``(spark, tables_dir)``. Rows are keyed by their position in the parquet
files, so a rerun with the same seed over the same files reproduces every value, and
repeated rows are drawn for separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise import DEFAULT_AS_OF, DEFAULT_SEED
from settlewise.functions.ids import SYSTEM_ID_PREFIXES, uuid4
from settlewise.functions.parsing import try_iso_timestamp
from settlewise.operators import analytics, calendars, columns, defects, impute, numbering, sampling
from settlewise.schemas import RAW_ENTITY_COLUMNS
from settlewise.sources.tables import ROW_KEY, read_table

# As-of date of the register snapshot the bank dates are drawn against.
REGISTER_AS_OF = "2017-03-12"
# First generation day of the future trade set.
GENERATION_START = "2017-03-08"
# Allocations generated per day.
PER_DAY = 32400

BUSINESS_CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS business_day
FROM generate_series(DATE '2012-03-12', DATE '2017-03-12', INTERVAL 1 DAY) AS t(d)
WHERE isodow(d) < 6
"""

DAY_SPINE_SQL = """
SELECT CAST(i AS INTEGER) AS day_index, CAST(DATE '2017-03-08' + CAST(i AS INTEGER) AS DATE) AS day
FROM range(0, 61) AS t(i)
"""

ADD_ORDINAL_SQL = """
SELECT row_number() OVER (
         ORDER BY allocation_tradedatetime ASC NULLS LAST, allocation_id ASC NULLS LAST, block_trade_id ASC NULLS LAST,
                  amount ASC NULLS LAST, price ASC NULLS LAST) AS ordinal,
       allocation_id, allocation_tradedatetime
FROM served_allocations
"""


def _entities(spark, tables_dir):
    return read_table(spark, tables_dir, "entity_extract", keyed=True)


def business_calendar(spark: SparkSession, tables_dir: str, as_of=REGISTER_AS_OF, months: int = 60) -> DataFrame:
    """Monday-Friday dates of the ``months`` months up to as_of, both ends included."""
    return calendars.business_calendar(spark, as_of, months)


def day_spine(spark: SparkSession, tables_dir: str, start=GENERATION_START, days_ahead: int = 60) -> DataFrame:
    """Every calendar date of the generation window, weekends included."""
    return calendars.day_spine(spark, start, days_ahead)


def assign_business_day(spark: SparkSession, tables_dir: str, as_of=REGISTER_AS_OF, months: int = 60, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random past weekday per register entry: its bank registration date."""
    e = _entities(spark, tables_dir)
    day = columns.business_day(seed, "entity:entered_day", F.col(ROW_KEY), as_of, months)
    return e.select("ns1_lei", day.alias("bank_entered_day"))


def assign_next_year_business_day(spark: SparkSession, tables_dir: str, as_of=REGISTER_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random weekday of the twelve months after as_of per register row."""
    e = _entities(spark, tables_dir)
    return e.select("ns1_lei", columns.next_year_business_day(seed, "entity:next_day", F.col(ROW_KEY), as_of).alias("next_day"))


def assign_business_time(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each served block's date with a time redrawn within business hours."""
    b = read_table(spark, tables_dir, "served_blocks", keyed=True)
    retimed = columns.business_time_of(F.col("tradedatetime"), seed, "block:retime", F.col(ROW_KEY))
    return b.select("block_trade_id", "tradedatetime", retimed.alias("retimed"))


def assign_window_day(spark: SparkSession, tables_dir: str, min_days: int = 1, max_days: int = 30, seed: int = DEFAULT_SEED) -> DataFrame:
    """An instant drawn uniformly min_days to max_days after each served block."""
    b = read_table(spark, tables_dir, "served_blocks", keyed=True)
    drawn = columns.window_day(F.col("tradedatetime"), min_days, max_days, seed, "block:window", F.col(ROW_KEY))
    return b.select("block_trade_id", "tradedatetime", drawn.alias("drawn"))


def assign_update_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, safe_days: int = 365, seed: int = DEFAULT_SEED) -> DataFrame:
    """A last-update instant after each entry's publication, pulled towards the recent year."""
    e = _entities(spark, tables_dir).withColumn("publication", try_iso_timestamp(F.col("publicationdatetime")))
    e = e.filter(F.col("publication").isNotNull())
    updated = columns.update_day(F.col("publication"), as_of, seed, "entity:update", F.col(ROW_KEY), safe_days)
    return e.select("ns1_lei", "publication", updated.alias("updated"))


def assign_system_ids(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Five system ids per register entry; fails when any id column repeats a value."""
    e = _entities(spark, tables_dir)
    ids = columns.with_system_ids(e, seed, F.col(ROW_KEY)).select("ns1_lei", *SYSTEM_ID_PREFIXES)
    columns.require_unique(ids, list(SYSTEM_ID_PREFIXES), "system id")
    return ids


def assign_uuid(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Dashed lower-case UUIDs for register rows, compact upper-case ones for served blocks."""
    e = _entities(spark, tables_dir).select(F.lit("entity").alias("source"), uuid4(seed, "entity:uid", F.col(ROW_KEY)).alias("uid"))
    b = read_table(spark, tables_dir, "served_blocks", keyed=True).select(
        F.lit("block").alias("source"), uuid4(seed, "block:uid", F.col(ROW_KEY), compact=True).alias("uid")
    )
    return e.unionByName(b)


def assign_trade_measures(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Drawn block and allocation amounts and prices."""
    b = read_table(spark, tables_dir, "served_blocks", keyed=True)
    bm = columns.trade_measures_block(seed, F.col(ROW_KEY))
    blocks = b.select(F.lit("block").alias("kind"), F.col("block_trade_id").alias("id"), bm["amount"].alias("amount"),
                      bm["price"].alias("price"), bm["value"].alias("value"))
    a = read_table(spark, tables_dir, "served_allocations", keyed=True)
    am = columns.trade_measures_allocation(seed, F.col(ROW_KEY))
    allocs = a.select(F.lit("allocation").alias("kind"), F.col("allocation_id").alias("id"), am["amount"].alias("amount"),
                      am["price"].alias("price"), F.lit(None).cast("double").alias("value"))
    return blocks.unionByName(allocs)


def assign_trade_labels(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Drawn side and underlying, joined upi, fixed type and location per served block."""
    b = read_table(spark, tables_dir, "served_blocks", keyed=True)
    labels = columns.trade_labels(seed, F.col(ROW_KEY), F.col("asset_class"), F.col("base_product"), F.col("sub_product"))
    return b.select("block_trade_id", *[v.alias(k) for k, v in labels.items()])


def assign_confirmation(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Drawn confirmation number and business-hours time 1-5 days after each allocation."""
    a = read_table(spark, tables_dir, "served_allocations", keyed=True)
    c = columns.confirmation(F.col("allocation_tradedatetime"), seed, F.col(ROW_KEY))
    return a.select(
        "allocation_id", "allocation_tradedatetime",
        c["settlement_confirm_number"].alias("confirm_number"), c["settlement_confirm_date"].alias("confirm_date"),
    )


def day_of_month_gate(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The gate that passes more often later in the month, and the entered time it keeps."""
    a = read_table(spark, tables_dir, "served_allocations", keyed=True)
    passes = columns.gate_passes(F.col("allocation_tradedatetime"), seed, "gate", F.col(ROW_KEY))
    return a.select(
        "allocation_id",
        F.dayofmonth("allocation_tradedatetime").alias("day_of_month"),
        passes.alias("passes"),
        F.when(passes, F.col("gmei_entered")).alias("kept_entered"),
    )


def bernoulli_sample(spark: SparkSession, tables_dir: str, p: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each register row kept independently with probability p."""
    e = _entities(spark, tables_dir)
    return sampling.bernoulli_sample(e, p, seed, "bernoulli", F.col(ROW_KEY)).select(*RAW_ENTITY_COLUMNS)


def sample_exact_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly a rounded fraction of the served allocations, uniformly without replacement."""
    a = read_table(spark, tables_dir, "served_allocations", keyed=True)
    return sampling.sample_exact_fraction(a, fraction, seed, "exact", ROW_KEY).select("allocation_id", "block_trade_id", "amount")


def daily_entity_pool(
    spark: SparkSession, tables_dir: str, start=GENERATION_START, days_ahead: int = 60, p: float = 0.1, k: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Per generation day, a random pool of up to k register entries with a LEI."""
    e = _entities(spark, tables_dir).filter(F.col("ns1_lei").isNotNull()).select(
        ROW_KEY, F.col("ns1_lei").alias("lei"), F.col("ns1_legalname").alias("legalname"),
        try_iso_timestamp(F.col("publicationdatetime")).alias("publication"),
    )
    pool = sampling.daily_pool(e, start, days_ahead, p, k, seed, ROW_KEY, ["lei", "legalname", "publication"])
    return pool.select("day", "lei", "legalname", "publication")


def pick_from_domain(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per served block, a product-matched (asset class, sub-product) and a currency, drawn uniformly."""
    booked = read_table(spark, tables_dir, "block_extract")
    rows = read_table(spark, tables_dir, "served_blocks", keyed=True).select(ROW_KEY, "block_trade_id", "base_product")
    rows = sampling.pick_many(rows, [
        sampling.DomainDraw(booked, ["asset_class", "sub_product"], "pick:product", [F.col(ROW_KEY)], group=["base_product"]),
        sampling.DomainDraw(booked, ["currency"], "pick:currency", [F.col(ROW_KEY)]),
    ], seed)
    return rows.select("block_trade_id", "base_product", "asset_class", "sub_product", "currency")


def sample_with_replacement(spark: SparkSession, tables_dir: str, n: int = PER_DAY, seed: int = DEFAULT_SEED) -> DataFrame:
    """n served blocks drawn uniformly with replacement, numbered by draw."""
    b = read_table(spark, tables_dir, "served_blocks", keyed=True)
    s = sampling.sample_with_replacement(spark, b.select(ROW_KEY, "block_trade_id", "tradedatetime"), n, seed, "swr", ROW_KEY)
    return s.select("draw", "block_trade_id", "tradedatetime")


def pair_samples(spark: SparkSession, tables_dir: str, n: int = PER_DAY, seed: int = DEFAULT_SEED) -> DataFrame:
    """A block and a registered counterparty per draw, from two independent samples."""
    b = read_table(spark, tables_dir, "served_blocks", keyed=True).select(ROW_KEY, "block_trade_id", "block_lei")
    e = _entities(spark, tables_dir).filter(F.col("ns1_lei").isNotNull() & (F.col("ns1_lei") != ""))
    e = e.select(ROW_KEY, F.col("ns1_lei").alias("allocation_lei"))
    left = sampling.sample_with_replacement(spark, b, n, seed, "pair:block", ROW_KEY).drop(ROW_KEY)
    right = sampling.sample_with_replacement(spark, e, n, seed, "pair:ctpty", ROW_KEY).drop(ROW_KEY)
    return left.join(right, "draw").select("draw", "block_trade_id", "block_lei", "allocation_lei")


def blank_entity_keys(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly a rounded fraction of register rows get their LEI blanked (set NULL)."""
    e = _entities(spark, tables_dir).select(ROW_KEY, "ns1_lei", "ns1_legalname")
    return defects.blank_keys(e, "ns1_lei", fraction, seed, ROW_KEY, flag="blanked").select("ns1_lei", "ns1_legalname", "blanked")


def unconfirm_allocations(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Clear both confirmation fields on a rounded fraction of rows, by allocation id."""
    a = read_table(spark, tables_dir, "served_allocations", keyed=True)
    out = defects.unconfirm_allocations(a, fraction, seed, ROW_KEY)
    return out.select("allocation_id", "settlement_confirm_number", "settlement_confirm_date")


def impute_counterparty(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Empty account LEIs filled, gated by day of month, with a register LEI other than the block's."""
    a = read_table(spark, tables_dir, "served_allocations", keyed=True)
    e = read_table(spark, tables_dir, "entity_extract")
    out = impute.impute_counterparty(a, e, "ns1_lei", seed, F.col(ROW_KEY))
    return out.select("allocation_id", "block_lei", "allocation_lei", "manual_lei")


def add_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served allocations numbered 1..n by trade time, id, block, amount and price (NULLs last)."""
    a = read_table(spark, tables_dir, "served_allocations")
    stated = ["allocation_tradedatetime", "allocation_id", "block_trade_id", "amount", "price"]
    order = [F.col(c).asc_nulls_last() for c in stated + [c for c in a.columns if c not in stated]]
    return numbering.add_ordinal(a, order).select(F.col("ordinal").cast("long"), "allocation_id", "allocation_tradedatetime")


def imputation_audit(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Audit of the imputation defect: per day of month, empty LEIs, imputed ones, the rate."""
    a = read_table(spark, tables_dir, "served_allocations", keyed=True)
    a = a.withColumn("was_empty", F.coalesce(F.col("allocation_lei") == "", F.lit(False)))
    e = read_table(spark, tables_dir, "entity_extract")
    return analytics.imputation_audit(impute.impute_counterparty(a, e, "ns1_lei", seed, F.col(ROW_KEY)))
