"""The base build: entity master, blocks, repaired master and allocations.

Steps run in a fixed order, because later steps read what earlier ones changed:

1. ``build_entity_master``  - conform the register, draw bank dates, system ids and a uid.
2. ``build_blocks``         - conform blocks, place them in business hours, look up the
                              counterparty's bank registration time in the master.
3. ``repair_entities``      - add stubs for block LEIs the master lacks, backfill missing
                              dates, blank 5% of LEIs, refresh the blocks' registration time.
4. ``build_allocations``    - conform allocations, attach their blocks, draw dates and
                              confirmations, look up, impute and refresh counterparties.

Each step returns DataFrames; the jobs publish them as stage tables between steps so
every step starts from a short plan. Draws are keyed by the physical rows of the inputs
(and by ``uid`` for entities), so a rerun reproduces every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.functions.draws import uniform
from settlewise.functions.ids import uuid4
from settlewise.functions.times import business_time
from settlewise.operators import columns, conform, defects, impute, lookups
from settlewise.operators.skew import salted_join
from settlewise.schemas import ALLOCATION_COLUMNS, BLOCK_COLUMNS, ENTITY_COLUMNS

# Stable row identity carried by built tables, so later draws never depend on file layout.
ROW_ID = "row_id"

ENTERED_MONTHS = 60
SETTLEMENT_DAYS = 3
BLANKED_FRACTION = 0.05


def _entered_time(key, as_of, seed: int, tag: str):
    day = columns.business_day(seed, f"{tag}:day", key, as_of, ENTERED_MONTHS)
    return business_time(day.cast("timestamp_ntz"), uniform(seed, f"{tag}:time", key))


def _update_time(origin, key, as_of, seed: int, tag: str):
    instant = columns.update_day(origin, as_of, seed, tag, key)
    return business_time(instant, uniform(seed, f"{tag}:time", key))


def build_entity_master(raw: DataFrame, key: str, as_of, seed: int) -> DataFrame:
    """Typed master with drawn bank-entered and bank-last-update times, ids and uid.

    ``key`` names a column identifying each raw row. The master keeps every raw row.
    """
    typed = conform.conform_entities(raw, keep=[key])
    k = F.col(key)
    typed = typed.withColumn("bank_entered_datetime", _entered_time(k, as_of, seed, "master:entered"))
    typed = typed.withColumn(
        "bank_last_update_datetime", _update_time(F.col("bank_entered_datetime"), k, as_of, seed, "master:update")
    )
    typed = columns.with_system_ids(typed, seed, k).withColumn("uid", uuid4(seed, "master:uid", k))
    return typed.select(*ENTITY_COLUMNS)


def entered_by_lei(master: DataFrame) -> DataFrame:
    """One row per non-NULL master LEI: (lei, entered), the earliest bank-entered time."""
    return master.filter(F.col("lei").isNotNull()).groupBy("lei").agg(F.min("bank_entered_datetime").alias("entered"))


def build_blocks(raw: DataFrame, key: str, master: DataFrame, seed: int, each_entry: bool = True) -> DataFrame:
    """Typed blocks in business hours with the counterparty's bank-entered time.

    The lookup is a left join on exact LEI text: one row per matching master entry, or one
    row with a NULL time when none matches. ``row_id`` identifies each output row (raw
    row plus matched entry). Without ``each_entry`` a block takes the earliest time of its
    LEI and stays one row, however often the master repeats that LEI.
    """
    typed = conform.conform_blocks(raw, keep=[key])
    typed = typed.withColumn("tradedatetime", business_time(F.col("tradedatetime"), uniform(seed, "block:time", F.col(key))))
    entered = master.select(F.col("lei"), F.col("bank_entered_datetime").alias("gmei_entered"), F.col("uid").alias("__uid"))
    if not each_entry:
        entered = entered_by_lei(master).select("lei", F.col("entered").alias("gmei_entered"), F.lit("").alias("__uid"))
    joined = lookups.left_lookup(typed, entered, "block_lei", "lei")
    joined = joined.withColumn(ROW_ID, F.concat_ws("|", F.col(key), F.coalesce(F.col("__uid"), F.lit(""))))
    return joined.select(*BLOCK_COLUMNS, ROW_ID)


def stub_entities(blocks: DataFrame, master: DataFrame, as_of, seed: int) -> DataFrame:
    """A master entry, with drawn publication time and ids, per block LEI that the master lacks."""
    stubs = lookups.reconstruct_missing_entities(blocks, master, register_col="lei")
    key = F.coalesce(F.col("lei"), F.lit("␀NULL"))
    stubs = stubs.withColumn("gmei_publicationdatetime", _entered_time(key, as_of, seed, "stub:published"))
    stubs = stubs.withColumn("gmei_lastupdatedate", F.lit(None).cast("timestamp_ntz"))
    stubs = stubs.withColumn("bank_entered_datetime", F.lit(None).cast("timestamp_ntz"))
    stubs = stubs.withColumn("bank_last_update_datetime", F.lit(None).cast("timestamp_ntz"))
    stubs = columns.with_system_ids(stubs, seed, key, odd=True)
    return stubs.withColumn("uid", uuid4(seed, "stub:uid", key)).select(*ENTITY_COLUMNS)


def backfill_entity_dates(master: DataFrame, as_of, seed: int) -> DataFrame:
    """Where last-update and bank-entered are both NULL, draw both from the publication time.

    Each is an independent update-day draw (uniform up to as_of, stale ones half redrawn
    into the last year) with its time redrawn in business hours. Both read the old row.
    """
    both_missing = F.col("gmei_lastupdatedate").isNull() & F.col("bank_entered_datetime").isNull()
    k = F.col("uid")
    pub = F.col("gmei_publicationdatetime")
    return master.withColumns({
        "gmei_lastupdatedate": F.when(both_missing, _update_time(pub, k, as_of, seed, "backfill:update"))
        .otherwise(F.col("gmei_lastupdatedate")),
        "bank_entered_datetime": F.when(both_missing, _update_time(pub, k, as_of, seed, "backfill:entered"))
        .otherwise(F.col("bank_entered_datetime")),
    })


def complete_master(master: DataFrame, blocks: DataFrame, as_of, seed: int) -> DataFrame:
    """Add a stub per block LEI the master lacks, backfill missing dates, blank 5% of LEIs."""
    full = master.unionByName(stub_entities(blocks, master, as_of, seed))
    full = backfill_entity_dates(full, as_of, seed)
    return defects.blank_keys(full, "lei", BLANKED_FRACTION, seed, "uid").select(*ENTITY_COLUMNS)


def refresh_blocks(blocks: DataFrame, master: DataFrame) -> DataFrame:
    """Each block takes its LEI's bank-entered time where the LEI still matches the master."""
    refreshed = lookups.refresh_from_lookup(blocks, entered_by_lei(master), "block_lei", "lei", "gmei_entered", "entered")
    keep = [ROW_ID] if ROW_ID in blocks.columns else []
    return refreshed.select(*BLOCK_COLUMNS, *keep)


def repair_entities(master: DataFrame, blocks: DataFrame, as_of, seed: int) -> tuple[DataFrame, DataFrame]:
    """Complete the master from the blocks, degrade it, and refresh the blocks.

    Adds a stub per block LEI without a master entry, backfills missing dates, blanks the
    LEI on exactly 5% of entries (stubs included), then refreshes each block's
    registration time where its LEI still matches; other blocks keep their old time.
    Returns (master, blocks). Publishing the master before refreshing from it saves
    computing it twice.
    """
    full = complete_master(master, blocks, as_of, seed)
    return full, refresh_blocks(blocks, full)


def build_allocations(raw: DataFrame, key: str, blocks: DataFrame, block_key: str, master: DataFrame, seed: int) -> DataFrame:
    """Typed allocations attached to their blocks, dated, confirmed and counterparty-filled.

    Inner join to the blocks (orphans drop, repeated block ids fan out); allocation time
    1 to 30 days after the block in business hours; settlement 3 days after the block;
    a drawn confirmation; registration time from the master; empty account LEIs imputed
    (gated by day of month); registration time refreshed for imputed LEIs.
    """
    typed = conform.conform_allocations(raw, keep=[key])
    b = blocks.select("block_trade_id", F.col("tradedatetime").alias("__block_time"), F.col(block_key).alias("__bkey"))
    pairs = salted_join(typed, b, "block_trade_id")
    pk = F.concat_ws("|", F.col(key), F.col("__bkey"))
    t = F.col("__block_time")
    pairs = pairs.withColumn("__pk", pk)
    pk = F.col("__pk")
    when = columns.business_time_of(columns.window_day(t, 1, 30, seed, "alloc:day", pk), seed, "alloc:time", pk)
    conf = columns.confirmation(t, seed, pk)
    pairs = pairs.withColumns({
        "allocation_tradedatetime": when,
        "settlement_date": t + F.make_dt_interval(F.lit(SETTLEMENT_DAYS)),
        **conf,
    })
    # Registration time: looked up for the LEI each row ends with. An imputed LEI always
    # comes from the master; a row left without one keeps the time of its original LEI.
    # One lookup after imputation replaces a lookup before it plus a refresh after it.
    pairs = pairs.withColumn("__orig_lei", F.col("allocation_lei"))
    pairs = impute.impute_counterparty(pairs, master, "lei", seed, pk)
    pairs = pairs.withColumn("__lk", F.coalesce(F.col("allocation_lei"), F.col("__orig_lei")))
    entered = entered_by_lei(master)
    pairs = lookups.left_lookup(pairs, entered, "__lk", "lei").withColumnRenamed("entered", "gmei_entered")
    return pairs.select(*ALLOCATION_COLUMNS, F.col("__pk").alias(ROW_ID))
