"""The whole pipeline as jobs: base build, future regeneration and end-to-end scoring.

Each job takes ``(spark, tables_dir)`` and builds what it needs from the raw extracts in
that folder, publishing every stage as an atomically replaced table (and the exported
tables as tab-separated text) under a folder of the work root named after the input, so
runs over different inputs never mix. Written stages are read back, which cuts the
lineage between steps; draws are keyed by the rows of those written tables.
"""

from __future__ import annotations

import functools
import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise import DEFAULT_AS_OF, DEFAULT_SEED
from settlewise.functions.ids import SYSTEM_ID_PREFIXES
from settlewise.operators import columns, lookups, risk
from settlewise.operators.skew import salted_join
from settlewise.plans import base_build, future
from settlewise.schemas import (
    ALLOCATION_COLUMNS, BLOCK_COLUMNS, BLOCK_SCHEMA, ENTITY_COLUMNS, FUTURE_ALLOCATION_COLUMNS,
    FUTURE_ALLOCATION_SCHEMA,
)
from settlewise.session import work_root
from settlewise.sources import delimited, stage
from settlewise.sources.tables import ROW_KEY, read_extract, read_table

log = logging.getLogger("settlewise")

GENERATION_START = "2017-03-08"


def pipeline_root(spark: SparkSession, tables_dir: str) -> str:
    """Stage folder of one input folder: ``<work root>/pipeline/<hash of its path>``."""
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/pipeline/{digest}"


def _publish(df: DataFrame, root: str, name: str, cols: list[str], export: bool = False, alike: bool = False) -> DataFrame:
    """Publish ``cols`` (plus the stable ``row_id`` when present); export only ``cols``.

    ``alike`` says that neighbouring rows may differ in little; their table and text are then
    written with codecs that store such repeats in a few bytes.
    """
    keep = [base_build.ROW_ID] if base_build.ROW_ID in df.columns else []
    out = stage.replace_table(df.select(*cols, *keep), root, name, **({"compression": "zstd"} if alike else {}))
    if export:
        delimited.export_tsv(out.select(*cols), root, f"{name}_tsv", **({"compression": "gzip"} if alike else {}))
    return out


def _master(spark, tables_dir, root, as_of, seed) -> DataFrame:
    raw = read_extract(spark, tables_dir, "entity_extract", keyed=True)
    master = base_build.build_entity_master(raw, ROW_KEY, as_of, seed)
    columns.require_unique(master, list(SYSTEM_ID_PREFIXES), "system id")
    out = _publish(master, root, "entity_master", ENTITY_COLUMNS, export=True)
    if log.isEnabledFor(logging.INFO):
        repeated = columns.repeated_ids(out, ["lei"] + list(SYSTEM_ID_PREFIXES)).groupBy("column_name").agg(
            F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows")
        ).collect()
        log.info("entity_master rows=%d repeated=%s", out.count(), [tuple(r) for r in repeated])
    return out


def _blocks(spark, tables_dir, root, master, seed, each_entry: bool = False) -> DataFrame:
    raw = read_extract(spark, tables_dir, "block_extract", keyed=True)
    built = base_build.build_blocks(raw, ROW_KEY, master, seed, each_entry)
    # With each_entry a block comes once per entry of its LEI, one row after another. Empty LEIs
    # all match each other, so these repeats outgrow everything else.
    out = _publish(built, root, "blocks", BLOCK_COLUMNS, export=True, alike=True)
    if log.isEnabledFor(logging.INFO):
        log.info("blocks without a master entity: %d", out.filter(F.col("gmei_entered").isNull()).count())
    return out


def _repair(spark, root, master, blocks, as_of, seed):
    m = _publish(base_build.complete_master(master, blocks, as_of, seed), root, "entity_master_repaired", ENTITY_COLUMNS)
    b = _publish(base_build.refresh_blocks(blocks, m), root, "blocks_refreshed", BLOCK_COLUMNS, export=True)
    return m, b


def _allocations(spark, tables_dir, root, master, seed) -> DataFrame:
    raw = read_extract(spark, tables_dir, "allocation_extract", keyed=True)
    blocks = stage.read_current(spark, root, "blocks_refreshed")
    allocs = base_build.build_allocations(raw, ROW_KEY, blocks, base_build.ROW_ID, master, seed)
    out = _publish(allocs, root, "allocations", ALLOCATION_COLUMNS, export=True)
    if log.isEnabledFor(logging.INFO):
        orphans = lookups.unmatched(out.select("allocation_lei"), "allocation_lei", master, "lei").count()
        log.info("allocations rows=%d without a master entity=%d", out.count(), orphans)
    return out


def _base(spark, tables_dir, as_of, seed):
    root = pipeline_root(spark, tables_dir)
    master = _master(spark, tables_dir, root, as_of, seed)
    blocks = _blocks(spark, tables_dir, root, master, seed)
    master, blocks = _repair(spark, root, master, blocks, as_of, seed)
    allocs = _allocations(spark, tables_dir, root, master, seed)
    return root, master, blocks, allocs


def base_entity_master(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Typed entity master with drawn bank dates, five system ids and a uid; written and exported."""
    return _master(spark, tables_dir, pipeline_root(spark, tables_dir), as_of, seed)


def complete_entity_master(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """The entity master plus a stub per block counterparty that the register lacks; replaces the master."""
    root = pipeline_root(spark, tables_dir)
    master = _master(spark, tables_dir, root, as_of, seed).select(*ENTITY_COLUMNS)
    stubs = base_build.stub_entities(read_extract(spark, tables_dir, "block_extract"), master, as_of, seed)
    stubs = stage.replace_table(stubs, root, "entity_stubs")
    full = master.unionByName(stubs)
    columns.require_unique(full, list(SYSTEM_ID_PREFIXES), "system id")
    log.info("stub entities=%d", stubs.count())
    return _publish(full, root, "entity_master", ENTITY_COLUMNS)


def reconstruct_missing_entities(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """One stub entity per block counterparty that the register lacks; also appended to the entity master."""
    complete_entity_master(spark, tables_dir, as_of, seed)
    stubs = stage.read_current(spark, pipeline_root(spark, tables_dir), "entity_stubs")
    return stubs.select("lei", "legalname", "othername", "city", "parent_lei")


def build_blocks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Typed blocks in business hours with the counterparty's bank registration time."""
    root = pipeline_root(spark, tables_dir)
    return _blocks(spark, tables_dir, root, _master(spark, tables_dir, root, as_of, seed), seed, each_entry=True)


def repair_entities(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """The entity master completed with stubs, backfilled, 5% of LEIs blanked."""
    root = pipeline_root(spark, tables_dir)
    master = _master(spark, tables_dir, root, as_of, seed)
    blocks = _blocks(spark, tables_dir, root, master, seed)
    return _repair(spark, root, master, blocks, as_of, seed)[0]


def base_block_build(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole block stage: blocks built, master repaired from them, blocks refreshed and exported."""
    root = pipeline_root(spark, tables_dir)
    master = _master(spark, tables_dir, root, as_of, seed)
    blocks = _blocks(spark, tables_dir, root, master, seed)
    return _repair(spark, root, master, blocks, as_of, seed)[1]


def base_allocation_build(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole allocation stage on top of the block stage; written and exported."""
    return _base(spark, tables_dir, as_of, seed)[3]


def _counterparties(master: DataFrame) -> DataFrame:
    """Master entries with an LEI, as candidates for generated trades."""
    return master.filter(F.col("lei").isNotNull()).select(
        "uid", "lei", "legalname", F.col("bank_entered_datetime").alias("entered"))


def _repaired_master(spark, tables_dir, root, as_of, seed) -> DataFrame:
    """The entity master that ``repair_entities`` leaves. It needs only LEIs and names of the booked blocks, so these stay untyped."""
    master, blocks = _master(spark, tables_dir, root, as_of, seed), read_extract(spark, tables_dir, "block_extract")
    return _publish(base_build.complete_master(master, blocks, as_of, seed), root, "entity_master_repaired", ENTITY_COLUMNS)


def _kept(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current future table ``name``, or None before the first run."""
    return stage.read_current(spark, root, name) if stage.current_run(spark, root, name) else None


def _append_blocks(new: DataFrame, root: str) -> None:
    """Append generated blocks to the future blocks, in place of those that an earlier generation left."""
    kept = _kept(new.sparkSession, root, "future_blocks")
    stage.replace_table(new if kept is None else kept.filter(~_is_generated()).unionByName(new), root, "future_blocks")


def _append_allocations(new: DataFrame, earlier: DataFrame | None, root: str) -> None:
    """Append generated allocations to the future ones, in place of those of the blocks that an ``earlier`` generation drew."""
    kept = _kept(new.sparkSession, root, "future_allocations")
    if kept is not None and earlier is not None:
        kept = salted_join(kept, earlier.select("block_trade_id").distinct(), "block_trade_id", "left_anti")
    stage.replace_table(new if kept is None else kept.unionByName(new), root, "future_allocations")


def generate_blocks(spark: SparkSession, tables_dir: str, start=GENERATION_START, days_ahead: int = future.DAYS_AHEAD,
                    seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Future blocks for each day, desk and traded product, drawn from the booked domains.

    Counterparties come from daily pools of the repaired entity master, stubs included.
    Written as the ``generated_blocks`` stage table and appended to ``future_blocks``.
    """
    root = pipeline_root(spark, tables_dir)
    out = _generated_run(spark, tables_dir, root, start, days_ahead, seed, as_of)[0].select(*BLOCK_COLUMNS)
    _append_blocks(out, root)
    return out


def generate_allocations(spark: SparkSession, tables_dir: str, start=GENERATION_START, days_ahead: int = future.DAYS_AHEAD,
                         per_day: int = future.PER_DAY, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Future allocations: per day, blocks generated so far paired with entries of the repaired master."""
    root = pipeline_root(spark, tables_dir)
    earlier = _kept(spark, root, "generated_allocations")
    gen, out = _generated_allocations(spark, tables_dir, root, start, days_ahead, per_day, seed, as_of)
    _append_allocations(out, earlier, root)
    counts = gen.agg(F.count("*").alias("blocks")).crossJoin(out.agg(F.count("*").alias("allocations")))
    stage.replace_table(counts, root, "generated_counts")
    return out


def _is_generated():
    return F.coalesce(F.col("transaction_location") == "custom", F.lit(False))


def _generated_run(spark, tables_dir, root, start, days_ahead, seed, as_of) -> tuple[DataFrame, DataFrame]:
    """Generated blocks, and the counterparties that they and their allocations are drawn from."""
    pool = _counterparties(_repaired_master(spark, tables_dir, root, as_of, seed))
    gen = future.generate_blocks(read_extract(spark, tables_dir, "block_extract"), pool, "uid", start, seed, days_ahead)
    return _publish(gen, root, "generated_blocks", BLOCK_COLUMNS + ["day_index", "pair_index", "pairs"]), pool


def _generated_allocations(spark, tables_dir, root, start, days_ahead, per_day, seed, as_of) -> tuple[DataFrame, DataFrame]:
    gen, pool = _generated_run(spark, tables_dir, root, start, days_ahead, seed, as_of)
    allocs = future.generate_allocations(spark, gen, pool.filter(F.col("lei") != ""), "uid", seed, days_ahead, per_day)
    return gen, _publish(allocs, root, "generated_allocations", FUTURE_ALLOCATION_COLUMNS)


def renew_future_blocks(spark: SparkSession, tables_dir: str, start=GENERATION_START, days_ahead: int = future.DAYS_AHEAD,
                        seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The served blocks with those of an earlier generation replaced by a new one."""
    root = pipeline_root(spark, tables_dir)
    gen = _generated_run(spark, tables_dir, root, start, days_ahead, seed, as_of)[0].select(*BLOCK_COLUMNS)
    log.info("generated blocks=%d", gen.count())
    kept = read_table(spark, tables_dir, "served_blocks").filter(~_is_generated()).select(*BLOCK_COLUMNS)
    return _publish(kept.unionByName(gen), root, "future_blocks", BLOCK_COLUMNS)


def renew_future_allocations(spark: SparkSession, tables_dir: str, start=GENERATION_START, days_ahead: int = future.DAYS_AHEAD,
                             per_day: int = future.PER_DAY, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The served allocations with those of earlier generated blocks replaced by a new generation.

    With the same arguments, the new ones name the blocks that ``renew_future_blocks`` generates.
    """
    root = pipeline_root(spark, tables_dir)
    new = _generated_allocations(spark, tables_dir, root, start, days_ahead, per_day, seed, as_of)[1]
    log.info("generated allocations=%d", new.count())
    earlier = read_table(spark, tables_dir, "served_blocks").filter(_is_generated()).select("block_trade_id").distinct()
    kept = salted_join(read_table(spark, tables_dir, "served_allocations"), earlier, "block_trade_id", "left_anti")
    return _publish(kept.select(*FUTURE_ALLOCATION_COLUMNS).unionByName(new), root, "future_allocations", FUTURE_ALLOCATION_COLUMNS)


def publish_projection(blocks: DataFrame, allocations: DataFrame, root: str, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Project base trades 11 months on, replace the shifted future tables, report both counts.

    ``key`` names a column identifying rows of both inputs. Returns the future allocations.
    """
    fb, fa = future.project_future(blocks, allocations, key, key, seed)
    fb = _publish(fb, root, "future_blocks_shifted", BLOCK_COLUMNS)
    fa = _publish(fa, root, "future_allocations_shifted", FUTURE_ALLOCATION_COLUMNS)
    if log.isEnabledFor(logging.INFO):
        log.info("shifted blocks=%d allocations=%d", fb.count(), fa.count())
    return fa


def _future(spark, tables_dir, as_of, seed, start, days_ahead, per_day):
    root, master, blocks, allocs = _base(spark, tables_dir, as_of, seed)
    fa = publish_projection(blocks, allocs, root, base_build.ROW_ID, seed)
    fb = stage.read_current(spark, root, "future_blocks_shifted")
    pool = _counterparties(master)
    gen = _publish(future.generate_blocks(blocks, pool, "uid", start, seed, days_ahead), root, "generated_blocks",
                   BLOCK_COLUMNS + ["day_index", "pair_index", "pairs"])
    gen_allocs = future.generate_allocations(spark, gen, pool.filter(F.col("lei") != ""), "uid", seed, days_ahead, per_day)
    gen_allocs = _publish(gen_allocs, root, "generated_allocations", FUTURE_ALLOCATION_COLUMNS)
    all_blocks = _publish(fb.unionByName(gen.select(*BLOCK_COLUMNS)), root, "future_blocks", BLOCK_COLUMNS)
    all_allocs = _publish(fa.unionByName(gen_allocs), root, "future_allocations", FUTURE_ALLOCATION_COLUMNS)
    delimited.export_tsv(all_blocks, root, "future_blocks_tsv")
    delimited.export_tsv(all_allocs, root, "future_allocations_tsv")
    if log.isEnabledFor(logging.INFO):
        custom = all_blocks.filter(F.col("transaction_location") == "custom")
        log.info("generated blocks=%d allocations=%d", custom.count(),
                 lookups.join_pair_count(all_allocs.select("block_trade_id"), custom.select("block_trade_id"), "block_trade_id").first()[0])
    return root, all_blocks, all_allocs


def future_regen(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED,
                 start=GENERATION_START, days_ahead: int = future.DAYS_AHEAD, per_day: int = future.PER_DAY) -> DataFrame:
    """The future trade set: base trades shifted 11 months plus 61 days of generated trades."""
    return _future(spark, tables_dir, as_of, seed, start, days_ahead, per_day)[2]


def end_to_end_risk(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED,
                    start=GENERATION_START, days_ahead: int = future.DAYS_AHEAD, per_day: int = future.PER_DAY) -> DataFrame:
    """From the raw extracts to the published risk report over the exported future tables."""
    root, _, _ = _future(spark, tables_dir, as_of, seed, start, days_ahead, per_day)
    blocks = delimited.read_exported_tsv(spark, root, "future_blocks_tsv", BLOCK_SCHEMA)
    allocs = delimited.read_exported_tsv(spark, root, "future_allocations_tsv", FUTURE_ALLOCATION_SCHEMA)
    names = risk.register_risk_views(allocs, blocks, as_of)
    return spark.table(names["report"])


def build_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED, start=GENERATION_START,
                 days_ahead: int = future.DAYS_AHEAD, per_day: int = future.PER_DAY) -> DataFrame:
    """Run the base builds and the regeneration of future trades, and count the rows that each step left.

    Written as the stage table ``build_report``. A trade has no entity if no entry of the repaired
    master with a bank registration time carries its LEI.
    """
    root = _future(spark, tables_dir, as_of, seed, start, days_ahead, per_day)[0]
    table = lambda name: stage.read_current(spark, root, name)
    dated = table("entity_master_repaired").filter("bank_entered_datetime IS NOT NULL")
    steps = {
        "entities": table("entity_master"),
        "blocks": table("blocks_refreshed"),
        "blocks_without_entity": lookups.unmatched(table("blocks_refreshed").select("block_lei"), "block_lei", dated, "lei"),
        "allocations": table("allocations"),
        "allocations_without_entity": lookups.unmatched(table("allocations").select("allocation_lei"), "allocation_lei", dated, "lei"),
        "future_blocks": table("future_blocks_shifted"),
        "future_allocations": table("future_allocations_shifted"),
        "generated_blocks": table("generated_blocks"),
        "generated_allocations": table("generated_allocations"),
    }
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(step).alias("step"), "rows") for step, df in steps.items()]
    return stage.replace_table(functools.reduce(DataFrame.unionByName, counts), root, "build_report")
