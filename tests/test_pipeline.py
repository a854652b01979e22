import datetime as dt
import math
import os

from pyspark.sql import functions as F

from settlewise.jobs import pipeline_jobs as pj
from settlewise.operators import lookups
from settlewise.schemas import BLOCK_COLUMNS, BLOCK_SCHEMA, RAW_BLOCK_COLUMNS, RAW_ENTITY_COLUMNS, all_text
from settlewise.sources import delimited, stage


def test_entity_master_laws(spark, small_dir):
    master = pj.base_entity_master(spark, small_dir).collect()
    raw = spark.read.parquet(f"{small_dir}/entity_extract.parquet").count()
    assert len(master) == raw
    for col in ["backofficesystemid", "tradingystemoneid", "uid"]:
        assert len({r[col] for r in master}) == raw
    for r in master:
        entered = r["bank_entered_datetime"]
        assert entered.weekday() < 5 and 9 <= entered.hour < 18
        assert dt.datetime(2012, 3, 12) <= entered <= dt.datetime(2017, 3, 13)
        assert 9 <= r["bank_last_update_datetime"].hour < 18


def test_repair_adds_stubs_and_blanks(spark, small_dir):
    repaired = pj.repair_entities(spark, small_dir)
    raw_entities = spark.read.parquet(f"{small_dir}/entity_extract.parquet")
    blocks = spark.read.parquet(f"{small_dir}/block_extract.parquet")
    stubs = lookups.unmatched(blocks, "block_lei", raw_entities).select("block_lei").distinct().count()
    n = repaired.count()
    assert n == raw_entities.count() + stubs
    assert repaired.filter(F.col("othername").startswith("!min-out-of-")).count() == stubs
    blanked = repaired.filter(F.col("lei").isNull()).count()
    was_null = raw_entities.filter(F.col("ns1_lei").isNull()).count()
    assert math.floor(n * 0.05 + 0.5) <= blanked <= math.floor(n * 0.05 + 0.5) + was_null + 1


def test_allocation_build_laws(spark, small_dir):
    allocs = pj.base_allocation_build(spark, small_dir)
    assert allocs.filter(F.col("manual_lei")).count() > 0
    root = pj.pipeline_root(spark, small_dir)
    blocks = stage.read_current(spark, root, "blocks_refreshed").select("block_trade_id", F.col("tradedatetime").alias("t"))
    joined = allocs.join(blocks, "block_trade_id").collect()
    for r in joined[:2000]:
        gap = (r["allocation_tradedatetime"].date() - r["t"].date()).days
        assert 1 <= gap <= 30 and 9 <= r["allocation_tradedatetime"].hour < 18
    assert allocs.filter(F.col("manual_lei") & (F.col("allocation_lei") == F.col("block_lei"))).count() == 0


def test_generation_counts_and_dates(spark, small_dir):
    blocks = pj.generate_blocks(spark, small_dir, days_ahead=4)
    pairs = spark.read.parquet(f"{small_dir}/block_extract.parquet").filter("trading_desk IS NOT NULL").select(
        "trading_desk", "base_product").distinct().count()
    assert blocks.count() == 5 * pairs
    assert blocks.filter(F.col("transaction_location") != "custom").count() == 0
    allocs = pj.generate_allocations(spark, small_dir, days_ahead=4, per_day=300)
    assert allocs.count() == 5 * 300
    assert allocs.select("allocation_id").distinct().count() == 5 * 300
    stubs = {r[0] for r in stage.read_current(spark, pj.pipeline_root(spark, small_dir), "entity_master_repaired").filter(
        "othername LIKE '!min-out-of-%'").select("lei").collect()}
    for made, lei in ((blocks, "block_lei"), (allocs, "allocation_lei")):
        entered = [r[0] for r in made.select("gmei_entered").collect() if r[0]]
        assert entered and all(9 <= t.hour < 18 for t in entered)
        assert stubs & {r[0] for r in made.select(lei).collect()}
    joined = allocs.join(blocks.select("block_trade_id", F.col("tradedatetime").alias("t")), "block_trade_id").collect()
    assert len(joined) == 5 * 300
    for r in joined:
        assert (r["allocation_tradedatetime"].date() - r["t"].date()).days == 1
        assert r["settlement_date"] == r["t"] + dt.timedelta(days=3)


def test_future_regen_and_report(spark, small_dir):
    report = pj.end_to_end_risk(spark, small_dir, days_ahead=2, per_day=200)
    agg = report.agg(F.count(F.lit(1)), F.min("min_max_dk_risk"), F.max("min_max_dk_risk")).first()
    assert agg[0] > 3 * 200 and agg[1] == 0.0 and agg[2] == 20.0


def test_generated_attributes_come_from_booked_domains(spark, small_dir):
    blocks = pj.generate_blocks(spark, small_dir, days_ahead=3).collect()
    booked = spark.read.parquet(f"{small_dir}/block_extract.parquet")
    for col in ["tier", "execution_type", "salesperson_name", "settlement_depository", "currency", "trader_name"]:
        domain = {r[0] for r in booked.select(col).distinct().collect()}
        assert {r[col] for r in blocks} <= domain
    traders = {}
    for r in blocks:
        traders.setdefault((r["tradedatetime"].date(), r["trading_desk"]), set()).add(r["trader_name"])
    assert all(len(v) == 1 for v in traders.values())
    hierarchy = {tuple(r) for r in booked.select("base_product", "asset_class", "sub_product").distinct().collect()}
    for r in blocks:
        if r["base_product"] is not None:
            assert (r["base_product"], r["asset_class"], r["sub_product"]) in hierarchy
        assert r["upi"] is None or r["upi"] == f"{r['asset_class']}{r['base_product']}{r['sub_product']}"
        assert 9 <= r["tradedatetime"].hour < 18


def test_refresh_keeps_stale_dates_of_blanked_entities(spark):
    from settlewise.plans import base_build
    from settlewise.schemas import BLOCK_SCHEMA, ENTITY_SCHEMA

    old, new = dt.datetime(2014, 1, 6, 10), dt.datetime(2016, 2, 1, 11)
    blank_block = {f.name: None for f in BLOCK_SCHEMA.fields}
    blocks = spark.createDataFrame([
        {**blank_block, "tradedatetime": old, "block_trade_id": "kept", "block_lei": "GONE", "gmei_entered": old},
        {**blank_block, "tradedatetime": old, "block_trade_id": "refreshed", "block_lei": "HERE", "gmei_entered": old},
        {**blank_block, "tradedatetime": old, "block_trade_id": "none", "block_lei": None, "gmei_entered": None},
    ], BLOCK_SCHEMA)
    blank_entity = {f.name: None for f in ENTITY_SCHEMA.fields}
    # Made-up master: the entity of GONE had its LEI blanked, HERE is still registered.
    master = spark.createDataFrame([
        {**blank_entity, "gmei_publicationdatetime": old, "lei": None, "bank_entered_datetime": new, "uid": "u1"},
        {**blank_entity, "gmei_publicationdatetime": old, "lei": "HERE", "bank_entered_datetime": new, "uid": "u2"},
    ], ENTITY_SCHEMA)
    got = {r["block_trade_id"]: r["gmei_entered"] for r in base_build.refresh_blocks(blocks, master).collect()}
    assert got == {"kept": old, "refreshed": new, "none": None}


def test_repeated_register_entries_do_not_multiply_blocks(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/block_extract.parquet")
    assert pj.base_block_build(spark, small_dir).count() == raw.count()


def test_generated_blocks_replace_earlier_ones(spark, small_dir):
    root = pj.pipeline_root(spark, small_dir)
    sizes = []
    for _ in range(2):
        made = pj.generate_blocks(spark, small_dir, days_ahead=1).count()
        table = stage.read_current(spark, root, "future_blocks")
        sizes.append((made, table.count(), table.filter("transaction_location = 'custom'").count()))
    assert sizes[0] == sizes[1] and sizes[0][0] == sizes[0][2]


def test_completed_master_covers_every_block(spark, odd_dir):
    master = pj.complete_entity_master(spark, odd_dir)
    rows = master.collect()
    known = {r.lei for r in rows}
    blocks = spark.read.parquet(f"{odd_dir}/block_extract.parquet")
    assert {r[0] for r in blocks.select("block_lei").collect()} <= known
    assert len({r.uid for r in rows}) == len({r.backofficesystemid for r in rows}) == len(rows)
    stubs = [r for r in rows if (r.othername or "").startswith("!min-out-of-")]
    assert len(rows) == spark.read.parquet(f"{odd_dir}/entity_extract.parquet").count() + len(stubs)
    assert stubs and all(9 <= r.gmei_publicationdatetime.hour < 18 and r.bank_entered_datetime is None for r in stubs)
    assert sorted(map(repr, pj.complete_entity_master(spark, odd_dir).collect())) == sorted(map(repr, rows))


def test_renewed_future_tables(spark, odd_dir):
    served = spark.read.parquet(f"{odd_dir}/served_blocks.parquet").collect()
    # A missing id equals no other, so allocations without a block id stay.
    old = {r.block_trade_id for r in served if r.transaction_location == "custom"} - {None}
    blocks = pj.renew_future_blocks(spark, odd_dir, days_ahead=2).collect()
    new = {r.block_trade_id for r in blocks if r.transaction_location == "custom"}
    booked = spark.read.parquet(f"{odd_dir}/block_extract.parquet")
    pairs = booked.filter("trading_desk IS NOT NULL").select("trading_desk", "base_product").distinct().count()
    assert len(new) == 3 * pairs
    assert len(blocks) == len(new) + sum(r.transaction_location != "custom" for r in served)
    allocations = pj.renew_future_allocations(spark, odd_dir, days_ahead=2, per_day=40).collect()
    kept = [r for r in spark.read.parquet(f"{odd_dir}/served_allocations.parquet").collect() if r.block_trade_id not in old]
    assert len(allocations) == len(kept) + 3 * 40
    assert sum(r.block_trade_id in new for r in allocations) == 3 * 40


def test_build_report_counts_what_is_written(spark, small_dir):
    report = {r.step: r.rows for r in pj.build_report(spark, small_dir, days_ahead=2, per_day=50).collect()}
    table = lambda name: stage.read_current(spark, pj.pipeline_root(spark, small_dir), name)
    extract = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    pairs = extract("block_extract").filter("trading_desk IS NOT NULL").select("trading_desk", "base_product").distinct().count()
    assert len(report) == 9 and {r.step: r.rows for r in table("build_report").collect()} == report
    assert report["entities"] == extract("entity_extract").count()
    assert report["blocks"] == report["future_blocks"] > 0
    # Block ids booked twice pair again with each other's allocations when trades are shifted.
    assert report["future_allocations"] >= report["allocations"] == table("allocations").count() > 0
    assert report["generated_blocks"] == 3 * pairs and report["generated_allocations"] == 150
    assert table("future_blocks").count() == report["future_blocks"] + report["generated_blocks"]
    known = {r.lei for r in table("entity_master_repaired").filter("bank_entered_datetime IS NOT NULL").select("lei").collect()} - {None}
    assert report["blocks_without_entity"] == sum(r.block_lei not in known for r in table("blocks_refreshed").select("block_lei").collect())


def test_blocks_repeated_per_entry_take_little_space(spark, tmp_path):
    """Blocks with an empty LEI come once per entry with an empty one; table and text hold all these rows in a few bytes each."""
    tables = str(tmp_path)
    block = {"tradedatetime": "06-22-16", "amount": "10", "price": "1.5", "value": "15"}
    entry = {"publicationdatetime": "2015-02-25T03:04:39.906Z"}
    booked = [(f"B{i}", "" if i < 60 else "L1" if i == 60 else None) for i in range(62)]
    rows = [tuple((block | {"block_trade_id": b, "block_lei": lei}).get(c, f"{c} of {b}") for c in RAW_BLOCK_COLUMNS) for b, lei in booked]
    spark.createDataFrame(rows, all_text(RAW_BLOCK_COLUMNS)).coalesce(1).write.parquet(f"{tables}/block_extract.parquet")
    rows = [tuple((entry | {"ns1_lei": lei}).get(c) for c in RAW_ENTITY_COLUMNS) for lei in [""] * 500 + ["L1", "L1", None]]
    spark.createDataFrame(rows, all_text(RAW_ENTITY_COLUMNS)).coalesce(1).write.parquet(f"{tables}/entity_extract.parquet")

    built = [tuple(r) for r in pj.build_blocks(spark, tables).select(*BLOCK_COLUMNS).collect()]
    root = pj.pipeline_root(spark, tables)
    entered = {}
    for r in stage.read_current(spark, root, "entity_master").collect():
        entered.setdefault(r.lei, []).append(r.bank_entered_datetime)
    at = [BLOCK_COLUMNS.index(c) for c in ("block_trade_id", "gmei_entered")]
    expected = [(b, t) for b, lei in booked for t in (entered[lei] if lei is not None else [None])]
    assert sorted(((r[at[0]], r[at[1]]) for r in built), key=str) == sorted(expected, key=str)
    assert len(built) == 60 * 500 + 2 + 1

    exported = delimited.read_exported_tsv(spark, root, "blocks_tsv", BLOCK_SCHEMA).collect()
    assert sorted(map(tuple, exported), key=str) == sorted(built, key=str)
    for name in ("blocks", "blocks_tsv"):
        run = stage.current_run(spark, root, name).removeprefix("file:")
        assert sum(os.path.getsize(f"{run}/{f}") for f in os.listdir(run)) < 25 * len(built), name
