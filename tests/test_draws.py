import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from settlewise.functions.ids import scrambled
from settlewise.jobs import draw_jobs as dj
from settlewise.operators import numbering
from settlewise.operators.calendars import draw_weekday

from compare import assert_same_rows
from sql_tables import duck


@pytest.mark.parametrize("job,sql", [
    (dj.business_calendar, dj.BUSINESS_CALENDAR_SQL),
    (dj.day_spine, dj.DAY_SPINE_SQL),
    (dj.add_ordinal, dj.ADD_ORDINAL_SQL),
], ids=["business_calendar", "day_spine", "add_ordinal"])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).sql(sql))


def test_ordinal_gapless_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    out = numbering.add_ordinal(df, [F.col("k"), F.col("id")], partitions=7).collect()
    assert sorted(r["ordinal"] for r in out) == list(range(1, 5001))
    by_ord = sorted(out, key=lambda r: r["ordinal"])
    assert [(r["k"], r["id"]) for r in by_ord] == sorted((r["k"], r["id"]) for r in out)


def test_number_rows_is_a_bijection_per_group(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.col("id"))
    df = df.union(spark.createDataFrame([(None, 10_000)], "g long, id long"))
    out = numbering.number_rows(df, ["id"], group=["g"], name="n", size_name="m").collect()
    groups = {}
    for r in out:
        groups.setdefault(r["g"], []).append((r["n"], r["m"]))
    for g, pairs in groups.items():
        assert sorted(p[0] for p in pairs) == list(range(1, len(pairs) + 1))
        assert {p[1] for p in pairs} == {len(pairs)}


def test_weekday_draws(spark, bench_dir):
    rows = dj.assign_business_day(spark, bench_dir).collect()
    days = [r["bank_entered_day"] for r in rows]
    assert all(d.weekday() < 5 for d in days)
    assert min(days) >= dt.date(2012, 3, 12) and max(days) <= dt.date(2017, 3, 12)
    for wd in range(5):
        assert abs(sum(d.weekday() == wd for d in days) / len(days) - 0.2) < 0.02


def test_weekday_formula_covers_range(spark):
    df = spark.range(0, 20000).select(F.col("id"))
    u = (F.col("id").cast("double") + 0.5) / 20000
    got = {r[0] for r in df.select(draw_weekday(dt.date(2017, 3, 4), dt.date(2017, 3, 19), u)).collect()}
    want = {dt.date(2017, 3, 4) + dt.timedelta(days=i) for i in range(16)}
    assert got == {d for d in want if d.weekday() < 5}


def test_next_year_weekdays(spark, bench_dir):
    days = [r["next_day"] for r in dj.assign_next_year_business_day(spark, bench_dir).collect()]
    assert all(d.weekday() < 5 and dt.date(2017, 3, 12) <= d <= dt.date(2018, 3, 12) for d in days)


def test_business_time(spark, bench_dir):
    rows = dj.assign_business_time(spark, bench_dir).collect()
    hours = [0] * 24
    for r in rows:
        assert r["retimed"].date() == r["tradedatetime"].date()
        assert 9 <= r["retimed"].hour < 18
        hours[r["retimed"].hour] += 1
    for h in range(9, 18):
        assert abs(hours[h] / len(rows) - 1 / 9) < 0.02


def test_window_day(spark, bench_dir):
    rows = dj.assign_window_day(spark, bench_dir).collect()
    offs = [(r["drawn"] - r["tradedatetime"]).total_seconds() / 86400 for r in rows]
    assert all(1 <= o < 30 for o in offs)
    assert abs(sum(offs) / len(offs) - 15.5) < 0.02 * 15.5


def test_update_day_law(spark, bench_dir):
    as_of = dt.datetime(2017, 3, 12, 12)
    for r in dj.assign_update_day(spark, bench_dir).collect():
        if r["publication"] <= as_of:
            assert r["publication"] <= r["updated"] <= as_of


def test_system_ids_and_uuids(spark, sf_dir):
    ids = dj.assign_system_ids(spark, sf_dir).collect()
    for col, prefix in [("backofficesystemid", "BO-"), ("tradingystemfourid", "T4-")]:
        values = [r[col] for r in ids]
        assert len(set(values)) == len(values)
        assert all(re.fullmatch(prefix + r"[0-9A-F]{12}", v) for v in values)
    uids = dj.assign_uuid(spark, sf_dir).collect()
    assert len({r["uid"] for r in uids}) == len(uids)
    for r in uids:
        if r["source"] == "entity":
            assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r["uid"])
        else:
            assert re.fullmatch(r"[0-9A-F]{12}4[0-9A-F]{3}[89AB][0-9A-F]{15}", r["uid"])


def test_measures_labels_confirmation(spark, bench_dir):
    m = dj.assign_trade_measures(spark, bench_dir)
    stats = {r["kind"]: r for r in m.groupBy("kind").agg(F.avg("amount").alias("a"), F.avg("price").alias("p")).collect()}
    assert abs(stats["allocation"]["a"] - 500) < 5 and abs(stats["allocation"]["p"] - 50000) < 500
    assert abs(stats["block"]["a"] - 500) < 25 and abs(stats["block"]["p"] - 500) < 25
    labels = dj.assign_trade_labels(spark, bench_dir).collect()
    share_b = sum(r["buy_or_sell"] == "B" for r in labels) / len(labels)
    assert abs(share_b - 0.495) < 0.02
    assert all(0 <= int(r["underlying_asset"].split(" ")[1]) <= 100 for r in labels)
    conf = dj.assign_confirmation(spark, bench_dir).collect()
    assert abs(sum(r["confirm_number"] for r in conf) / len(conf) - 5e6) < 0.01 * 5e6
    for r in conf[:5000]:
        gap = (r["confirm_date"].date() - r["allocation_tradedatetime"].date()).days
        assert 1 <= gap <= 5 and 9 <= r["confirm_date"].hour < 18


def test_gate_rate(spark, bench_dir):
    rows = dj.day_of_month_gate(spark, bench_dir).groupBy("day_of_month").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("passes").cast("double")).alias("rate")
    ).collect()
    for r in rows:
        if r["n"] >= 1000:
            assert abs(r["rate"] - min(1.0, (69.5 + r["day_of_month"]) / 100)) < 0.03


def test_bernoulli_and_exact(spark, bench_dir):
    n = spark.read.parquet(f"{bench_dir}/entity_extract.parquet").count()
    kept = dj.bernoulli_sample(spark, bench_dir).count()
    assert abs(kept - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    total = spark.read.parquet(f"{bench_dir}/served_allocations.parquet").count()
    assert dj.sample_exact_fraction(spark, bench_dir).count() == math.floor(total * 0.5 + 0.5)
    blanked = dj.blank_entity_keys(spark, bench_dir)
    assert blanked.filter("blanked").count() == math.floor(n * 0.05 + 0.5)
    assert blanked.count() == n


@pytest.mark.parametrize("n,k", [(9, 0), (10, 1), (30, 2)])
def test_exact_counts_small(spark, n, k):
    df = spark.range(0, n).select(F.col("id").cast("string").alias("key"))
    from settlewise.operators.sampling import flag_exact_fraction

    assert flag_exact_fraction(df, 0.05, 42, "t", "key", "c").filter("c").count() == k


def test_unconfirm_by_id(spark, sf_dir):
    out = dj.unconfirm_allocations(spark, sf_dir).collect()
    by_id = {}
    for r in out:
        if r["allocation_id"] is not None:
            by_id.setdefault(r["allocation_id"], set()).add(r["settlement_confirm_number"] is None)
    assert all(len(v) == 1 for v in by_id.values())


def test_daily_pool(spark, sf_dir):
    pool = dj.daily_entity_pool(spark, sf_dir)
    per_day = {r["day"]: r["n"] for r in pool.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    m = spark.read.parquet(f"{sf_dir}/entity_extract.parquet").filter("ns1_lei IS NOT NULL").count()
    assert all(v <= 500 for v in per_day.values())
    for v in per_day.values():
        assert abs(v - min(500, 0.1 * m)) <= 4 * math.sqrt(m * 0.09) + 1


def test_pick_and_samples(spark, sf_dir):
    picked = dj.pick_from_domain(spark, sf_dir).collect()
    booked = spark.read.parquet(f"{sf_dir}/block_extract.parquet")
    pairs = {(r[0], r[1], r[2]) for r in booked.select("base_product", "asset_class", "sub_product").distinct().collect()}
    currencies = {r[0] for r in booked.select("currency").distinct().collect()}
    for r in picked:
        if any(p[0] == r["base_product"] for p in pairs):
            assert (r["base_product"], r["asset_class"], r["sub_product"]) in pairs
        assert r["currency"] in currencies
    swr = dj.sample_with_replacement(spark, sf_dir).collect()
    assert sorted(r["draw"] for r in swr) == list(range(1, 32401))
    ps = dj.pair_samples(spark, sf_dir).collect()
    assert sorted(r["draw"] for r in ps) == list(range(1, 32401))
    assert all(r["allocation_lei"] not in (None, "") for r in ps)


def test_impute_never_own_block(spark, sf_dir):
    out = dj.impute_counterparty(spark, sf_dir).filter("manual_lei").collect()
    assert out and all(r["block_lei"] is None or r["allocation_lei"] != r["block_lei"] for r in out)
    assert all(r["allocation_lei"] is None for r in out if r["block_lei"] is None)


def test_draws_repeatable(spark, sf_dir):
    first = sorted(map(tuple, dj.assign_business_time(spark, sf_dir).collect()))
    second = sorted(map(tuple, dj.assign_business_time(spark, sf_dir).collect()))
    assert first == second
    a = sorted(map(tuple, dj.sample_exact_fraction(spark, sf_dir).collect()), key=repr)
    b = sorted(map(tuple, dj.sample_exact_fraction(spark, sf_dir).collect()), key=repr)
    assert a == b


def test_domain_draws_stay_in_their_group(spark, sf_dir):
    from settlewise.operators import sampling

    booked = spark.read.parquet(f"{sf_dir}/block_extract.parquet")
    rows = spark.read.parquet(f"{sf_dir}/served_blocks.parquet").select("block_trade_id", "base_product")
    spec = [sampling.DomainDraw(booked, ["asset_class", "sub_product"], "t", [F.col("block_trade_id")], group=["base_product"])]
    picked = sampling.pick_many(rows, spec, 42).collect()
    pairs = {tuple(r) for r in booked.select("base_product", "asset_class", "sub_product").distinct().collect()}
    assert len(picked) == rows.count()
    for r in picked:
        if any(p[0] == r["base_product"] for p in pairs):
            assert (r["base_product"], r["asset_class"], r["sub_product"]) in pairs
        else:
            assert r["asset_class"] is None


@pytest.mark.parametrize("job", ["sample_with_replacement", "pair_samples", "impute_counterparty"])
def test_draws_do_not_depend_on_shuffle_partitions(spark, small_dir, job):
    results = []
    for n in ("8", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(repr, getattr(dj, job)(spark, small_dir).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_ordinal_by_one_column_carrying_others(spark):
    df = spark.range(0, 80000, numPartitions=6).select(
        F.xxhash64("id").alias("k"), F.col("id").alias("a"), F.col("id").cast("string").alias("b"))
    rows = numbering.add_ordinal(df, [F.col("k")]).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in rows] == list(range(1, 80001))
    assert all(x["k"] <= y["k"] for x, y in zip(rows, rows[1:]))


def test_imputation_audit_tracks_gate(spark, bench_dir):
    rows = dj.imputation_audit(spark, bench_dir).collect()
    assert rows
    for r in rows:
        assert r["imputed"] <= r["empty_rows"]
        if r["empty_rows"] >= 1000:
            assert abs(r["imputed_share"] - r["expected_share"]) < 0.03


@pytest.mark.parametrize("n,frac", [(1, 0.5), (2, 0.5), (1000, 0.37), (20000, 0.5), (5000, 0.0), (5000, 1.0)])
def test_choose_exact_matches_full_sort(spark, n, frac):
    from settlewise.functions.draws import uniform

    df = spark.range(0, n).select(F.col("id").cast("string").alias("key"))
    got = numbering.choose_exact(df, uniform(7, "t", F.col("key")), ["key"], fraction=frac, name="c", buckets=64)
    chosen = {r["key"] for r in got.filter("c").collect()}
    k = math.floor(n * frac + 0.5)
    ranked = df.select("key", uniform(7, "t", F.col("key")).alias("u")).orderBy("u", "key").limit(k).collect()
    assert got.count() == n and chosen == {r["key"] for r in ranked}


def test_scrambled_numbers_never_repeat(spark):
    got = [r[0] for r in spark.range(256).select(scrambled(F.col("id"), 42, "t", 2)).collect()]
    assert sorted(got) == [f"{i:02X}" for i in range(256)] and got != sorted(got)
