import itertools
import re

import pytest
from pyspark.sql import functions as F

from settlewise.jobs import io_jobs, review_jobs
from settlewise.jobs.pipeline_jobs import pipeline_root
from settlewise.operators import firms, resemblance
from settlewise.sources import stage


def firms_of(rows):
    """Firms by repeated merging: LEI to the least LEI of its firm and the number of its LEIs."""
    tidy = lambda t: re.sub(" +", " ", (t or "").lower()).strip(" ")
    group = {}

    def top(key):
        while group.setdefault(key, key) != key:
            key = group[key]
        return key

    for lei, legal, other, country in rows:
        keys = [("lei", lei.strip(" ").upper())] if (lei or "").strip(" ") else []
        keys += [("name", tidy(n), country) for n in (legal, other) if tidy(n) and country]
        for a, b in itertools.pairwise(keys):
            group[top(a)] = top(b)
        keys and top(keys[0])
    members = {}
    for key in list(group):
        if key[0] == "lei":
            members.setdefault(top(key), []).append(key[1])
    return {lei: (min(m), len(m)) for m in members.values() for lei in m}


def test_firms_match_merging(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/entity_extract.parquet").select(
        "ns1_lei", "ns1_legalname", "ns1_othername", "ns1_country").collect()]
    assert {r.lei: (r.firm_lei, r.firm_leis) for r in review_jobs.link_register_firms(spark, odd_dir).collect()} == firms_of(rows)


def test_long_chains_and_large_firms(spark):
    # Made-up records: a chain of 300 names, a name that many LEIs share, records without LEI or country.
    rows = [(f"c{i:03}", f"Name {i}", f" name  {i + 1}", "DE") for i in range(300)] + [(f"h{i}", "Hub", None, "FR") for i in range(200)]
    rows += [(None, "hub", "name 7", "FR"), ("", "left", "right", "US"), ("l", "LEFT", "", "US"), (" r", "Right", None, "US"), ("R ", None, None, None),
             ("x", "Hub", None, ""), ("y", "Hub", None, None), ("z", "", " ", "FR"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "ns1_lei string, ns1_legalname string, ns1_othername string, ns1_country string")
    got = {r.lei: (r.firm_lei, r.firm_leis) for r in firms.link_firms(df).collect()}
    assert got == firms_of(rows) and got["C299"] == ("C000", 300) and got["R"] == ("L", 2)


def test_masked_copies_still_join(spark, odd_dir):
    masked = io_jobs.masked_extracts(spark, odd_dir)
    extract = lambda name: spark.read.parquet(f"{odd_dir}/{name}.parquet")
    copy = lambda name: stage.read_current(spark, pipeline_root(spark, odd_dir), f"masked_{name}")
    assert masked.columns == extract("block_extract").columns
    kinds = {}
    for name, columns in io_jobs.MASKED_COLUMNS.items():
        for column, kind in columns.items():
            kinds.setdefault(kind, []).append((name, column))
        same = [c for c in extract(name).columns if c not in columns and c not in io_jobs.EMPTIED_COLUMNS.get(name, ())]
        assert copy(name).select(same).exceptAll(extract(name).select(same)).isEmpty() and copy(name).count() == extract(name).count()
    for kind, places in kinds.items():
        count = lambda read: sorted(tuple(sorted(r.places)) for r in spark.createDataFrame(
            [(v[0], f"{n}.{c} {k}") for n, c in places for v, k in ((r[:1], r[1]) for r in read(n).groupBy(c).count().collect()) if v[0]],
            "text string, place string").groupBy("text").agg(F.collect_list("place").alias("places")).collect())
        assert count(extract) == count(copy)


def test_resemblance_matches_plain_count(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(resemblance, "PIECES", 7)
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()]
    booked, made = read("block_extract"), [r for r in read("served_blocks") if r["transaction_location"] == "custom"]
    number = lambda t: float(t) if t is not None and re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", str(t)) else None
    got = {r.column_name: r for r in review_jobs.generated_resemblance(spark, odd_dir).collect()}
    assert len(got) == 15 and made
    for column, row in got.items():
        a, b = [r[column] for r in booked], [r[column] for r in made]
        if column in review_jobs.COMPARED_NUMBERS:
            a, b = [number(v) for v in a if number(v) is not None], [float(v) for v in b if v is not None]
            gaps = [abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b}]
            distance = max(gaps)
        else:
            distance = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
        assert row.distance == pytest.approx(distance) and (row.missing_values, row.new_values) == (len({*a} - {*b}), len({*b} - {*a}))


def test_resemblance_without_rows(spark):
    some = spark.createDataFrame([("a", 1.0), (None, None)], "t string, n double")
    got = resemblance.resemblance(some, some.limit(0), ["t"], ["n"]).collect()
    assert sorted(map(tuple, got)) == [("n", None, 1, 0), ("t", None, 2, 0)]
