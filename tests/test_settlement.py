import re

import pytest

from settlewise.jobs import settlement_jobs
from settlewise.jobs.pipeline_jobs import pipeline_root
from settlewise.operators import names
from settlewise.sources import stage

from compare import assert_same_rows
from sql_tables import duck

SQL_CASES = [
    (settlement_jobs.settlement_netting, settlement_jobs.SETTLEMENT_NETTING_SQL),
    (settlement_jobs.settlement_calendar_gaps, settlement_jobs.SETTLEMENT_CALENDAR_GAPS_SQL),
    (settlement_jobs.peak_open_notional, settlement_jobs.PEAK_OPEN_NOTIONAL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).sql(sql))


def test_allocations_are_netted_or_set_aside(spark, odd_dir):
    netted = settlement_jobs.settlement_netting(spark, odd_dir).selectExpr("sum(allocations)").first()[0]
    aside = stage.read_current(spark, pipeline_root(spark, odd_dir), "not_netted")
    assert netted + aside.count() == spark.read.parquet(f"{odd_dir}/served_allocations.parquet").distinct().count()
    assert aside.filter("reason IS NULL").count() == 0


def edits(a, b):
    """Least number of letters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def resolved(blocks, register, most):
    """All pairs compared: booked name to blocks, LEI and distance."""
    tidy = lambda name: re.sub(" +", " ", (name or "").lower()).strip(" ")
    leis = {lei for lei, _ in register if lei}
    count = {}
    for lei, name in blocks:
        if tidy(name) and lei not in leis:
            count[tidy(name)] = count.get(tidy(name), 0) + 1
    known = {(tidy(name), lei) for lei, name in register if lei and tidy(name)}
    out = {}
    for name, n in count.items():
        near = [(d, lei) for k, lei in known if abs(len(k) - len(name)) <= most and (d := edits(name, k)) <= most]
        out[name] = (n, *(min(near)[::-1] if near else (None, None)))
    return out


def test_names_match_all_pairs(spark, odd_dir):
    rows = lambda table, *columns: [tuple(r) for r in spark.read.parquet(f"{odd_dir}/{table}.parquet").select(*columns).collect()]
    expected = resolved(rows("block_extract", "block_lei", "legal_name"), rows("entity_extract", "ns1_lei", "ns1_legalname"), 2)
    got = {r.booked_name: (r.blocks, r.lei, r.distance) for r in settlement_jobs.resolve_unregistered_names(spark, odd_dir).collect()}
    assert got == expected and any(lei for _, lei, _ in got.values())


def test_edited_names_are_found(spark):
    # Made-up names, some edited at the start, across the 16th letter and at the end.
    register = [("A", "Northern Lights Shipping and Trading"), ("B", "a"), ("C", "ab"), (None, "lost"), ("", "lost"), ("D", "Zürich  Re")]
    blocks = [(None, "orthern Lights Shipping and Tradin"), ("x", "NNorthern Lights Shpping and Trading"), ("", " northern lights ahipping and trading "),
              ("x", "northern lights shipping"), (None, "abc"), ("x", "lost"), ("A", "registered"), (None, None), (None, "  "), ("x", "zurich re")]
    df = lambda data, schema: spark.createDataFrame(data, schema)
    got = names.resolve_unregistered(df(blocks, "block_lei string, legal_name string"), df(register, "ns1_lei string, ns1_legalname string"), 2)
    assert {r.booked_name: (r.blocks, r.lei, r.distance) for r in got.collect()} == resolved(blocks, register, 2)
