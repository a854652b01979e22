import datetime as dt

import pytest
from pyspark.sql import functions as F

from settlewise.functions import parsing
from settlewise.jobs import extract_jobs as ej
from settlewise.jobs import pipeline_jobs as pj
from settlewise.operators import conform, lookups

from compare import assert_same_rows
from sql_tables import duck

CASES = [
    (ej.conform_entities, ej.CONFORM_ENTITIES_SQL, True),
    (ej.conform_blocks, ej.CONFORM_BLOCKS_SQL, False),
    (ej.conform_allocations, ej.CONFORM_ALLOCATIONS_SQL, True),
    (ej.filter_valid_keys, ej.FILTER_VALID_KEYS_SQL, True),
    (ej.dedupe_entities, ej.DEDUPE_ENTITIES_SQL, True),
    (ej.most_recent_entities, ej.MOST_RECENT_ENTITIES_SQL, True),
    (ej.constraint_violations, ej.CONSTRAINT_VIOLATIONS_SQL, True),
    (ej.stage_row_counts, ej.STAGE_ROW_COUNTS_SQL, True),
    (ej.shift_months, ej.SHIFT_MONTHS_SQL, True),
    (ej.add_settlement_date, ej.ADD_SETTLEMENT_DATE_SQL, True),
    (ej.fix_negative_price, ej.FIX_NEGATIVE_PRICE_SQL, True),
    (ej.distinct_domains, ej.DISTINCT_DOMAINS_SQL, True),
    (ej.desk_product_grid, ej.DESK_PRODUCT_GRID_SQL, True),
    (ej.generated_counts, ej.GENERATED_COUNTS_SQL, True),
    (ej.lookup_entity_entered, ej.LOOKUP_ENTITY_ENTERED_SQL, True),
    (ej.unmatched_trades, ej.UNMATCHED_TRADES_SQL, True),
    (ej.orphan_counts, ej.ORPHAN_COUNTS_SQL, True),
    (ej.refresh_from_lookup, ej.REFRESH_FROM_LOOKUP_SQL, True),
    (ej.update_by_keys, ej.UPDATE_BY_KEYS_SQL, True),
    (pj.reconstruct_missing_entities, ej.RECONSTRUCT_MISSING_ENTITIES_SQL, True),
    (ej.append_rows, ej.APPEND_ROWS_SQL, True),
    (ej.extract_parse_check, ej.EXTRACT_PARSE_CHECK_SQL, True),
]


@pytest.mark.parametrize("job,sql,odd_ok", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, odd_ok):
    tables_dir = request.getfixturevalue(which)
    if which == "odd_dir" and not odd_ok:
        with pytest.raises(Exception):
            job(spark, tables_dir).collect()
        return
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).sql(sql))


def test_two_digit_years(spark):
    df = spark.createDataFrame([("05-17-69",), ("05-17-70",), ("5-7-16",)], "t string")
    got = [r[0] for r in df.select(parsing.mdy_timestamp(F.col("t"), "t")).collect()]
    assert [g.year for g in got] == [2069, 1970, 2016]
    assert got[2] == dt.datetime(2016, 5, 7)


def test_bad_date_fails_job(spark):
    df = spark.createDataFrame([("02-30-16",)], "t string")
    with pytest.raises(Exception):
        df.select(parsing.mdy_timestamp(F.col("t"), "t")).collect()


def test_bad_iso_fails_but_blank_is_null(spark):
    ok = spark.createDataFrame([("",), (None,), ("2016-05-17T09:30:00Z",), ("2016-05-17T09:30:00.250Z",)], "t string")
    got = [r[0] for r in ok.select(parsing.iso_timestamp(F.col("t"), "t")).collect()]
    assert got == [None, None, dt.datetime(2016, 5, 17, 9, 30), dt.datetime(2016, 5, 17, 9, 30, 0, 250000)]
    bad = spark.createDataFrame([("2016-05-17 09:30:00",)], "t string")
    with pytest.raises(Exception):
        bad.select(parsing.iso_timestamp(F.col("t"), "t")).collect()


def test_month_end_clamps(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 3, 31, 10, 0, 0, 123456),)], "t timestamp_ntz")
    got = conform.shift_months(df, "t", 11).first()[0]
    assert got == dt.datetime(2017, 2, 28, 10, 0, 0, 123456)


def test_stub_naming(spark):
    blocks = spark.createDataFrame(
        [("X", "B"), ("X", "A"), ("X", "A"), ("X", None), (None, "N"), ("", "E")], "block_lei string, legal_name string"
    )
    register = spark.createDataFrame([("Y",)], "ns1_lei string")
    got = {r["lei"]: r for r in lookups.reconstruct_missing_entities(blocks, register).collect()}
    assert got["X"]["legalname"] == "A" and got["X"]["othername"] == "!min-out-of-3-lei-names!"
    assert None in got and "" in got


def test_update_by_keys_leaves_null_ids(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, None), ("b", 2)], "id string, n int")
    keys = df.filter(F.col("n").isNull()).select("id")
    got = sorted(lookups.update_by_keys(df, keys, "id", {"n": F.lit(None).cast("int")}).collect(), key=repr)
    assert sorted([tuple(r) for r in got], key=repr) == sorted([("a", None), ("a", None), (None, None), ("b", 2)], key=repr)


def _lei_ok(text):
    import re

    if not re.fullmatch(r"[0-9A-Z]{18}[0-9]{2}", text):
        return False
    return int("".join(str(int(ch, 36)) for ch in text)) % 97 == 1


def test_lei_check_digits_match_brute_force(spark, sf_dir):
    rows = {(r["table_name"], r["column_name"]): r for r in ej.lei_format_check(spark, sf_dir).collect()}
    for table, column in ej.LEI_COLUMNS:
        values = [r[0] for r in spark.read.parquet(f"{sf_dir}/{table}.parquet").select(column).collect() if r[0]]
        bad = sorted(v for v in values if not _lei_ok(v))
        got = rows[(table, column)]
        assert got["checked"] == len(values) and got["invalid"] == len(bad)
        assert got["example"] == (bad[0] if bad else None)
