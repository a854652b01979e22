import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from settlewise.jobs import io_jobs, risk_jobs
from settlewise.operators import hierarchy
from settlewise.schemas import FUTURE_ALLOCATION_SCHEMA, all_text
from settlewise.session import work_root
from settlewise.sources import delimited, stage

from compare import assert_same_rows, sorted_rows
from sql_tables import duck


@pytest.mark.parametrize("job,sql", [
    (io_jobs.tsv_round_trip, io_jobs.TSV_ROUND_TRIP_SQL),
    (io_jobs.replace_stage_table, io_jobs.REPLACE_STAGE_TABLE_SQL),
    (io_jobs.ultimate_parent, io_jobs.ULTIMATE_PARENT_SQL),
    (risk_jobs.risk_report_from_extracts, risk_jobs.RISK_REPORT_FROM_EXTRACTS_SQL),
], ids=["tsv_round_trip", "replace_stage_table", "ultimate_parent", "risk_report_from_extracts"])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).sql(sql))


def test_tsv_keeps_awkward_text(spark, tmp_path):
    # Made-up rows for the test: empty text, NULL, tabs, quotes, newlines and padding.
    texts = ["", None, "a\tb", 'say "hi"', "two\nlines", "  padded  ", "x,y", "ünï"]
    rows = [
        (dt.datetime(2017, 3, 8, 9, 0, 0, 123456), t, 0.1 + i, 1e10 / 3, t, t, t, t, t,
         dt.datetime(2017, 3, 11, 9, 0, 0, 1), i, None, None)
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, FUTURE_ALLOCATION_SCHEMA)
    path = delimited.export_tsv(df, str(tmp_path), "awkward")
    back = delimited.read_tsv(spark, path, FUTURE_ALLOCATION_SCHEMA)
    assert sorted_rows(back.collect()) == sorted_rows(df.collect())


def test_stage_ignores_interrupted_run(spark, tmp_path):
    root = str(tmp_path)
    first = spark.createDataFrame([(1,), (2,)], "x int")
    stage.publish(first, root, "t")
    # A run stopped midway leaves files but no commit marker.
    partial = os.path.join(root, "t", "run-99999999T999999999999-deadbeef")
    spark.createDataFrame([(7,)], "x int").write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert sorted(r.x for r in stage.read_current(spark, root, "t").collect()) == [1, 2]
    second = spark.createDataFrame([(3,)], "x int")
    assert [r.x for r in stage.replace_table(second, root, "t").collect()] == [3]


def test_replace_twice_same_rows(spark, sf_dir):
    once = io_jobs.replace_stage_table(spark, sf_dir).count()
    twice = io_jobs.replace_stage_table(spark, sf_dir).count()
    assert once == twice == spark.read.parquet(f"{sf_dir}/allocation_extract.parquet").count()


def test_raw_csv_reads_empty_as_text(spark, tmp_path):
    path = tmp_path / "x.csv"
    # Made-up extract lines: quoted and unquoted empties, an embedded comma and quote.
    path.write_text('b,a\n"",\n"q,""z""",  pad \n', encoding="utf-8")
    got = delimited.read_raw_csv(spark, str(path), ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [("", ""), ("  pad ", 'q,"z"')]


def test_large_csv_is_read_in_splits(spark, tmp_path):
    # Made-up records with quotes, and fields whose line breaks run over many splits of the file.
    rows = [(str(i), ["plain", 'say "hi", twice', "two\nlines", "", "\n\n" + "long, \n" * 300, '"', "a\n\"b\"\n,"][i % 7], f" {i} ") for i in range(700)]
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([("id", "text", "pad"), *rows])
    with open(tmp_path / "b.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\r\n", quoting=csv.QUOTE_ALL).writerows([("id", "text", "pad"), ("x", "last\n", "")])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = delimited.read_raw_csv(spark, str(tmp_path), ["id", "pad", "text"])
        assert delimited._csv_lines(spark, str(tmp_path)).select("file", "block").distinct().count() > 50
        assert sorted(map(tuple, got.collect())) == sorted([(i, pad, text) for i, text, pad in rows] + [("x", "", "last\n")])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_files_need_one_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="different headers"):
        delimited.read_raw_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_cycle_and_missing_parent(spark):
    rows = [
        ("A", "B", "2"), ("B", "C", "2"), ("C", None, "2"),  # chain A -> B -> C
        ("X", "Y", "1"), ("Y", "X", "1"),                      # cycle
        ("Z", "X", "1"),                                       # runs into the cycle
        ("P", "NOT-IN-REGISTER", "1"), ("S", "S", "1"),
        ("A", "C", "1"),                                       # older row of A, ignored
    ]
    cols = ["ns1_lei", "ns1_relatedlei", "lastupdatedate"]
    df = spark.createDataFrame(rows, cols)
    got = {r["lei"]: (r["ultimate_lei"], r["depth"]) for r in hierarchy.ultimate_parent(df).collect()}
    assert got["A"] == ("C", 2) and got["B"] == ("C", 1) and got["C"] == ("C", 0)
    assert got["X"] == (None, None) and got["Y"] == (None, None) and got["Z"] == (None, None)
    assert got["P"] == ("P", 0) and got["S"] == ("S", 0)


def test_work_root_follows_checkpoint_dir(spark):
    assert work_root(spark).startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
    assert all_text(["a"]).fieldNames() == ["a"]


def test_tsv_keeps_line_breaks_and_null_token(spark, tmp_path):
    from settlewise.sources import delimited

    # Made-up texts that the format itself uses.
    given = [("a\rb", 1), ("a\r\nb", 2), ("\\N", 3), ("\\\\N", 4), (None, 5), ("", 6), ("x\ty", 7)]
    df = spark.createDataFrame(given, "t string, n int").coalesce(1)
    path = delimited.export_tsv(df, str(tmp_path), "odd")
    assert sorted(map(tuple, delimited.read_tsv(spark, path, df.schema).collect()), key=lambda r: r[1]) == given


def test_iso_time_keeps_its_wall_clock_in_any_session(spark):
    from settlewise.functions.parsing import try_iso_timestamp

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2016-03-13T02:30:00Z",)], "t string").select(
            try_iso_timestamp(F.col("t")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "2016-03-13 02:30:00"
