"""Delimited text at the edges of the pipeline: raw CSV extracts in, tab-separated exports out.

Exports are headerless, tab-separated and CSV-quoted. They keep every value: NULL is
written as ``\\N`` and an empty text as ``""``; quotes are doubled; tabs, newlines and
padding inside a field survive because the field is quoted and whitespace is never
trimmed; timestamps carry all six fraction digits; doubles are written in full.
A text that itself reads ``\\N`` is written with one more backslash, which reading takes off.
Reading binds columns by position to a declared schema, like an external table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlewise.schemas import all_text
from settlewise.sources import stage

NULL_TOKEN = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

TSV_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _each_text(df: DataFrame, pattern: str, new: str) -> DataFrame:
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.regexp_replace(f"`{c}`", pattern, new).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])


def export_tsv(df: DataFrame, root: str, name: str, **options) -> str:
    """Export ``df`` as a new run of the tab-separated table ``name``; returns its path.

    With ``compression="gzip"`` the files end in ``.gz``; ``read_tsv`` reads both kinds.
    """
    return stage.publish(_each_text(df, r"^(\\+N)$", r"\\$1"), root, name, fmt="csv", **TSV_WRITE_OPTIONS, **options)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of headerless tab-separated files, binding columns by position."""
    read = spark.read.format("csv").options(**TSV_READ_OPTIONS).schema(schema).load(path)
    return _each_text(read, r"^\\(\\+N)$", "$1")


def read_exported_tsv(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read the newest committed export of ``name`` by position."""
    path = stage.current_run(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed export of {name} under {root}")
    return read_tsv(spark, path, schema)


def _csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delimited files with ``file``, ``block`` (first byte of the split they were read in) and ``line``, their number in it."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"))
    in_order = Window.partitionBy("file", "block").orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select("value", "file", "block", F.row_number().over(in_order).alias("line"),
                        (F.sum(quotes).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) % 2).alias("open_after"),
                        (quotes % 2).alias("odd"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of delimited files with line breaks inside quoted fields: ``record``, and ``is_header`` for each file's first one.

    Files are read in splits. Whether a line begins inside a quoted field depends on the number of
    quotes before it: each split states whether it holds an odd number, and a running sum over the
    splits of a file tells in which state each of them begins. Only records of several lines are put
    together by a shuffle; one line after another, also across splits.
    """
    lines = _csv_lines(spark, path)
    # One row per split, for both states that it may begin in: where the last record begins.
    last_start = lambda state: F.max(F.when((F.col("open_after") + F.col("odd")) % 2 == state, F.col("line")))
    splits = lines.groupBy("file", "block").agg(
        (F.sum("odd") % 2).alias("odd"), last_start(0).alias("last_0"), last_start(1).alias("last_1"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("state", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    last = F.when(F.col("state") == 0, F.col("last_0")).otherwise(F.col("last_1"))
    splits = splits.withColumn("last", F.when(last.isNotNull(), F.struct(F.col("block"), last.alias("line")))).select(
        "file", "block", "state", F.last("last", ignorenulls=True).over(earlier).alias("carried"))

    known = lines.join(splits, ["file", "block"], "left").withColumn("state", F.coalesce(
        "state", F.raise_error(F.lit("files were split differently while being read")).cast("long")))
    starts = (F.col("open_after") + F.col("odd") + F.col("state")) % 2 == 0
    ends = (F.col("open_after") + F.col("state")) % 2 == 0
    so_far = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    start = F.last(F.when(starts, F.struct("block", "line")), ignorenulls=True).over(so_far)
    known = known.select("value", "file", "block", "line", (starts & ends).alias("whole"), F.coalesce(start, "carried").alias("start"))
    single = known.filter("whole").select("file", "start", F.col("value").alias("record"))
    pieces = known.filter("NOT whole").groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    joined = pieces.select("file", "start", F.array_join("lines.value", "\n").alias("record"))
    return single.unionByName(joined).select(
        F.regexp_replace("record", "\r$", "").alias("record"), ((F.col("start.block") == 0) & (F.col("start.line") == 1)).alias("is_header"))


def read_raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Load a comma-separated extract with a header line as an all-text staging table.

    Columns are bound by the header's names to a declared all-text schema (no inference);
    every declared column must be present, and all files must have the same header. Empty fields,
    quoted or not, read as '' so a missing LEI stays testable as empty text. Empty lines are
    skipped. Lines end with ``\\n`` or ``\\r\\n``; a large file is read by several tasks.
    """
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    header = spark.read.options(header="true", multiLine="true", encoding="UTF-8", **options).csv(path).columns
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"extract {path} lacks columns {missing}")
    parsed = csv_records(spark, path).filter("record <> ''").select(
        "is_header", F.from_csv("record", all_text(header).simpleString()[7:-1].replace(":", " "), {"mode": "FAILFAST", **options}).alias("row"))
    fields = [F.coalesce(F.col("row")[c], F.lit("")) for c in columns]
    wrong = F.concat(*[(f != F.lit(c)).cast("int").cast("string") for f, c in zip(fields, columns)]).contains("1")
    checked = F.when(F.col("is_header") & wrong, F.raise_error(F.lit(f"files of {path} have different headers")).cast("boolean"))
    return parsed.filter(~F.coalesce(checked, "is_header")).select(*[f.alias(c) for f, c in zip(fields, columns)])
