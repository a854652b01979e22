"""Stage tables that are replaced atomically.

A stage writes each run into a fresh run folder ``<root>/<name>/run-<time>-<id>``. Spark's
output committer writes ``_SUCCESS`` only after every task committed, so a run stopped
midway never gets the marker. Readers take the newest run folder that has it. Replacing a
table is therefore atomic: readers see either the previous complete run or the new one,
never leftovers, partial files or both runs at once. Nothing is deleted; old run folders
can be expired by the storage's own retention rules.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("settlewise")

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_run_path(root: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def current_run(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed run of a stage table, or None when there is none."""
    fs, pattern = _fs(spark, f"{root.rstrip('/')}/{name}/run-*/{SUCCESS_MARKER}")
    statuses = fs.globStatus(pattern)
    if not statuses:
        return None
    runs = sorted(str(s.getPath().getParent().toString()) for s in statuses)
    return runs[-1]


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new run of stage table ``name`` and return the run's path."""
    path = new_run_path(root, name)
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    log.info("published %s -> %s", name, path)
    return path


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read the newest committed run of stage table ``name``."""
    path = current_run(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed run of {name} under {root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def replace_table(df: DataFrame, root: str, name: str, **options) -> DataFrame:
    """Replace stage table ``name`` with ``df`` and return the table as now published.

    The returned frame reads the written files, so later steps start from a short plan.
    """
    spark = df.sparkSession
    publish(df, root, name, **options)
    return read_current(spark, root, name)
