"""Streaming risk jobs over the served tables.

The served allocations are consumed as a stream of parquet files. Output and progress
live under ``<work root>/streaming/<hash of input and as-of>``; running a job again with
the same input resumes from its checkpoint, so a stopped job never loses or doubles rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from settlewise import DEFAULT_AS_OF
from settlewise.jobs.risk_jobs import DK_RISK_SQL, SCORED_CTE
from settlewise.session import work_root
from settlewise.sources.tables import read_table, table_path
from settlewise.streaming import risk_stream

# Files taken per micro-batch, so one batch never has to hold a whole backlog.
MAX_FILES_PER_BATCH = 1000

STREAMING_RISK_SCORES_SQL = DK_RISK_SQL

STREAMING_RISK_STATS_SQL = SCORED_CTE + """
SELECT count(*) AS rows, min(dk_risk) AS min_dk_risk, max(dk_risk) AS max_dk_risk,
       avg(dk_risk) AS avg_dk_risk, stddev_samp(dk_risk) AS stddev_risk
FROM scored
"""


def _root(spark: SparkSession, source: str, as_of, name: str) -> str:
    digest = hashlib.sha1(f"{os.path.abspath(source)}|{as_of}".encode()).hexdigest()[:12]
    return f"{work_root(spark)}/streaming/{name}-{digest}"


def streaming_risk_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """DK risk factors and score of every served allocation, computed as a stream."""
    source = table_path(tables_dir, "served_allocations")
    root = _root(spark, source, as_of, "scores")
    blocks = read_table(spark, tables_dir, "served_blocks")
    query = risk_stream.start_risk_scores(spark, source, blocks, as_of, f"{root}/sink", f"{root}/checkpoint",
                                          max_files_per_trigger=MAX_FILES_PER_BATCH)
    query.awaitTermination()
    return risk_stream.read_scores(spark, f"{root}/sink")


def streaming_risk_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Table-wide DK risk statistics kept current by a streaming aggregation."""
    source = table_path(tables_dir, "served_allocations")
    root = _root(spark, source, as_of, "stats")
    blocks = read_table(spark, tables_dir, "served_blocks")
    query = risk_stream.start_risk_stats(spark, source, blocks, as_of, f"{root}/stats", f"{root}/checkpoint",
                                         max_files_per_trigger=MAX_FILES_PER_BATCH)
    query.awaitTermination()
    return risk_stream.read_stats(spark, f"{root}/stats")
