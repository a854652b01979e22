"""Structured Streaming versions of the DK risk score and its table-wide statistics.

Allocations arrive as parquet files appended to a folder; blocks are a static table.
Both queries keep their progress in a checkpoint folder, so a query stopped at any point
and started again with the same folders resumes where it left off:

* scores go to a file sink, whose commit log makes each micro-batch's files visible
  exactly once, so no scored row is lost or doubled by a restart;
* statistics are a streaming aggregation whose running state (count, min, max, mean and
  second moment) lives in the checkpoint; each micro-batch publishes the complete
  one-row result as a new run of a stage table, so a replayed batch rewrites the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlewise.operators import risk
from settlewise.schemas import FUTURE_ALLOCATION_SCHEMA
from settlewise.sources import stage


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def allocation_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Served allocations appended to ``path`` as parquet, read as an unbounded stream.

    ``path`` is a folder that receives new files, or a single file, which is watched in
    its folder by name.
    """
    reader = spark.readStream.schema(FUTURE_ALLOCATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_risk_scores(
    spark: SparkSession, allocations_path: str, blocks: DataFrame, as_of, sink_path: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None, until_caught_up: bool = True,
) -> StreamingQuery:
    """Score arriving allocations against the static blocks into a parquet file sink.

    ``as_of`` is fixed when the query starts. With ``until_caught_up`` the query processes
    everything available and stops (``availableNow``); otherwise it runs continuously.
    """
    scored = risk.dk_risk(allocation_stream(spark, allocations_path, max_files_per_trigger), blocks, as_of)
    writer = scored.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def start_risk_stats(
    spark: SparkSession, allocations_path: str, blocks: DataFrame, as_of, stats_root: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None, until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep rows, min, max, mean and sample deviation of dk_risk current as allocations arrive."""
    scored = risk.dk_risk(allocation_stream(spark, allocations_path, max_files_per_trigger), blocks, as_of)
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("dk_risk").alias("min_dk_risk"),
        F.max("dk_risk").alias("max_dk_risk"),
        F.avg("dk_risk").alias("avg_dk_risk"),
        F.stddev_samp("dk_risk").alias("stddev_risk"),
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        stage.publish(batch.coalesce(1), stats_root, "risk_stats")

    writer = stats.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_scores(spark: SparkSession, sink_path: str) -> DataFrame:
    """The scored rows committed so far by the file sink."""
    return spark.read.parquet(sink_path)


def read_stats(spark: SparkSession, stats_root: str) -> DataFrame:
    """The latest published statistics row."""
    return stage.read_current(spark, stats_root, "risk_stats").select(
        F.col("rows").cast("long"), "min_dk_risk", "max_dk_risk", "avg_dk_risk", "stddev_risk"
    )
