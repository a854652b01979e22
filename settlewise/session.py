"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job of this library is designed around. AQE re-plans joins at run time
# (broadcast when a side turns out small, splits skewed partitions of the hot block).
TUNED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

WORK_DIR_CONF = "spark.settlewise.work.dir"


def build_session(
    app_name: str = "settlewise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the library's tuned settings.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` so one partition of the largest shuffle fits a task (about
    128-256 MB each), e.g. a few thousand for tens of terabytes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(TUNED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Also registers it as the SparkContext checkpoint folder when that is unset, so
    ``DataFrame.checkpoint()`` writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for published stage tables and exports.

    ``spark.settlewise.work.dir`` when set, else a ``settlewise`` folder beside the
    checkpoints in ``spark.checkpoint.dir`` (shared storage on a cluster).
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_root(spark), "settlewise")
