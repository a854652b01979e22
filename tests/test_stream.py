import os
import shutil

from pyspark.sql import functions as F

from settlewise.jobs import risk_jobs
from settlewise.streaming import risk_stream

from compare import assert_same_rows, sorted_rows
from sql_tables import duck


def _split(spark, sf_dir, folder, parts):
    a = spark.read.parquet(f"{sf_dir}/served_allocations.parquet").withColumn("__part", F.col("_metadata.row_index") % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        a.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_scores_resume_without_loss_or_doubles(spark, sf_dir, tmp_path):
    staged = _split(spark, sf_dir, str(tmp_path / "staged"), 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    blocks = spark.read.parquet(f"{sf_dir}/served_blocks.parquet")

    def deliver(path):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(path, f), os.path.join(inbox, os.path.basename(path) + "-" + f))

    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    deliver(staged[0])
    deliver(staged[1])
    risk_stream.start_risk_scores(spark, str(inbox), blocks, risk_jobs.DEFAULT_AS_OF, sink, ckpt,
                                  max_files_per_trigger=1).awaitTermination()
    first = risk_stream.read_scores(spark, sink).count()
    # The query stops; more files arrive; it is started again on the same folders.
    deliver(staged[2])
    deliver(staged[3])
    risk_stream.start_risk_scores(spark, str(inbox), blocks, risk_jobs.DEFAULT_AS_OF, sink, ckpt,
                                  max_files_per_trigger=1).awaitTermination()
    got = risk_stream.read_scores(spark, sink)
    assert first < got.count()
    assert_same_rows(got, duck(sf_dir).sql(risk_jobs.DK_RISK_SQL))


def test_stats_resume(spark, sf_dir, tmp_path):
    staged = _split(spark, sf_dir, str(tmp_path / "staged"), 2)
    blocks = spark.read.parquet(f"{sf_dir}/served_blocks.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stats_root, ckpt = str(tmp_path / "stats"), str(tmp_path / "ckpt")
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(path, f), os.path.join(inbox, f"{i}-{f}"))
        risk_stream.start_risk_stats(spark, str(inbox), blocks, risk_jobs.DEFAULT_AS_OF, stats_root, ckpt).awaitTermination()
    got = risk_stream.read_stats(spark, stats_root)
    want = duck(sf_dir).sql(risk_jobs.SCORED_CTE + """
        SELECT count(*) AS rows, min(dk_risk) AS min_dk_risk, max(dk_risk) AS max_dk_risk,
               avg(dk_risk) AS avg_dk_risk, stddev_samp(dk_risk) AS stddev_risk FROM scored""")
    assert sorted_rows(got.collect())[0][0] == want.fetchall()[0][0]
    assert_same_rows(got, duck(sf_dir).sql(risk_jobs.SCORED_CTE + """
        SELECT count(*) AS rows, min(dk_risk) AS min_dk_risk, max(dk_risk) AS max_dk_risk,
               avg(dk_risk) AS avg_dk_risk, stddev_samp(dk_risk) AS stddev_risk FROM scored"""))
