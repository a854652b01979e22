from pyspark.sql import functions as F

from settlewise.operators.skew import SALTS, salted_join


def test_join_unchanged(spark):
    # Made-up rows: one key holds half of the left side; NULL keys and repeats included.
    left = spark.range(0, 4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.col("id").cast("string")).alias("k"), F.col("id"))
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "k string, v int")
    for how in ("inner", "left", "left_anti"):
        plain, salted = left.join(right, "k", how), salted_join(left, right, "k", how)
        assert salted.columns == plain.columns
        assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_key_is_spread_over_tasks(spark):
    left = spark.range(0, 4000).select(F.lit("hot").alias("k"), "id")
    right = spark.createDataFrame([("hot", 1)], "k string, v int").hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = salted_join(left, right, "k").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) >= SALTS // 2
    assert max(r["count"] for r in sizes) < 2000


def test_repeated_side_is_never_broadcast(spark):
    # By Spark's estimate the right side is small, because the estimate leaves out its repetition.
    left = spark.range(0, 100).select(F.col("id").cast("string").alias("k"), "id")
    right = spark.range(0, 100).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v"))
    for how in ("inner", "left", "left_anti"):
        joined = salted_join(left, right, "k", how)
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
