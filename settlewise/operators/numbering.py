"""Row numbering and exact-size selection without sending a table through one task.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into a single task.
These helpers keep the work spread:

* ``add_ordinal`` numbers rows 1..n in a stated order: range-partition and sort on the
  order, count each partition, and add the running total of earlier partitions (a table of
  one row per partition) to each row's position inside its partition.
* ``number_rows`` numbers rows 1..n (per group) in an arbitrary but fixed order, which is
  all a uniform draw needs: rows are hashed into buckets, numbered inside each bucket, and
  offset by the sizes of earlier buckets. No sampling pass, no global sort.
* ``choose_exact`` flags exactly k rows chosen uniformly by a keyed draw: rows are
  bucketed on the draw, bucket sizes locate the bucket holding the k-th smallest draw, that
  bucket is split into sub-buckets the same way, and only one sub-bucket is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.session import checkpoint_root


# Hash buckets of number_rows. Fixed, so that the same rows get the same numbers in every session.
NUMBER_BUCKETS = 1024


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``cols`` where NULL equals NULL, keeping one copy of each column."""
    if not cols:
        return left.crossJoin(F.broadcast(right)) if how == "inner" else left.join(F.broadcast(right), how=how)
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in cols])


def add_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the whole table.

    ``order`` should be a total order (end it with enough columns to separate rows that
    differ); rows equal on every order column are interchangeable.
    """
    n = partitions or _partitions(df)
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    # Range borders come from a sample. Both branches below must see the same ones.
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # Offsets hold one row per shuffle partition: a size bound known before running.
    numbered = ordered.join(F.broadcast(offsets), "__pid")
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return numbered.withColumn(name, F.col("__off") + position + F.lit(1)).drop("__pid", "__mid", "__off")


def number_rows(
    df: DataFrame,
    key: list[str],
    group: list[str] | None = None,
    name: str = "n",
    size_name: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows 1..n within each ``group`` (the whole table if none).

    ``key`` must identify rows within a group; the numbering is a fixed bijection onto
    1..n, not a sort order. With ``size_name`` each row also gets its group's size.
    """
    group = list(group or [])
    b = buckets or NUMBER_BUCKETS
    keyed = df.withColumn("__b", F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(b)))
    cells = keyed.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    gw = Window.partitionBy(*group) if group else Window.partitionBy()
    cells = cells.select(
        *group, "__b",
        F.coalesce(F.sum("__n").over(gw.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.sum("__n").over(gw).alias("__size"),
    )
    inner = Window.partitionBy(*group, "__b").orderBy(*[F.col(k) for k in key])
    numbered = keyed.withColumn("__r", F.row_number().over(inner))
    out = _null_safe_join(numbered, cells, group + ["__b"])
    out = out.withColumn(name, (F.col("__off") + F.col("__r")).cast("long"))
    if size_name:
        out = out.withColumn(size_name, F.col("__size").cast("long"))
    return out.drop("__b", "__r", "__off", "__size")


def _split_cells(rows: DataFrame, bucket: str, need: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """Bucket sizes -> rows of whole buckets flagged, and the rows of the one boundary bucket.

    ``need`` is how many of ``rows`` (in bucket order) are to be chosen. Returns (decided,
    boundary): decided rows carry ``name``; boundary rows carry ``__need``, how many of them
    (in draw order) are chosen. The bucket table holds one row per non-empty bucket.
    """
    cells = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("__n"), F.max(need).alias("__k"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cells = cells.select(
        bucket, "__n",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.max("__k").over(everything).alias("__k"),
    ).select(
        bucket,
        F.when(F.col("__before") + F.col("__n") <= F.col("__k"), F.lit("all"))
        .when(F.col("__before") >= F.col("__k"), F.lit("none"))
        .otherwise(F.lit("part")).alias("__state"),
        (F.col("__k") - F.col("__before")).alias("__need_next"),
    )
    marked = rows.drop("__need").join(F.broadcast(cells), bucket)
    decided = marked.filter(F.col("__state") != "part").withColumn(name, F.col("__state") == "all")
    boundary = marked.filter(F.col("__state") == "part").withColumnRenamed("__need_next", "__need")
    return decided.drop("__state", "__need_next"), boundary.drop("__state")


def choose_exact(
    df: DataFrame,
    u: Column,
    tie: list[str],
    fraction: float | None = None,
    k: int | None = None,
    name: str = "chosen",
    buckets: int = 65536,
) -> DataFrame:
    """Flag exactly k rows: those with the k smallest draws ``u`` (ties broken by ``tie``).

    With ``fraction``, k = floor(n * fraction + 0.5) computed in decimal arithmetic, n the
    row count. When ``u`` is a keyed uniform the chosen set is a uniform k-subset.
    Rows are bucketed on the draw; bucket sizes decide whole buckets, and the one bucket
    holding the k-th draw is split again into ``buckets`` sub-buckets the same way. Only
    the rows of one sub-bucket (about n / buckets^2) are ever ranked together, and each
    bucket table holds at most ``buckets`` rows, a bound fixed up front.
    """
    b = float(buckets)
    d = df.withColumn("__u", u).withColumn("__bk", F.floor(F.col("__u") * F.lit(b)).cast("int"))
    if k is not None:
        d = d.withColumn("__need", F.lit(int(k)).cast("long"))
    else:
        counted = d.groupBy("__bk").agg(F.count(F.lit(1)).alias("__c")).agg(F.sum("__c").cast("decimal(38,0)").alias("__total"))
        d = d.crossJoin(F.broadcast(counted.select(
            F.floor(F.col("__total") * F.lit(str(fraction)).cast("decimal(38,18)") + F.lit(0.5).cast("decimal(2,1)"))
            .cast("long").alias("__need"))))
    decided, boundary = _split_cells(d, "__bk", F.col("__need"), name)
    # The draw's position inside its bucket, scaled to a sub-bucket; exact for uniforms on a
    # 2^-52 grid because the bucket count is a power of two.
    boundary = boundary.withColumn("__sb", F.floor((F.col("__u") * F.lit(b) - F.col("__bk")) * F.lit(b)).cast("int"))
    decided2, last = _split_cells(boundary, "__sb", F.col("__need"), name)
    rank = F.row_number().over(Window.partitionBy("__sb").orderBy("__u", *[F.col(t) for t in tie]))
    last = last.withColumn(name, rank <= F.col("__need"))
    cols = list(df.columns) + [name]
    return decided.select(*cols).unionByName(decided2.select(*cols)).unionByName(last.select(*cols))
