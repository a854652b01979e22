"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, and queues them all again for each
further pass. A document's virtual finish time is the number of words its source has sent up
to and including it, divided by the source's target. Taking documents in order of finish time
until the word budget is spent serves all sources in proportion to their targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlewise.llm.store import stored
from settlewise.llm.text import WORD_PATTERN, documents

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
# Slices of each source's shuffled queue; sums per slice turn one long running sum into short ones.
SLICES = 4096
# Steps on the axis of finish times; only documents of the step that crosses the budget are ranked.
TIME_STEPS = 1 << 16


def share_out(sizes: list[float], weights: list[float], budget: float, most: float = MAX_PASSES) -> list[float]:
    """Split ``budget`` by weight, no share above ``most`` times its size, the excess going to the others.

    Sources without words get nothing. If the budget exceeds all limits, every share is its limit.
    """
    out, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = float(budget)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = unit * weights[i]
            break
        for i in full:
            out[i] = most * float(sizes[i])
            left -= out[i]
        open_ = [i for i in open_ if i not in set(full)]
    return out


def source_targets(sized: DataFrame, weights=WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    A mixture states a weight for each source, so the list of sources is as short as a
    configuration and is worked out on the driver. Order is by code point, null last.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["n"] for r in rows]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(rows))], budget_share * sum(sizes))
    return sized.sparkSession.createDataFrame(
        [(r["source"], s, t) for r, s, t in zip(rows, sizes, targets)],
        "source string, source_size long, target double")


def queue(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``sent``: the words its source has sent once this row is sent.

    The shuffled order follows a hash of the document id, so reruns agree. The queue is cut
    into slices by the leading bits of the hash; each row adds a running sum within its slice
    to the total of the slices before, so that no task holds a whole source.
    """
    hashed = sized.withColumn("spot", F.xxhash64(F.lit("mix"), "doc_id")).withColumn(
        "slice", F.shiftrightunsigned("spot", 64 - SLICES.bit_length() + 1))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = hashed.groupBy("source", "slice").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("of"), F.col("slice").alias("at"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts = starts.join(F.broadcast(targets), F.col("of").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "slice").orderBy("spot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.withColumn("run", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at"))
    ).withColumn("sent", F.col("start") + F.col("run")).drop("of", "at", "start", "run", "slice")


def finish_time(turn: Column | int) -> Column:
    """Virtual finish time of a row's copy in pass ``turn`` (0 for the first); none without a target."""
    return F.when(F.col("target") > 0, (F.col("sent") + turn * F.col("source_size")) / F.col("target"))


def mix(docs: DataFrame, weights=WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """Say how often the mixture takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words; further columns pass through).
    Adds ``source_size``, ``target`` (of the source, in words) and ``copies`` (0 to 2).
    Documents without words take no part and get 0 copies; null is a source of its own;
    repeated rows queue one after the other. An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", "size"))
    targets = source_targets(sized, weights, budget_share)
    queued = queue(docs, targets)
    copies = queue(sized, targets).withColumn("turn", F.explode(F.array(*[F.lit(i) for i in range(MAX_PASSES)])))
    copies = copies.where("size > 0").select("size", "spot", "doc_id", "turn", finish_time(F.col("turn")).alias("time"))
    cut = _cut(copies, targets)
    taken = lambda i: F.when(F.col("size") > 0, F.coalesce(
        F.struct(finish_time(i), "spot", "doc_id", F.lit(i)) <= F.struct(*[F.lit(v).cast(t) for v, t in zip(cut, ("double", "long", "long", "int"))]), F.lit(False))
    ).otherwise(F.lit(False)).cast("int")
    return queued.withColumn("copies", sum((taken(i) for i in range(1, MAX_PASSES)), taken(0))).drop("spot", "sent")


def _cut(copies: DataFrame, targets: DataFrame) -> tuple:
    """The last copy that still fits the budget, as (time, spot, doc_id, turn).

    Copies are counted by step of finish time (at most TIME_STEPS rows come back); only the
    step in which the budget runs out is sorted row by row.
    """
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # Finish times of what can be taken lie around 1, when every source has met its target.
    step = F.least(F.floor(F.col("time") * (TIME_STEPS // 2)), F.lit(TIME_STEPS)).alias("step")
    spent, none = 0, (-1.0, 0, 0, 0)
    for row in copies.groupBy(step).agg(F.sum("size").alias("n")).where("step is not null").orderBy("step").collect():
        if spent + row["n"] > budget:
            order = Window.partitionBy("step").orderBy("time", "spot", "doc_id", "turn").rowsBetween(Window.unboundedPreceding, 0)
            last = copies.withColumn("step", step).where(F.col("step") == row["step"]).withColumn(
                "total", F.sum("size").over(order)).where(F.col("total") + spent <= budget).agg(
                F.max(F.struct("time", "spot", "doc_id", "turn"))).first()[0]
            return tuple(last) if last else (row["step"] / (TIME_STEPS // 2), -(1 << 63), -(1 << 63), 0)
        spent += row["n"]
    return (float("inf"), 0, 0, 0) if spent else none


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: each document as often as the mixture takes it, with its own columns."""
    packed = docs.select("doc_id", "source", F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    taken = mix(packed).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def mixture_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, its source's size and target, and the words the mixture takes from it."""
    docs = documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
