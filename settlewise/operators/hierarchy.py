"""Ultimate parents in the entity register by pointer jumping.

Each LEI points to its parent. Every round replaces each pointer by its target's pointer
(an equi-join of the pointer table with itself) and adds the depths, so a chain of length
L resolves in about log2(L) rounds; each round's table is checkpointed to cut lineage.
Rounds stop as soon as a round resolves no further LEI: whatever is still unresolved then
lies on, or leads into, a cycle and has no ultimate parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.session import checkpoint_root


def parent_links(register: DataFrame) -> DataFrame:
    """(lei, parent) per distinct usable LEI; its parent from its latest row.

    The latest row has the greatest lastupdatedate text, ties broken by the greatest
    related LEI (NULL lowest); chosen with a struct ``max``, aggregated map-side.
    """
    usable = register.filter(F.col("ns1_lei").isNotNull() & (F.col("ns1_lei") != ""))
    latest = usable.groupBy("ns1_lei").agg(F.max(F.struct("lastupdatedate", "ns1_relatedlei")).alias("__w"))
    return latest.select(F.col("ns1_lei").alias("lei"), F.col("__w.ns1_relatedlei").alias("parent"))


def ultimate_parent(register: DataFrame) -> DataFrame:
    """(lei, ultimate_lei, depth): the end of each LEI's parent chain and its length.

    A parent that is not in the register, or the LEI itself, ends the chain. LEIs on a
    cycle, or whose chain runs into one, get NULL for both.
    """
    spark = register.sparkSession
    checkpoint_root(spark)
    links = parent_links(register)
    nodes = links.select(F.col("lei").alias("__node"))
    # A link counts only when the parent is another LEI of the register.
    edges = links.join(nodes, links["parent"] == nodes["__node"], "left").select(
        "lei",
        F.when(F.col("__node").isNotNull() & (F.col("parent") != F.col("lei")), F.col("parent")).alias("ptr"),
    )
    state = edges.select(
        "lei",
        F.coalesce("ptr", "lei").alias("ptr"),
        F.when(F.col("ptr").isNotNull(), 1).otherwise(0).alias("depth"),
        F.col("ptr").isNull().alias("done"),
    ).checkpoint()
    pending = state.filter(~F.col("done")).count()
    while pending:
        target = state.select(
            F.col("lei").alias("__t"), F.col("ptr").alias("__tptr"),
            F.col("depth").alias("__tdepth"), F.col("done").alias("__tdone"),
        )
        todo = state.filter(~F.col("done")).join(target, F.col("ptr") == F.col("__t")).select(
            "lei", F.col("__tptr").alias("ptr"), (F.col("depth") + F.col("__tdepth")).alias("depth"),
            F.col("__tdone").alias("done"),
        )
        state = state.filter(F.col("done")).unionByName(todo).checkpoint()
        now = state.filter(~F.col("done")).count()
        if now == pending:
            break
        pending = now
    return state.select(
        "lei",
        F.when(F.col("done"), F.col("ptr")).alias("ultimate_lei"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )
