"""Connecting similar texts inside clusters of candidates, block by block.

Texts that share a key, directly or through others, form a cluster. A cluster is cut into blocks of
bounded size, each compared in one task. Every block also holds its cluster's hub, the text
that shares most keys. Only texts that are not linked with the hub can still have unknown links to
other blocks, so only these are taken to all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.components import components
from settlewise.llm.store import stored

# Shingles in one block; each text counts for some more, so that a block has at most 4,096 texts.
BLOCK_SHINGLES, EACH_TEXT = 1 << 20, 256

#: From rows with ``set_id``, ``text`` and further columns, and which of them ask for links, to pairs of places.
Join = Callable[[pd.DataFrame], Iterable[tuple[int, int]]]


def shared_keys(rows: DataFrame) -> DataFrame:
    """``key`` and the least ``low`` of the nodes that have it, for keys of several nodes."""
    ends = rows.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    return ends.where("low < high").select("key", "low")


def clusters(rows: DataFrame) -> DataFrame:
    """``node``, ``cluster`` and ``shared`` (its number of shared keys) of all nodes that share a ``key`` with others."""
    meeting = stored(rows.join(shared_keys(rows), "key").groupBy("node", "low").agg(F.count("*").alias("shared")))
    roots = components(meeting.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return meeting.groupBy("node").agg(F.sum("shared").alias("shared")).join(
        roots.withColumnRenamed("root", "cluster"), "node")


def joined(members: DataFrame, keys: list[str], join: Join) -> DataFrame:
    """``a`` and ``b``, ids of linked sets, from every group of ``members`` with equal ``keys``."""
    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["asking", "set_id"], ascending=False).reset_index(drop=True)
        ids = frame["set_id"]
        return pd.DataFrame([(ids[a], ids[b]) for a, b in join(frame)], columns=["a", "b"])

    return members.groupBy(*keys).applyInPandas(linked, "a binary, b binary")


def link(docs: DataFrame, sets: DataFrame, join: Join) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of every cluster.

    ``sets`` has ``set_id``, ``doc_id`` (a document with that set), ``n_shingles``, ``cluster``,
    ``shared`` and what else ``join`` reads. ``join`` gets rows with ``text`` and ``asking`` and
    returns links that connect whatever is connected by links with an asking row at one end. An
    id may stand on other texts too, which ``join`` must leave out, and a row may come twice.
    """
    per_cluster = sets.groupBy("cluster").agg(
        F.ceil(F.sum(F.col("n_shingles") + EACH_TEXT) / BLOCK_SHINGLES).alias("blocks"),
        F.max(F.struct("shared", "set_id"))["set_id"].alias("hub"))
    placed = sets.join(per_cluster, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    texts = stored(docs.select("doc_id", "text").join(placed, "doc_id"))
    is_hub, all_blocks = F.col("set_id") == F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    members = texts.withColumn("at", F.explode(F.when(is_hub, all_blocks).otherwise(F.array("block"))))
    links = stored(joined(members.withColumn("asking", F.lit(True)), ["cluster", "at"], join))
    large = texts.where("blocks > 1")
    if large.isEmpty():
        return links
    roots = components(links).withColumnRenamed("node", "set_id")
    large = large.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    hubs = large.where(is_hub).select("cluster", F.col("root").alias("hub_root")).distinct()
    large = stored(large.join(hubs, "cluster"))
    asking = large.where("root <> hub_root").withColumn("at", F.explode(all_blocks)).where("at <> block").withColumn("of", F.col("block"))
    others = large.withColumn("at", F.col("block")).join(asking.select("cluster", "at", "of").distinct(), ["cluster", "at"])
    members = asking.withColumn("asking", F.lit(True)).unionByName(others.withColumn("asking", F.lit(False)))
    return links.union(stored(joined(members, ["cluster", "at", "of"], join)))


def groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``set_id`` and ``component_id``, the least ``doc_id`` of all sets connected with it, of all ``sets``."""
    known = sets.select("set_id", "doc_id").join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    known = known.withColumn("root", F.coalesce("root", "set_id"))
    return known.join(known.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
