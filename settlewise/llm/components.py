"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (``a``, ``b``).

    Every node points to its smallest neighbour if that is smaller. Pointers are followed to
    their ends, links are redrawn between the ends, and so on until none is left: each turn at
    least halves the nodes that still have links.
    """
    roots, links = None, links.select("a", "b").where("a <> b")
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("root")))
        if least.isEmpty():
            return roots if roots is not None else least
        least = _follow(least)
        roots = least if roots is None else stored(_through(roots, least))
        links = stored(_redrawn(links, least))


def _through(roots: DataFrame, step: DataFrame) -> DataFrame:
    """Each node's root moved on by ``step``; roots that ``step`` lacks stay."""
    onward = step.select(F.col("node").alias("via"), F.col("root").alias("onward"))
    return roots.join(onward, F.col("root") == F.col("via"), "left").select("node", F.coalesce("onward", "root").alias("root"))


def _follow(pointers: DataFrame) -> DataFrame:
    """Pointers to the end of their chains, whose length halves with each join."""
    while True:
        ends = pointers.where("node = root").select(F.col("node").alias("end"))
        if pointers.join(ends, F.col("root") == F.col("end"), "left_anti").isEmpty():
            return pointers
        pointers = stored(_through(pointers, pointers))


def _redrawn(links: DataFrame, roots: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        end = roots.select(F.col("node").alias(side), F.col("root").alias("to"))
        links = links.join(end, side).withColumn(side, F.col("to")).drop("to")
    return links.select("a", "b").where("a <> b").distinct()
