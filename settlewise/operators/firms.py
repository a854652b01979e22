"""Register records that stand for the same firm, linked by shared LEIs and shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.operators.names import plain
from settlewise.operators.skew import salted_join
from settlewise.session import checkpoint_root


def moved(df: DataFrame, column: str, to: DataFrame) -> DataFrame:
    """``df`` with each value of ``column`` replaced by ``target`` where ``to`` (``node``, ``target``) lists it."""
    joined = salted_join(df, to.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def group_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``label``: nodes that a chain of ``links`` (``a``, ``b``) joins share one label, the least of their nodes.

    In each turn every node moves onto its least neighbour, and on to that one's, and the links
    move along. Links within one node vanish, so the table shrinks until none is left. Only minima
    are taken per node, so one with very many links is combined before the shuffle. Labels are
    best hashes: along a chain of random labels the number of nodes falls by a steady share.
    """
    checkpoint_root(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label"))
    while True:
        links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        if links.isEmpty():
            return labels
        step = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next")).checkpoint()
        step = moved(step, "next", step.withColumnRenamed("next", "target")).withColumnRenamed("next", "target").checkpoint()
        labels = moved(labels, "label", step).checkpoint()
        links = moved(moved(links, "a", step), "b", step)


def link_firms(register: DataFrame) -> DataFrame:
    """One row per LEI with the least LEI of its firm and the number of the firm's LEIs.

    Records belong together if they share an LEI, or a legal or other name in the same country,
    also through other records. Case and padding don't matter; NULL and empty values link nothing.
    """
    lei = F.upper(F.trim("ns1_lei"))
    name = lambda c: F.when(F.col("ns1_country") != "", F.md5(F.concat(F.lit("name "), plain(F.col(c)), F.lit("\n"), F.col("ns1_country"))))
    records = register.select(F.when(lei != "", lei).alias("lei"), name("ns1_legalname").alias("legal"), name("ns1_othername").alias("other"))
    records = records.distinct().withColumn("node", F.md5(F.concat(F.lit("lei "), "lei")))
    leis = records.filter("lei IS NOT NULL").select("lei", "node").distinct()
    keys = records.select(F.array_compact(F.array("node", "legal", "other")).alias("keys")).filter("size(keys) > 1")
    links = keys.select(F.col("keys")[0].alias("a"), F.explode(F.slice("keys", 2, 2)).alias("b"))
    labelled = leis.join(group_labels(leis, links), "node").select("lei", "label")
    firms = labelled.groupBy("label").agg(F.min("lei").alias("firm_lei"), F.count("*").alias("firm_leis"))
    return salted_join(labelled, firms, "label").select("lei", "firm_lei", "firm_leis")
