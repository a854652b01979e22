"""Matching names that were typed slightly differently.

Two names within k edits share a form with at most k letters removed from each, and so do their
beginnings. All such forms of the beginnings are keys of an equi-join, so no name is compared with
all others. The edit distance of the whole names then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of a name whose shortened forms are keys; with two removals they make at most 137 keys.
BEGINNING = 16


def plain(name: Column) -> Column:
    """Lower case, no spaces at the ends and single ones inside; NULL when nothing is left."""
    tidy = F.trim(F.regexp_replace(F.lower(name), " +", " "))
    return F.when(tidy != "", tidy)


def shortened(name: Column, most: int) -> Column:
    """The beginning of a name and all its forms with up to ``most`` letters removed."""
    without = lambda s: F.when(s == "", F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.length(s)), lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))
    forms = F.array(F.substring(name, 1, BEGINNING))
    for _ in range(most):
        forms = F.array_distinct(F.flatten(F.transform(forms, lambda s: F.concat(F.array(s), without(s)))))
    return forms


def nearest_names(names: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """``name``, ``lei`` and ``distance`` of the nearest entry of ``known`` (``known_name``, ``lei``) within ``most`` edits.

    Both inputs hold each name once. Names without such an entry are left out; equally near entries yield the least LEI.
    """
    keys = lambda df, col: df.withColumn("key", F.explode(F.transform(shortened(F.col(col), most), lambda s: F.xxhash64(s))))
    pairs = keys(names.select("name"), "name").join(keys(known, "known_name"), "key").select("name", "known_name", "lei").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "known_name", most)).filter("distance >= 0")
    best = near.groupBy("name").agg(F.min(F.struct("distance", "lei")).alias("best"))
    return best.select("name", "best.lei", "best.distance")


def resolve_unregistered(blocks: DataFrame, register: DataFrame, most: int) -> DataFrame:
    """A register LEI for each name booked without a registered LEI, by the closest legal name.

    Every plain booked name comes once, with the number of its blocks; LEI and distance are NULL
    when no register name is within ``most`` edits. NULL and blank names are left out.
    """
    leis = register.filter("ns1_lei <> ''").select(F.col("ns1_lei").alias("block_lei")).distinct()
    booked = blocks.select("block_lei", plain(F.col("legal_name")).alias("name")).filter("name IS NOT NULL").groupBy("block_lei", "name").agg(
        F.count("*").alias("blocks"))
    names = booked.join(leis, "block_lei", "left_anti").groupBy("name").agg(F.sum("blocks").alias("blocks"))
    known = register.filter("ns1_lei <> ''").select(plain(F.col("ns1_legalname")).alias("known_name"), F.col("ns1_lei").alias("lei")).filter(
        "known_name IS NOT NULL").groupBy("known_name").agg(F.min("lei").alias("lei"))
    return names.join(nearest_names(names, known, most), "name", "left").select(F.col("name").alias("booked_name"), "blocks", "lei", "distance")
