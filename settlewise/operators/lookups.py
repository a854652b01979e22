"""Lookups, updates and counts that relate trades to the entity register.

Joins here are equi-joins on text keys; NULL never matches. Rows with a NULL key skip the
join entirely (they would all hash to one shuffle partition otherwise) and are added back
unchanged. Counts of join pairs are computed from per-key counts, so a hot block or LEI
is one row per map task rather than a third of the table in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.functions.parsing import try_iso_timestamp
from settlewise.operators.skew import salted_join


def left_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str) -> DataFrame:
    """Left join ``lookup`` on ``df[key] = lookup[lookup_key]``; NULL keys bypass the shuffle.

    Every row of ``df`` appears once per matching lookup row, or once with NULL lookup
    columns when none matches. The lookup key column is not kept. Hot keys (such as an
    empty LEI on a quarter of the rows) are spread over tasks (see ``skew.salted_join``).
    """
    right = lookup.filter(F.col(lookup_key).isNotNull())
    if lookup_key != key:
        right = right.withColumnRenamed(lookup_key, key)
    keyed = df.filter(F.col(key).isNotNull())
    joined = salted_join(keyed, right, key, "left")
    joined = joined.select(*df.columns, *[c for c in right.columns if c != key])
    nulls = df.filter(F.col(key).isNull())
    return joined.unionByName(nulls, allowMissingColumns=True)


def register_publication(register: DataFrame) -> DataFrame:
    """The register as (ns1_lei, publication): LEI and its parsed publication time."""
    return register.select("ns1_lei", try_iso_timestamp(F.col("publicationdatetime")).alias("publication"))


def earliest_publication(register: DataFrame) -> DataFrame:
    """One row per non-NULL register LEI with its earliest publication time."""
    return (
        register_publication(register)
        .filter(F.col("ns1_lei").isNotNull())
        .groupBy("ns1_lei")
        .agg(F.min("publication").alias("publication"))
    )


def register_leis(register: DataFrame, col: str = "ns1_lei") -> DataFrame:
    """Distinct non-NULL LEIs of the register."""
    return register.select(F.col(col).alias("__lei")).filter(F.col("__lei").isNotNull()).distinct()


def lookup_entity_entered(blocks: DataFrame, register: DataFrame) -> DataFrame:
    """Each block with the publication time of every register row of its LEI (left join)."""
    pubs = register_publication(register).withColumnRenamed("publication", "gmei_entered")
    b = blocks.select("block_trade_id", "block_lei")
    return left_lookup(b, pubs, "block_lei", "ns1_lei").select("block_trade_id", "block_lei", "gmei_entered")


def unmatched(df: DataFrame, key: str, register: DataFrame, register_col: str = "ns1_lei") -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no register LEI (NULL keys included, unshuffled)."""
    leis = register_leis(register, register_col)
    keyed = df.filter(F.col(key).isNotNull())
    return salted_join(keyed, leis.withColumnRenamed("__lei", key), key, "left_anti").select(*df.columns).unionByName(df.filter(F.col(key).isNull()))


def join_pair_count(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One-row count of the pairs an inner join of ``left`` and ``right`` on ``key`` makes."""
    lc = left.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    rc = right.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__m"))
    return lc.join(rc, key).agg(F.coalesce(F.sum(F.col("__n") * F.col("__m")), F.lit(0)).cast("long").alias("rows"))


def orphan_counts(blocks: DataFrame, allocations: DataFrame, register: DataFrame) -> DataFrame:
    """Block rows, and (allocation, block) pairs, whose counterparty LEI is not in the register."""
    orphan_blocks = unmatched(blocks, "block_lei", register).agg(F.count(F.lit(1)).cast("long").alias("orphans"))
    per_alloc = allocations.groupBy("block_trade_id", "allocation_lei").agg(F.count(F.lit(1)).alias("__n"))
    orphan_allocs = unmatched(per_alloc, "allocation_lei", register)
    orphan_allocs = orphan_allocs.filter(F.col("block_trade_id").isNotNull()).groupBy("block_trade_id").agg(F.sum("__n").alias("__n"))
    per_block = blocks.filter(F.col("block_trade_id").isNotNull()).groupBy("block_trade_id").agg(F.count(F.lit(1)).alias("__m"))
    alloc_total = orphan_allocs.join(per_block, "block_trade_id").agg(
        F.coalesce(F.sum(F.col("__n") * F.col("__m")), F.lit(0)).cast("long").alias("orphans")
    )
    return orphan_blocks.select(F.lit("blocks").alias("table_name"), "orphans").unionByName(
        alloc_total.select(F.lit("allocations").alias("table_name"), "orphans")
    )


def refresh_from_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, col: str, new_col: str) -> DataFrame:
    """Set ``col`` from ``lookup[new_col]`` where ``key`` matches; keep the old value elsewhere.

    ``lookup`` must hold at most one row per key, so no row fans out.
    """
    joined = left_lookup(df, lookup.select(lookup_key, F.col(new_col).alias("__new"), F.lit(True).alias("__hit")), key, lookup_key)
    return joined.withColumn(col, F.when(F.col("__hit"), F.col("__new")).otherwise(F.col(col))).drop("__new", "__hit")


def update_by_keys(df: DataFrame, keys: DataFrame, key: str, assignments: dict[str, Column]) -> DataFrame:
    """Apply ``assignments`` to every row whose ``key`` is in ``keys`` (a one-column frame).

    NULL keys are never updated. The key set is made distinct first, so no row fans out.
    """
    marked = keys.select(F.col(keys.columns[0]).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    marked = marked.withColumn("__hit", F.lit(True))
    joined = left_lookup(df, marked, key, "__k")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    for name, value in assignments.items():
        joined = joined.withColumn(name, F.when(hit, value).otherwise(F.col(name)))
    return joined.drop("__hit")


def reconstruct_missing_entities(blocks: DataFrame, register: DataFrame, register_col: str = "ns1_lei") -> DataFrame:
    """One stub entity per block LEI the register lacks (NULL and '' each form a group).

    legalname is the least non-NULL booked name in binary order; othername records how
    many rows carried a name: ``!min-out-of-<count>-lei-names!``. Address and status fields
    are '' and parent_lei is NULL. Grouping aggregates on the map side first.
    """
    missing = unmatched(blocks.select("block_lei", "legal_name"), "block_lei", register, register_col)
    grouped = missing.groupBy("block_lei").agg(
        F.min("legal_name").alias("legalname"),
        F.count("legal_name").alias("__named"),
    )
    empty = F.lit("")
    return grouped.select(
        F.col("block_lei").alias("lei"),
        "legalname",
        F.concat(F.lit("!min-out-of-"), F.col("__named").cast("string"), F.lit("-lei-names!")).alias("othername"),
        empty.alias("addresslineone"), empty.alias("addresslinetwo"), empty.alias("addresslinethree"),
        empty.alias("addresslinefour"), empty.alias("city"), empty.alias("state"), empty.alias("country"),
        empty.alias("postcode"), empty.alias("entitystatus"),
        F.lit(None).cast("string").alias("parent_lei"),
    )
