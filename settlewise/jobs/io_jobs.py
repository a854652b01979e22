"""Jobs at the storage edges: exports, atomic stage replacement, register hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlewise.jobs.pipeline_jobs import pipeline_root
from settlewise.operators import conform, hierarchy, masking
from settlewise.schemas import FUTURE_ALLOCATION_SCHEMA
from settlewise.session import work_root
from settlewise.sources import delimited, stage
from settlewise.sources.tables import read_extract, read_table

# What identifies a firm or person in each extract.
MASKED_COLUMNS = {
    "entity_extract": {"ns1_lei": "lei", "ns1_relatedlei": "lei", "ns1_legalname": "firm", "ns1_othername": "firm"},
    "block_extract": {"block_lei": "lei", "legal_name": "firm", "trader_name": "person", "salesperson_name": "person"},
    "allocation_extract": {"block_lei": "lei", "allocation_lei": "lei"},
}
EMPTIED_COLUMNS = {"entity_extract": ("ns1_addresslineone", "ns1_addresslinetwo", "ns1_addresslinethree", "ns1_addresslinefour")}

TSV_ROUND_TRIP_SQL = """
SELECT * FROM served_allocations
"""

REPLACE_STAGE_TABLE_SQL = """
SELECT block_trade_id, CAST(trim(amount) AS DOUBLE) AS amount, CAST(trim(price) AS DOUBLE) AS price,
       allocation_id, trade_type, settlement_depository, block_lei, allocation_lei, false AS manual_lei
FROM allocation_extract
"""

ULTIMATE_PARENT_SQL = """
WITH RECURSIVE
latest AS (
  SELECT ns1_lei AS lei,
         arg_max(ns1_relatedlei, struct_pack(l := lastupdatedate, r := ns1_relatedlei)) AS parent
  FROM entity_extract WHERE ns1_lei IS NOT NULL AND ns1_lei <> '' GROUP BY ns1_lei
),
edge AS (
  SELECT l.lei, CASE WHEN p.lei IS NOT NULL AND l.parent <> l.lei THEN l.parent END AS ptr
  FROM latest l LEFT JOIN latest p ON l.parent = p.lei
),
walk(start, cur, depth) AS (
  SELECT lei, lei, 0 FROM edge
  UNION ALL
  SELECT w.start, e.ptr, w.depth + 1 FROM walk w JOIN edge e ON e.lei = w.cur
  WHERE e.ptr IS NOT NULL AND w.depth < (SELECT count(*) FROM edge)
),
ends AS (
  SELECT w.start, w.cur, w.depth FROM walk w JOIN edge e ON e.lei = w.cur WHERE e.ptr IS NULL
)
SELECT e.lei, n.cur AS ultimate_lei, CAST(n.depth AS INTEGER) AS depth
FROM edge e LEFT JOIN ends n ON n.start = e.lei
"""


def tsv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the served allocations as headerless TSV and read them back by position."""
    served = read_table(spark, tables_dir, "served_allocations")
    path = delimited.export_tsv(served, work_root(spark), "served_allocations_tsv")
    return delimited.read_tsv(spark, path, FUTURE_ALLOCATION_SCHEMA)


def replace_stage_table(spark: SparkSession, tables_dir: str, target: str = "allocation_stage") -> DataFrame:
    """Conform the allocation extract into stage table ``target``, replacing it atomically.

    Returns the table's content as published: exactly one clean run's rows, whatever
    earlier or interrupted runs left behind.
    """
    typed = conform.conform_allocations(read_table(spark, tables_dir, "allocation_extract"))
    return stage.replace_table(typed, work_root(spark), target)


def ultimate_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register LEI resolved to the top of its parent chain."""
    return hierarchy.ultimate_parent(read_table(spark, tables_dir, "entity_extract"))


def masked_extracts(spark: SparkSession, tables_dir: str, secret: str = "k1") -> DataFrame:
    """Copies of the three extracts for tests and demos, with stand-ins for LEIs and names that still join.

    Written as stage tables ``masked_<extract>``; returns the masked blocks. The default secret is
    for trying the job out only: whoever knows the secret can test guesses against a stand-in.
    """
    written = {name: stage.replace_table(masking.mask(read_extract(spark, tables_dir, name), kinds, secret, EMPTIED_COLUMNS.get(name, ())),
                                         pipeline_root(spark, tables_dir), f"masked_{name}") for name, kinds in MASKED_COLUMNS.items()}
    return written["block_extract"]
