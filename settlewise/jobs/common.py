"""Shared helpers of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlewise.schemas import BLOCK_SCHEMA, FUTURE_ALLOCATION_SCHEMA
from settlewise.sources.tables import bind_by_position, read_table


def served_tables(spark: SparkSession, tables_dir: str, keyed: bool = False) -> tuple[DataFrame, DataFrame]:
    """The served future allocations and blocks."""
    return (
        read_table(spark, tables_dir, "served_allocations", keyed),
        read_table(spark, tables_dir, "served_blocks", keyed),
    )


def served_tables_by_position(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The served tables bound by column position to their declared schemas."""
    return (
        bind_by_position(read_table(spark, tables_dir, "served_allocations"), FUTURE_ALLOCATION_SCHEMA),
        bind_by_position(read_table(spark, tables_dir, "served_blocks"), BLOCK_SCHEMA),
    )
