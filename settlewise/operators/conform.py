"""Conform the raw all-text extracts into typed tables.

Text columns pass through unchanged (no trimming or case change; '' and NULL stay
distinct). Dates and numbers are parsed strictly: a value that does not parse stops the
job inside the plan, so nothing downstream is written from a half-typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.functions.parsing import iso_timestamp, mdy_timestamp, strict_double, strict_int
from settlewise.schemas import RAW_BLOCK_COLUMNS

ENTITY_TEXT_COLUMNS = [
    "lei", "legalname", "othername", "addresslineone", "addresslinetwo", "addresslinethree",
    "addresslinefour", "city", "state", "country", "postcode", "entitystatus",
]


def conform_entities(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Register extract -> typed entity rows.

    Parses the two ISO timestamps (NULL or '' gives NULL; other bad text fails), drops the
    ``ns1_`` prefix and names the related LEI ``parent_lei``. Repeats are kept.
    """
    cols = [
        iso_timestamp(F.col("publicationdatetime"), "publicationdatetime").alias("gmei_publicationdatetime"),
        iso_timestamp(F.col("lastupdatedate"), "lastupdatedate").alias("gmei_lastupdatedate"),
    ]
    cols += [F.col(f"ns1_{c}").alias(c) for c in ENTITY_TEXT_COLUMNS]
    cols.append(F.col("ns1_relatedlei").alias("parent_lei"))
    cols += [F.col(k) for k in keep or []]
    return raw.select(*cols)


def conform_blocks(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Block extract -> typed blocks.

    ``tradedatetime`` is the 'M-D-YY' date at midnight (70-99 are the 1900s); amount is an
    int, price and value doubles (value is not recomputed); ``transaction_location`` is ''.
    NULL, '' or unparseable dates and numbers fail the job. ``keep`` carries extra columns
    (such as a row key) through unchanged.
    """
    cols = []
    for c in RAW_BLOCK_COLUMNS:
        if c == "tradedatetime":
            cols.append(mdy_timestamp(F.col(c), c).alias(c))
        elif c == "amount":
            cols.append(strict_int(F.col(c), c).alias(c))
        elif c in ("price", "value"):
            cols.append(strict_double(F.col(c), c).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.lit("").alias("transaction_location"))
    cols += [F.col(k) for k in keep or []]
    return raw.select(*cols)


def conform_allocations(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Allocation extract -> typed allocations.

    amount and price become doubles with their sign; a NULL stays NULL, text that is not
    a decimal number fails the job. ``manual_lei`` starts false on every row.
    """
    return raw.select(
        "block_trade_id",
        strict_double(F.col("amount"), "amount", allow_null=True).alias("amount"),
        strict_double(F.col("price"), "price", allow_null=True).alias("price"),
        "allocation_id", "trade_type", "settlement_depository", "block_lei", "allocation_lei",
        F.lit(False).alias("manual_lei"),
        *[F.col(k) for k in keep or []],
    )


def shift_months(df: DataFrame, col: str, months: int = 11, name: str | None = None) -> DataFrame:
    """Move ``col`` forward by whole calendar months, clamping to month end, keeping the time."""
    shifted = F.col(col) + F.make_ym_interval(F.lit(0), F.lit(months))
    return df.withColumn(name or col, shifted)


def add_days(col: str, days: int = 3):
    """``col`` plus ``days`` calendar days of 24 hours."""
    return F.col(col) + F.make_dt_interval(F.lit(days))


def fix_negative_price(df: DataFrame, col: str = "price") -> DataFrame:
    """Flip negative prices to positive; zero, positive and NULL stay."""
    return df.withColumn(col, F.when(F.col(col) < 0, -F.col(col)).otherwise(F.col(col)))
