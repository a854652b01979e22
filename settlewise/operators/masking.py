"""Consistent stand-ins for identifying texts, so that masked copies still join.

A stand-in is a keyed hash of its text: equal texts get equal ones in every table without a
look-up, and without the secret nobody can tell which text it stands for. Two texts share one
with a probability below 1e-9 up to a billion texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.operators.quality import lei_remainder

HALF = 36**9


def code(text: Column, kind: str, secret: str) -> Column:
    """18 upper-case letters and digits that depend on the text, its kind and the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\n{kind}\n"), text).cast("binary"), 256)
    digest = F.sha2(F.concat(F.lit(f"{secret}\n"), inner).cast("binary"), 256)
    half = lambda at: F.conv((F.conv(F.substring(digest, at, 15), 16, 10).cast("long") % HALF).cast("string"), 10, 36)
    return F.concat(F.lpad(half(1), 9, "0"), F.lpad(half(16), 9, "0"))


def stand_in(text: Column, kind: str, secret: str) -> Column:
    """The stand-in of a text of kind 'lei', 'firm' or 'person'; NULL and '' stay as they are."""
    if kind == "lei":
        # Named once in an array, so that the code is not worked out again for the check digits.
        body = F.array(code(text, kind, secret))
        masked = F.transform(body, lambda c: F.concat(c, F.lpad((98 - lei_remainder(F.concat(c, F.lit("00")))).cast("string"), 2, "0")))[0]
    else:
        masked = F.concat(F.lit(f"{kind.title()} "), code(text, kind, secret))
    return F.when(text != "", masked).otherwise(text)


def mask(df: DataFrame, kinds: dict[str, str], secret: str, emptied: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with stand-ins in the columns of ``kinds`` (column to kind) and '' in those ``emptied``."""
    new = {c: stand_in(F.col(c), kind, secret) for c, kind in kinds.items()} | {c: F.lit("") for c in emptied}
    return df.withColumns(new)
