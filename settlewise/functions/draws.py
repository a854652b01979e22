"""Keyed random draws.

Every random value in the library is a pure function of ``(seed, tag, row key)``: the
64-bit xxHash of those values, of which the low 52 bits give a uniform double in [0, 1).
Draws therefore do not depend on partitioning, task retries or executor loss, and a rerun
with the same seed reproduces every table. Each draw site uses its own tag, so draws are
independent of one another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_52 = (1 << 52) - 1
_TWO_52 = float(1 << 52)


def _as_col(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def uniform(seed: int, tag: str, *keys) -> Column:
    """Uniform double in [0, 1), fixed by seed, tag and the key columns.

    Keys must identify the row; a NULL key contributes nothing to the hash, so give NULL
    keys a sentinel first when they may collide with others.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[_as_col(k) for k in keys])
    return h.bitwiseAND(F.lit(_MASK_52)).cast("double") / F.lit(_TWO_52)


def draw_index(u: Column, n: Column) -> Column:
    """1-based index drawn uniformly from 1..n by the uniform ``u``; NULL when n is 0."""
    return F.when(n > 0, F.floor(u * n).cast("long") + F.lit(1))


def rnd(x: Column) -> Column:
    """Round half up: floor(x + 0.5)."""
    return F.floor(x + F.lit(0.5))


def hex_digits(seed: int, tag: str, *keys) -> Column:
    """32 lower-case hex digits fixed by seed, tag and key columns (an MD5 of them)."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [
        F.coalesce(_as_col(k).cast("string"), F.lit("␀")) for k in keys
    ]
    return F.md5(F.concat_ws("|", *parts))
