"""Identifier columns drawn from keyed hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlewise.functions.draws import hex_digits

# Prefixes of the five system identifiers given to every register entry.
SYSTEM_ID_PREFIXES = {
    "backofficesystemid": "BO-",
    "tradingystemoneid": "T1-",
    "tradingystemtwoid": "T2-",
    "tradingystemthreeid": "T3-",
    "tradingystemfourid": "T4-",
}


def scrambled(number: Column, seed: int, tag: str, digits: int = 12) -> Column:
    """``number`` (from 0 to 16 ** ``digits`` - 1, an even count) as that many hex digits that look random.

    A Feistel network: each turn swaps the halves of the number and changes one by a keyed hash of
    the other. That can be undone, so different numbers never give the same digits.
    """
    half = 2 * digits
    mask = F.lit((1 << half) - 1).cast("long")
    start = F.struct(F.shiftright(number, half).alias("left"), number.bitwiseAND(mask).alias("right"))
    turn = lambda h, i: F.struct(h["right"].alias("left"), h["left"].bitwiseXOR(
        F.xxhash64(F.lit(seed), F.lit(tag), i, h["right"]).bitwiseAND(mask)).alias("right"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, turn, lambda h: F.shiftleft(h["left"], half).bitwiseOR(h["right"]))
    return F.lpad(F.hex(mixed), digits, "0")


def uuid4(seed: int, tag: str, *keys, compact: bool = False) -> Column:
    """A version-4 UUID drawn from the keys.

    Dashed lower-case 8-4-4-4-12 by default; 32 upper-case hex digits when ``compact``.
    """
    h = hex_digits(seed, tag, *keys)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    digits = F.concat(
        F.substring(h, 1, 12), F.lit("4"), F.substring(h, 14, 3), variant, F.substring(h, 18, 15)
    )
    if compact:
        return F.upper(digits)
    return F.concat_ws(
        "-",
        F.substring(digits, 1, 8), F.substring(digits, 9, 4), F.substring(digits, 13, 4),
        F.substring(digits, 17, 4), F.substring(digits, 21, 12),
    )
