"""Equi-joins whose hot keys are spread over several tasks.

A single block can carry a tenth of all allocations, and an empty LEI stands on a quarter of
the accounts. Joined on the key alone, all these rows would meet in one task. Every left row
therefore gets a salt from its own values, each right row is repeated once per salt, and the
join is on key and salt. The route is the same for every size, key and kind of input, streams
included: a sort-merge join. Spark's size estimates leave out the repetition, so it would take a
large repeated side for a small one and broadcast it whole, through the driver to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that share one key; the right side, the smaller one, is repeated this many times.
SALTS = 8


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` of 'inner', 'left' or 'left_anti'.

    NULL keys match nothing and are spread like the others. Neither side may have a column
    ``__salt``.
    """
    salted = left.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(SALTS)).cast("int"))
    repeated = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated.hint("merge"), [key, "__salt"], how).drop("__salt")
