"""Sampling with keyed draws: Bernoulli, exact-size, with replacement, per-day pools.

Draws with replacement never sort or cross-join: the source is numbered 1..N with
``number_rows`` (hash buckets, no global order), each draw picks an index
``floor(u * N) + 1`` and an equi-join on the index fetches the row. Index keys are
uniform, so that join is free of skew however the source is distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewise.functions.draws import draw_index, uniform
from settlewise.functions.times import as_date
from settlewise.operators.numbering import choose_exact, number_rows


def bernoulli_sample(df: DataFrame, p: float, seed: int, tag: str, key) -> DataFrame:
    """Keep each row independently with probability ``p``."""
    return df.filter(uniform(seed, tag, key) < F.lit(float(p)))


def sample_exact_fraction(df: DataFrame, fraction: float, seed: int, tag: str, key: str) -> DataFrame:
    """Exactly floor(n * fraction + 0.5) rows, a uniform subset of row positions."""
    flagged = choose_exact(df, uniform(seed, tag, F.col(key)), [key], fraction=fraction, name="__chosen")
    return flagged.filter("__chosen").drop("__chosen")


def flag_exact_fraction(df: DataFrame, fraction: float, seed: int, tag: str, key: str, name: str) -> DataFrame:
    """Every row, with ``name`` true on exactly floor(n * fraction + 0.5) uniformly chosen ones."""
    return choose_exact(df, uniform(seed, tag, F.col(key)), [key], fraction=fraction, name=name)


def numbered_source(df: DataFrame, key: str, index: str = "__idx", size: str = "__size") -> DataFrame:
    """The rows numbered 1..N (``index``) with N on every row (``size``)."""
    return number_rows(df, [key], name=index, size_name=size)


def sample_with_replacement(
    spark: SparkSession, df: DataFrame, n: int, seed: int, tag: str, key: str, draw_col: str = "draw"
) -> DataFrame:
    """``n`` draws 1..n, each a copy of a row chosen uniformly by position; none if ``df`` is empty."""
    src = numbered_source(df, key)
    size = df.agg(F.count(F.lit(1)).alias("__size"))
    draws = spark.range(1, n + 1).withColumnRenamed("id", draw_col).crossJoin(F.broadcast(size))
    draws = draws.select(draw_col, draw_index(uniform(seed, tag, F.col(draw_col)), F.col("__size")).alias("__idx"))
    return draws.join(src.drop("__size"), "__idx").drop("__idx")


def _join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str, null_safe: bool) -> DataFrame:
    """Join on equal ``cols`` (NULL equal to NULL when ``null_safe``), one copy of each column."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}")) if null_safe else F.col(c) == F.col(f"__r_{c}")
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def pick_uniform(
    rows: DataFrame,
    domain: DataFrame,
    value_cols: list[str],
    seed: int,
    tag: str,
    row_key: list,
    group: list[str] | None = None,
    null_group_matches: bool = True,
) -> DataFrame:
    """Give each row of ``rows`` one ``domain`` tuple drawn uniformly, within its group.

    ``domain`` holds distinct tuples of ``group + value_cols``. A row whose group has no
    domain tuple gets NULL values. The domain is numbered 1..m per group and fetched by an
    equi-join on (group, drawn index); nothing assumes it fits in memory, and AQE turns
    the joins into broadcasts when it is small. ``value_cols`` replace same-named columns.
    """
    group = list(group or [])
    cols = group + value_cols
    dom = domain.select(*cols).withColumn(
        "__dk", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("␀")) for c in cols])
    )
    numbered = number_rows(dom, ["__dk"] + value_cols, group=group, name="__idx")
    sizes = numbered.groupBy(*group).agg(F.count(F.lit(1)).alias("__size"))
    picked = numbered.select(*group, "__idx", *[F.col(c).alias(f"__v_{c}") for c in value_cols])
    r = rows.withColumn("__u", uniform(seed, tag, *row_key))
    r = _join_on(r, sizes, group, "left", null_group_matches) if group else r.crossJoin(F.broadcast(sizes))
    r = r.withColumn("__idx", draw_index(F.col("__u"), F.col("__size")))
    out = _join_on(r, picked, group + ["__idx"], "left", null_group_matches).drop("__u", "__size", "__idx")
    for c in value_cols:
        out = out.withColumn(c, F.col(f"__v_{c}")).drop(f"__v_{c}")
    return out


def daily_pool(
    eligible: DataFrame, start, days_ahead: int, p: float, k: int, seed: int, key: str, member_cols: list[str]
) -> DataFrame:
    """Per generation day a pool: each eligible row enters with probability ``p``, at most ``k`` kept.

    Rows are spread over the days with ``explode(sequence(...))`` inside the projection
    (no join), filtered by the entry draw, and the ``k`` with the smallest second draw are
    kept per day. The ``row_number() <= k`` filter lets Spark cut each day to ``k`` rows
    inside every map task before the shuffle, so at most k rows per day per task move.
    Output: day_index, day, pool_index (1..m_d), pool_size (m_d) and ``member_cols``.
    """
    s = as_date(start)
    spread = eligible.select(
        key, *member_cols,
        F.posexplode(F.sequence(F.lit(s), F.date_add(F.lit(s), days_ahead))).alias("day_index", "day"),
    )
    entered = spread.filter(uniform(seed, "pool:enter", F.col("day_index"), F.col(key)) < F.lit(float(p)))
    entered = entered.withColumn("__rank_u", uniform(seed, "pool:keep", F.col("day_index"), F.col(key)))
    w = Window.partitionBy("day_index").orderBy("__rank_u", key)
    kept = entered.withColumn("pool_index", F.row_number().over(w)).filter(F.col("pool_index") <= k)
    # The pool size reuses the day partitioning of the ranking: no second pass or shuffle.
    kept = kept.withColumn("pool_size", F.count(F.lit(1)).over(Window.partitionBy("day_index")))
    return kept.drop("__rank_u")


class DomainDraw:
    """One uniform draw per row from a distinct-value domain (see :func:`pick_many`)."""

    def __init__(self, domain: DataFrame, value_cols: list[str], tag: str, row_key: list,
                 group: list[str] | None = None, null_group_matches: bool = True):
        self.domain = domain.select(*(list(group or []) + value_cols)).distinct()
        self.value_cols = value_cols
        self.tag = tag
        self.row_key = row_key
        self.group = list(group or [])
        self.null_group_matches = null_group_matches


def pick_many(rows: DataFrame, draws: list[DomainDraw], seed: int) -> DataFrame:
    """Apply several uniform domain draws to ``rows``, one after the other (see :func:`pick_uniform`)."""
    for d in draws:
        rows = pick_uniform(rows, d.domain, d.value_cols, seed, d.tag, d.row_key, d.group, d.null_group_matches)
    return rows
