"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math


def _is_number(v) -> bool:
    return isinstance(v, float) or (hasattr(v, "__float__") and not isinstance(v, (int, bool)))


def _key(v):
    """Sort key: floats rounded to 6 significant digits so tiny differences sort alike."""
    if v is None:
        return (0, "")
    if _is_number(v):
        f = float(v)
        return (1, "nan") if math.isnan(f) else (1, float(f"{f:.6g}"))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    return (1, v)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if _is_number(a) or _is_number(b):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: repr(tuple(_key(v) for v in r)))


def assert_same_rows(spark_df, duck_rel):
    expected_cols = list(duck_rel.columns)
    assert list(spark_df.columns) == expected_cols, (spark_df.columns, expected_cols)
    got = sorted_rows(spark_df.collect())
    want = sorted_rows(duck_rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:3]
