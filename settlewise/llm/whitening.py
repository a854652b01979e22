"""Whitened embedding components from an exact characteristic polynomial.

Entries become whole numbers, so the scatter matrix of the distinct vectors is exact. Its
characteristic polynomial is worked out modulo many primes (in Hessenberg form, as Spark tasks)
and put together by Chinese remaindering. All roots of this polynomial are real, so the signs of
its shifted coefficients count the roots beyond any point. That isolates each root, which is then
halved down to ``FRACTION`` binary digits. Inverse iteration in the null space of the matrix less
a root gives that root's components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.store import stored
from settlewise.sources.tables import read_table

COMPONENTS = 16
SCALE = 64
# Entries beyond this after scaling are set to it, so that sums of products fit 38 digits.
LARGEST = 1 << 40
# Binary digits of a root after the point.
FRACTION = 96
PRIME_BITS = 30
PRIMES_PER_TASK = 32
# Whole numbers up to this are exact as doubles.
EXACT_DOUBLE = 1 << 53


def packed(vector: np.ndarray) -> bytes:
    """The vector as whole numbers in the narrowest type that holds them; equal vectors give equal bytes."""
    whole = np.clip(np.floor(SCALE * vector.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)
    width = next(w for w in (1, 2, 4, 8) if w == 8 or np.abs(whole).max(initial=0) < 1 << (8 * w - 1))
    return whole.astype(f"<i{width}").tobytes()


def unpacked(vectors: Iterable[bytes], size: int) -> np.ndarray:
    """Packed vectors of ``size`` entries as rows of a matrix."""
    rows = [np.frombuffer(v, f"<i{len(v) // size}").astype(np.int64) for v in vectors]
    return np.array(rows, np.int64).reshape(len(rows), size)


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` without rounding."""
    largest = int(np.abs(rows).max(initial=0))
    if largest ** 2 * len(rows) < EXACT_DOUBLE:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def pack_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """``vectors`` with ``packed``, without rows that have no usable vector, and the vector length.

    A vector is unusable if it is null or empty, holds a null or an entry that is not finite, or
    has another length than most usable ones (the greatest of equally frequent lengths).
    """
    good = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.coalesce(good & (F.size(column) > 0), F.lit(False)))
    common = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0

    @F.pandas_udf("binary")
    def pack(column: pd.Series) -> pd.Series:
        return column.map(packed)

    return usable.where(F.size(column) == size).withColumn("packed", pack(column)), size


def scatter(distinct: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums per dimension, and ``n * sum(x x') - s s'`` as whole numbers."""
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1), object)
        for frame in frames:
            rows = unpacked(frame["packed"], size)
            total += products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        i, j = np.triu_indices(size + 1)
        yield pd.DataFrame({"i": i, "j": j, "value": [str(v) for v in total[i, j]]})

    sums = distinct.mapInPandas(partial, "i int, j int, value string").groupBy("i", "j").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    total = np.zeros((size + 1, size + 1), object)
    for i, j, value in sums.collect():
        total[i, j] = total[j, i] = int(value)
    n, s = total[0, 0], total[0, 1:]
    return n, list(s), n * total[1:, 1:] - np.outer(s, s)


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3 * 10^9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(b, odd, n) in (1, n - 1) or any(pow(b, odd << k, n) == n - 1 for k in range(1, twos)) for b in (2, 3, 5, 7))


def primes(bits: int) -> list[int]:
    """Different primes below ``2 ** PRIME_BITS`` whose product has more than ``bits`` bits."""
    out, n = [], 1 << PRIME_BITS
    while len(out) * (PRIME_BITS - 1) <= bits:
        n -= 1
        if n % 2 and is_prime(n):
            out.append(n)
    return out


def polynomials(matrix: np.ndarray, moduli: list[int]) -> np.ndarray:
    """Characteristic polynomial of a whole-number matrix modulo each prime, lowest coefficient first."""
    size = len(matrix)
    p = np.array(moduli, np.int64)
    h = np.array([(matrix % int(m)).astype(np.int64) for m in moduli])
    one, row = p[:, None], p[:, None, None]
    for k in range(1, size - 1):  # to Hessenberg form: clear column k - 1 below row k
        for q in np.flatnonzero(h[:, k, k - 1] == 0):
            below = np.flatnonzero(h[q, k + 1:, k - 1])
            if len(below):
                other = k + 1 + below[0]
                h[q, [k, other]] = h[q, [other, k]]
                h[q, :, [k, other]] = h[q, :, [other, k]]
        pivot = h[:, k, k - 1]
        inverse = np.array([pow(int(v), -1, m) if v else 0 for v, m in zip(pivot, moduli)], np.int64)
        factor = h[:, k + 1:, k - 1] * inverse[:, None] % one
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, k, None] % row) % row
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factor[:, None] % row).sum(axis=2)) % one
    found = np.zeros((len(moduli), size + 1, size + 1), np.int64)  # polynomial of each leading block
    found[:, 0, 0] = 1
    for k in range(size):
        weights = np.ones((len(moduli), k + 1), np.int64)  # products below the diagonal
        for i in range(k - 1, -1, -1):
            weights[:, i] = weights[:, i + 1] * h[:, i + 1, i] % p
        weights = weights * h[:, :k + 1, k] % one
        taken = (found[:, :k + 1] * weights[:, :, None] % row).sum(axis=1)
        found[:, k + 1, 1:] = found[:, k, :-1]
        found[:, k + 1] = (found[:, k + 1] - taken) % one
    return found[:, size]


def characteristic(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact characteristic polynomial of a positive semidefinite whole-number matrix, lowest coefficient first."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient is at most the k-th power of the trace over k!.
    bits = max(k * max(trace, 1).bit_length() - int(math.lgamma(k + 1) / math.log(2)) for k in range(size + 1)) + 2
    moduli = primes(bits)

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = [moduli[i] for i in frame["id"]]
            yield pd.DataFrame({"prime": own, "rest": list(polynomials(matrix, own))})

    tasks = spark.range(0, len(moduli), 1, -(-len(moduli) // PRIMES_PER_TASK))
    rests = tasks.mapInPandas(work, "prime long, rest array<long>").collect()
    product = math.prod(moduli)
    out = [0] * (size + 1)
    for prime, rest in rests:
        others = product // prime
        share = others * pow(others, -1, prime)
        out = [c + share * r for c, r in zip(out, rest)]
    signed = [c % product for c in out]
    return [c - product if 2 * c > product else c for c in signed]


def roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots are greater than ``point``.

    That is the number of sign changes among the coefficients once ``point`` is moved to zero.
    """
    rest, signs = polynomial[::-1], []
    while rest:
        *rest, last = accumulate(rest, lambda total, c: total * point + c)
        if last:
            signs.append(last > 0)
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_at(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def largest_roots(polynomial: list[int], most: int, upper: int) -> list[tuple[int, int]]:
    """The ``most`` largest positive roots, rounded up to whole numbers, each with its multiplicity.

    ``polynomial`` has real roots between 0 and ``upper`` only. Roots that round to the same number count as one.
    """
    out, open_ = [], [(0, upper, roots_beyond(polynomial, 0), 0)]
    while open_:
        low, high, above_low, above_high = open_.pop()
        count = above_low - above_high
        if count == 0 or above_high >= most:
            continue
        if count == 1:
            rising = value_at(polynomial, high) > 0 or (value_at(polynomial, high) == 0 and value_at(polynomial, low) < 0)
            while high - low > 1:
                middle = (low + high) // 2
                value = value_at(polynomial, middle)
                if value == 0 or (value > 0) == rising:
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            out.append((high, count))
            continue
        middle = (low + high) // 2
        above = roots_beyond(polynomial, middle)
        open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return out


def null_space(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` unit vectors that ``matrix`` multiplies by ``root`` over ``2 ** FRACTION``, as columns.

    Inverse iteration from whole-number starts: eliminate with ``FRACTION`` digits behind the
    point, then solve. The last ``count`` pivots are next to nothing, which brings out the null space.
    """
    size = len(matrix)
    starts = np.random.default_rng(size).integers(1, 1 << 30, (size, count)).astype(object) << FRACTION
    work = np.hstack([(matrix << FRACTION) - root * np.eye(size, dtype=int).astype(object), starts])
    for k in range(size):
        other = k + max(range(size - k), key=lambda i: abs(work[k + i, k]))
        work[[k, other]] = work[[other, k]]
        work[k, k] = work[k, k] or 1
        factor = (work[k + 1:, k] << FRACTION) // work[k, k]
        work[k + 1:, k:] -= np.outer(factor, work[k, k:]) >> FRACTION
    solved = np.zeros((size, count), object)
    for k in range(size - 1, -1, -1):
        known = work[k, k + 1:size] @ solved[k + 1:] if k + 1 < size else 0
        solved[k] = ((work[k, size:] << FRACTION) - known) // work[k, k]
    largest = np.abs(solved).max(axis=0)
    return np.linalg.qr(((solved << FRACTION) // largest).astype(float) / 2.0 ** FRACTION)[0]


@dataclass
class Components:
    """What whitening needs: sums and number of the distinct vectors, eigenvalues and components (columns)."""

    n: int
    sums: list[int]
    values: np.ndarray
    explained: np.ndarray
    axes: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        centre = np.array([s / self.n for s in self.sums])
        return (rows - centre) @ self.axes / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Squared distance of every row from the mean, times the square of ``n``, without rounding."""
        largest = self.n * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest ** 2 * len(self.sums) < 1 << 63 else object
        return [int(v) for v in ((self.n * rows.astype(kind) - np.array(self.sums, kind)) ** 2).sum(axis=1)]


def learn(distinct: DataFrame, size: int, most: int = COMPONENTS) -> Components:
    """The ``most`` largest components of the distinct vectors; fewer if their covariance has a lower rank."""
    n, sums, matrix = scatter(distinct, size)
    trace = int(np.trace(matrix)) if size else 0
    if not trace:
        return Components(n, sums, np.zeros(0), np.zeros(0), np.zeros((size, 0)))
    exact = characteristic(distinct.sparkSession, matrix)
    finer = [c << FRACTION * (size - i) for i, c in enumerate(exact)]
    values, axes = [], []
    for root, count in largest_roots(finer, most, trace << FRACTION):
        values += [root] * count
        axes.append(null_space(matrix, root, count))
    values, axes = values[:most], np.hstack(axes)[:, :most]
    return Components(n, sums, np.array([v / (n * n << FRACTION) for v in values]),
                      np.array([v / (trace << FRACTION) for v in values]), axes)


def identity_error(distinct: DataFrame, size: int, found: Components) -> float:
    """The largest entry by which the covariance of the whitened distinct vectors differs from the identity."""
    k = len(found.values)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k + 1))
        for frame in frames:
            rows = found.whiten(unpacked(frame["packed"], size))
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            total += rows.T @ rows
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    total = np.zeros((k + 1, k + 1))
    for i, j, value in distinct.mapInPandas(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value / max(found.n, 1)
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, most: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` of every usable vector.

    ``n`` is the number of distinct vectors and ``deviation`` a row's squared distance from their
    mean times ``n`` squared, in up to 38 digits. ``whitened`` and ``explained`` list one value per component, the
    largest first. There are fewer than ``most`` if the vectors span fewer dimensions, and none if
    all are equal. ``pack_vectors`` says which rows are usable. Repeated rows stay; repeated
    vectors count once. Other columns are not read.
    """
    rows, size = pack_vectors(vectors.select("vec_id", column), column)
    rows = stored(rows.select("vec_id", "packed"))
    distinct = stored(rows.select("packed").distinct())
    found = learn(distinct, size, most)
    error = identity_error(distinct, size, found)

    @F.pandas_udf("deviation string, whitened array<double>")
    def placed(column: pd.Series) -> pd.DataFrame:
        x = unpacked(column, size)
        return pd.DataFrame({"deviation": [str(d) for d in found.deviations(x)], "whitened": list(found.whiten(x))})

    return rows.withColumn("placed", placed("packed")).select(
        "vec_id", F.lit(found.n).cast("long").alias("n"), F.col("placed.deviation").cast("decimal(38,0)").alias("deviation"),
        "placed.whitened", F.lit(found.explained.tolist()).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable vector and component. A deviation that no long can hold is null."""
    rows = whiten(read_table(spark, tables_dir, "embeddings"))
    return rows.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "explained", "identity_error",
                       F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", "place").alias("explained"), "identity_error")
