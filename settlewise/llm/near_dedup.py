"""Near-duplicate documents: MinHash bands propose pairs, sequential Bayesian tests prune them.

Documents with the same set of shingles are one set. Sets that share a band of their MinHash
signature, directly or through others, form a cluster, which is compared in blocks of bounded size.
In a block, each set in turn meets those it is not connected with yet. Their signatures are compared
piece by piece. A pair is dropped once the posterior probability that its similarity reaches the
threshold falls under ``MISS``. Survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.blocks import clusters, groups, link
from settlewise.llm.store import stored
from settlewise.llm.text import digest, documents, shingle_set

SHINGLE_WORDS = 4
THRESHOLD_PERCENT = 80
# Bands of eight values seldom bring texts together that only share passages; 80 of them miss
# four pairs in ten million at the threshold itself.
BANDS, ROWS = 80, 8
# Signature values compared before each look at the posterior, and the probability below which a pair is dropped.
BATCH = 40
MISS = 1e-6

_seeds = np.random.default_rng(20).integers(1, 1 << 32, (2, BANDS * ROWS, 1), dtype=np.uint32)
MASKS, FACTORS = _seeds[0], _seeds[1] | np.uint32(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each of the hash functions, one byte that tells its least value over the set.

    Different values share a byte once in 256 times, which can only keep a pair for longer.
    """
    codes = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(codes), 512):
        least = np.minimum(least, ((codes[i:i + 512] ^ MASKS) * FACTORS).min(axis=1))
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def least_matches(threshold: float = THRESHOLD_PERCENT / 100, miss: float = MISS) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    With a uniform prior, the similarity after m matches in n values reaches t with the
    probability that n + 1 draws of chance t succeed at most m times.
    """
    out = {}
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


LEAST_MATCHES = least_matches()


def may_match(one: int, others: np.ndarray, batches: list[np.ndarray]) -> np.ndarray:
    """Those of ``others`` that survive the sequential test against ``one``; ``batches`` are the signatures' pieces."""
    matches = np.zeros(len(others), np.int64)
    for batch, least in zip(batches, LEAST_MATCHES.values()):
        matches += np.count_nonzero(batch[others] == batch[one], axis=1)
        keep = matches >= least
        others, matches = others[keep], matches[keep]
    return others


def summarise(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a digest of the shingle set) and ``signature``; both null for no words."""
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, signatures = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), length)
                sizes.append(len(found))
                ids.append(digest(found))
                signatures.append(signature(found).tobytes() if len(found) else None)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        summaries, "doc_id long, n_shingles long, set_id binary, signature binary")


def band_keys(sets: DataFrame) -> DataFrame:
    """``key`` and ``node``: one key for each band of a set's signature."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + ROWS * i, ROWS)) for i in range(BANDS)])
    return sets.select(F.explode(keys).alias("key"), "node")


class Overlaps:
    """Exact overlaps of one set at a time with many others."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(values), bool)

    def similar(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are as similar to ``one`` as the threshold asks."""
        own = self.codes[self.starts[one]:self.starts[one] + self.sizes[one]]
        self.marked[own] = True
        common = np.array([np.count_nonzero(self.marked[self.codes[s:s + n]]) for s, n in zip(self.starts[others], self.sizes[others])], np.int64)
        self.marked[own] = False
        return 100 * common >= THRESHOLD_PERCENT * (self.sizes[one] + self.sizes[others] - common)


def join_texts(rows: pd.DataFrame, length: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar rows of one block; pairs already connected are not compared."""
    sets = [shingle_set(t, length) for t in rows["text"]]
    places = np.flatnonzero([digest(s) == i and not d for s, i, d in zip(sets, rows["set_id"], rows["set_id"].duplicated())])
    if not len(places):
        return
    overlaps = Overlaps([sets[i] for i in places])
    signatures = np.frombuffer(b"".join(rows["signature"][places]), np.uint8).reshape(len(places), -1, BATCH)
    batches = [np.ascontiguousarray(signatures[:, i]) for i in range(signatures.shape[1])]
    asking, sizes, group = rows["asking"].to_numpy(bool)[places], overlaps.sizes, np.arange(len(places))
    for one in np.argsort(-rows["shared"].to_numpy()[places], kind="stable"):
        others = np.flatnonzero((group != group[one]) & (asking | asking[one]) & (
            100 * np.minimum(sizes, sizes[one]) >= THRESHOLD_PERCENT * np.maximum(sizes, sizes[one])))
        others = may_match(one, others, batches)
        for other in others[overlaps.similar(one, others)]:
            if group[other] != group[one]:
                yield places[one], places[other]
                group[group == group[other]] = group[one]


def group(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` reachable over links) of every row.

    Null, empty and wordless texts have no shingles and stay alone. Equal texts, and rows that
    repeat an id, are in one group. Rows without an id get no group. Other columns than ``doc_id``
    and ``text`` are not read. The more words a shingle has (``length``), the fewer edits spread
    over a text keep it linked.
    """
    summaries = stored(summarise(docs, length))
    sets = summaries.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    sets = stored(sets.withColumn("node", F.xxhash64("set_id")))
    near = stored(clusters(band_keys(sets)))
    same = groups(sets, link(docs, sets.join(near, "node"), lambda rows: join_texts(rows, length)))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return summaries.drop("signature").join(same, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each repeated ``doc_id``: that with the greatest text, then the greatest other columns.

    A null text is less than any other. Rows with a null ``doc_id`` all stay.
    """
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    order = F.struct("text", *[c for c in docs.columns if c not in ("doc_id", "text")])
    chosen = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(order).alias("row"))
    return stored(docs.join(repeated, "doc_id", "left_anti").unionByName(chosen.select("doc_id", "row.*")))


def one_of_each_group(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group, with all its columns.

    Rows with a null ``doc_id`` are documents of their own and all stay. Of rows that share an
    id, ``one_row_per_id`` chooses one before texts are compared.
    """
    docs = one_row_per_id(docs)
    others = group(docs, length).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; ``kept`` marks the one that stands for it."""
    return group(documents(spark, tables_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))
