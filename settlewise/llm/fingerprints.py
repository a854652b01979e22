"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes picks chunk borders, so an insertion or deletion moves only
the borders near it. Normalised chunking asks more bits of the hash before the usual chunk size
and fewer after it, which keeps sizes close together. The fingerprint is the set of chunk
digests with their lengths; likeness is the share of bytes in common chunks.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.text import documents

MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 16, 48, 192
EARLY_BITS, LATE_BITS = 7, 4
GEAR = np.array([xxhash.xxh3_64_intdigest(bytes([b])) & 0xFFFFFFFF for b in range(256)], np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash at every byte: the sum of the last 32 bytes' gears, each shifted by its distance."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where chunks end; every chunk but the last has MIN_CHUNK to MAX_CHUNK bytes."""
    h = gear_hashes(data)
    late = np.flatnonzero(h < np.uint32(1 << (32 - LATE_BITS)))
    early = (late[h[late] < np.uint32(1 << (32 - EARLY_BITS))] + 1).tolist()
    late = (late + 1).tolist()
    ends, start, size = [], 0, len(data)
    while size - start > MIN_CHUNK:
        usual = start + USUAL_CHUNK
        i = bisect_left(early, start + MIN_CHUNK)
        if i < len(early) and early[i] < usual:
            end = early[i]
        else:
            i = bisect_left(late, usual)
            end = min(late[i] if i < len(late) else size, start + MAX_CHUNK, size)
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def fingerprint(text: str) -> np.ndarray:
    """Distinct chunks in order: 56 bits of digest, then the chunk's length less one."""
    data = text.encode("utf-8", "replace")
    out, start = [], 0
    for end in chunk_ends(data):
        out.append(xxhash.xxh3_64_intdigest(data[start:end]) & ~0xFF | (end - start - 1))
        start = end
    return np.unique(np.array(out, np.uint64))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Containment: bytes in common chunks as a share of the smaller text; 1 for two empty texts, 0 for one."""
    weigh = lambda x: int((x & np.uint64(0xFF)).sum()) + len(x)
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return weigh(np.intersect1d(a, b, assume_unique=True)) / min(weigh(a), weigh(b))


def as_text(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.astype("<u8").tobytes()).decode("ascii")


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half (rounded down) replaced by as much of the start of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of ``doc_id`` so that each range also holds what follows it.

    Adds ``range`` and ``borrowed``. The order is descending, and the largest id follows the
    smallest. Ranges, as many as shuffle partitions, come from quantiles of the ids; the
    largest document of each range is also lent to the range above it. Only one id per range
    reaches the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    cuts = np.array(sorted(set(ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts))))

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(np.float64), side="left").astype(np.int32))

    tops = [r["top"] for r in ids.groupBy(range_of("doc_id").alias("range")).agg(
        F.max("doc_id").alias("top")).orderBy("range").collect()]
    homes = np.searchsorted(cuts, np.array(tops, np.float64), side="left").tolist()
    loans = spark.createDataFrame(
        [(tops[i - 1], homes[i]) for i in range(len(tops))], "lent_id long, lent_to int")
    own = docs.withColumn("range", range_of("doc_id")).withColumn("borrowed", F.lit(False))
    lent = docs.join(F.broadcast(loans), F.col("doc_id") == F.col("lent_id")).drop("lent_id")
    return own.unionByName(lent.withColumnRenamed("lent_to", "range").withColumn("borrowed", F.lit(True)))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and the same text with its last half taken from the next document.

    Reads ``doc_id`` (not null) and ``text``; null counts as empty. "Next" is the next smaller
    ``doc_id``, and the largest after the smallest; a lone document follows itself. Rows that
    repeat an id are ordered by text. Texts stream through a task one after the other.
    """
    dealt = beside_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = dealt.repartition(parts, "range").sortWithinPartitions(
        "range", "borrowed", F.desc("doc_id"), "text")

    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for frame in frames:
            out = []
            for place, borrowed, doc_id, text in zip(frame["range"], frame["borrowed"], frame["doc_id"], frame["text"]):
                chunks = fingerprint(text)
                if before and before[0] == place:
                    out.append(_row(*before[1:], text, chunks))
                before = None if borrowed else (place, doc_id, text, chunks)
            yield pd.DataFrame(out, columns=names)

    return ordered.mapInPandas(pairs, COLUMNS)


COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _row(doc_id: int, text: str, chunks: np.ndarray, following: str, next_chunks: np.ndarray) -> tuple:
    edited = half_replaced(text, following)
    edited_chunks = fingerprint(edited)
    return (doc_id, len(text), sha256(edited.encode("utf-8", "replace")).hexdigest(), as_text(chunks),
            as_text(edited_chunks), likeness(chunks, edited_chunks), likeness(chunks, next_chunks))


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edited copy and to the next document."""
    return compare_with_next(documents(spark, tables_dir))
