"""Column and array helpers shared by the text operators.

A word is a run of characters other than space and the ASCII control characters tab to
carriage return. ``bytes.split()`` cuts UTF-8 text at exactly these characters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.sources.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Text sent to a Python worker at once; each byte takes several in the worker and in the executor's buffers.
BATCH_BYTES = 4 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Return ``docs``, with Spark set to send rows to Python in batches of about BATCH_BYTES.

    The setting holds for the whole session. One that the session already has stays.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name, None) is None:
        conf.set(name, str(BATCH_BYTES))
    return docs


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), lambda w: w != "")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True on the rows of one fold of ``folds``, dealt by the CRC-32 of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of ``text``."""
    found = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash per window of ``length`` consecutive codes."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += codes[i:i + n]
        out ^= out >> np.uint64(29)
    return out


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z lower-cased; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(window_hashes(codes, min(length, len(codes)))) if words else codes


def digest(shingles: np.ndarray) -> bytes | None:
    """The id of a shingle set; None for an empty one."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
