"""Removal of long word sequences that an earlier document already has.

The windows of 13 words of all documents are the edges of a de Bruijn graph. Only edges found
in several documents matter. To find them cheaply, every window is first filed under the least
hash of its six-word runs: equal windows have equal files, and neighbouring windows mostly share
one, so far fewer files than windows are shuffled. Only windows in files that several documents
have are then compared. Repeated edges join to their first source, and edges that follow each
other in both the document and its source compact into one path, kept as two coordinates and a
length. All this compares hashes; in the end the words at both coordinates are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.store import release, stored
from settlewise.llm.text import documents, in_small_batches, window_hashes, word_hashes

WINDOW = 13
RUN = 6
# Spans of one source that are read together.
SPANS = 10_000
WORD_WITH_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def files_of(codes: np.ndarray) -> np.ndarray:
    """For every window of words, the least hash of the runs of RUN words in it."""
    least, width = window_hashes(codes, RUN), 1
    while width < WINDOW - RUN + 1:
        step = min(width, WINDOW - RUN + 1 - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def base_of(text: str, several: bool) -> int:
    """Where the positions of a text begin: at 0, or apart for each text where ``several`` share an id."""
    return (1 + (xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 34)) << 32 if several else 0


def shared_files(docs: DataFrame) -> DataFrame:
    """``doc_id``, the list ``files`` of its files that other documents have too, and whether ``several`` texts share the id."""
    def filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.unique(files_of(word_hashes(t or ""))).view(np.int64) for t in frame["text"]]
            yield pd.DataFrame({"file": np.concatenate([*found, np.zeros(0, np.int64)]),
                                "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(f) for f in found])})

    files = docs.select("doc_id", "text").mapInPandas(filed, "file long, doc_id long")
    shared = files.groupBy("file").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    code = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg((F.min(code) < F.max(code)).alias("several")).where("several")
    return files.join(shared.select("file"), "file").groupBy("doc_id").agg(F.collect_list("file").alias("files")).join(
        several, "doc_id", "left").withColumn("several", F.coalesce("several", F.lit(False)))


def repeated_paths(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Paths of windows that an earlier document seems to have, by their hashes.

    ``doc_id``, ``at``, ``source``, ``source_at`` and ``n_words``: so many words from position
    ``at`` on are those of the document ``source`` from ``source_at`` on.
    """
    def edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spots, codes, bases = [], [], []
            for text, shared, several in zip(frame["text"], frame["files"], frame["several"]):
                words = word_hashes(text or "")
                spots.append(np.flatnonzero(np.isin(files_of(words), np.asarray(shared, np.int64).view(np.uint64))))
                codes.append(window_hashes(words, WINDOW)[spots[-1]])
                bases.append(base_of(text or "", several))
            yield pd.DataFrame({"edge": np.concatenate([*codes, np.zeros(0, np.uint64)]).view(np.int64),
                                "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(s) for s in spots]),
                                "at": np.concatenate([*(s + b for s, b in zip(spots, bases)), np.zeros(0, np.int64)])})

    def compacted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, source, distance, starts in frame[["doc_id", "source", "distance", "starts"]].itertuples(index=False):
                for run in runs_of(np.asarray(starts, np.int64)):
                    rows.append((doc, run[0], source, run[0] - distance, len(run) + WINDOW - 1))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "source", "source_at", "n_words"])

    found = docs.select("doc_id", "text").join(files, "doc_id").mapInPandas(edges, "edge long, doc_id long, at long")
    first = found.groupBy("edge").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last").select("edge", F.col("first.doc_id").alias("source"), F.col("first.at").alias("source_at"))
    first = release(stored(first))
    return found.join(first, "edge").where("doc_id > source").groupBy(
        "doc_id", "source", (F.col("at") - F.col("source_at")).alias("distance")).agg(F.collect_list("at").alias("starts")).mapInPandas(
        compacted, "doc_id long, at long, source long, source_at long, n_words long")


def runs_of(starts: np.ndarray) -> list[np.ndarray]:
    """The distinct positions in ``starts``, in order and cut where one does not follow the last."""
    starts = np.unique(starts)
    return np.split(starts, np.flatnonzero(np.diff(starts) != 1) + 1)


def span_digest(words: list[bytes], at: int, n_words: int) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words[at:at + n_words]))


def source_words(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """``paths`` with ``words``, a 128-bit digest of the words that stand in the source.

    The spans of a source that many documents repeat are dealt over several tasks.
    """
    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for source, text, several, spans in frame[["source", "text", "several", "spans"]].itertuples(index=False):
                words, base = (text or "").encode("utf-8", "replace").split(), base_of(text or "", several)
                rows += [(source, s["source_at"], s["n_words"], span_digest(words, s["source_at"] - base, s["n_words"]))
                         for s in spans if 0 <= s["source_at"] - base < len(words)]
            yield pd.DataFrame(rows, columns=["source", "source_at", "n_words", "words"])

    spans = paths.select("source", "source_at", "n_words").distinct()
    parts = spans.groupBy("source").agg(F.ceil(F.count("*") / SPANS).alias("parts"))
    asked = spans.join(parts, "source").groupBy("source", F.pmod(F.xxhash64("source_at", "n_words"), "parts").alias("part")).agg(
        F.collect_list(F.struct("source_at", "n_words")).alias("spans"), F.max(F.col("source_at") >= 1 << 32).alias("several"))
    texts = docs.select(F.col("doc_id").alias("source"), "text").join(asked, "source").mapInPandas(
        digests, "source long, source_at long, n_words long, words binary")
    return paths.join(texts.distinct(), ["source", "source_at", "n_words"])


def cut_repeats(docs: DataFrame, layout: bool = False) -> DataFrame:
    """Add ``cut`` to every row of ``docs``: a struct of ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window of 13 words that covers it also starts in a document with a smaller
    ``doc_id``; windows are judged on the texts as they come in. ``kept_text`` joins the other
    words by single spaces or, with ``layout``, keeps the white space that followed them. Null,
    empty and shorter texts lose nothing. Texts repeated within one document stay. Rows that
    share an id are judged one by one and take nothing from each other; rows without an id lose
    nothing and take nothing. Other columns pass through; ``cut`` must not be among them.
    """
    known = in_small_batches(docs).select("doc_id", "text").where(F.col("doc_id").isNotNull())
    files = release(stored(shared_files(known)))
    paths = release(stored(repeated_paths(known, files)))
    return cut_paths(docs, release(stored(source_words(known, paths))), layout)


def cut_paths(docs: DataFrame, paths: DataFrame, layout: bool = False) -> DataFrame:
    """Add ``cut`` (see ``cut_repeats``): words go where a path's ``words`` are those of the document."""
    spans = paths.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set(F.struct("at", "n_words", "words")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, repeated):
            data = text.encode("utf-8", "replace")
            words = data.split()
            kept = found = WORD_WITH_SPACE.findall(data) if layout else words
            if spans is not None and len(spans):
                gone, base = np.zeros(len(words), bool), base_of(text, spans[0]["at"] >= 1 << 32)
                for span in spans:
                    at, n = span["at"] - base, span["n_words"]
                    if 0 <= at < len(words) and span_digest(words, at, n) == span["words"]:
                        gone[at:at + n] = True
                kept = [w for w, g in zip(found, gone.tolist()) if not g]
            rows.append((len(found), len(found) - len(kept), (b"" if layout else b" ").join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("by")).join(spans, F.col("by") == F.col("of"), "left")
    return packed.withColumn("cut", cut(F.coalesce("doc.text", F.lit("")), "spans")).select("doc.*", "cut")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated sequences; those with no word left go."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    new = {"text": F.col("cut.kept_text"), "n_chars": F.length("cut.kept_text").cast("long")}
    return cut_repeats(packed, layout=True).where("cut.n_removed < cut.n_words").select(
        *[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the others."""
    return cut_repeats(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept_text").cast("binary"), 256).alias("kept_sha256"))
