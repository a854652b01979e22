"""How the tokens of two tokenizers line up over the same text.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the same byte, there is
a shared cut. The cuts are found by divide and conquer: bisect for a shared cut near the middle
of an interval, split there and go on with both halves. An interval without a cut inside is one
group. All intervals of a chunk of texts are divided together, level by level.

Tokens of one group are linked. How many documents link a pair of tokens is counted in Spark:
each chunk counts its own pairs first, and gets the totals of just these pairs back.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.bpe import SPLIT, byte_letters, tokenizer_file
from settlewise.llm.store import LARGE_ROWS, stored
from settlewise.llm.text import documents, in_small_batches

# Characters in a chunk of texts; a longer text is a chunk of its own.
CHUNK_CHARS = 1 << 21
# Ids of the second tokenizer are below this, so that a pair of ids fits one number.
SECOND_IDS = 1 << 20


class Pair:
    """The two tokenizers, with the length in bytes of each of their tokens."""

    def __init__(self, first: str, second: str):
        spec = json.loads(Path(first).read_text(encoding="utf-8"))
        special = {t["content"] for t in spec.get("added_tokens", [])}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        tokens = {bytes(map(value.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        # A merge has a lower id than later ones, so ids serve as ranks.
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        self.first_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.first_bytes[i] = token
        byte = re.compile("<0x(..)>").fullmatch
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(byte(p)[1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(t) for t in side], np.int64) for side in (self.first_bytes, self.second_bytes)]
        # Each id written out with the mark after it: "," inside a group; "|" and ";" at the end of its two sides.
        self.written = [f"{i}{mark}" for n, marks in zip(map(len, self.lengths), (",|", ",;")) for mark in marks for i in range(n)]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers; none if their tokens do not spell the text with a space before it."""
        if not text:
            return [], []
        first, second = self.first.encode_ordinary(" " + text), self.second.encode(text)
        whole = (" " + text).encode("utf-8", "replace")
        for ids, spelled in ((first, self.first_bytes), (second, self.second_bytes)):
            if b"".join(map(spelled.__getitem__, ids)) != whole:
                return [], []
        return first, second


@functools.lru_cache(2)
def tokenizers(first: str, second: str) -> Pair:
    """The tokenizers of two files, built once per worker."""
    return Pair(first, second)


def shared_cuts(a: np.ndarray, b: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sorted places that occur in both of the increasing arrays ``a`` and ``b``.

    ``borders`` are some of them that are known, the last place included.
    """
    right = np.searchsorted(a, borders)
    left = np.concatenate([[-1], right[:-1]])
    found = [borders]
    while len(left):
        # Inside (left, right), try the places next to the middle one, further out each time.
        middle, cut = (left + right) // 2, np.full(len(left), -1)
        open_, step = np.flatnonzero(right - left > 1), 0
        while len(open_):
            for side in {step, -step}:
                tried = middle[open_] + side
                inside = (tried > left[open_]) & (tried < right[open_])
                place = a[np.where(inside, tried, 0)]
                hit = inside & (b[np.searchsorted(b, place)] == place)
                cut[open_[hit]] = tried[hit]
                open_ = open_[~hit]
            step += 1
            open_ = open_[(middle[open_] - step > left[open_]) | (middle[open_] + step < right[open_])]
        split = cut >= 0
        found.append(a[cut[split]])
        left, right = np.concatenate([left[split], cut[split]]), np.concatenate([cut[split], right[split]])
    return np.sort(np.concatenate(found))


def repeated(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in order, and how often each occurs."""
    keys, times = np.unique(groups * SECOND_IDS + ids, return_counts=True)
    return keys // SECOND_IDS, keys % SECOND_IDS, times


def align(texts: list[str | None], pair: Pair) -> tuple[pd.DataFrame, tuple[np.ndarray, ...]]:
    """Columns ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` of each text, and all its links:
    place of the text, ids of both tokens, and how often the text links them."""
    encoded = [pair.encode(t or "") for t in texts]
    n_a, n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
    first, second = (np.fromiter((i for e in encoded for i in e[side]), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
    ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(pair.lengths, (first, second))]
    filled = np.flatnonzero(n_a)
    borders = ends[0][np.cumsum(n_a)[filled] - 1] if len(filled) else np.zeros(0, np.int64)
    cuts = shared_cuts(*ends, borders)
    of_a, of_b = np.searchsorted(cuts, ends[0]), np.searchsorted(cuts, ends[1])  # group of each token
    text_of = filled[np.searchsorted(borders, cuts)] if len(cuts) else cuts
    # Both sides of every group written one after the other.
    last_a, last_b = np.append(np.diff(of_a) > 0, True)[:len(of_a)], np.append(np.diff(of_b) > 0, True)[:len(of_b)]
    sizes = np.array([len(x) for x in pair.lengths])
    order = np.zeros(len(first) + len(second), np.int64)
    order[np.arange(len(first)) + np.searchsorted(of_b, of_a)] = first + last_a * sizes[0]
    order[np.arange(len(second)) + np.searchsorted(of_a, of_b, "right")] = second + 2 * sizes[0] + last_b * sizes[1]
    stops = np.cumsum(n_a + n_b)
    groups = ["".join(map(pair.written.__getitem__, order[stop - n:stop].tolist()))[:-1] for stop, n in zip(stops.tolist(), (n_a + n_b).tolist())]
    # Links as distinct ids of one side times distinct ids of the other, group by group.
    group_a, id_a, times_a = repeated(of_a, first)
    group_b, id_b, times_b = repeated(of_b, second)
    begin, end = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, "right")
    partners = end - begin
    left = np.repeat(np.arange(len(group_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + begin[left]
    where, times = text_of[group_a[left]] if len(left) else left, times_a[left] * times_b[right]
    key = id_a[left] * SECOND_IDS + id_b[right]
    by = np.lexsort((key, where))
    where, key, times = where[by], key[by], times[by]
    starts = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(where) != 0))[:len(key)])
    where, key, times = where[starts], key[starts], np.add.reduceat(times, starts) if len(starts) else times
    counts = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of, minlength=len(texts)),
                           "n_links": sums_by(where, times, len(texts)), "groups": groups})
    return counts, (where, key, times)


def sums_by(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Whole-number sums of ``values`` for each of ``size`` places; ``places`` is sorted."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    edges = np.searchsorted(places, np.arange(size + 1))
    return total[edges[1:]] - total[edges[:-1]]


def chunks_of(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about ``CHUNK_CHARS`` characters together."""
    start, total = 0, 0
    for i, text in enumerate(rows.column("text")):
        total += len(text.as_py() or "")
        if total >= CHUNK_CHARS or i + 1 == len(rows):
            yield rows.slice(start, i + 1 - start)
            start, total = i + 1, 0


CHUNK_TYPE = """chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
groups_sha256 array<string>, pairs array<long>, holders array<long>, places binary, links binary, times binary"""


def aligned_chunks(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row for every chunk of texts: the columns of its documents as lists, its distinct
    ``pairs`` of token ids, how many documents hold each (``holders``), and for each document's
    links the document's place, the pair's place and how often it occurs, as packed numbers."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = tokenizers(first, second), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in chunks_of(batch):
                counts, (where, key, times) = align(rows.column("text").to_pylist(), pair)
                pairs, place, holders = np.unique(key, return_inverse=True, return_counts=True)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in counts["groups"]]
                columns = [[number], [rows.column("doc_id")], *[[counts[c].to_numpy()] for c in ("n_a", "n_b", "n_groups", "n_links")],
                           [digests], [pairs], [holders], *[[x.astype("<i4").tobytes()] for x in (where, place)], [times.astype("<i8").tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                number += 1

    ids, texts = pa.list_(pa.int64()), pa.list_(pa.string())
    types = [pa.int64(), *[ids] * 5, texts, ids, ids, *[pa.binary()] * 3]
    names = [c.split()[0] for c in CHUNK_TYPE.split(",")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, CHUNK_TYPE)


def pair_totals(chunks: DataFrame) -> DataFrame:
    """``chunk`` with ``totals`` and ``best``, for its pairs in order: documents of the whole corpus that
    link the pair, and whether no other partner of the first token has more."""
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held")).select(
        "chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders"))
    totals = stored(held.groupBy("pair").agg(F.sum("holders").alias("total")).withColumn("first", F.expr(f"pair div {SECOND_IDS}")))
    highest = totals.groupBy("first").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "first").select("pair", F.struct("total", (F.col("total") == F.col("highest")).alias("best")).alias("of_pair"))
    listed = held.join(judged, "pair").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("place", "of_pair"))).alias("listed"))
    return listed.select("chunk", F.col("listed.of_pair.total").alias("totals"), F.col("listed.of_pair.best").alias("best"))


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Alignment of two tokenizations of every text, one row per row of ``docs``.

    ``n_a`` and ``n_b`` are the tokens of the byte-level tokenizer in file ``first`` and of the piece
    tokenizer in ``second``, ``n_groups`` the intervals between shared cuts, ``n_links`` the token pairs
    inside them and ``groups_sha256`` a digest of all groups. ``count_sum`` adds up, over links,
    how many documents link the same two ids; ``n_best`` counts the links whose first id has no
    partner in more documents. Texts that are null or empty, or that a tokenizer does
    not spell exactly, have no tokens. Repeated rows count as documents of their own. Other columns are not read.
    """
    # A row of chunks takes several megabytes, so Python must not get all rows of a partition at once.
    chunks = stored(aligned_chunks(in_small_batches(docs), first, second), **LARGE_ROWS)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lists = {name: batch.column(name)[row] for name in batch.schema.names}
                numbers = lambda name, kind: np.frombuffer(lists[name].as_py(), kind).astype(np.int64)
                where, place, times = numbers("places", "<i4"), numbers("links", "<i4"), numbers("times", "<i8")
                flat = lambda name: lists[name].values if lists[name].is_valid else pa.array([], pa.int64())
                totals, best = (np.asarray(flat(name).to_numpy(zero_copy_only=False), np.int64) for name in ("totals", "best"))
                size = len(lists["doc_id"].values)
                sums = [pa.array(sums_by(where, times * weight[place], size)) for weight in (best, totals)]
                yield pa.RecordBatch.from_arrays([*[lists[c].values for c in kept], *sums, lists["groups_sha256"].values],
                                                 [*kept, "n_best", "count_sum", "groups_sha256"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return chunks.drop("pairs", "holders").join(pair_totals(chunks), "chunk", "left").mapInArrow(
        finished, ", ".join(f"{c} long" for c in [*kept, "n_best", "count_sum"]) + ", groups_sha256 string")


def alignment_report(spark: SparkSession, tables_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer line up on every document."""
    return align_tokens(documents(spark, tables_dir), first or tokenizer_file("byte_bpe_50k.json"),
                        second or tokenizer_file("piece_bpe_32k.model"))
