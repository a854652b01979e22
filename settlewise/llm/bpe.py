"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

An automaton over the vocabulary finds all tokens that end at each position of a word. For every
prefix exactly one of them fits the last token of the shorter prefix before it. Following these
last tokens back from the end of the word gives its encoding in linear time, however long it is.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.merges import Cache, pair_test
from settlewise.llm.text import documents, in_small_batches

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Results kept in each of a worker's three caches, about 200 bytes apiece.
REMEMBERED = 1 << 18


@functools.cache
def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one tokenizer file (JSON with a vocabulary, merges and added tokens)."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self.ids: dict[str, int] = spec["model"]["vocab"]
        ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(spec["model"]["merges"])}
        self.fits = pair_test(lambda a, b: ranks.get((a, b)), REMEMBERED)
        self.matches = ahocorasick.Automaton()
        for token in self.ids:
            self.matches.add_word(token, token)
        self.matches.make_automaton()
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        marks = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        self.added_pattern = regex.compile(f"({marks})") if marks else None
        self.pieces = regex.compile(SPLIT)
        self.letters = str.maketrans({chr(b): x for b, x in enumerate(byte_letters())})
        self.words = Cache(self.encode_word, REMEMBERED)
        self.spaced = Cache(self.encode_spaced, REMEMBERED)
        self.bytes = {i: bytes(map(byte_letters().index, t)) for t, i in self.ids.items()}
        self.bytes |= {i: t.encode() for t, i in self.added.items()}

    def last_tokens(self, word: str) -> list[str]:
        """The last token of the encoding of each prefix of ``word`` (written in byte letters)."""
        last, fits = [""] * (len(word) + 1), self.fits
        for end, token in self.matches.iter(word):
            if not last[end + 1] and fits[last[end + 1 - len(token)], token]:
                last[end + 1] = token
        return last

    def encode_word(self, piece: str) -> bytes:
        """The ids of one piece of text, packed as little-endian 32-bit integers."""
        word = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        last, out, end = self.last_tokens(word), [], len(word)
        while end:
            out.append(self.ids[last[end]])
            end -= len(last[end])
        return np.array(out[::-1], "<u4").tobytes()

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.pieces.findall(text)))

    def encode_spaced(self, chunk: str) -> bytes | None:
        """The ids of a chunk with one space before it; None if it starts or ends in white space or is empty."""
        return self.encode_pieces(" " + chunk) if chunk and not chunk[0].isspace() and not chunk[-1].isspace() else None

    def encode_plain(self, text: str) -> bytes:
        """The ids of text without added tokens.

        A single space between two visible characters always starts a new piece, so the chunks
        between such spaces can be encoded one by one; other texts are cut by the pattern.
        """
        first, *chunks = text.split(" ")
        found = list(map(self.spaced.__getitem__, chunks))
        if None in found or first[-1:].isspace() or not first:
            return self.encode_pieces(text)
        return self.encode_pieces(first) + b"".join(found)

    def encode(self, text: str) -> bytes:
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        return b"".join(np.array([self.added[p]], "<u4").tobytes() if p in self.added else self.encode_plain(p)
                        for p in parts if p)

    def encode_batches(self, batches: Iterable[pd.Series]) -> Iterator[pd.Series]:
        """The ids of all texts, batch by batch.

        The caches are emptied at the end: Spark keeps idle workers for the next job, which may need their memory.
        """
        try:
            for texts in batches:
                yield texts.map(lambda t: self.encode(t or ""))
        finally:
            for cache in (self.words, self.spaced, self.fits):
                cache.clear()

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(4)
def tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a file, built once per worker."""
    return ByteBpe(path)


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, path: str, text: str = "text", to: str = "ids") -> DataFrame:
    """Add column ``to``: the token ids of the whole text as packed little-endian 32-bit integers.

    Null and empty texts get no ids. A column named ``to`` is replaced; others pass through unread.
    """
    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from tokenizer(path).encode_batches(texts)

    return in_small_batches(docs).withColumn(to, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode(encoded: DataFrame, path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add column ``to``: the text that packed ids stand for, special tokens included."""
    @F.pandas_udf("string")
    def decoded(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(path)
        for batch in packed:
            yield batch.map(bpe.decode)

    return in_small_batches(encoded).withColumn(to, decoded(F.col(ids)))


def round_trip(docs: DataFrame, path: str, to: str = "encoded") -> DataFrame:
    """Add column ``to`` with the packed ``ids`` of the whole text and the ``text`` decoded from them, both made in one pass."""
    @F.pandas_udf("ids binary, text string")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(path)
        for batch in texts:
            ids = batch.map(bpe.encode)
            yield pd.DataFrame({"ids": ids, "text": ids.map(bpe.decode)})

    return in_small_batches(docs).withColumn(to, coded(F.coalesce(F.col("text"), F.lit(""))))


def encoding_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    path = path or tokenizer_file("byte_bpe_50k.json")
    return round_trip(documents(spark, tables_dir).select("doc_id", "text"), path).select(
        "doc_id", F.expr("octet_length(encoded.ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("encoded.ids", 256).alias("ids_sha256"), F.sha2(F.col("encoded.text").cast("binary"), 256).alias("decoded_sha256"))
