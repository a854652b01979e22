"""Language identification with a bit-sliced Bloom filter of character n-grams.

The filter has one bit per language in every slot. An n-gram sets its languages' bits in a few
slots; looking it up ANDs those slots, which returns all languages that contain the n-gram at
once. Per document, the hits of each language are counted and corrected for the filter's rate
of false hits; the language with the largest share of the n-grams wins.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.samples import sample_per_label, with_texts
from settlewise.llm.text import documents, held_out, window_hashes

NGRAM = 4
# Training reads this many documents of each language at most.
SAMPLE_PER_LANGUAGE = 1500
# An n-gram belongs to a language if it is at least this fraction as frequent there as where it is most frequent.
MIN_RELATIVE_RATE = 0.2
MIN_DOCUMENTS = 2
SLOT_BITS = 20
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"
SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    lower = lambda c: ord(x) if len(x := c.lower()) == 1 else ord(c)
    return np.array([lower(c) if (c := chr(i)).isalpha() else SPACE for i in range(sys.maxunicode + 1)], np.uint32)


def ngrams(text: str | None, length: int = NGRAM) -> np.ndarray:
    """Hashes of the n-grams of a text's letters, other characters read as one space; none without a letter."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[np.concatenate([[SPACE], points, [SPACE]]).astype(np.int64)]
    letters = letters[np.concatenate([[True], (letters[1:] != SPACE) | (letters[:-1] != SPACE)])]
    if len(letters) < 3:
        return np.zeros(0, np.uint64)
    return window_hashes(np.pad(letters, (0, max(0, length - len(letters))), constant_values=SPACE).astype(np.uint64), length)


@dataclass
class LanguageFilter:
    """``slots``: one row per eight languages, one byte per slot, one bit per language."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, member: np.ndarray) -> LanguageFilter:
        """``member[i, j]`` says whether language ``j`` contains ``grams[i]``."""
        slots = np.zeros((-(-max(1, len(languages)) // 8), 1 << SLOT_BITS), np.uint8)
        fill = np.zeros(len(languages))
        for j in range(len(languages)):
            for probe in PROBES:
                slots[j // 8, cls._spots(grams[member[:, j]], probe)] |= np.uint8(1 << j % 8)
            fill[j] = np.mean(slots[j // 8] >> (j % 8) & 1)
        return cls(languages, slots, fill ** len(PROBES))

    @staticmethod
    def _spots(grams: np.ndarray, probe: int) -> np.ndarray:
        return (grams * np.uint64(probe) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """How many of ``grams`` each language contains, false hits included."""
        spots, bits, out = [self._spots(grams, p) for p in PROBES], np.arange(256)[:, None] >> np.arange(8) & 1, []
        for row in self.slots:
            found = np.bincount(functools.reduce(np.bitwise_and, [row[s] for s in spots]), minlength=256)
            out.append(found @ bits)
        return np.concatenate(out)[:len(self.languages)]

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        share = np.clip((self.hits(grams) / len(grams) - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best] / share.sum()) if share[best] else 0.0


def learn(docs: DataFrame, labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilter:
    """Learn from ``labelled`` (``doc_id``, ``lang``), at most ``per_language`` documents of each language."""
    sample = with_texts(sample_per_label(labelled, "lang", per_language), docs)

    def distinct_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                yield pd.DataFrame({"lang": lang, "gram": np.unique(ngrams(text)).view(np.int64)})

    counts = sample.select("lang", "text").mapInPandas(distinct_grams, "lang string, gram long").groupBy(
        "lang", "gram").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS).toPandas()
    sizes = {r["lang"]: r["n"] for r in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    grams, at = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
    rate = np.zeros((len(grams), len(languages)))
    of = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    rate[at, of] = counts["n"].to_numpy() / np.array([sizes[x] for x in languages], float)[of]
    member = (rate > 0) & (rate >= MIN_RELATIVE_RATE * rate.max(axis=1, keepdims=True, initial=0))
    return LanguageFilter.build(languages, grams.view(np.uint64), member)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    The whole text is read. Null, empty and letterless texts get ``und`` and score 0; so does
    everything if no language was learned. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = documents(spark, tables_dir)
    test = held_out(F.col("doc_id"), 3, 1)
    model = learn(docs, docs.where(~test).select("doc_id", "lang"))
    return identify(docs, model).select("doc_id", test.alias("held_out"), "lang_pred", "score")
