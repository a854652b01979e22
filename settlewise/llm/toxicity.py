"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Each coordinate has its own learning rate, and the L1 term keeps most weights at exactly zero,
so the model that is sent to the executors is a short list of buckets and weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.samples import sample_per_label, with_texts
from settlewise.llm.text import documents, held_out
from settlewise.sources.tables import read_table

BUCKET_BITS = 20
# Training reads this many documents of each label at most.
SAMPLE_PER_LABEL = 4000
EPOCHS = 3
TOKEN = re.compile(r"\w+")
#: Distances between the two words of a pair: neighbours, and skips over one word.
PAIR_GAPS = (1, 2)


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's words, word pairs and pairs that skip a word; repeats are kept."""
    found = TOKEN.findall((text or "").lower())
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    pairs = [codes[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap) + codes[gap:] for gap in PAIR_GAPS if len(codes) > gap]
    mixed = np.concatenate([codes, *pairs]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


@dataclass
class SparseModel:
    bias: float
    buckets: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BUCKET_BITS, np.float32)
        out[self.buckets] = self.weights
        return out

    def score(self, text: str | None, dense: np.ndarray) -> float:
        found = features(text)
        found = np.unique(found[dense[found] != 0])
        return sigmoid(self.bias + float(dense[found].sum()))


def train(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 15.0, l2: float = 1.0, epochs: int = EPOCHS, seed: int = 7) -> SparseModel:
    """FTRL-proximal on distinct buckets per row; both labels weigh the same in total.

    Without rows the model scores 0.5 everywhere.
    """
    bias_at = 1 << BUCKET_BITS
    z, n = np.zeros(bias_at + 1), np.zeros(bias_at + 1)
    rows = [np.append(np.unique(r), bias_at) for r in rows]
    weight = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))

    def weights(at: np.ndarray) -> np.ndarray:
        free = np.where(at == bias_at, 0, l1)
        return np.where(np.abs(z[at]) <= free, 0, -(z[at] - np.sign(z[at]) * free) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for order in (np.random.default_rng(seed + i).permutation(len(rows)) for i in range(epochs)):
        for i in order:
            at = rows[i]
            w = weights(at)
            g = (sigmoid(w.sum()) - labels[i]) * weight[labels[i]]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    learned = weights(np.arange(bias_at + 1))
    kept = np.flatnonzero(learned[:-1])
    return SparseModel(float(learned[-1]), kept.astype(np.int32), learned[kept].astype(np.float32))


def learn(docs: DataFrame, labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> SparseModel:
    """Learn from ``labelled`` (``doc_id``, ``toxic`` 0 or 1), at most ``per_label`` documents of each label."""
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"],
                                "buckets": [np.unique(features(t)).tobytes() for t in frame["text"]]})

    sample = with_texts(sample_per_label(labelled.select("doc_id", "toxic"), "toxic", per_label), docs)
    rows = sample.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text").mapInPandas(
        hashed, "doc_id long, toxic int, buckets binary").toPandas().sort_values("doc_id")
    return train([np.frombuffer(b, np.int32) for b in rows["buckets"]], rows["toxic"].to_numpy(np.int64))


def score(docs: DataFrame, model: SparseModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5) of every row.

    The whole text is read; null and empty texts get the model's bias alone. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = shared.value.dense()
        for batch in texts:
            yield pd.Series([shared.value.score(t, dense) for t in batch], dtype=float)

    return docs.select("doc_id", judged("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the other rows."""
    docs, labels = documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    test = held_out(F.col("doc_id"), 5, 0)
    model = learn(docs, labels.where(~test))
    return score(docs, model).select("doc_id", test.alias("held_out"), "score", "predicted")
