"""From raw documents to token ids for training: clean, deduplicate, mix and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm import bpe, mixing, near_dedup, quality, substring_dedup
from settlewise.llm.store import release, stored
from settlewise.llm.text import documents

# Shingles of five words keep texts apart that differ by light edits throughout.
NEAR_DUPLICATE_WORDS = 5


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are too short, too repetitive or mostly bad lines."""
    return quality.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.one_of_each_group(docs, NEAR_DUPLICATE_WORDS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long word sequences that an earlier document already has."""
    return substring_dedup.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights; a document may be taken twice."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, as packed little-endian 32-bit integers, and their number."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), bpe.tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "source", "ids", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", clean),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder, each written before the next reads it."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = release(stored(stage(spark, docs, sf_dir)))
    return docs
