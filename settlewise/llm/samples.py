"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sample_per_label(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each value of ``label``, chosen by a hash of ``doc_id``; null labels drop out.

    Spark keeps the first ``most`` rows of a label in every task before it shuffles them.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id")
    ranked = labelled.where(F.col(label).isNotNull()).withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= most).drop("place")


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach the whole text to a bounded sample, which is sent to the documents and not they to it."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
