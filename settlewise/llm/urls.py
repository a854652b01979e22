"""URL verdicts: host rules first, then a naive Bayes classifier over the words in host and path.

Hosts run words together ("dailynews"). A unigram Viterbi search splits each host label into
the likeliest words by their counts in page titles; a multinomial naive Bayes model, learned from
the URLs that a rule decides, scores those words and the words of the path. The titles' words
never leave the executors: each label meets those that occur in it through a join.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.store import stored
from settlewise.sources.tables import read_table

#: Verdict of a URL whose host is, or lies under, the rule's host and whose path starts with the rule's.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Letters that a part of a host name may have; longer runs of letters are no names and stay whole.
LABEL_LETTERS = 63
TITLE = r"(?is)<title[^>]*>(.*?)</title>"
LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 18
UNKNOWN_LETTER_COST = 10.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


@dataclass
class Rules:
    """Rules by host, the longest path first, so a look-up costs one step per part of the host."""

    by_host: dict[str, list[tuple[str, str]]]

    @classmethod
    def of(cls, rules: dict[str, str]) -> Rules:
        out: dict[str, list[tuple[str, str]]] = {}
        for rule in sorted(rules, key=len, reverse=True):
            host, slash, path = rule.partition("/")
            out.setdefault(host, []).append((slash + path, rule))
        return cls(out)

    def match(self, host: str, path: str) -> str | None:
        """The longest rule that fits, or None."""
        parts, found = host.split("."), []
        for i in range(len(parts)):
            found += [rule for start, rule in self.by_host.get(".".join(parts[i:]), ()) if path.startswith(start)][:1]
        return max(found, key=len, default=None)


@dataclass
class Segmenter:
    """``costs``: minus the log probability of each word."""

    costs: dict[str, float]

    @functools.cached_property
    def longest(self) -> int:
        return max(map(len, self.costs), default=1)

    def split(self, label: str) -> list[str]:
        """The cheapest way to write ``label`` as words; letters of no word stand alone at a high cost."""
        best, back = [0.0], [0]
        for end in range(1, len(label) + 1):
            options = [(best[end - 1] + self.costs.get(label[end - 1], UNKNOWN_LETTER_COST), end - 1)]
            options += [(best[i] + self.costs[label[i:end]], i) for i in range(max(0, end - self.longest), end - 1)
                        if label[i:end] in self.costs]
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        out, end = [], len(label)
        while end:
            out.append(label[back[end]:end])
            end = back[end]
        return out[::-1]


def title_words(pages: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` in the titles of all pages, in lower case."""
    title = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), TITLE, 1))
    found = pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"\p{L}+"), 0)).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n"))


def pieces_of(label: Column) -> Column:
    """All distinct substrings of a label of one letter or more."""
    size = F.char_length(label)
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), size), lambda start: F.transform(
        F.sequence(F.lit(1), size - start + 1), lambda length: F.substring(label, start, length)))))


def split_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host`` and its ``host_words``, for every distinct ``host``: each run of letters split into ``words``.

    ``words`` has ``word`` and its count ``n``. Runs of more than LABEL_LETTERS letters count as one word.
    """
    @F.pandas_udf("array<string>")
    def split(labels: pd.Series, costs: pd.Series) -> pd.Series:
        return pd.Series([Segmenter(dict(c or {})).split(x) for x, c in zip(labels, costs)], dtype=object)

    words = stored(words)
    total = words.agg(F.sum("n")).first()[0] or 0
    found = hosts.select("host").distinct().select(
        "host", F.explode_outer(F.regexp_extract_all("host", F.lit(r"\p{L}+"), 0)).alias("label"))
    labels = found.select("label").distinct().where(F.char_length("label") <= LABEL_LETTERS)
    known = labels.select("label", F.explode(pieces_of(F.col("label"))).alias("word")).join(words, "word").groupBy("label").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.log(F.lit(float(total)) / F.col("n"))))).alias("costs"))
    parts = labels.join(known, "label", "left").select("label", split("label", "costs").alias("parts"))
    whole = F.when(F.col("label").isNotNull(), F.array("label"))
    return found.join(parts, "label", "left").groupBy("host").agg(
        F.flatten(F.collect_list(F.coalesce("parts", whole))).alias("host_words"))


def buckets(host_words: Iterable[str], path: str) -> list[int]:
    """Hashed words of the host and of the path; numbers and marks are left out."""
    found = ["host " + w for w in host_words]
    found += ["path " + w for w in LETTERS.findall(path.lower())]
    return [xxhash.xxh3_64_intdigest(w) % BUCKETS for w in found]


@dataclass
class NaiveBayes:
    """Log odds of "block" against "allow": ``prior``, and one weight per bucket."""

    prior: float
    weights: np.ndarray

    @classmethod
    def fit(cls, pages: tuple[int, int], counts: np.ndarray) -> NaiveBayes:
        """``pages`` and the columns of ``counts`` (a row per bucket): for allow, then block."""
        used = max(1, int((counts.sum(axis=1) > 0).sum()))
        rates = np.log((counts + 1) / (counts.sum(axis=0) + used))
        seen = counts.sum(axis=1) > 0
        return cls(math.log((pages[1] + 1) / (pages[0] + 1)), np.where(seen, rates[:, 1] - rates[:, 0], 0.0))

    def block_score(self, found: list[int]) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.prior + float(self.weights[found].sum())))))


def judge(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every row of ``pages``.

    A rule's verdict stands. Elsewhere the classifier decides: "block" from a score of 0.5.
    Null URLs and those without ``://`` have an empty host and path and are scored by the share
    of blocked pages alone. If no page matches a rule, all scores are 0.5. Repeated rows and
    ids are judged row by row, and all count when words and scores are learned.
    """
    spark, fitting = pages.sparkSession, Rules.of(rules)

    @F.pandas_udf("rule string, buckets array<int>")
    def read(hosts: pd.Series, paths: pd.Series, host_words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"rule": [fitting.match(h, p) for h, p in zip(hosts, paths)],
                             "buckets": [buckets(w, p) for w, p in zip(host_words, paths)]})

    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = stored(parts.join(split_hosts(parts, title_words(pages)), "host").select(
        "page_id", "host", "path", read("host", "path", "host_words").alias("found")).select("page_id", "host", "path", "found.*"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    ruled = known.where(F.col("rule").isNotNull()).select(verdicts[F.col("rule")].alias("verdict"), "buckets")
    sizes = {r["verdict"]: r["n"] for r in ruled.groupBy("verdict").agg(F.count("*").alias("n")).collect()}
    counts = np.zeros((BUCKETS, 2))
    for row in ruled.select("verdict", F.explode("buckets").alias("b")).groupBy("verdict", "b").agg(
            F.count("*").alias("n")).collect():  # two rows per bucket at most
        counts[row["b"], int(row["verdict"] == "block")] = row["n"]
    model = spark.sparkContext.broadcast(NaiveBayes.fit((sizes.get("allow", 0), sizes.get("block", 0)), counts))

    @F.pandas_udf("double")
    def block_score(found: pd.Series) -> pd.Series:
        return pd.Series([model.value.block_score(list(b)) for b in found], dtype=float)

    scored = known.withColumn("block_score", block_score("buckets"))
    by_score = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce(verdicts[F.col("rule")], by_score).alias("verdict"), "block_score")


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
