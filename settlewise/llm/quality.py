"""Line-first text cleaning: drop bad lines, then reject documents that lose too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.text import WORD_PATTERN, documents, let, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A line fails when it has more than this many symbols, or runs of "!" or "?", per word.
MAX_MARKS_PER_WORD = 0.3
# Links set side by side: at least this many separators, between labels of so many words at most on average.
MIN_SEPARATORS = 3
MAX_LABEL_WORDS = 4
SEPARATORS = r"[\x20\x09][|»›·•>][\x20\x09]"
# Phrases that stand in page furniture rather than in prose. They fail a line of fewer than
# ``MIN_WORDS`` words; a longer one could be a whole document that mentions the phrase.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|we use cookies|accept (?:all )?cookies|privacy policy"
    r"|terms of (?:use|service)|skip to (?:main )?content|subscribe to our newsletter|enable javascript"
    r"|click here|share on (?:facebook|twitter))\b"
)
# A document is rejected when its good lines hold less than this share of its word characters.
MIN_KEPT_SHARE = 0.5


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def line_fails(line: Column) -> Column:
    """True for a line of noise marks, of navigation links, or of page boilerplate."""
    n_words = _count(line, WORD_PATTERN)
    marks = _count(line, SYMBOLS) + _count(line, r"[!?]{2,}")
    # A separator counts as a word too, and n of them stand between n + 1 labels.
    links = lambda n: (n >= MIN_SEPARATORS) & (n_words - n <= MAX_LABEL_WORDS * (n + 1))
    return (
        (marks > MAX_MARKS_PER_WORD * n_words)
        | let(_count(line, SEPARATORS), links)
        | (line.rlike(BOILERPLATE) & (n_words < MIN_WORDS))
    )


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the same text holds twice or more.

    Windows are sorted by hash, so equal ones become neighbours; the positions of those that
    have an equal neighbour are then sorted and their overlapping cover is summed.
    """
    def covered(at: Column) -> Column:
        step = lambda a, p: F.struct(
            (a["n"] + p + width - F.greatest(a["end"], p)).alias("n"), (p + width).alias("end"))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(at), start, step, lambda a: a["n"])

    def repeated(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, k: same(x, k + 1) | ((k > 0) & same(x, F.greatest(k - 1, F.lit(0)))))
        return covered(F.transform(twice, lambda x: x["i"]))

    def windows(w: Column) -> Column:
        shifted = [w, *[F.slice(w, i + 1, F.greatest(F.size(w) - i, F.lit(0))) for i in range(1, width)]]
        return F.slice(F.arrays_zip(*shifted), 1, F.greatest(F.size(w) - width + 1, F.lit(0)))

    hashed = let(tokens, lambda w: F.transform(windows(w), lambda x: F.xxhash64(x)))
    return let(hashed, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), repeated)))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``quality`` to every row of ``docs``; other columns pass through unread.

    Its fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in repeated three-word windows), ``base_failed`` (too short or too repetitive), ``kept``
    and ``clean_text`` (the good lines, in order). Null and empty texts have no words and are
    not kept; equal texts get equal results. ``docs`` must have no column ``quality``.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def lines_of(all_lines: Column) -> dict[str, Column]:
        good = F.filter(all_lines, lambda x: ~line_fails(x))
        worded = F.filter(all_lines, lambda x: x.rlike(WORD_PATTERN))
        return {
            "n_dup_lines": let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "clean_text": F.array_join(good, "\n"),
        }

    def words_of(tokens: Column) -> dict[str, Column]:
        return {
            "n_words": F.size(tokens).cast("long"),
            "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
            "n_repeat_words": repeated_window_words(tokens).cast("long"),
        }

    def packed(fields: dict[str, Column]) -> Column:
        return F.struct(*[c.alias(name) for name, c in fields.items()])

    def verdict(w: Column, l: Column) -> Column:
        failed = (w["n_words"] < MIN_WORDS) | (100 * w["n_repeat_words"] > MAX_REPEAT_PERCENT * w["n_words"])
        left = F.length(F.regexp_replace(l["clean_text"], r"[\x20\x09-\x0D]", ""))
        return packed({
            "n_words": w["n_words"], "word_chars": w["word_chars"],
            "n_symbols": _count(value, SYMBOLS).cast("long"),
            "n_dup_lines": l["n_dup_lines"], "n_repeat_words": w["n_repeat_words"],
            "base_failed": failed, "kept": ~failed & (left >= MIN_KEPT_SHARE * w["word_chars"]),
            "clean_text": l["clean_text"],
        })

    return docs.withColumn("quality", let(
        let(words(value), lambda t: packed(words_of(t))),
        lambda w: let(let(F.split(value, "\n"), lambda x: packed(lines_of(x))), lambda l: verdict(w, l))))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept documents with their bad lines removed; same columns, ``n_chars`` brought up to date."""
    judged = judge(docs.select(F.struct("*").alias("doc"), "text")).where("quality.kept")
    new = {"text": F.col("quality.clean_text"), "n_chars": F.length("quality.clean_text").cast("long")}
    return judged.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the keep-or-reject verdict of every document."""
    return judge(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept")])
