"""Token counts from a finite-state transducer compiled out of a piece vocabulary.

The transducer reads a text letter by letter. Each transition carries how many tokens the
encoding of the longer prefix has more (or fewer) than that of the shorter one. No token runs on
over the start of a word, so there every state leads to the same one. Texts are cut into
chunks; a chunk's state map is the text before its first word start, which depends on the state
the chunk is entered in, the count between its word starts, and the text from the last one on.
Neighbouring maps compose into one, in any grouping.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.bpe import tokenizer_file
from settlewise.llm.merges import Cache, pair_test
from settlewise.llm.text import documents

SPACE = "▁"
# A word with the spaces before it.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
CHUNK = 1 << 16
TOKEN_LIMIT = 4096

#: Fragments since each place where a token may still begin, with the token before that place
#: and the count there, less the count here.
State = tuple[tuple[str, str, int], ...]
START: State = (("", "", 0),)


class Transducer:
    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        rank = {model.id_to_piece(i): -model.get_score(i) for i in normal}
        self.pieces = rank.keys()
        self.beginnings = {p[:i] for p in rank for i in range(1, len(p) + 1)}
        self.fits = pair_test(lambda a, b: rank.get(a + b))
        self.transitions = Cache(self._transition)
        self.words = Cache(self.run)

    def _transition(self, step: tuple[State, str]) -> tuple[State, int]:
        """Where a letter leads from a state, and the change in the number of tokens."""
        state, letter = step
        if letter not in self.pieces:  # written as bytes, which join with nothing
            return START, len(letter.encode("utf-8", "replace"))
        live = [(f + letter, before, n) for f, before, n in state if f + letter in self.beginnings]
        last, change = next((f, n + 1) for f, before, n in live if f in self.pieces and self.fits[before, f])
        return (*[(f, before, n - change) for f, before, n in live], ("", last, 0)), change

    def run(self, word: str) -> int:
        state, total = START, 0
        for letter in word:
            state, change = self.transitions[state, letter]
            total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of text in which spaces are written as ``SPACE``."""
        return sum(map(self.words.__getitem__, WORD.findall(text)))


@dataclass
class StateMap:
    """What a stretch of text does to the count. Without a word start it is all ``head``, and ``tail`` is None."""

    head: str
    body: int = 0
    tail: str | None = None

    @classmethod
    def of(cls, text: str, transducer: Transducer) -> StateMap:
        first = WORD_START.search(text)
        if not first:
            return cls(text)
        last = len(text) - len(text.rsplit(SPACE, 1)[1]) - 1
        while text[last - 1] == SPACE:
            last -= 1
        if last <= first.start():
            return cls(text[:first.start()], 0, text[first.start():])
        return cls(text[:first.start()], transducer.count(text[first.start():last]), text[last:])

    def then(self, after: StateMap, transducer: Transducer) -> StateMap:
        """The map of this stretch followed by another."""
        if self.tail is None:
            joined = StateMap.of(self.head + after.head, transducer)
        else:
            joined = StateMap.of(self.tail + after.head, transducer)
            joined = StateMap(self.head, self.body + (0 if joined.tail is None else transducer.count(joined.head) + joined.body),
                              joined.head if joined.tail is None else joined.tail)
        if after.tail is None:
            return joined
        if joined.tail is None:
            return StateMap(joined.head, after.body, after.tail)
        return StateMap(joined.head, joined.body + transducer.count(joined.tail) + after.body, after.tail)

    def total(self, transducer: Transducer) -> int:
        return transducer.count(self.head) + self.body + transducer.count(self.tail or "")


@functools.lru_cache(4)
def transducer_for(path: str) -> Transducer:
    """The transducer of a file, built once per worker."""
    return Transducer(path)


MAP_TYPE = "head string, body long, tail string"


def count_tokens(docs: DataFrame, path: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Counts equal those of the piece tokenizer in ``path`` without begin and end tokens. Null and
    empty texts have none. Rows that repeat an id are counted one by one; other columns are not read.
    """
    @F.pandas_udf(MAP_TYPE)
    def state_map(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        t = transducer_for(path)
        # The tokenizer reads every text as if a space stood before it.
        marked = [(" " + x if i == 0 and x else x).replace(" ", SPACE) for x, i in zip(texts, places)]
        return pd.DataFrame([StateMap.of(x, t).__dict__ for x in marked], columns=["head", "body", "tail"])

    @F.pandas_udf("long")
    def composed(rows: pd.Series) -> pd.Series:
        t = transducer_for(path)

        def scan(maps: list[StateMap]) -> StateMap:
            while len(maps) > 1:  # neighbours in pairs, level by level
                maps = [a.then(b[0], t) if b else a for a, b in ((maps[i], maps[i + 1:i + 2]) for i in range(0, len(maps), 2))]
            return maps[0]

        return pd.Series([scan([StateMap(m["head"], m["body"], m["tail"]) for m in row]).total(t) for row in rows])

    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("(?s).{1,%d}" % chunk), 0)
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), pieces.alias("pieces"))
    chunks = numbered.select("doc_id", "row", F.posexplode_outer("pieces").alias("place", "piece"))
    piece = F.coalesce("piece", F.lit(""))
    maps = chunks.select("doc_id", "row", "place", F.octet_length(piece).alias("n"),
                         state_map(piece, F.coalesce("place", F.lit(0))).alias("map"))
    whole = maps.groupBy("row", "doc_id").agg(
        F.sum("n").alias("n_bytes"), F.sort_array(F.collect_list(F.struct("place", "map"))).alias("maps"))
    return whole.select("doc_id", "n_bytes", composed(F.transform("maps", lambda m: m["map"])).alias("n_tokens"))


def token_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one context window."""
    counted = count_tokens(documents(spark, tables_dir), path or tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
