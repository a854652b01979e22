"""Text operators against brute force, public tokenizer libraries and held-out rows, on small made-up texts."""

import hashlib
import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from settlewise.llm import (bpe, fingerprints, language, mixing, near_dedup, quality, substring_dedup, token_counts,
                            toxicity, urls)

R = random.Random(5)
VOCABULARY = ["".join(R.choice("aeioulrnst") for _ in range(R.randint(1, 7))) for _ in range(400)]


def prose(n):
    return " ".join(R.choice(VOCABULARY) for _ in range(n))


BASE = prose(300)
# Made-up rows: null, empty, blank and very long texts, copies, near copies, shared passages, special strings.
TEXTS = [None, "", " \n\t", "One.", "one.", BASE, BASE, BASE.upper(), BASE.replace(" a", " b", 2), prose(60) + " " + BASE[:400],
         prose(20000), "x" * 70000, "a\x1cb\x85c d", "<|endoftext|> <s> ▁▁ two  spaces\r\n", "é中😀 ﬁ x", prose(13), prose(12),
         "w w w w " * 40] + [prose(R.randint(1, 90)) for _ in range(12)]
ROWS = [(i * 3, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def split(text):
    return (text or "").encode().split()


def test_quality_counts(docs):
    got = rows(quality.judge(docs.select("doc_id", "text")).select("doc_id", "quality.*"))
    for doc_id, text, *_ in ROWS:
        w = split(text)
        grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        again = {g for g in grams if grams.count(g) > 1} if len(w) < 2000 else None
        assert got[doc_id]["n_words"] == len(w)
        assert got[doc_id]["word_chars"] == sum(len(x.decode()) for x in w)
        if again is not None:
            covered = {i + k for i, g in enumerate(grams) if g in again for k in range(3)}
            assert got[doc_id]["n_repeat_words"] == len(covered)
            assert got[doc_id]["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_quality_drops_lines_then_documents(spark):
    good, more = prose(60) + ".", prose(60) + "."
    menu = " | ".join(prose(1) for _ in range(60))
    df = spark.createDataFrame([(1, good + "\nWe use cookies here.\n" + more), (2, good + "\n" + menu + " " + menu), (3, good)],
                               "doc_id long, text string")
    got = rows(quality.clean_documents(df.withColumn("n_chars", df.doc_id)))
    assert sorted(got) == [1, 3]
    assert got[1]["text"] == good + "\n" + more and got[1]["n_chars"] == len(good + more) + 1


def test_quality_keeps_long_lines_with_a_phrase_or_separators(spark):
    kept = [prose(200) + " click here " + prose(200), " | ".join(prose(100) for _ in range(4)), prose(30) + " privacy policy " + prose(30)]
    menu = "Home | About us | Our latest news | Terms and conditions"
    texts = [*kept, *[t + "\n" + line for t, line in zip(kept, ["Click here to go on.", menu, "See our privacy policy."])]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {d: r["text"] for d, r in rows(quality.clean_documents(df)).items()} == dict(enumerate(kept + kept))


def near_groups(texts):
    """Set size and smallest linked id of every text, from all pairs."""
    def shingles(text):
        w = split((text or "").translate(str.maketrans({c: c + 32 for c in range(65, 91)})))
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {d: shingles(t) for d, t in texts.items()}
    parent = {d: d for d in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


def test_near_duplicates_match_brute_force(docs):
    expected = near_groups({d: t for d, t, *_ in ROWS})
    got = rows(near_dedup.group(docs))
    assert {d: (got[d]["n_shingles"], got[d]["component_id"]) for d in expected} == expected
    kept = rows(near_dedup.one_of_each_group(docs))
    assert sorted(kept) == sorted(d for d, (_, root) in expected.items() if root == d)


def test_corpus_keeps_texts_with_edits_throughout(spark):
    words = prose(300).split()
    other = [f"new{i}" if i % 37 == 20 else w for i, w in enumerate(words)]
    # The last text differs from the first in one place only.
    texts = [" ".join(words), " ".join(other), " ".join([*words[:150], "new", *words[151:]])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(rows(near_dedup.one_of_each_group(df))) == [0]
    assert sorted(rows(corpus_pipeline.drop_near_duplicates(spark, df, ""))) == [0, 1]


def test_missing_and_repeated_ids(spark):
    low, high = sorted([prose(100), prose(100)])
    given = [(None, prose(80), "a"), (None, prose(80), "b"), (None, high, "c"), (1, high, "d"), (1, low, "e"), (1, None, "f"),
             (2, low, "g"), (3, high + " more", "h")]
    df = spark.createDataFrame(given, "doc_id long, text string, source string").repartition(4)
    kept = near_dedup.one_of_each_group(df).select("doc_id", "text", "source").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[2]) == [given[i] for i in (0, 1, 2, 3, 6)]


def edited(text, n):
    """``text`` with ``n`` words replaced, or left out one time in four."""
    words = text.split()
    for i in R.sample(range(len(words)), n):
        words[i] = R.choice(["", *R.sample(VOCABULARY, 3)])
    return " ".join(w for w in words if w)


def test_many_edits_of_one_text(spark):
    base = prose(150)
    texts = [base] + [edited(base, R.randint(1, 12)) for _ in range(150)]
    # Edits of far edits: linked to each other, but not to the text that all come from.
    texts += [edited(t, R.randint(1, 3)) for t in texts[1:] for _ in range(2)]
    R.shuffle(texts)
    expected = near_groups(dict(enumerate(texts)))
    assert 5 < len({root for _, root in expected.values()}) < 200
    got = rows(near_dedup.group(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in got.items()} == expected


def test_repeated_passages_match_brute_force(docs):
    first = {}
    for d, t, *_ in ROWS:
        w = split(t)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), d)
    got = rows(substring_dedup.cut_repeats(docs).select("doc_id", "cut.*"))
    for d, t, *_ in ROWS:
        w = split(t)
        gone = {i + k for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for k in range(13)}
        assert (got[d]["n_words"], got[d]["n_removed"]) == (len(w), len(gone))
        assert got[d]["kept_text"].encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)


def test_repeats_with_missing_and_shared_ids(spark):
    # Made-up texts; the second id stands on two texts, and one id is too large for a float.
    a, b, c, large = prose(40), prose(30), prose(25), 2 ** 53 + 1
    given = [(1, a), (1, None), (2, f"{b} {a}"), (2, f"{a} {c}"), (None, a), (None, None), (large, f"{c} {b}"), (large, f"{c} {b}")]
    cut = substring_dedup.cut_repeats(spark.createDataFrame(given, "doc_id long, text string").coalesce(1))
    got = sorted(((r["doc_id"] or 0, r["cut"]["n_words"], r["cut"]["kept_text"]) for r in cut.collect()))
    assert got == sorted([(1, 40, a), (1, 0, ""), (2, 70, b), (2, 65, c), (0, 40, a), (0, 0, ""), (large, 55, ""), (large, 55, "")])


def test_equal_hashes_of_other_words_remove_nothing(spark):
    # Made-up texts, and paths as two clashing hashes would give them: one true, one between different words.
    a, b = prose(20), prose(20)
    docs = spark.createDataFrame([(1, f"{a} {b}"), (2, f"{b} {a}")], "doc_id long, text string")
    paths = spark.createDataFrame([(2, 0, 1, 20, 20), (2, 20, 1, 3, 15)], "doc_id long, at long, source long, source_at long, n_words long")
    got = rows(substring_dedup.cut_paths(docs, substring_dedup.source_words(docs, paths)))
    assert (got[1]["cut"]["n_removed"], got[2]["cut"]["kept_text"]) == (0, a)


def test_mixture_meets_targets(docs):
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    plan = mixing.mix(sized).collect()
    assert len(plan) == len(ROWS)
    for source in {r["source"] for r in plan}:
        own = [r for r in plan if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - own[0]["target"]) <= 2 * max(r["size"] for r in own)
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert all(0 <= r["copies"] <= 2 for r in plan)
    assert sorted(map(tuple, mixing.mix(sized.repartition(5)).collect()), key=repr) == sorted(map(tuple, plan), key=repr)


def test_shares_stop_at_their_limits():
    assert mixing.share_out([10, 100, 0, 100], [3, 1, 1, 2], 150) == [20, pytest.approx(130 / 3), 0, pytest.approx(260 / 3)]
    assert mixing.share_out([1, 1], [1, 1], 50) == [2, 2]
    assert mixing.share_out([], [], 0) == []


def test_encoding_leaves_no_cache_in_an_idle_worker():
    tokenizer = bpe.ByteBpe(bpe.tokenizer_file("byte_bpe_50k.json"))
    texts = ["one small text", None, "and another  one"]
    (ids,) = tokenizer.encode_batches([pd.Series(texts)])
    assert not tokenizer.words and not tokenizer.spaced and not tokenizer.fits
    assert ids.tolist() == [tokenizer.encode(t or "") for t in texts]


def test_encoding_matches_library_and_round_trips(docs):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = rows(bpe.decode(bpe.encode(docs, path), path))
    for d, t, *_ in ROWS:
        assert np.frombuffer(got[d]["ids"], "<u4").tolist() == library.encode(t or "", add_special_tokens=False).ids
        assert got[d]["decoded"] == (t or "")


@pytest.mark.parametrize("chunk", [5, 1 << 16])
def test_token_counts_match_library(docs, chunk):
    from sentencepiece import SentencePieceProcessor

    path = bpe.tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    some = docs.where("doc_id <> 30") if chunk == 5 else docs
    got = rows(token_counts.count_tokens(some, path, chunk))
    for d, r in got.items():
        text = TEXTS[d // 3] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text)))


def test_fingerprints_and_edited_texts(docs):
    got = rows(fingerprints.compare_with_next(docs))
    order = sorted(ROWS, reverse=True, key=lambda r: r[0])
    for (d, t, *_), (_, following, *_) in zip(order, order[1:] + order[:1]):
        t, half = t or "", len(t or "") // 2
        edited = t[:len(t) - half] + (following or "")[:half]
        assert got[d]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[d]["near_edited"] <= 1 and 0 <= got[d]["near_next"] <= 1
    assert got[15]["fingerprint"] == got[18]["fingerprint"] and got[18]["near_next"] == 1


def test_insertion_moves_only_near_chunks():
    a, b = fingerprints.fingerprint(BASE), fingerprints.fingerprint(BASE[:500] + " new words" + BASE[500:])
    assert fingerprints.likeness(a, b) > 0.8
    assert fingerprints.likeness(a, fingerprints.fingerprint(prose(300))) < 0.1


def test_language_on_held_out_rows(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    test = [r for r in language.language_report(spark, sf_dir).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in test) >= 0.97 * len(test)


def test_language_of_odd_texts():
    model = language.LanguageFilter.build(["a", "b"], language.ngrams("word"), np.array([[True, False]] * len(language.ngrams("word"))))
    assert model.predict("Word!")[0] == "a"
    assert [model.predict(t) for t in (None, "", "12 !?")] == [("und", 0.0)] * 3


def test_toxic_words_are_learned():
    texts = [prose(40) + (" scoundrel" if i % 4 == 0 else "") for i in range(400)]
    labels = np.array([int(i % 4 == 0) for i in range(400)])
    model = toxicity.train([toxicity.features(t) for t in texts[:300]], labels[:300])
    dense = model.dense()
    assert [int(model.score(t, dense) >= 0.5) for t in texts[300:]] == labels[300:].tolist()
    assert 0 <= model.score(None, dense) <= 1 and len(model.buckets) < 2000


def test_url_parts_rules_and_words(spark):
    given = ["http://A.Example.org/es/1?q", "https://x.example.org/en/12", "//none", None, "http://b.com/fr/", "http://b.com?x",
             "http://notexample.org/es/", "http://org", "http://c.net/de/4"]
    pages = spark.createDataFrame([(i, u, "<title>daily news daily</title>") for i, u in enumerate(given)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in urls.judge(pages).collect()}
    assert [got[i]["rule"] for i in range(9)] == ["example.org/es/", "example.org/en/1", None, None, "com/fr/", None, "org/", None, None]
    assert [got[i]["verdict"] for i in (0, 1, 4, 6)] == ["block", "block", "allow", "allow"]
    assert (got[0]["host"], got[0]["path"], got[2]["host"], got[3]["path"], got[5]["host"]) == ("a.example.org", "/es/1", "", "", "b.com")
    hosts = spark.createDataFrame([("dailynews.com",), ("1.2",), ("",), ("x" * 64 + ".news",)], "host string")
    got = {r["host"]: sorted(r["host_words"]) for r in urls.split_hosts(hosts, urls.title_words(pages)).collect()}
    assert got == {"dailynews.com": ["c", "daily", "m", "news", "o"], "1.2": [], "": [], "x" * 64 + ".news": ["news", "x" * 64]}


def test_rare_title_words_split_hosts(spark):
    # Made-up words: 60,000 that are frequent and two that come once each.
    letters = F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "abcdefghij")
    words = spark.range(60_000).select(letters.alias("word"), F.lit(9).cast("long").alias("n")).union(
        spark.createDataFrame([("quiet", 1), ("zebra", 1)], "word string, n long"))
    hosts = spark.createDataFrame([("quietzebra",)], "host string")
    assert urls.split_hosts(hosts, words).first()["host_words"] == ["quiet", "zebra"]


def test_label_split_is_the_cheapest():
    costs = {"a": 3.0, "ab": 2.5, "b": 1.0, "bc": 2.0, "abc": 5.0, "ca": 0.5}
    splitter = urls.Segmenter(costs)

    def ways(label):
        if not label:
            yield []
        for end in range(1, len(label) + 1):
            if end == 1 or label[:end] in costs:
                yield from ([label[:end], *rest] for rest in ways(label[end:]))

    def cost(parts):
        return sum(costs.get(p, urls.UNKNOWN_LETTER_COST) for p in parts)

    for label in map("".join, itertools.product("abcd", repeat=5)):
        assert cost(splitter.split(label)) == pytest.approx(min(map(cost, ways(label))))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    assert near_dedup.group(none).count() == 0
    assert substring_dedup.cut_repeats(none).count() == 0
    assert fingerprints.compare_with_next(none).count() == 0
    assert bpe.encode(none, path).count() == 0
    assert quality.judge(none).count() == 0
    assert mixing.mix(none.select("doc_id", "source", mixing.word_count(none.text).alias("size"))).count() == 0
    assert language.identify(none, language.learn(none, none.selectExpr("doc_id", "source AS lang"))).count() == 0
    assert urls.judge(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert toxicity.score(none, toxicity.learn(none, none.selectExpr("doc_id", "0 AS toxic"))).count() == 0
