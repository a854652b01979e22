"""Whitening, similarity join and token alignment against brute force, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from settlewise.llm import alignment, blocks, whitening
from settlewise.llm.bpe import tokenizer_file
from settlewise.llm.store import LARGE_ROWS, stored

R = random.Random(7)
WORDS = ["".join(R.choice("aeioulrnst") for _ in range(R.randint(1, 7))) for _ in range(300)]


def prose(n):
    return " ".join(R.choice(WORDS) for _ in range(n))


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, n string")


def test_whitening_matches_eigenvectors(spark):
    x = np.random.default_rng(3).normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0]
    given = [*x.tolist(), x[0].tolist(), None, [None] * 6, [float("nan")] * 6, [1.0], []]
    rows = whitening.whiten(vectors(spark, given), 4).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in rows] == list(range(201))
    whole = np.floor(64 * x.astype(np.float32).astype(float))
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected, got = (whole - whole.mean(axis=0)) @ axes / np.sqrt(values), np.array([r["whitened"] for r in rows[:200]])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(rows[0]["explained"], values / np.trace(np.cov(whole.T, bias=True)))
    assert [int(r["deviation"]) for r in rows[:200]] == [int(d) for d in ((200 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)]
    assert rows[0]["n"] == 200 and rows[0]["identity_error"] < 1e-9 and rows[200]["whitened"] == rows[0]["whitened"]


def test_whitening_of_equal_eigenvalues_and_single_vectors(spark):
    corners = [[float(s * (i == j)) for j in range(3)] for i in range(3) for s in (1, -1)]
    rows = whitening.whiten(vectors(spark, corners)).collect()
    assert len(rows[0]["whitened"]) == 3 and rows[0]["identity_error"] < 1e-9 and np.allclose(rows[0]["explained"], 1 / 3)
    assert [r["whitened"] for r in whitening.whiten(vectors(spark, [[1.0, 2.0]] * 2)).collect()] == [[], []]
    assert whitening.whiten(vectors(spark, [])).count() == 0


def test_characteristic_polynomial(spark):
    assert whitening.characteristic(spark, np.array([[2, 1, 0], [1, 2, 0], [0, 0, 5]], object)) == [-15, 23, -9, 1]


def edited(text, n):
    words = text.split()
    for i in R.sample(range(len(words)), n):
        words[i] = R.choice(WORDS)
    return " ".join(words)


def test_alignment_matches_brute_force(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert os.path.exists(paths[0])
    pair = alignment.tokenizers(*paths)
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    texts = [None, "", " ", prose(40), prose(40), "x" * 3000, "<|endoftext|> <s> é中😀", "a\tb\r\n  c", "don't stop 2024!", prose(300)]
    documents, held = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((pair.first_bytes, a), (pair.second_bytes, b))]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        sides = [[[i for i, e in zip(ids, own) if low < e <= high] for ids, own in ((a, ends[0]), (b, ends[1]))]
                 for low, high in zip([0, *cuts], cuts)]
        links = Counter((x, y) for left, right in sides for x in left for y in right)
        held.update(links.keys())
        documents.append((len(a), len(b), sides, links))
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, chunk int").repartition(3)
    rows = {r["doc_id"]: r for r in alignment.align_tokens(docs, *paths).collect()}
    assert len(rows) == len(texts)
    for i, (n_a, n_b, sides, links) in enumerate(documents):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in sides)
        assert rows[i].asDict() == {
            "doc_id": i, "n_a": n_a, "n_b": n_b, "n_groups": len(sides), "n_links": sum(links.values()),
            "n_best": sum(n for p, n in links.items() if held[p] == best[p[0]]), "count_sum": sum(n * held[p] for p, n in links.items()),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if sides else ""}
    assert alignment.align_tokens(docs.limit(0), *paths).count() == 0


def test_alignment_sends_small_batches(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(limit)
    docs = spark.createDataFrame([(1, prose(20))], "doc_id long, text string")
    alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).collect()
    assert int(spark.conf.get(limit)) <= 4 << 20


def test_large_rows_are_stored_in_small_groups(spark):
    rows = spark.createDataFrame([(os.urandom(4 << 20),) for _ in range(12)], "v binary").coalesce(1)
    kept = stored(rows, **LARGE_ROWS)
    assert kept.count() == 12
    path, = (f.removeprefix("file://") for f in kept.inputFiles())
    assert pq.ParquetFile(path).num_row_groups > 1
