"""The forward recursion against enumerated state paths, and scores against plain counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tessera.llm import hidden_markov as hm


def test_exact_likelihood_and_counts():
    rng = np.random.default_rng(3)
    norm = lambda x, axis: x / x.sum(axis, keepdims=True)
    model = hm.HiddenMarkov(norm(rng.random(3), 0), norm(rng.random((3, 3)), 1), norm(rng.random((5, 3)), 0))
    texts = [[0, 3, 4, 1], [2], [1, 1, 2]]
    emissions, moves = np.zeros((5, 3)), np.zeros((3, 3))
    expected = []
    for text in texts:
        paths = {p: model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])]) * np.prod([model.emit[x, s] for x, s in zip(text, p)])
                 for p in product(range(3), repeat=len(text))}
        total = sum(paths.values())
        expected.append(math.log10(total))
        for p, w in paths.items():
            for x, s in zip(text, p):
                emissions[x, s] += w / total
            for a, b in zip(p, p[1:]):
                moves[a, b] += w / total
    offsets = np.cumsum([0, *map(len, texts)])
    flat = np.concatenate(texts)
    assert np.allclose(model.log10(flat, offsets), expected)
    _, got_moves, got_emissions = model.expected(hm.cut(flat, offsets, 5))
    assert np.allclose(got_moves, moves) and np.allclose(got_emissions, emissions)


@pytest.mark.parametrize("frequent", [8, 100_000])
def test_scores(spark, tables_dir, monkeypatch, tmp_path, frequent):
    """With few frequent words most counts come from the join; the results are the same."""
    monkeypatch.setattr(hm, "FREQUENT", frequent)
    monkeypatch.setattr(hm, "SYMBOLS", 6 if frequent == 8 else hm.SYMBOLS)
    monkeypatch.setattr(hm, "ROUNDS", 3)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(300).select("doc_id", "text").collect()
    docs = [*docs, (10**6, None), (10**6 + 1, ""), (10**6 + 2, "É É İ\x1cb never\xa0seen"), (10**6 + 2, "É")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = hm.document_scores(spark, str(tmp_path)).collect()
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    split = lambda t: [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in (t or "").translate(lower)).split(" ") if w] + [None]
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in docs if not held(i) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i, held(i), len(split(t)), sum(w in counts for w in split(t)), n,
                   round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in split(t)), 6)) for i, t in docs)
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    better = [r for r in rows if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in better) > sum(r.base_score for r in better)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, score string")
    assert hm.score_texts(docs, "true").columns == ["doc_id", "text", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert hm.score_texts(docs, "true").count() == 0


def test_most_frequent_words_are_bounded(spark):
    """Invented counts: a few frequent words and many that occur once."""
    counts = spark.createDataFrame([(f"w{k}".encode(), 1000 - k if k < 20 else 1) for k in range(3000)], "word binary, n long")
    assert hm.most_frequent(counts, 3000).count() == 3000
    some = [r.n for r in hm.most_frequent(counts, 500).collect()]
    assert 400 < len(some) <= 500 and sum(n > 1 for n in some) == 20
    assert hm.most_frequent(counts.limit(0), 5).count() == 0
