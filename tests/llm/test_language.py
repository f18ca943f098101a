"""Language scores against enumerated segmentations, and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.language import LanguageModel, Pieces, document_languages, identify, learn, piece_counts

VOCABULARY = ["a", "b", "c", "ab", "bc", "abc", "é"]


def segmentations(word, pieces):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in pieces or n == 1:
            for rest in segmentations(word[n:], pieces):
                yield [word[:n], *rest]


def test_sum_over_all_segmentations():
    pieces = Pieces(VOCABULARY)
    theta = np.random.default_rng(1).random((len(pieces) + 1, 2))
    p = lambda piece, k: theta[pieces.pieces.index(piece) if piece in pieces.pieces else -1, k]
    model = LanguageModel(pieces, ["x", "y"], theta, np.zeros(2))
    words = ["abcabc", "a", "zab", "éa", "ab" * 19 + "c"]
    got = model.word_scores(words)
    for k in (0, 1):
        for word, row in list(zip(words, got))[:4]:
            total = sum(np.prod([p(x, k) for x in cut]) for cut in segmentations(word, pieces.pieces))
            assert np.isclose(row[k], np.log(total))
    expected = np.zeros(theta.shape)
    for cut in (cuts := list(segmentations("abcabc", pieces.pieces))):
        weight = np.prod([p(x, 0) for x in cut]) / sum(np.prod([p(x, 0) for x in c]) for c in cuts)
        for x in cut:
            expected[pieces.pieces.index(x), 0] += 3 * weight
    assert np.allclose(piece_counts(pieces, theta, ["abcabc"], np.array([0]), np.array([3])), expected)


def test_held_out_accuracy(spark, tables_dir):
    found = document_languages(spark, tables_dir)
    truth = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    assert found.count() == truth.count()


def test_odd_rows(spark):
    rows = [(1, "abc ab", "x"), (2, "ccc cc", "y"), (3, None, "x"), (4, "", None), (5, "12 ½ _", "y"), (5, "abc", None), (None, "cc " * 50_000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    got = identify(docs, learn(docs, VOCABULARY)).collect()
    assert [r.lang_pred for r in got] == ["x", "y", "und", "und", "und", "x", "y"]
    assert all(0 <= r.score <= 1 for r in got)
    empty = identify(docs, learn(docs.limit(0), VOCABULARY)).collect()
    assert {r.lang_pred for r in empty} == {"und"}
