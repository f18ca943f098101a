"""Language identification with unigram pieces, summed over every segmentation.

Each language has a probability for each piece of a fixed public vocabulary. The likelihood of
a word is the sum over all ways to cut it into pieces, computed by a forward pass over its
letters; a text's likelihood is the product over its words. Piece probabilities are learned by
expectation-maximisation from the word counts of each language, which Spark aggregates over
the whole corpus; only tables of vocabulary size times languages reach the driver.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_fold, read_columns, stored

LETTERS = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in parts of this many letters.
PART = 40
#: Probability of a single letter that the language has never shown.
FLOOR = 1e-7
UNKNOWN = "und"
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if text else []


class Pieces:
    """The vocabulary's letter pieces, found by hash in any substring of many words at once."""

    def __init__(self, pieces: list[str]):
        self.pieces = sorted({p for p in pieces if p.isalpha() and len(p) <= PART})
        self.lengths = sorted({*map(len, self.pieces), 1})
        hashes = np.zeros(len(self.pieces), np.uint64)
        codes = letters_of(self.pieces)
        size = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))
        for k in range(codes.shape[1]):
            hashes = np.where(size > k, hashes * BASE + codes[:, k] + np.uint64(1), hashes)
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        self.order = np.append(self.order, -1)
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(PART, BASE)]))

    def __len__(self) -> int:
        return len(self.pieces)

    def spans(self, words: list[str]):
        """Yield (end, length, rows, piece ids) for each place where known pieces may stand.

        Ids are -1 where the substring is no piece. ``end`` rises, so a forward pass can follow.
        """
        codes = letters_of(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        prefix = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
        for k in range(codes.shape[1]):
            prefix[:, k + 1] = prefix[:, k] * BASE + codes[:, k] + np.uint64(1)
        for end in range(1, codes.shape[1] + 1):
            rows = np.flatnonzero(size >= end)
            for n in self.lengths:
                if n > end:
                    break
                h = prefix[rows, end] - prefix[rows, end - n] * self.power[n]
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                yield end, n, rows, np.where(self.hashes[at] == h, self.order[at], -1)


def letters_of(words: list[str]) -> np.ndarray:
    if not words:
        return np.zeros((0, 0), np.uint64)
    table = np.array(words, dtype=np.str_)
    return table.view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def forward(pieces: Pieces, theta: np.ndarray, words: list[str], language: np.ndarray | None = None):
    """Forward sums of each word: (words, letters + 1, languages), or of one language per word.

    ``theta``: (pieces + 1, languages); the last row is all FLOOR and serves unknown letters.
    """
    width = max(map(len, words))
    alpha = np.zeros((len(words), width + 1) + (() if language is not None else theta.shape[1:]))
    alpha[:, 0] = 1
    steps = []
    for end, n, rows, ids in pieces.spans(words):
        keep = ids >= 0 if n > 1 else slice(None)
        rows, ids = rows[keep], ids[keep]
        if len(rows):
            p = theta[ids] if language is None else theta[ids, language[rows]]
            alpha[rows, end] += alpha[rows, end - n] * p
            if language is not None:
                steps.append((end, n, rows, ids, p))
    return alpha, steps


def piece_counts(pieces: Pieces, theta: np.ndarray, words: list[str], language: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in each language, over all segmentations of the words."""
    alpha, steps = forward(pieces, theta, words, language)
    size = np.fromiter(map(len, words), np.int64, len(words))
    total = alpha[np.arange(len(words)), size]
    beta = np.zeros_like(alpha)
    beta[np.arange(len(words)), size] = n / total
    out = np.zeros(theta.size)
    for end, k, rows, ids, p in reversed(steps):
        flow = p * beta[rows, end]
        used = flow * alpha[rows, end - k]
        out += np.bincount((ids % len(theta)) * theta.shape[1] + language[rows], used, theta.size)
        beta[rows, end - k] += flow
    return out.reshape(theta.shape)


class LanguageModel:
    """Piece probabilities per language and the languages' shares of the training documents."""

    def __init__(self, pieces: Pieces, languages: list[str], theta: np.ndarray, prior: np.ndarray):
        self.pieces, self.languages, self.theta, self.prior = pieces, languages, theta, prior
        self.cache: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages) + 1))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, then the number of its letters."""
        parts = [[w[k: k + PART] for k in range(0, len(w), PART)] for w in words]
        flat = list(chain.from_iterable(parts))
        sums = np.zeros((len(flat), len(self.languages)))
        for at in range(0, len(flat), 20_000):
            some = flat[at: at + 20_000]
            alpha, _ = forward(self.pieces, self.theta, some)
            sums[at: at + 20_000] = np.log(alpha[np.arange(len(some)), [len(w) for w in some]])
        out = np.add.reduceat(sums, np.cumsum([0, *map(len, parts)])[:-1])
        return np.column_stack([out, [0 if w.isalpha() else sum(map(str.isalpha, w)) or -1 for w in words]])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        if len(self.cache) > 500_000:
            self.cache, self.scores = {}, self.scores[:0]
        docs = [words_of(t) for t in texts]
        if new := list({w for d in docs for w in d if w not in self.cache}):
            at = len(self.cache)
            self.cache.update(zip(new, range(at, at + len(new))))
            self.scores = np.concatenate([self.scores, self.word_scores(new)])
        names, sure = [], np.zeros(len(texts))
        for k, words in enumerate(docs):
            rows = self.scores[[self.cache[w] for w in words]]
            rows = rows[rows[:, -1] >= 0]  # other numerals, such as a half sign, are no letters
            if not len(rows) or not self.languages:
                names.append(UNKNOWN)
                continue
            total = rows[:, :-1].sum(0) + self.prior
            best = int(total.argmax())
            names.append(self.languages[best])
            sure[k] = 1 / np.exp(total - total[best]).sum()
        return names, sure

    def __getstate__(self):
        return self.__dict__ | {"cache": {}, "scores": self.scores[:0]}


def count_words(batches):
    """Word counts per language, added up before they leave the task's batch."""
    for batch in batches:
        seen: dict[str, Counter] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            seen.setdefault(language, Counter()).update(w[k: k + PART] for w in words_of(text) for k in range(0, len(w), PART))
        for language, counts in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(counts), pa.string()), pa.array(list(counts), pa.string()),
                 pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])


def learn(docs: DataFrame, vocabulary: list[str], rounds: int = 3) -> LanguageModel:
    """Learn from every row of ``docs`` that has a ``lang`` and a ``text``.

    Without such rows the model has no language and answers ``und``.
    """
    pieces = Pieces(vocabulary)
    known = docs.where("lang is not null")
    shares = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(shares)
    prior = np.log(np.array([shares[x] for x in languages], float) / max(1, sum(shares.values())))
    theta = np.full((len(pieces) + 1, len(languages)), 1.0 / (len(pieces) + 1))
    theta[-1] = FLOOR
    if not languages:
        return LanguageModel(pieces, [], theta, prior)
    spark = docs.sparkSession
    counts = stored(known.select("lang", "text").mapInArrow(count_words, "lang string, word string, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, languages, theta))

        def expect(batches):
            pieces, languages, theta = shared.value
            index, total = {x: k for k, x in enumerate(languages)}, np.zeros(theta.shape)
            for batch in batches:
                words = batch["word"].to_pylist()
                which = np.array([index[x] for x in batch["lang"].to_pylist()], np.int64)
                if words:
                    total += piece_counts(pieces, theta, words, which, batch["n"].to_numpy())
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])],
                                             ["piece", "language", "uses"])

        uses = (counts.mapInArrow(expect, "piece long, language long, uses double")
                .groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas())
        fresh = np.zeros(theta.shape)
        fresh[uses["piece"], uses["language"]] = uses["uses"]
        theta = np.maximum(fresh / np.maximum(fresh.sum(0), 1), FLOOR)
        theta[-1] = FLOOR
    return LanguageModel(pieces, languages, theta, prior)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row from its ``text``.

    Null texts and texts without a letter get ``und`` and 0. Of equally likely languages the
    first in the alphabet wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, sure = [], []
        for at in range(0, len(texts), 1000):
            a, b = shared.value.predict(texts[at: at + 1000].to_pylist())
            names += a
            sure += b.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                                          ["lang", "score"])

    found = docs.withColumn("lang_pred", F.arrow_udf(predict, "lang string, score double")("text"))
    return found.withColumns({"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")})


def read_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece model, without their word-start marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(k).lstrip("▁").lower() for k in range(model.get_piece_size())]


def document_languages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones.

    ``held_out`` marks the fifth that the model has not seen. ``path`` names the piece
    vocabulary; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", in_fold(F.col("doc_id"), 5))
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = learn(docs.where("not held_out"), read_pieces(path))
    return identify(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")
