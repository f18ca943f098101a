"""A hidden Markov language model, trained and evaluated over whole corpora.

The model's symbols are the most frequent words, the end of a text, and classes of all other
words by their last letters; a word of a class has its own smoothed share of that class. Latent
states are learned with Baum-Welch: every task adds up expected counts, Spark sums them, and only
tables of symbols times states reach the driver. A scaled forward recursion gives the exact
probability of each text. Word counts cover the whole training corpus: frequent words travel to
the tasks as a table of fixed size, all others are looked up with a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_fold, read_columns, stored

SYMBOLS = 4096
CLASSES = 64
#: Words whose counts every task holds; the rest are joined.
FREQUENT = 131_072
STATES = 8
ROUNDS = 6
#: Texts are cut into parts of this many tokens for training (scoring takes them whole).
PART = 256
SMOOTH = 0.1


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_class(word: bytes) -> int:
    """One of CLASSES classes, by the last two bytes."""
    return zlib.crc32(word[-2:]) % CLASSES


def count_words(batches):
    for batch in batches:
        seen: Counter = Counter()
        for text in batch["text"].to_pylist():
            seen.update(words_of(text))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


@dataclass
class Lexicon:
    """Frequent words with their counts, and how many tokens and distinct words a class has."""

    words: dict[bytes, int]
    named: int
    log_count: np.ndarray
    symbol: np.ndarray
    class_log_total: np.ndarray
    tokens: int
    distinct: int
    texts: int


#: Steps into which word counts are divided between one power of two and the next.
GRADES = 1024


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words with the highest counts, ``most`` at most, found without sorting all words.

    Words are counted by grades of their count, within which equal counts are spread by a hash; the highest
    grades that fit are taken whole. However many tasks there are, the driver gets a row for each grade.
    """
    spread = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / (1 << 20)
    graded = counts.withColumn("grade", F.floor(GRADES * F.log2(F.col("n") + spread)))
    sizes = graded.groupBy("grade").agg(F.count("*").alias("words")).toPandas().sort_values("grade", ascending=False)
    whole = sizes["grade"][sizes["words"].cumsum() <= most]
    return graded.where(F.col("grade") >= int(whole.min()) if len(whole) else F.lit(False)).drop("grade")


def build_lexicon(counts: DataFrame, texts: int, symbols: int, frequent: int) -> Lexicon:
    """Symbol 0 is the end of a text, then come the named words, then the classes."""
    top = most_frequent(counts, frequent).orderBy(F.desc("n"), "word").toPandas()
    words = {bytes(w): k for k, w in enumerate(top["word"])}
    n = top["n"].to_numpy(np.int64)
    symbol = np.array([1 + (k if k < symbols else symbols + word_class(w)) for w, k in words.items()], np.int32)
    named = counts.sparkSession.sparkContext.broadcast({w for w, k in words.items() if k < symbols})

    def classes(batches):
        total = np.zeros((1 + CLASSES, 2), np.int64)
        for batch in batches:
            for w, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                total[0 if w in named.value else 1 + word_class(w)] += (n, 1)
        kind = np.flatnonzero(total[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(total[kind, 0]), pa.array(total[kind, 1])], ["kind", "tokens", "distinct"])

    found = counts.mapInArrow(classes, "kind long, tokens long, distinct long").groupBy("kind").agg(
        F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).toPandas()
    kinds = np.zeros((1 + CLASSES, 2), np.int64)
    kinds[found["kind"]] = found[["tokens", "distinct"]]
    totals = np.concatenate([np.zeros(1 + symbols), np.log10(kinds[1:, 0] + SMOOTH * (kinds[1:, 1] + 1))])
    return Lexicon(words, symbols, np.log10(n + SMOOTH), symbol, totals, int(kinds[:, 0].sum()) + texts,
                   int(kinds[:, 1].sum()) + (texts > 0), texts)


ENCODED = "row long, n_tokens long, n_frequent long, symbols array<int>, named_log double, class_log double, class_total double, rare array<struct<word: binary, n: int>>, training boolean"


def encode(lexicon: Lexicon):
    """Texts to symbol sequences, with the parts of their scores that need no join."""
    def run(batches):
        for batch in batches:
            lex = lexicon.value
            get = lex.words.get
            for at in range(0, len(batch), 1000):
                some, out = batch.slice(at, 1000), []
                for row, text in zip(some["row"].to_pylist(), some["text"].to_pylist()):
                    words = words_of(text)
                    ids = np.array([get(w, -1) for w in words], np.int64)
                    rare = [words[k] for k in np.flatnonzero(ids < 0)]
                    known = ids[ids >= 0]
                    symbols = np.zeros(len(words) + 1, np.int32)
                    symbols[:-1][ids >= 0] = lex.symbol[known]
                    symbols[:-1][ids < 0] = [1 + lex.named + word_class(w) for w in rare]
                    log = lex.log_count[known]
                    out.append((row, len(words) + 1, len(known), symbols, log[known < lex.named].sum(), log[known >= lex.named].sum(),
                                lex.class_log_total[symbols].sum(), [{"word": w, "n": n} for w, n in Counter(rare).items()]))
                columns = list(zip(*out))
                ends = np.cumsum([0, *map(len, columns[3])])
                columns[3] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(columns[3])))
                kinds = [pa.int64(), pa.int64(), pa.int64(), None, pa.float64(), pa.float64(), pa.float64(),
                         pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())]))]
                yield pa.RecordBatch.from_arrays([*(c if k is None else pa.array(c, k) for c, k in zip(columns, kinds)), some["training"]],
                                                 [x.split()[0] for x in ENCODED.split(", ")[:7]] + ["rare", "training"])
    return run


def sequences(column) -> tuple[np.ndarray, np.ndarray]:
    """The flat values of a list column, and where each list starts and ends."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets


class HiddenMarkov:
    """Start, transition and emission probabilities; the last emission row stands for padding."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move = start, move
        self.emit = np.vstack([emit, np.ones(emit.shape[1])])

    @classmethod
    def initial(cls, share: np.ndarray, states: int = STATES, seed: int = 5) -> "HiddenMarkov":
        """States that mostly last, each with its own random tilt of the symbols' shares."""
        noise = np.exp(np.random.default_rng(seed).normal(size=(len(share), states)))
        move = np.full((states, states), 0.1 / max(1, states - 1)) if states > 1 else np.ones((1, 1))
        if states > 1:
            np.fill_diagonal(move, 0.9)
        emit = share[:, None] * noise
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    def log10(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each whole sequence, by the scaled forward recursion."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        starts, size, total = offsets[:-1][order], size[order], np.zeros(len(order))
        alive = np.searchsorted(-size, -np.arange(int(size.max(initial=0))), side="left")
        alpha = np.tile(self.start, (len(order), 1))
        for t, n in enumerate(alive.tolist()):
            alpha = (alpha[:n] @ self.move if t else alpha[:n]) * self.emit[flat[starts[:n] + t]]
            scale = alpha.sum(1)
            alpha /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts (starts, moves, emissions) over columns of equally long parts."""
        length, n = parts.shape
        pad, states = len(self.emit) - 1, len(self.start)
        emit = self.emit[parts]
        alpha, scale = np.empty((length, n, states)), np.empty((length, n, 1))
        for t in range(length):
            now = (alpha[t - 1] @ self.move if t else self.start) * emit[t]
            scale[t] = now.sum(1, keepdims=True)
            alpha[t] = now / scale[t]
        beta, moves = np.ones((n, states)), np.zeros((states, states))
        used = np.empty_like(alpha)
        for t in range(length - 1, -1, -1):
            used[t] = alpha[t] * beta
            if t:
                flow = emit[t] * beta / scale[t]
                moves += (alpha[t - 1] * (parts[t] != pad)[:, None]).T @ flow
                beta = flow @ self.move.T
        flat = parts.ravel()
        emissions = np.column_stack([np.bincount(flat, used[..., s].ravel(), pad + 1)[:pad] for s in range(states)])
        return used[0][parts[0] != pad].sum(0), moves * self.move, emissions


def cut(flat: np.ndarray, offsets: np.ndarray, pad: int) -> np.ndarray:
    """Sequences cut into parts of PART symbols, one part a column, padded at the end."""
    size = np.diff(offsets)
    count = -(-size // PART)
    first = np.repeat(offsets[:-1], count) + PART * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    at = first + np.arange(PART)[:, None]
    inside = at < np.repeat(offsets[1:], count)
    return np.where(inside, flat[np.where(inside, at, 0)], pad)


def train(encoded: DataFrame, symbols: int, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Baum-Welch over the ``symbols`` column of all rows."""
    spark, names = encoded.sparkSession, [f"s{k}" for k in range(states)]
    texts = encoded.select("symbols")

    def summed(task) -> np.ndarray:
        """Add up each task's table of (row number, states) and bring the sum back."""
        schema = ", ".join(["at long", *(f"{c} double" for c in names)])
        rows = texts.mapInArrow(task, schema).groupBy("at").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
        out = np.zeros((symbols + states + 1, states))
        out[rows["at"]] = rows[names]
        return out

    def tell(table: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(table.any(1))
        return pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(table[at, k].copy()) for k in range(states))], ["at", *names])

    def frequencies(batches):
        total = np.zeros((symbols + states + 1, states))
        for batch in batches:
            flat, offsets = sequences(batch["symbols"])
            total[:symbols, 0] += np.bincount(flat[offsets[0]: offsets[-1]], minlength=symbols)
        yield tell(total)

    share = summed(frequencies)[:symbols, 0] + 0.01
    share /= share.sum()
    model = HiddenMarkov.initial(share, states)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches, shared=shared):
            total = np.zeros((symbols + states + 1, states))
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    parts = cut(*sequences(batch.slice(at, 1000)["symbols"]), symbols)
                    for k in range(0, parts.shape[1], 1024):
                        start, moves, emissions = shared.value.expected(parts[:, k: k + 1024])
                        total[:symbols] += emissions
                        total[symbols: symbols + states] += moves
                        total[-1] += start
            yield tell(total)

        total = summed(expect)
        emit = total[:symbols] + 10 * share[:, None]
        move, start = total[symbols: symbols + states] + 0.1, total[-1] + 0.1
        model = HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score_texts(docs: DataFrame, training: str, text: str = "text") -> DataFrame:
    """Score the text of every row with a model learned from the rows where ``training`` holds.

    Adds n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability by smoothed word counts alone) and score (by the hidden Markov model). A null
    text is an empty one: its only token is the end. Columns of these names are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    keep = [c for c in docs.columns if c not in added]
    rows = stored(docs.withColumns({"_text": F.col(text), "_training": F.expr(training)})
                  .select(F.struct(*keep).alias("_own"), "_text", "_training")
                  .withColumn("row", F.monotonically_increasing_id()), "texts")
    learned = rows.where("_training")
    counts = stored(learned.select(F.col("_text").alias("text")).mapInArrow(count_words, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    lexicon = build_lexicon(counts, learned.count(), SYMBOLS, FREQUENT)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    encoded = stored(rows.select("row", F.col("_text").alias("text"), F.col("_training").alias("training")).mapInArrow(encode(shared), ENCODED), "symbols")
    model = train(encoded.where("training"), SYMBOLS + CLASSES + 1)
    shared_model = docs.sparkSession.sparkContext.broadcast(model)

    def likelihood(column: pa.Array) -> pa.Array:
        return pa.array(shared_model.value.log10(*sequences(column)))

    log = F.log10(F.coalesce(F.col("c"), F.lit(0)) + SMOOTH)
    rare = (encoded.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.n")
            .join(counts.withColumnRenamed("n", "c"), "word", "left")
            .groupBy("row").agg(F.sum(F.col("n") * log).alias("rare_log"), F.sum(F.when(F.col("c") > 0, F.col("n"))).alias("rare_known")))
    end_log = float(np.log10(lexicon.texts + SMOOTH))
    all_log = float(np.log10(lexicon.tokens + SMOOTH * (lexicon.distinct + 1)))
    none = F.lit(0)
    others = F.col("class_log") + F.coalesce("rare_log", none)
    parts = encoded.select("row", "n_tokens", "n_frequent", "named_log", "class_log", "class_total",
                           F.arrow_udf(likelihood, "double")("symbols").alias("likelihood"))
    scored = parts.join(rare, "row", "left").select(
        "row", "n_tokens", (F.col("n_frequent") + F.coalesce("rare_known", none) + int(lexicon.texts > 0)).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("named_log") + others + end_log - F.col("n_tokens") * all_log).alias("base_score"),
        (F.col("likelihood") + others - F.col("class_total")).alias("score"))
    return rows.select("row", "_own").join(scored, "row").select("_own.*", *added)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from nine tenths of them."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text").withColumn("held_out", in_fold(F.col("doc_id"), 10))
    return score_texts(docs, "not held_out").drop("text")
