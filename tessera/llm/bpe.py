"""Byte-level BPE encoding by speculation, and decoding.

A word is first cut greedily into the longest vocabulary entries. That guess is the exact BPE
result if and only if no merge could have crossed a border between two neighbouring tokens, a
condition on each adjacent pair alone. All distinct pairs of a batch are tested together with
NumPy; only the words with a failing pair go through the merge loop.
"""

from __future__ import annotations

import json
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import STORE_INTS, Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_columns, short_batches

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ODD_SPACE = regex.compile(r" (?:[\s\x1c-\x1f]|\Z)")
NEVER = np.int64(1 << 40)
#: Pieces of text whose ids a task remembers, twice over: when so many are new, those that have not been
#: seen since the last time are forgotten.
MAX_CACHED = 300_000
#: Texts handled at once.
SLICE = 128
#: Stands between words while tokens are looked for; no byte has this character.
BETWEEN = chr(256)
#: Words of at most so many bytes are merged side by side.
SHORT = 64


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens, merge order and special strings of a byte-level BPE file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for word, i in vocab.items():
            if word not in self.special:
                self.bytes_of[i] = bytes(letters[c] for c in word)
        for word, i in self.special.items():
            self.bytes_of[i] = word.encode()
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.table = pa.array(self.bytes_of, pa.binary())
        self._prepare()

    def _prepare(self) -> None:
        n = len(self.bytes_of)
        made = {i: (rank, a, b) for (a, b), (rank, i) in self.merges.items()}
        keys = np.array([a * n + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(
            np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)
        self.made = np.array([i for _, i in self.merges.values()], np.int64)  # by rank
        # The tokens that lie on a token's right and left edge while it is being merged, from
        # the whole token inwards, and the merge that absorbs each of them.
        self.right_edge = self._edge(made, 2)
        self.left_edge = self._edge(made, 1)
        # A token is only proposed if its own bytes merge into it.
        sound = np.ones(n, bool)
        parts = np.array([(i, a, b) for i, (_, a, b) in made.items()], np.int64).reshape(-1, 3)
        sound[parts[:, 0]] = self._compatible(parts[:, 1], parts[:, 2], own=True)
        for i, (_, a, b) in sorted(made.items(), key=lambda x: x[1][0]):
            sound[i] &= sound[a] and sound[b]
        special = set(self.special.values())
        self.ids = {w: i for i, w in enumerate(self.bytes_of) if w and sound[i] and i not in special}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.finder = Automaton(STORE_INTS)
        for word, i in self.ids.items():
            self.finder.add_word(word.decode("latin-1"), i)
        self.finder.make_automaton()
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None

    def _edge(self, made: dict, side: int) -> tuple[np.ndarray, np.ndarray]:
        rows = []
        for i in range(len(self.bytes_of)):
            row, until = [], NEVER
            while True:
                row.append((i, until))
                if i not in made:
                    break
                until, i = made[i][0], made[i][side]
            rows.append(row)
        depth = max(map(len, rows))
        nodes = np.full((len(rows), depth), -1, np.int64)
        absorbed = np.zeros((len(rows), depth), np.int64)
        for k, row in enumerate(rows):
            nodes[k, : len(row)], absorbed[k, : len(row)] = zip(*row)
        return nodes, absorbed

    def _compatible(self, a: np.ndarray, b: np.ndarray, own: bool = False) -> np.ndarray:
        """For each pair of tokens: does BPE over their joined bytes give back the pair?

        With ``own``, the merge of the two whole tokens themselves is allowed, but no other
        merge across the border may come before it.
        """
        (right, right_end), (left, left_end) = self.right_edge, self.left_edge
        good = np.ones(len(a), bool)
        limit = self._rank(a, b) if own else np.full(len(a), NEVER)
        for i in range(right.shape[1]):
            rows = np.flatnonzero(good & (right[a, i] >= 0))
            if not len(rows):
                break
            for j in range(left.shape[1]):
                rows = rows[left[b[rows], j] >= 0]
                if not len(rows):
                    break
                if own and i == j == 0:
                    continue
                x, y = a[rows], b[rows]
                rank = self._rank(right[x, i], left[y, j])
                # Of two equal merges the left one comes first.
                crosses = (rank < right_end[x, i]) & (rank <= left_end[y, j]) & (rank < limit[rows])
                good[rows[crosses]] = False
        return good

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.bytes_of) + b
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches from the left in each word, in a row, and the number of each match's word."""
        text = BETWEEN.join([w.decode("latin-1") for w in words])
        found = np.fromiter(chain.from_iterable(self.finder.iter_long(text)), np.int64).reshape(-1, 2)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        return found[:, 1], np.searchsorted(ends, found[:, 0], side="right")

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: apply the earliest merge, leftmost first, until none applies.

        A heap of candidate merges over a linked list keeps very long words near-linear.
        """
        from heapq import heapify, heappop, heappush

        ids = [self.single[b] for b in word]
        nxt, prev = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(*m, k, a, b) for k, (a, b) in enumerate(zip(ids, ids[1:])) if (m := self.merges.get((a, b)))]
        heapify(heap)
        while heap:
            _, new, k, a, b = heappop(heap)
            j = nxt[k]
            if ids[k] != a or j < 0 or ids[j] != b:
                continue
            ids[k], ids[j] = new, -1
            nxt[k] = nxt[j]
            if nxt[k] >= 0:
                prev[nxt[k]] = k
                if m := self.merges.get((new, ids[nxt[k]])):
                    heappush(heap, (*m, k, new, ids[nxt[k]]))
            if prev[k] >= 0 and (m := self.merges.get((ids[prev[k]], new))):
                heappush(heap, (*m, prev[k], ids[prev[k]], new))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Exact token ids of each word."""
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.packed_words(words)]

    def packed_words(self, words: list[str]) -> list[bytes]:
        """Exact token ids of each word, as the bytes of 32-bit integers."""
        if not words:
            return []
        raw = [w.encode("utf-8") for w in words]
        flat, owner = self.propose(raw)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inside] * len(self.bytes_of) + flat[inside + 1], return_inverse=True)
        good = self._compatible(*np.divmod(pairs, len(self.bytes_of)))
        failed = np.unique(owner[inside[~good[back]]]).tolist()
        ids = flat.astype(np.int32).tobytes()
        ends = np.searchsorted(owner, np.arange(len(words) + 1)) * 4
        out = [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        short = [k for k in failed if len(raw[k]) <= SHORT]
        for k, own in zip(short, self.merge_short([raw[k] for k in short])):
            out[k] = array("i", own).tobytes()
        for k in failed:
            if len(raw[k]) > SHORT:
                out[k] = array("i", self.merge(raw[k])).tobytes()
        return out

    def merge_short(self, words: list[bytes]) -> list[list[int]]:
        """Exact BPE of many words at once: each step applies the next merge of every word."""
        out = [None] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.array(self.single, np.int64)[np.frombuffer(b"".join(words), np.uint8)]
        own = np.arange(len(words))
        ranks = self._rank(ids, np.append(ids[1:], 0))
        ranks[np.cumsum(size) - 1] = NEVER
        while len(own):
            end = np.cumsum(size)
            start = end - size
            # The lowest rank of each word, and of equal ones the leftmost.
            least = np.minimum.reduceat(ranks * SHORT + np.arange(len(ids)) - np.repeat(start, size), start)
            ready = least >= NEVER * SHORT
            for k, a, b in zip(own[ready].tolist(), start[ready].tolist(), end[ready].tolist()):
                out[k] = ids[a:b].tolist()
            at = (start + least % SHORT)[~ready]
            ids[at] = self.made[ranks[at]]
            keep = np.repeat(~ready, size)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            ids, ranks, own, size = ids[keep], ranks[keep], own[~ready], size[~ready] - 1
            end = np.cumsum(size) - 1
            inner = at < end
            ranks[at[~inner]] = NEVER
            at, left = at[inner], at[at > end - size + 1] - 1
            ranks[at] = self._rank(ids[at], ids[at + 1])
            ranks[left] = self._rank(ids[left], ids[left + 1])
        return out

    def chunks(self, text: str) -> list[str]:
        """Cut a text so that no word of the split pattern spans two chunks.

        A space before a visible character always starts a word, so an ordinary text is cut at
        its spaces; one with other runs of white space is cut by the pattern itself.
        """
        if "\0" in text or ODD_SPACE.search(text):
            return WORD.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of whole texts; special strings become their own ids."""
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.packed_ids(texts)]

    def packed_ids(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, as the bytes of 32-bit integers."""
        cut = []
        for text in texts:
            parts = self.split_special.split(text) if any(w in text for w in self.special) else [text]
            cut.append(self.chunks(text) if len(parts) == 1 else
                       [c for k, part in enumerate(parts) for c in ([part] if k % 2 else self.chunks(part))])
        if len(self.cache) > MAX_CACHED:
            self.cache, self.older = {}, self.cache
        cache, older = self.cache, self.older
        cache.update((w, array("i", [i]).tobytes()) for w, i in self.special.items())
        new = set().union(*cut).difference(cache)
        cache.update([(c, older[c]) for c in new if c in older])
        new = list(new.difference(older))
        words = [[c] if c.isalpha() or c[:1] == " " and c[1:].isalpha() else WORD.findall(c) for c in new]
        distinct = list(set(chain.from_iterable(words)).difference(cache))
        cache.update([(w, older[w]) for w in distinct if w in older])
        distinct = [w for w in distinct if w not in older]
        cache.update(zip(distinct, self.packed_words(distinct)))
        cache.update([(c, b"".join([cache[w] for w in own])) for c, own in zip(new, words) if len(own) != 1])
        return [b"".join(map(cache.__getitem__, doc)) for doc in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, ids: pa.Array, ends: np.ndarray) -> list[str]:
        """The texts of many lists of ids in a row, given where each begins and the last ends."""
        if not len(ids):
            return [""] * (len(ends) - 1)
        raw = self.table.take(ids)
        _, offsets, data = raw.buffers()
        at, data = np.frombuffer(offsets, np.int32)[raw.offset + ends].tolist(), memoryview(data)
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(at, at[1:])]

    def __getstate__(self):
        return self.__dict__ | {"cache": {}, "older": {}}


def codec(spark: SparkSession, path: str):
    """Two column functions for a vocabulary file: text to token ids, and token ids to text.

    The file is read where the plan is built and sent to the executors (a few MB). Null text
    encodes to no tokens; null ids decode to null.
    """
    short_batches(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(path))

    def encode(texts: pa.Array) -> pa.Array:
        done, vocabulary = [], shared.value
        for at in range(0, len(texts), SLICE):
            ids = vocabulary.packed_ids([t or "" for t in texts[at: at + SLICE].to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]) // 4
            done.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))))
        return pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    def decode(ids: pa.Array) -> pa.Array:
        done, ends, there = [], ids.offsets.to_numpy(), ids.is_valid().to_pylist()
        for at in range(0, len(ids), SLICE):
            own = ends[at: at + SLICE + 1]
            texts = shared.value.decode_all(ids.values.slice(own[0], own[-1] - own[0]), own - own[0])
            done.append(pa.array([t if ok else None for t, ok in zip(texts, there[at: at + SLICE])], pa.string()))
        return pa.concat_arrays(done) if done else pa.array([], pa.string())

    return F.arrow_udf(encode, "array<int>"), F.arrow_udf(decode, "string")


def round_trip(spark: SparkSession, path: str):
    """A column function from text to a struct of its token ids (``ids``) and the text they decode to (``text``).

    Spark puts one Python function into another and would encode every text twice to get both.
    """
    encode, decode = (function.func for function in codec(spark, path))

    def both(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "text"])

    return F.arrow_udf(both, "struct<ids: array<int>, text: string>")


def with_token_ids(docs: DataFrame, path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each row's text; a column already named ``into`` is replaced."""
    encode, _ = codec(docs.sparkSession, path)
    return docs.withColumn(into, encode(F.col(text)))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: token count, digest of its token ids, and digest of the text decoded again."""
    both = docs.select("doc_id", round_trip(docs.sparkSession, path)("text").alias("both"))
    return both.select("doc_id", F.size("both.ids").cast("long").alias("n_tokens"),
                       digest(F.array_join("both.ids", ",")).alias("ids_sha256"),
                       digest(F.col("both.text")).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again.

    ``path`` names the vocabulary file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    return token_digests(read_columns(spark, tables_dir, "documents", "doc_id", "text"), path or default_vocabulary())


def default_vocabulary() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
