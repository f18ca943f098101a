"""Importance weights and draws against plain counting."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from tessera.llm import resampling


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(docs, target, longest, percent, least=20, buckets=10_000):
    """(doc_id, n_features, weight, score, rank) of every document."""
    grams = lambda t: [" ".join(w[k: k + n]) for w in [words(t)] for n in range(1, longest + 1) for k in range(len(w) - n + 1)]
    bucket = lambda g: crc32(g.encode()) % buckets
    s, t = (Counter(bucket(g) for text in texts for g in grams(text)) for texts in ([d[1] for d in docs], target))
    total, wanted = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for i, text in docs:
        own = grams(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted))) for b in map(bucket, own))
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text)) >= least))
    fit = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(fit[: percent * len(fit) // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


def test_same_weights_and_draws_as_plain_counting(spark):
    """Made-up texts with odd separators, other scripts, copies, and missing values."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["Ab", "cd9", "ÉÄ", "x", "İK", "zz"]) + rng.choice([" ", ", ", "--", "\n\t", " "]) for _ in range(n))
    docs = [(k, text(rng.choice([3, 19, 25, 60]))) for k in range(80)] + [(None, text(30)), (90, None), (91, ""), (92, " .,"), (93, "ab " * 50_000)]
    docs += [(94, docs[0][1]), (95, docs[0][1])]
    target = [text(30), None, ""]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, weight int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        got = resampling.draw(resampling.with_weights(rows, wanted, longest), 30)
        assert got.columns.count("weight") == 1
        assert sorted((tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=str) == brute(docs, target, longest, 30)
    drawn = resampling.resample(rows, wanted, 30)
    assert drawn.count() > 0 and drawn.where("text is null").count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs, 10).count() == 0
    assert [r.rank for r in resampling.draw(resampling.with_weights(docs, docs.limit(0)), 100, least_words=1).collect()] == [1]
