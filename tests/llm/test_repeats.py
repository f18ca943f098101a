"""Repeated strings against a plain count of all 200-byte windows."""

from __future__ import annotations

import random
from collections import Counter

from tessera.llm.repeats import LENGTH, stretches, bytes_of, without_repeats


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k: k + LENGTH] for d in data for k in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - LENGTH + 1):
            if seen[d[k: k + LENGTH]] > 1:
                gone[k: k + LENGTH] = [True] * LENGTH
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return out


def test_same_as_counting_all_windows(spark):
    """Made-up texts that share passages of about 200 bytes, with periodic and very short ones."""
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [text(n) for n in (150, 185, 199, 200, 230, 600, 1500)]
    texts = [text(rng.randrange(300)) + rng.choice(shared) + text(rng.randrange(300)) + rng.choice(shared) for _ in range(60)]
    texts += [shared[5], shared[5][:300] + "X" + shared[5][300:], "ab" * 150, "ab" * 99 + "a", "z" * 200, "z" * 199, None, "", text(900), text(201)]
    texts += texts[3:5]
    docs = spark.createDataFrame([(k // 2 if k > 65 else k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    got = [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(docs).collect()]
    assert sorted(got) == sorted(brute(texts))


def test_equal_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "q" * 50 + "".join(map(chr, range(300, 500))))] * 2, "doc_id long, text string")
    assert [r.n_removed for r in without_repeats(docs).collect()] == [450, 450]
    assert without_repeats(docs.limit(0)).count() == 0


def test_runs_cover_every_window():
    data = bytes_of("".join(random.Random(3).choices("ab ", k=5000)))
    _, _, first, last, _ = stretches(data)
    assert first[0] == 0 and last[-1] == 4800 and (first[1:] == last[:-1] + 1).all() and len(first) < 200
