"""Secret spans against plain scans with the same rules. All credentials are made up for the test."""

from __future__ import annotations

import random
import re

from tessera.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def brute(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    found += [("github", *m.span()) for m in re.finditer("gh[opsru]_[A-Za-z0-9]{36,}", text)]
    kinds = [r.kind for r in secret_scan.RULES]
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def test_same_spans_as_plain_scans(spark):
    rng = random.Random(8)
    parts = ["token", "Token: ", "PASSWORD=", "api_key = '", "apikey", "=", ": ", "abc", "abcdef9", "AKIA", "AKIAAKIA", "ABCDEFGH12345678", "é", "\U0001f600",
             "0123456789abcdef", "deadbeef", "\n", " ", "secret\"", "x" * 9, "ghp_", "A1" * 18, "passwd"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += ["token: token: abcdef", "token=abcdef " * 9000, "", None, texts[0], texts[0], "no secrets here", "é" * 5 + "f" * 24]
    docs = [(k, t, "x") for k, t in enumerate(texts)] + [(None, texts[1], "x"), (None, texts[1], "x")]
    got = secret_scan.find_secrets(spark.createDataFrame(docs, "doc_id long, text string, secrets string").repartition(3))
    got = [(r.doc_id, r.text, [tuple(s) for s in r.secrets]) for r in got.collect()]
    want = [(i, t, brute(t or "")) for i, t, _ in docs]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(map(len, (w[2] for w in want))) > 9000


def test_needed_trigrams():
    rules = {r.kind: secret_scan.needed_trigrams(r.pattern) for r in secret_scan.RULES}
    assert rules["hex"] == [] and rules["access"] == [{"aki", "kia"}]
    assert {frozenset({"api", "pik", "ike", "key"}), frozenset({"api", "pi_", "i_k", "_ke", "key"}), frozenset({"sec", "ecr", "cre", "ret"})} <= set(rules["assign"])
    assert secret_scan.needed_trigrams("(abc)?d") == [] and secret_scan.needed_trigrams("x{2}y.*cde") == [{"cde"}]


def test_empty_table_and_only_scanned_rules(spark):
    docs = spark.createDataFrame([(1, "f" * 30)], "doc_id long, text string")
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
    assert secret_scan.find_secrets(docs, secret_scan.RULES[2:3]).first().secrets[0].end == 30
