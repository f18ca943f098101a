"""Sketch estimates against exact shingle sets, merging, and the order of documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import fingerprints as fp


def shingles(text):
    words = text.split()
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_estimates(spark):
    a = " ".join(f"w{k}" for k in range(1500))
    b = " ".join(f"w{k}" for k in range(500, 2000))
    rows = spark.createDataFrame([(a, b), ("a b", "a b"), ("", None), ("a b c d e f", "x a b c d e")], "a string, b string")
    rows = fp.with_sketch(fp.with_sketch(rows, "a", "sa"), "b", "sb")
    sa, sb = F.col("sa"), F.col("sb")
    got = rows.select("a", "b", fp.resemblance(sa, sb), fp.containment(sa, sb), fp.distinct_shingles(sa), fp.distinct_shingles(fp.merged(sa, sb))).collect()
    for k, (ta, tb, near, inside, own, union) in enumerate(got):
        x, y = shingles(ta), shingles(tb or "")
        slack = 0.15 if k == 0 else 1e-9
        assert near == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=slack)
        assert inside == pytest.approx(len(x & y) / len(x) if x else 1, abs=slack)
        assert own == pytest.approx(len(x), rel=0.3 if k == 0 else 1e-9)
        assert union == pytest.approx(len(x | y), rel=0.3 if k == 0 else 1e-9)


def test_parts_merge_into_the_whole(spark):
    parts = spark.createDataFrame([("g", f"{a} b c d {b}") for a in range(30) for b in range(20)] + [("h", "")], "g string, text string")
    whole = fp.merge_parts(fp.with_sketch(parts), ["g"]).collect()
    hashes = sorted({h for r in fp.with_sketch(parts).collect() for h in r.sketch})
    assert [(r.g, r.sketch) for r in whole] == [("g", hashes[: fp.K])]


@pytest.mark.parametrize("rows_per_step", [1, 500])
def test_edited_texts(spark, tmp_path, monkeypatch, rows_per_step):
    monkeypatch.setattr(fp, "ROWS_PER_STEP", rows_per_step)
    monkeypatch.setattr(fp, "QUANTILES", 4)
    texts = {k * k * 7 - 50: f"é{k} " * (k % 9) for k in range(60)} | {10**12: "last one", 5: None}
    rows = [(i, t, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, next string").write.parquet(str(tmp_path / "documents.parquet"))
    ids = sorted(texts)
    got = {r.doc_id: r for r in fp.document_fingerprints(spark, str(tmp_path)).collect()}
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        a, b = texts[i] or "", texts[after] or ""
        half = len(a) // 2
        edited = a[: len(a) - half] + b[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(a), hashlib.sha256(edited.encode()).hexdigest())
        x, y = shingles(a), shingles(b)
        assert got[i].near_next == pytest.approx(len(x & y) / len(x | y) if x | y else 1)


def test_odd_tables(spark, tmp_path):
    schema = "doc_id long, text string"
    for name, rows in (("empty", []), ("one", [(1, "abcd")]), ("odd", [(None, "a b"), (None, None), (3, "x"), (3, "x"), (3, "y")])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
        got = fp.document_fingerprints(spark, str(tmp_path / name)).collect()
        assert len(got) == len(rows)
        if name == "one":
            assert got[0].edited_sha256 == hashlib.sha256(b"abab").hexdigest()
