"""The pipeline drops and cuts what it should, and keeps clean documents."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, keep_one_of_similar, remove_benchmark_text, run


def test_stages_take_effect(spark, tmp_path):
    """Made-up documents: clean ones, a copy, a near copy, a leaked benchmark item and odd rows."""
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)) + "."
    clean = [text(120) for _ in range(30)]
    item, shared = text(30), text(70)
    near = clean[0].replace(clean[0].split()[60], "edited")
    docs = [(k, t) for k, t in enumerate(clean)] + [(100, clean[1]), (101, near), (102, f"{text(40)} {item} {text(40)}"),
            (103, f"{text(40)}\n{shared}"), (104, f"{text(40)}\n{shared}"), (105, None), (106, "")]
    rows = [(i, t, "en", "s", len(t) if t else None) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(30), 103, 104, 105, 106}
    assert all(r.decodes for r in got.values()) and got[104].n_tokens < got[103].n_tokens
    assert [name for name, _ in STAGES][0] == "quality classifier"


def test_missing_and_repeated_ids(spark, tmp_path):
    """Made-up rows: copies and benchmark text go by row, whatever their ids are."""
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(30)) for x in "abcd")
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda rows: sorted(map(tuple, rows.collect()), key=str)
    similar = docs((1, a), (None, a), (2, b), (2, b), (3, c), (3, a), (None, d), (None, d), (4, None), (4, None))
    assert left(keep_one_of_similar(spark, similar, "")) == sorted([(1, a), (2, b), (3, c), (None, d), (4, None), (4, None)], key=str)
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert left(remove_benchmark_text(spark, docs((None, a), (None, b), (5, a), (5, c)), str(tmp_path))) == sorted([(None, b), (5, c)], key=str)


def test_spent_tables_are_deleted_and_empty_tables_work(spark, tmp_path):
    """Made-up documents: after a run only the stages' results are left in the shared folder."""
    from tessera.llm.common import MADE

    schemas = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id long, text string",
               "labels": "doc_id long, quality int, toxic int"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = list(MADE)
    assert run(spark, str(tmp_path)).count() == 0
    assert not set(MADE) - set(before)
