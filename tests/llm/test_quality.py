"""Rule extraction, the compiled expression, and held-out accuracy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.llm.quality import RuleModel, Test as Threshold, document_quality, fit, learn, score, tree_rules, with_statistics

# A tree in the form in which Spark prints it, made up for this test.
TREE = """RandomForestClassificationModel: numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""


def test_paths_become_rules():
    a, b = Threshold("x", False, 0.5), Threshold("y", False, 2.0)
    assert tree_rules(TREE, ["x", "y"]) == {(a,), (a, b), (a, Threshold("y", True, 2.0)), (Threshold("x", True, 0.5),)}


def test_expression_adds_weights(spark):
    model = RuleModel(0.0, [((Threshold("words", True, 2.0), Threshold("top_word", True, 0.5)), -3.0)])
    docs = spark.createDataFrame([("a a a",), ("a b c",), (None,)], "text string")
    assert [round(r.score, 3) for r in score(docs, model).collect()] == [0.047, 0.5, 0.5]


def test_held_out_labels(spark, tables_dir):
    found = document_quality(spark, tables_dir)
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet")).where("quality is not null")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) / (len(good) * len(bad)) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "", "s"), (2, None, None), (2, "x " * 100_000, "s"), (None, "y", "s")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    got = score(docs, learn(docs, labels)).collect()
    assert len(got) == 4 and all(r.predicted == 1 for r in got)
    assert fit(with_statistics(docs.limit(0)).withColumn("label", F.lit(1.0))).rules == []
