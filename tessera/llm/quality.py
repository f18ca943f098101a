"""Quality classifier made of a few weighted rules over text statistics.

Small decision trees propose rules: every path from a root is a conjunction of threshold tests.
A lasso logistic regression over the rules keeps those that matter. The kept rules are then
written out as one Spark column expression, so scoring needs no model object and a reader can
see why a text was rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_fold, read_columns, stored

STATISTICS = ["words", "word_length", "distinct_words", "repeated_neighbours", "upper_words", "top_word",
              "distinct_pairs", "marks", "symbols", "digits", "line_words", "repeated_lines", "marked_words"]
#: Rows that a model is fitted on at most; a random choice by id if more are labelled.
MAX_ROWS = 20_000
#: Texts scored below this are rejected.
REJECT_BELOW = 0.3

KIND = np.zeros(256, np.uint8)  # of each byte: 1 sentence mark, 2 other symbol, 3 digit
KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 1
KIND[[b for b in range(33, 127) if not chr(b).isalnum() and not KIND[b]]] = 2
KIND[[*range(48, 58)]] = 3


def statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for one text; shares lie in 0 to 1. An empty text has all 0."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    codes = dict.fromkeys(words)
    for k, w in enumerate(codes):
        codes[w] = k
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, n)
    pairs = np.unique(ids[:-1] * len(codes) + ids[1:])
    kinds = np.bincount(KIND[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=4)
    lines = [x for x in text.split("\n") if x]
    return [float(n), sum(map(len, words)) / n, len(codes) / n, float((ids[:-1] == ids[1:]).mean()) if n > 1 else 0.0,
            sum(map(str.isupper, words)) / n, float(np.bincount(ids).max()) / n, len(pairs) / max(1, n - 1),
            kinds[1] / len(text), kinds[2] / len(text), kinds[3] / len(text), n / max(1, len(lines)),
            1 - len(set(lines)) / max(1, len(lines)), sum(not w[-1].isalnum() for w in words) / n]


def measure(texts: pa.Array) -> pa.Array:
    rows = np.array([statistics(t) for at in range(0, len(texts), 1000) for t in texts[at: at + 1000].to_pylist()],
                    float).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], STATISTICS)


def with_statistics(docs: DataFrame, into: str = "statistics") -> DataFrame:
    """Add a struct of the STATISTICS of ``text``."""
    return docs.withColumn(into, F.arrow_udf(measure, ", ".join(f"{c} double" for c in STATISTICS))("text"))


@dataclass(frozen=True)
class Test:
    statistic: str
    above: bool
    threshold: float

    def column(self, struct: str) -> Column:
        value = F.col(f"{struct}.{self.statistic}")
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Test, ...]


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path of the trees that Spark prints with ``toDebugString``, as sorted tests."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            path = path[: len(m[1])]
            path += [None] * (len(m[1]) - len(path)) + [Test(names[int(m[3])], m[4] == ">", float(m[5]))]
            rules.add(tuple(sorted({t for t in path if t}, key=repr)))
        elif "Tree" in line:
            path = []
    return rules


@dataclass
class RuleModel:
    """An intercept and weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def column(self, struct: str = "statistics") -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            holds = rule[0].column(struct)
            for test in rule[1:]:
                holds &= test.column(struct)
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit on rows with a ``statistics`` struct and a ``label`` of 0 or 1.

    With labels of one kind only, or none, there is nothing to learn and every text is accepted
    with the share of label 1 (1 without labels).
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(-20.0 if 0.0 in counts else 20.0, [])
    flat = labelled.select("label", "statistics.*")
    flat = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(flat).select("label", "features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7).fit(flat)
    rules = sorted(tree_rules(forest.toDebugString, STATISTICS), key=repr)
    if not rules:
        share = counts[1.0] / sum(counts.values())
        return RuleModel(float(np.log(share / (1 - share))), [])

    def holds(batches):  # which rules hold, as one 0/1 array a row
        for batch in batches:
            table = batch.to_pandas()
            on = np.ones((len(table), len(rules)))
            for k, rule in enumerate(rules):
                for t in rule:
                    on[:, k] *= (table[t.statistic] > t.threshold) == t.above
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.FixedSizeListArray.from_arrays(pa.array(on.ravel()), len(rules)).cast(pa.list_(pa.float64()))],
                ["label", "on"])

    from pyspark.ml.functions import array_to_vector

    grid = labelled.select("label", "statistics.*").mapInArrow(holds, "label double, on array<double>")
    model = LogisticRegression(maxIter=60, regParam=penalty, elasticNetParam=1.0, standardization=False).fit(
        grid.select("label", array_to_vector("on").alias("features")))
    weights = model.coefficients.toArray()
    return RuleModel(float(model.intercept), [(r, float(w)) for r, w in zip(rules, weights) if w])


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> RuleModel:
    """Learn quality from the labelled documents, on at most ``max_rows`` of them.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are ignored.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    # At most max_rows short rows, so every executor can hold them.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(stored(with_statistics(found).select("label", "statistics"), "quality-statistics"))


def score(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1: keep) from ``text`` alone."""
    scored = with_statistics(docs, "_statistics").withColumn("score", model.column("_statistics"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int")).drop("_statistics")


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from: four fifths, chosen by document id."""
    return labels.where(~in_fold(F.col("doc_id"), 5)).select("doc_id", "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks the fifth whose labels are never learned from."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    model = learn(docs, training_labels(read_columns(spark, tables_dir, "labels")))
    return score(docs.withColumn("held_out", in_fold(F.col("doc_id"), 5)), model).select(
        "doc_id", "held_out", "score", "predicted")
