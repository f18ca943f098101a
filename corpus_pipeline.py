"""The cleaning pipeline: from raw documents to token ids for training.

Each stage is a function of (spark, docs, tables folder) and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``. A stage's result has to be written
before another stage is called, which deletes the tables that it was computed from.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, contamination, lines, quality, similar
from tessera.llm.common import MADE, discard, read_columns, short_batches, stored
from tessera.session import write_aside

#: Tables that the last stage has stored on its way.
SPENT: list[str] = []


def stage(function):
    """Delete what the stage before has left, and note what this one leaves."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        short_batches(spark)
        discard(spark, *SPENT)
        others = set(MADE)
        result = function(spark, docs, tables_dir)
        SPENT[:] = [path for path in MADE if path not in others]
        return result
    return run_stage


@stage
def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality.learn(docs, quality.training_labels(read_columns(spark, tables_dir, "labels")))
    own = docs.withColumn("_row", F.struct(*docs.columns))
    return quality.score(own, model).where("predicted = 1").select("_row.*")


@stage
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; drop documents of which no word is left."""
    left = lines.without_repeated_lines(docs)
    return left.where("n_removed = 0 or n_removed < n_lines").withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    ).select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that tells rows apart whose id or text differs, also where ids are
    missing or repeated."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


@stage
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of similar documents keep one row, the one with the smallest id.

    A missing id counts as the largest. Documents without a word are similar to nothing and stay.
    """
    rows = with_row_key(docs)
    groups = similar.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_shingles > 0")
    groups = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.first("component_id").alias("component"), F.count("*").alias("n"))
    groups = stored(groups.join(rows.select("_row", "doc_id").distinct(), "_row"), "groups")
    kept = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("kept"))
    others = groups.join(kept, "component").where("_row <> kept._row").select("_row")
    left = rows.join(others, "_row", "left_anti")
    repeated = stored(groups.where("n > 1").select("_row"), "repeated-rows")
    if repeated.isEmpty():
        return left.select(docs.columns)
    one = left.join(repeated, "_row", "left_semi").groupBy("_row").agg(F.min(F.struct(*docs.columns)).alias("one")).select("one.*")
    return left.join(repeated, "_row", "left_anti").select(docs.columns).union(one)


@stage
def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    rows = with_row_key(docs)
    found = contamination.find_passages(rows.select(F.col("_row").alias("doc_id"), "text"), read_columns(spark, tables_dir, "benchmark", "item_id", "text"))
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


@stage
def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the text again. A null text has none and counts
    as empty."""
    both = docs.select("doc_id", "text", bpe.round_trip(spark, bpe.default_vocabulary())("text").alias("both"))
    return both.select("doc_id", F.size("both.ids").alias("n_tokens"), F.col("both.ids").alias("token_ids"),
                       (F.col("both.text") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_text),
    ("BPE encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each one's result is stored before the next begins."""
    docs = read_columns(spark, tables_dir, "documents")
    for name, run_stage in STAGES:
        docs = write_aside(run_stage(spark, docs, tables_dir), name.replace(" ", "-"))
    discard(spark, *SPENT)
    return docs
