"""Choosing documents that resemble a target text, by importance weights of hashed n-grams.

Each run of one or more words is a feature and falls into a bucket by its CRC. A bucket's gain is the
logarithm of how much more often the target has it than the documents do; a document's weight is
the sum of its features' gains. Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement, in proportion to the exponential of their weights.

Texts are bytes whose separators are collapsed to single spaces, over which a regular expression
scans with overlaps: each match is one n-gram, ready to be hashed.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import numbered, read_columns, stored

BUCKETS = 10_000
#: A to Z become lower case; bytes of words are digits, letters and all beyond ASCII.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SEPARATORS = regex.compile(rb" {2,}")
#: What ``with_weights`` and ``draw`` add.
ADDED = ["n_words", "n_features", "weight", "score", "rank"]


def ngrams(n: int) -> regex.Pattern:
    """A pattern for n words between single spaces; it begins and ends at a word's border."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def features(text: str | None, patterns: list[regex.Pattern], buckets: int) -> list[np.ndarray]:
    """The buckets of a text's n-grams, for each pattern; a null text has none."""
    clean = SEPARATORS.sub(b" ", (text or "").encode().translate(PLAIN))
    return [np.fromiter((crc32(m[0]) for m in p.finditer(clean, overlapped=True)), np.int64) % buckets for p in patterns]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sums up its own texts."""
    def count(batches):
        patterns, total = [ngrams(n) for n in range(1, longest + 1)], np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for own in features(text.as_py(), patterns, buckets):
                    total += np.bincount(own, minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of the smoothed ratio of target to own frequency, rounded down."""
    ratio = (target + 1.0) * (own.sum() + len(own)) / ((own + 1.0) * (target.sum() + len(own)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Add n_words, n_features and weight to each document. Columns of those names are replaced.

    Both tables need a column ``text``. Null texts and texts without words have no features and
    the weight 0; an empty target favours no bucket over what smoothing gives.
    """
    gain = docs.sparkSession.sparkContext.broadcast(gains(*(bucket_counts(t, longest, buckets) for t in (docs, target))))

    def weigh(texts: pa.Array) -> pa.Array:
        patterns, out = [ngrams(n) for n in range(1, longest + 1)], np.zeros((len(texts), 3), np.int64)
        for k, text in enumerate(texts):
            found = features(text.as_py(), patterns, buckets)
            out[k] = len(found[0]), sum(map(len, found)), sum(int(gain.value[own].sum()) for own in found)
        return pa.StructArray.from_arrays([pa.array(c.copy()) for c in out.T], ["n_words", "n_features", "weight"])

    weighed = F.arrow_udf(weigh, "struct<n_words: long, n_features: long, weight: long>")
    return docs.drop(*ADDED[:3]).withColumn("_own", weighed("text")).select("*", "_own.*").drop("_own")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the id and the seed only, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))


def draw(weighed: DataFrame, percent: int, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Add score and rank: the highest scores are drawn and ranked from 1; other rows have no rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down. Of equal
    scores the smaller doc_id comes first, and a missing one last. Repeated rows are ranked one by one.
    """
    rows = stored(weighed.drop(*ADDED[3:]).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    fit = F.col("n_words") >= least_words
    ranked = numbered(rows.where(fit), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    most = percent * rows.where(fit).count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < most, F.col("rank") + 1))
    return ranked.unionByName(rows.where(~fit).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int, longest: int = 2, **options) -> DataFrame:
    """The drawn documents with all their columns, weights and ranks."""
    return draw(with_weights(docs, target, longest), percent, **options).where("rank is not null")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh every document by how much its words resemble the benchmark's, and draw a tenth."""
    docs, target = read_columns(spark, tables_dir, "documents", "doc_id", "text"), read_columns(spark, tables_dir, "benchmark", "text")
    return draw(with_weights(docs, target).drop("text"), 10).select("doc_id", "n_features", "weight", "score", "rank")
