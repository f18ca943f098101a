"""Bottom-k fingerprints of documents: the k smallest hashes of a text's five-word shingles.

Two sketches estimate how alike two texts are, how much of one lies in the other and how many
distinct shingles a text has; sketches of parts merge into the sketch of the whole. Everything
is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_columns

WORDS = 5
K = 128
#: Hashes have this many bits.
BITS = 40
SPACE = r"[\x20\x09-\x0D]+"


def with_sketch(rows: DataFrame, text: str = "text", into: str = "sketch", k: int = K) -> DataFrame:
    """Add the sketch of a text column: at most k ascending hashes.

    A text of fewer than five words has its whole word sequence as one shingle; null texts and
    texts without words have an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")
    rows = rows.withColumn("_words", words)
    starts = F.when(F.size("_words") > 0, F.sequence(F.lit(1), F.greatest(F.size("_words") - (WORDS - 1), F.lit(1)))
                    ).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice("_words", i, WORDS)), 64 - BITS))
    return rows.withColumn(into, smallest(hashes, k)).drop("_words")


def smallest(hashes: Column, k: int = K) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_parts(rows: DataFrame, keys: list[str], sketch: str = "sketch", k: int = K) -> DataFrame:
    """One sketch per group of rows, from the sketches of the rows.

    Each task first keeps the k smallest hashes of a group, so a large group costs no more
    than k hashes from each task.
    """
    hashes = rows.select(*keys, F.explode(sketch).alias("_hash")).distinct()
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    return (hashes.withColumn("_at", first).where(F.col("_at") <= k)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch)))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of all distinct shingles that both texts have; 1 for two empty texts."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too."""
    both = merged(a, b, k)
    own = F.size(F.array_intersect(both, a))
    return F.when(own == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / own)


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(
        (k - 1) * float(1 << BITS) / F.element_at(sketch, k))


#: with_next cuts the ids at this many quantiles, and each range into equal steps.
QUANTILES = 64
MOST_STEPS = 1024
ROWS_PER_STEP = 500


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``: a struct of the columns of the row with the next higher key.

    The last row gets those of the first; of rows with equal keys the order is that of the
    columns; rows without a key come first. Rows are dealt by ranges of the key, and the first
    row of each range also goes to the range before it, so no task sees all rows.
    """
    docs = docs.withColumn("_key", F.coalesce(F.col(key), F.lit(-(2**63))))
    levels = [k / QUANTILES for k in range(QUANTILES + 1)]
    total, bounds = docs.agg(F.count("*"), F.percentile_approx("_key", levels, 10_000)).first()
    bounds = sorted(set(bounds or [0]))
    steps = min(MOST_STEPS, total // (QUANTILES * ROWS_PER_STEP) + 1)

    def find(low: int, high: int) -> Column:  # a binary search over the bounds
        if high - low <= 1:
            width = float(bounds[high] - bounds[low]) if high < len(bounds) else 1.0
            inside = F.floor((F.col("_key").cast("double") - float(bounds[low])) / width * steps)
            return low * steps + F.greatest(F.lit(0), F.least(F.lit(steps - 1), inside))
        middle = (low + high) // 2
        return F.when(F.col("_key") < bounds[middle], find(low, middle)).otherwise(find(middle, high))

    docs = docs.withColumn("_range", find(0, len(bounds)).cast("long"))
    # At most QUANTILES * MOST_STEPS short rows.
    before = F.lag("_range").over(Window.orderBy("_range"))
    firsts = docs.groupBy("_range").agg(F.min("_key").alias("_first")).select(
        "_first", F.coalesce(before, F.max("_range").over(Window.partitionBy())).alias("_before"), before.isNull().alias("_wraps"))
    plain = F.struct(F.col("_range").alias("at"), F.lit(False).alias("wraps"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("_before").alias("at"), F.col("_wraps").alias("wraps"), F.lit(True).alias("copy"))
    dealt = docs.join(F.broadcast(firsts), F.col("_key") == F.col("_first"), "left").withColumn(
        "_place", F.explode(F.when(F.col("_first").isNull(), F.array(plain)).otherwise(F.array(plain, copy))))
    order = Window.partitionBy("_place.at").orderBy("_place.wraps", "_key", *columns)
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not _place.copy")
            .drop("_key", "_range", "_first", "_before", "_wraps", "_place"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, whose second half comes from the
    start of the next document, and compare each with the original."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = with_next(with_sketch(docs), "doc_id", ["text", "sketch"]).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring(F.col("next.text"), F.lit(1), half))
    rows = with_sketch(rows.select("doc_id", "n_chars", "sketch", F.col("next.sketch").alias("next"), edited.alias("edited")),
                       "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.array_join("sketch", " ").alias("fingerprint"), F.array_join("edited_sketch", " ").alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next")).alias("near_next"))
