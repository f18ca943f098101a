"""Counts of words starting with m, n, o, p or q.

Tokens are the runs of text between separators (space, tab, line feed, carriage return, form
feed); a token qualifies when its first character is one of the initials in either case and is
kept exactly as written, so ``map``, ``Map`` and ``map,`` are three words. Counting is a plain
group-by: partial aggregation in every task plays the role of a combiner, so a very frequent
word costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalar import DEFAULT_INITIALS, initial_bucket, qualifies_initial, tokens
from tessera.operators.ranking import top_k_per_key


def qualifying_tokens(lines: DataFrame, col: str = "value", initials: str = DEFAULT_INITIALS, keep=()) -> DataFrame:
    """One row per qualifying token occurrence (column ``word``), with ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(col)).alias("word")).where(
        qualifies_initial("word", initials)
    )


def token_positions(lines: DataFrame, col: str = "value", initials: str = DEFAULT_INITIALS, keep=("doc_name", "line_no")) -> DataFrame:
    """Every qualifying token with its 1-based position among all tokens of its line."""
    exploded = lines.select(*keep, F.posexplode(tokens(col)).alias("pos", "token"))
    return exploded.where(qualifies_initial("token", initials)).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def word_count(lines: DataFrame, col: str = "value", initials: str = DEFAULT_INITIALS) -> DataFrame:
    """word, n (occurrences) and bucket (index of the case-folded initial)."""
    counts = qualifying_tokens(lines, col, initials).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("word", "n", initial_bucket("word", initials).alias("bucket"))


def word_count_per_document(lines: DataFrame, col: str = "value", doc_col: str = "doc_name", initials: str = DEFAULT_INITIALS) -> DataFrame:
    toks = qualifying_tokens(lines, col, initials, keep=(doc_col,))
    return toks.groupBy(doc_col, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words_per_initial(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per bucket, the k most frequent words; ties by word in code-point order."""
    ranked = top_k_per_key(counts, ["bucket"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("bucket", "rank", "word", "n")


def frequent_words(lines: DataFrame, support: float = 0.001, col: str = "value", initials: str = DEFAULT_INITIALS) -> DataFrame:
    """Words whose count reaches ``support`` times the number of qualifying tokens.

    The total is a scalar subquery over the same counts; Spark reuses the counting shuffle
    for it, so the text is tokenized and shuffled once and no row leaves the cluster."""
    counts = qualifying_tokens(lines, col, initials).groupBy("word").agg(F.count(F.lit(1)).alias("approx_n"))
    total = counts.select(F.sum("approx_n")).scalar()
    return counts.where(F.col("approx_n") >= F.lit(support) * total)
