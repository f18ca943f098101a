"""Benchmark passages in training documents, found with a positional inverted index.

A benchmark item is searched for by its windows of ten consecutive words. The index stores where
the training documents have the terms that matter: for each window its two rarest. Their lists of
positions, each moved back by the term's offset in the item, are intersected; what is left says
where a document would have to agree with the item, and is checked word by word. Passages that were
slightly changed are found by proximity: the two rarest terms stand almost at their places, and then
all terms of the window have to. Everything is made of built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import SMALL, lower_ascii, read_columns, small, stored

WINDOW = 10
#: Words by which the terms of a changed passage may be shifted against each other: two neighbours
#: that changed places, or two words put in.
SLOP = 2
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and any other characters; A to Z in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAKS), "")


def window_length(words: str) -> Column:
    return F.least(F.size(words), F.lit(WINDOW))


def searched_items(benchmark: DataFrame) -> DataFrame:
    """Items with their words; items without a word are left out, equal rows count once."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    return stored(items.where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words")), "items")


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a number that tells different rows apart; equal rows share it."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))


def term_positions(docs: DataFrame) -> DataFrame:
    """(key, position, term): every word of every document, as a hash."""
    return docs.select("key", F.posexplode(words_of(F.col("text"))).alias("position", "word")).select(
        "key", "position", F.xxhash64("word").alias("term"))


def rarest_terms(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item, window, first, second): offsets of each window's two rarest terms in the corpus.

    Of equally rare terms the earlier one counts as rarer; a window of one word has it twice.
    """
    places = items.select("item", "words", F.posexplode("words").alias("offset", "word")).select(
        "item", (F.size("words") - window_length("words")).alias("last"), window_length("words").alias("length"), "offset", F.xxhash64("word").alias("term"))
    terms = small(stored(places.select("term").distinct(), "terms"), SMALL)
    counts = term_positions(docs).join(terms, "term").groupBy("term").agg(F.count("*").alias("n"))
    ranked = places.join(counts, "term", "left").withColumn("rank", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset"))
    windows = ranked.select("item", "rank", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("offset") - F.col("length") + 1), F.least("offset", "last"))).alias("window"))
    two = F.slice(F.sort_array(F.collect_list("rank")), 1, 2)  # of at most WINDOW terms
    return windows.groupBy("item", "window").agg(two.alias("two")).select(
        "item", "window", F.col("two")[0]["offset"].alias("first"), F.element_at("two", -1)["offset"].alias("second"))


def build_index(docs: DataFrame, items: DataFrame, rarest: DataFrame) -> DataFrame:
    """The stored postings that the items need: (item, offset, key, start), where ``start`` is
    the word position at which the item would begin in the document."""
    chosen = rarest.select("item", F.explode(F.array("first", "second")).alias("offset")).distinct()
    terms = items.select("item", F.posexplode("words").alias("offset", "word")).select("item", "offset", F.xxhash64("word").alias("term"))
    wanted = small(stored(terms.join(chosen, ["item", "offset"]), "wanted-terms"), SMALL)
    return stored(term_positions(docs).join(wanted, "term").select(
        "item", "offset", "key", (F.col("position") - F.col("offset")).alias("start")), "postings")


def phrase_candidates(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """(key, item, start) where both rarest terms of some window stand at their places."""
    pairs = rarest.select("item", F.struct("first", "second").alias("pair")).distinct().groupBy("item").agg(F.collect_list("pair").alias("pairs"))
    found = index.groupBy("key", "item", "start").agg(F.collect_set("offset").alias("offsets"))  # at most an item's terms
    both = F.exists("pairs", lambda p: F.array_contains("offsets", p["first"]) & F.array_contains("offsets", p["second"]))
    return found.join(pairs, "item").where(both).select("key", "item", "start")


def proximity_candidates(index: DataFrame, rarest: DataFrame, slop: int) -> DataFrame:
    """(key, item, places) with the places (window, start) where a window's two rarest terms stand
    in a document at most ``slop`` words nearer or farther than in the item."""
    step = slop + 1
    side = lambda name: index.join(rarest.select("item", "window", F.col(name).alias("offset")), ["item", "offset"])
    first = side("first").select("item", "window", "key", "start", F.floor(F.col("start") / step).alias("near"))
    second = side("second").select("item", "window", "key", F.col("start").alias("other"), F.explode(
        F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda k: F.floor(F.col("start") / step) + k)).alias("near"))
    both = first.join(second, ["item", "window", "key", "near"]).where(F.abs(F.col("start") - F.col("other")) <= slop)
    return both.groupBy("key", "item").agg(F.collect_set(F.struct("window", "start")).alias("places"))


def stands_near(c: Column, slop: int) -> Column:
    """Do all terms of a window stand in ``words``, shifted by at most ``slop`` against each other,
    at one of the candidate's places?"""
    length = F.least(F.size(c["words"]), F.lit(WINDOW))

    def term_near(start: Column, offset: Column) -> Column:
        at = start + offset
        around = F.slice(F.col("words"), F.greatest(at, F.lit(0)) + 1, F.greatest(F.lit(slop + 1) + F.least(at, F.lit(0)), F.lit(0)))
        return F.array_contains(around, F.element_at(c["words"], offset + 1))

    return F.exists(c["places"], lambda p: F.exists(F.sequence(p["start"] - slop, p["start"]), lambda start: F.forall(
        F.sequence(p["window"], p["window"] + length - 1), lambda offset: term_near(start, offset))))


def find_passages(docs: DataFrame, benchmark: DataFrame, slop: int | None = None) -> DataFrame:
    """For each document: doc_id, n_words, n_hit (words inside a benchmark window), items (ids of
    the items with such a window, sorted as strings) and contaminated.

    An item with fewer than ten words is one window. Null texts have no words. ``hit_words``
    lists the positions of the words hit, from 0. With a ``slop``, near_items has the ids of the
    items with a window whose terms all stand in the document, shifted by at most that many words
    against each other; these include ``items``.
    """
    docs, items = keyed(docs), searched_items(benchmark)
    rarest = stored(rarest_terms(docs, items), "rarest-terms")
    index = build_index(docs, items, rarest)
    candidates = phrase_candidates(index, rarest)
    listed = candidates.join(items, "item").groupBy("key").agg(F.collect_list(F.struct("item_id", "words", "start")).alias("candidates"))

    def agreeing(c: Column) -> Column:  # starts of the windows in which document and item agree
        length = F.least(F.size(c["words"]), F.lit(WINDOW))
        offsets = F.sequence(F.lit(0), F.size(c["words"]) - length)
        at = F.filter(offsets, lambda k: (c["start"] + k >= 0) & (
            F.slice(F.col("words"), F.greatest(c["start"] + k, F.lit(0)) + 1, length) == F.slice(c["words"], k + 1, length)))
        return F.struct(c["item_id"].alias("item_id"), F.flatten(F.transform(at, lambda k: F.sequence(c["start"] + k, c["start"] + k + length - 1))).alias("hit"))

    none, near = F.array().cast("array<string>"), []
    if slop is not None:
        places = proximity_candidates(index, rarest, slop).join(items, "item")
        places = places.groupBy("key").agg(F.collect_list(F.struct("item_id", "words", "places")).alias("places"))
        listed = listed.join(places, "key", "full")
        near = [F.coalesce(F.sort_array(F.array_distinct(F.transform(
            F.filter("places", lambda c: stands_near(c, slop)), lambda c: c["item_id"]))), none).alias("near_items")]
    found = docs.join(listed, "key", "left").select("doc_id", *listed.drop("key").columns, words_of(F.col("text")).alias("words"))
    found = found.select("doc_id", *near, F.size("words").cast("long").alias("n_words"), F.when(
        F.col("candidates").isNotNull(), F.filter(F.transform("candidates", agreeing), lambda c: F.size(c["hit"]) > 0)).alias("hits"))
    near = ["near_items"] if near else []
    return found.select(
        "doc_id", *near, "n_words", F.coalesce(F.array_distinct(F.flatten("hits.hit")), F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce(F.sort_array(F.array_distinct("hits.item_id")), none).alias("items")).select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), "items", (F.size("hit_words") > 0).alias("contaminated"), "hit_words", *near)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, of how many of its items, and how many
    items it has a passage of that may be slightly changed."""
    found = find_passages(read_columns(spark, tables_dir, "documents", "doc_id", "text"), read_columns(spark, tables_dir, "benchmark", "item_id", "text"), SLOP)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", F.size("near_items").cast("long").alias("n_near_items"))
