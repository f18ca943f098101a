"""Finding secrets with regular expressions behind a trigram index.

From each rule's pattern follows which trigrams a match must hold: alternatives, each with trigrams
that all have to be there. An inverted index lists the texts that have each of these trigrams;
texts whose postings meet an alternative are candidates, and only they are scanned with the pattern. A
rule whose matches need no trigram scans every text.

All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as patterns  # the standard library's reader of patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_columns, stored


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
#: Stands for any text between the known parts of a match.
ANY = "\0"
#: A part that would lead to more alternatives than this counts as any text.
MOST_OPTIONS = 64
#: Array elements that are summed up in one go.
STEP = 256


def options(parts) -> set[str]:
    """The texts that parts of a pattern can match, in lower case, with ANY for what is not known."""
    out = {""}
    for kind, value in parts:
        kind = str(kind)
        if kind == "LITERAL":
            own = {chr(value).lower()}
        elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif kind == "BRANCH":
            own = set().union(*map(options, value[1]))
        elif kind == "SUBPATTERN":
            own = options(value[-1])
        elif kind == "MAX_REPEAT" and value[1] == 1:
            own = options(value[2]) | {""} if value[0] == 0 else options(value[2])
        elif kind == "MAX_REPEAT" and value[0] > 0:
            own = {f"{x}{ANY}" for x in options(value[2])}
        else:
            own = {ANY}
        out = {a + b for a, b in product(out, own if len(own) * len(out) <= MOST_OPTIONS else {ANY})}
    return out


def needed_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, one of which every match has as a whole; none if a match needs no trigram."""
    found = {frozenset(part[k: k + 3] for part in text.split(ANY) for k in range(len(part) - 2)) for text in options(patterns.parse(pattern))}
    return [] if frozenset() in found else sorted((s for s in found if not any(o < s for o in found)), key=sorted)


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, key) for each of the trigrams that a text has, in either case."""
    own = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("_lower", t))
    return texts.select("key", F.lower("text").alias("_lower")).select("key", F.explode(own).alias("trigram"))


def candidates(index: DataFrame, needed: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Rows (key, kinds): the rules of which a text may hold a match."""
    rows = [(kind, k, t, len(option)) for kind, found in needed.items() for k, option in enumerate(found) for t in option]
    query = F.broadcast(index.sparkSession.createDataFrame(rows, "kind string, option int, trigram string, needed int"))
    met = index.join(query, "trigram").groupBy("key", "kind", "option").agg(F.countDistinct("trigram").alias("n"), F.first("needed").alias("needed"))
    return met.where("n = needed").groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def sums_before(values: Column, start: Column) -> Column:
    """``start`` plus the sum of all earlier values, for each value, and in the end for all."""
    return F.aggregate(values, F.array(start), lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))


def running(values: Column) -> Column:
    """The sum of all earlier values for each value, step by step, so that long arrays stay cheap."""
    parts = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(values) - 1), F.lit(STEP)), lambda at: F.slice(values, at + 1, STEP))
    totals = sums_before(F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, b: a + b)), F.lit(0))
    return F.flatten(F.zip_with(parts, F.slice(totals, 1, F.size(totals) - 1), lambda p, t: F.slice(sums_before(p, t), 1, F.size(p))))


def with_matches(texts: DataFrame, rules: list[Rule], wanted) -> DataFrame:
    """Add ``found``: the spans (start, place, end, kind) of all rules, where ``wanted`` holds for the kind.

    A text is cut at its matches; the lengths of the pieces and matches tell where each match is.
    """
    for n, rule in enumerate(rules):
        pattern = F.lit(rule.pattern)
        hit = F.when(wanted(rule.kind) & F.col("text").rlike(rule.pattern), F.col("text"))
        texts = texts.withColumn(f"_hit{n}", hit).withColumn(f"_all{n}", F.struct(
            F.regexp_extract_all(f"_hit{n}", pattern, F.lit(0)).alias("match"), F.regexp_extract_all(f"_hit{n}", pattern, F.lit(rule.group)).alias("part"),
            F.split(f"_hit{n}", rule.pattern, -1).alias("gap")))
        sizes = F.zip_with(f"_all{n}.match", F.slice(f"_all{n}.gap", 1, F.size(f"_all{n}.match")), lambda m, g: F.struct(
            F.char_length(g).alias("gap"), F.char_length(m).alias("match")))
        texts = texts.withColumn(f"_size{n}", F.when(F.col(f"_hit{n}").isNotNull(), sizes))
        texts = texts.withColumn(f"_at{n}", running(F.transform(f"_size{n}", lambda s: s["gap"] + s["match"])))
    found = []
    for n, rule in enumerate(rules):
        spans = F.transform(F.arrays_zip(F.col(f"_at{n}").alias("at"), F.col(f"_size{n}").alias("size"), F.col(f"_all{n}.part").alias("part")), lambda x: F.struct(
            (x["at"] + x["size"]["gap"]).alias("start"), F.lit([r.kind for r in RULES].index(rule.kind) if rule in RULES else len(RULES) + n).alias("place"),
            (x["at"] + x["size"]["gap"] + x["size"]["match"]).alias("end"), F.lit(rule.kind).alias("kind"), F.char_length(x["part"]).alias("n")))
        found.append(F.coalesce(F.filter(spans, lambda s: s["n"] >= rule.least), F.array().cast(SPANS)))
    return texts.withColumn("found", F.concat(*found)).drop(*(f"_{x}{n}" for x in ("hit", "all", "size", "at") for n in range(len(rules))))


SPANS = "array<struct<start: int, place: int, end: int, kind: string, n: int>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to each row: kind, start and end of each match, by start, then in the order of the rules.

    Positions count characters from 0, and ``end`` is the first one after the match. Matches of one rule
    do not overlap. Null and empty texts have none. ``docs`` needs doc_id and text; a column
    ``secrets`` is replaced.
    """
    needed = {r.kind: needed_trigrams(r.pattern) for r in rules}
    indexed, scanned = [r for r in rules if needed[r.kind]], [r for r in rules if not needed[r.kind]]
    docs = docs.drop("secrets").withColumn("_key", F.xxhash64("doc_id", "text"))
    texts = docs.select(F.col("_key").alias("key"), "text")
    found = with_matches(docs, scanned, lambda kind: F.lit(True)).withColumnRenamed("found", "_found")
    if indexed:
        index = stored(postings(texts, sorted(set().union(*(o for r in indexed for o in needed[r.kind])))), "postings")
        likely = stored(candidates(index, {r.kind: needed[r.kind] for r in indexed}), "candidates")
        own = with_matches(texts.join(likely, "key"), indexed, lambda kind: F.array_contains("kinds", kind)).where(F.size("found") > 0)
        own = stored(own.groupBy(F.col("key").alias("_key")).agg(F.first("found").alias("_more")), "matches")
        found = found.join(own, "_key", "left").withColumn("_found", F.concat("_found", F.coalesce("_more", F.array().cast(SPANS)))).drop("_more")
    spans = F.transform(F.array_sort("_found"), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("secrets", spans).drop("_key", "_found")


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for assigned passwords, access keys, long hexadecimal strings and more."""
    found = find_secrets(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    kinds = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
