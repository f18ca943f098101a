"""Removal of repeated runs of lines, found by winnowing.

Every line starts a gram: the shortest run of lines from it with at least NOISE words. Within each
shortest run of GUARANTEE words the gram with the least hash is a fingerprint, so every repeated
run of that many words has a fingerprint in common with its earlier copy, and one line of that
length is enough. Each fingerprint is compared with its earliest place in the corpus; the match
is extended line by line both ways, and the later run is deleted.

The earliest place of a fingerprint need not have the whole run. So around fingerprints found more
than once, the shortest runs of GUARANTEE words are looked up too, each at its own earliest place.
Every line of a longer repeated run is in one of them that is repeated as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_columns, stored
from tessera.llm.hashing import mixed, powers

NOISE = 25
GUARANTEE = 50


def split_lines(text: str | None) -> tuple[list[str], np.ndarray]:
    """All lines, and the numbers of those that hold a word."""
    lines = (text or "").split("\n")
    return lines, np.array([k for k, x in enumerate(lines) if x and not x.isspace()], np.int64)


def fingerprints(hashes: np.ndarray, words: np.ndarray, noise: int, guarantee: int) -> tuple[np.ndarray, np.ndarray]:
    """Gram hashes and line numbers of a text's fingerprints, of its lines' hashes and lengths."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + noise)  # a gram is lines[i:ends[i]]
    count = int(np.searchsorted(ends, len(total)))
    if not count:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = np.empty(count, np.uint64)
    for i, end in enumerate(ends[:count].tolist()):
        h = np.uint64(end - i)
        for own in hashes[i:end]:
            h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + own)
        grams[i] = h
    chosen = set()
    for i, stop in enumerate(np.searchsorted(total, total[:count] + guarantee).tolist()):
        if stop < len(total):
            last = int(np.searchsorted(ends[:count], stop, side="right"))
            chosen.add(i + int(grams[i:last].argmin()))
    at = np.array(sorted(chosen), np.int64)
    return grams[at], at


def describe(batches):
    """Per text the hashes and lengths of its lines and its fingerprints (gram hash, line)."""
    kind = pa.list_(pa.struct([("gram", pa.int64()), ("line", pa.int32())]))
    for batch in batches:
        hashes, sizes, prints = [], [], []
        for text in batch["text"]:
            lines, full = split_lines(text.as_py())
            own = np.array([xxhash.xxh3_64_intdigest(lines[k].encode("utf-8", "replace")) for k in full], np.uint64)
            words = np.array([len(lines[k].split()) for k in full], np.int64)
            with np.errstate(over="ignore"):
                grams, at = fingerprints(own, words, NOISE, GUARANTEE)
            hashes.append(own.view(np.int64))
            sizes.append(words)
            prints.append([{"gram": g, "line": k} for g, k in zip(grams.view(np.int64).tolist(), at.tolist())])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], pa.array(hashes, pa.list_(pa.int64())),
                                          pa.array(sizes, pa.list_(pa.int64())), pa.array(prints, kind)], ["doc_id", "key", "lines", "words", "prints"])


def extend(own: pa.Array, other: pa.Array, matches: pa.Array) -> pa.Array:
    """For matching lines (here, there) of two texts, the runs of equal lines around them."""
    out = []
    for a, b, pairs in zip(own, other, matches):
        a, b, runs, done = a.values.to_numpy(), b.values.to_numpy(), [], {}
        for here, there in sorted((p["here"], p["there"]) for p in pairs.as_py()):
            if here < done.get(here - there, 0):
                continue
            n = min(len(a) - here, len(b) - there)
            after = np.flatnonzero(a[here: here + n] != b[there: there + n])
            end = here + (int(after[0]) if len(after) else n)
            n = min(here, there)
            before = np.flatnonzero(a[here - n: here] != b[there - n: there])
            start = here - n + (int(before[-1]) + 1 if len(before) else 0)
            done[here - there] = end
            runs.append(start << 31 | end)
        out.append(runs)
    return pa.array(out, pa.list_(pa.int64()))


def passages(lines: pa.Array, words: pa.Array, shared: pa.Array, runs: pa.Array) -> pa.Array:
    """The shortest runs of GUARANTEE words around the ``shared`` lines of each text, as hashes and
    places; those inside one of the ``runs`` are left out, as an earlier place has them."""
    hashes, places, at = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
    for own, size, marked, packed in zip(lines, words, shared, runs):
        own, n = own.values.to_numpy().view(np.uint64), len(own)
        total = np.concatenate([[0], np.cumsum(size.values.to_numpy())])
        ends = np.searchsorted(total, total[:-1] + GUARANTEE)  # the nearest end for each start
        starts = np.searchsorted(total, total[1:] - GUARANTEE, side="right") - 1  # and the other way round
        place = np.unique(np.concatenate([(np.arange(n) << 31 | ends)[ends <= n], (starts << 31 | np.arange(1, n + 1))[starts >= 0]]))
        start, end = place >> 31, place & (1 << 31) - 1
        marks, reach = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
        marks[marked.values.to_numpy() + 1] = 1
        marks = np.cumsum(marks)
        done = np.array(packed.as_py() or [], np.int64)
        np.maximum.at(reach, done >> 31, done & (1 << 31) - 1)
        use = (marks[end] > marks[start]) & (np.maximum.accumulate(reach)[start] < end)
        start, end = start[use], end[use]
        power, inverse = powers(n + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(own * power[:n])])
        hashes.append(mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)).view(np.int64))
        places.append(place[use])
        at.append(at[-1] + len(start))
    found = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places))], ["passage", "run"])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), found)


def delete(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows = []
    for text, packed in zip(texts, runs):
        text, packed = text.as_py(), packed.as_py()
        lines, full = split_lines(text)
        gone = np.zeros(len(full), bool)
        for run in packed or []:
            gone[run >> 31: run & (1 << 31) - 1] = True
        removed = set(full[gone].tolist())
        rows.append({"text": "\n".join(x for k, x in enumerate(lines) if k not in removed) if removed else text,
                     "n_lines": len(full), "n_removed": len(removed)})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())]))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by what is left without repeated runs, and add n_lines and n_removed.

    The earliest copy, by doc_id and line, stays. Lines without a word are neither counted nor
    removed. Rows equal in doc_id and text count as one document and keep the same lines; a null
    text stays null. Columns already named n_lines or n_removed are replaced.
    """
    keyed = docs.drop("n_lines", "n_removed").withColumn("_key", F.xxhash64("doc_id", "text"))
    described = stored(keyed.select("doc_id", F.col("_key").alias("key"), "text").mapInArrow(
        describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, lines array<long>, words array<long>, prints array<struct<gram: long, line: int>>"), "lines")
    prints = described.select("doc_id", "key", F.explode("prints").alias("p")).select("doc_id", "key", "p.gram", "p.line")
    first = stored(prints.groupBy("gram").agg(F.min(F.struct("doc_id", "key", "line")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("gram", F.col("first.key").alias("other"), F.col("first.line").alias("there")), "first-places")
    matches = stored(prints.join(first, "gram").where("key <> other or line <> there").groupBy("key", "other").agg(
        F.collect_set(F.struct(F.col("line").alias("here"), "there")).alias("matches")), "matches")
    lines = stored(described.dropDuplicates(["key"]).select("doc_id", "key", "lines", "words"), "line-hashes")
    both = matches.join(lines.select(F.col("key").alias("other"), F.col("lines").alias("other_lines")), "other").join(lines, "key")
    runs = both.select("key", F.explode(F.arrow_udf(extend, "array<long>")("lines", "other_lines", "matches")).alias("run"))
    runs = stored(runs.groupBy("key").agg(F.collect_set("run").alias("runs")), "runs")
    pairs = matches.select("key", "other", F.explode("matches").alias("m"))
    shared = pairs.select("key", F.col("m.here").alias("line")).union(pairs.select("other", "m.there")).groupBy("key").agg(F.collect_set("line").alias("shared"))
    found = lines.join(shared, "key").join(runs, "key", "left").select("doc_id", "key", F.explode(
        F.arrow_udf(passages, "array<struct<passage: long, run: long>>")("lines", "words", "shared", "runs")).alias("p"))
    found = stored(found.select("doc_id", "key", "p.*"), "passages")
    first = found.groupBy("passage").agg(F.min(F.struct("doc_id", "key", "run")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(first, "passage").where("key <> first.key or run <> first.run").select("key", "run")
    runs = runs.select("key", F.explode("runs").alias("run")).union(later)
    runs = runs.groupBy("key").agg(F.collect_set("run").alias("_runs")).withColumnRenamed("key", "_key")
    # Not deterministic for Spark, which would else run it once more for a later filter on its results.
    cut = F.arrow_udf(delete, "text string, n_lines long, n_removed long").asNondeterministic()
    left = keyed.join(runs, "_key", "left").withColumn("_left", cut("text", "_runs"))
    return left.withColumns({"text": F.col("_left.text"), "n_lines": F.col("_left.n_lines"), "n_removed": F.col("_left.n_removed")}).select(
        *(c for c in docs.columns if c not in ("n_lines", "n_removed")), "n_lines", "n_removed")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document has."""
    return without_repeated_lines(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
