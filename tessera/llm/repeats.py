"""Removal of long repeated byte strings, by grouping all 200-byte windows in up to three passes.

Suffixes are not put in order: two of them matter only if their first 200 bytes, a window, are
equal, so windows are grouped by hashes, and one that is alone in its group is dropped from the
later passes. A group's key is called a digit. The first digit is a 48-byte string that each window
chooses from its own content (the one with the least hash, wherever it stands), so that neighbouring
windows share one and few have to be sent; with it goes the whole stretch of bytes under the windows
that share it, and equal stretches are repeated as a whole. Where one digit meets different
stretches, they are cut into blocks of 16 windows, and the next digit is the bytes that all windows
of a block have in common. Only where that digit too meets different blocks, right beside the ends
of copied passages, are single windows grouped by all their 200 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_columns, stored
from tessera.llm.hashing import STEP, mixed, powers, sums

LENGTH = 200
DIGIT = 48
BLOCK = 16


def hashes(total: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the substrings from ``start`` to ``end``; equal bytes give equal hashes."""
    return mixed((total[end] - total[start]) * powers(len(total))[1][: len(total)][start])


def stretches(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose the same digit: its hash, the hash of the whole stretch,
    the first and last start of a window, and the digit's place."""
    total = sums(text)
    n, choices = len(text) - LENGTH + 1, LENGTH - DIGIT + 1
    digit = hashes(total, slice(None, -DIGIT), slice(DIGIT, None))
    place_bits = np.uint64(max(1, len(digit).bit_length()))
    ranked = (digit >> place_bits << place_bits) | np.arange(len(digit), dtype=np.uint64)
    # The least of each run of `choices` neighbours, from running minima within blocks.
    padded = np.full(-(-len(ranked) // choices) * choices, np.uint64(2**64 - 1))
    padded[: len(ranked)] = ranked
    table = padded.reshape(-1, choices)
    ahead = np.minimum.accumulate(table, 1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[choices - 1: choices - 1 + n])
    place = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], n) - 1
    at = place[first]
    whole = mixed(hashes(total, first, last + LENGTH) + ((at - first) * 4096 + last - first).astype(np.uint64))
    return digit[at].view(np.int64), whole.view(np.int64), first, last, at


def bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def find_stretches(batches):
    for batch in batches:
        for at in range(0, len(batch), 500):
            some, found, keys = batch.slice(at, 500), [], []
            for key, text in zip(some["key"].to_pylist(), some["text"].to_pylist()):
                data = bytes_of(text)
                for start in range(0, len(data) - LENGTH + 1, STEP):
                    digit, whole, first, last, _ = stretches(data[start: start + STEP + LENGTH - 1])
                    found.append((digit, whole, first + start, last + start))
                    keys.append(np.full(len(digit), key, np.int64))
            if found:
                digit, whole, first, last = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(digit), pa.array(whole), pa.array(np.concatenate(keys)), pa.array(first << 31 | last)],
                                                 ["digit", "whole", "key", "windows"])


def blocks(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of one stretch in blocks, counted from the digit's place: the hash of what a
    block's windows have in common, the hash of the block, its first and last window."""
    total, found = sums(text), []
    for first, last, at in zip(*(x.tolist() for x in stretches(text)[2:])):
        k = np.arange((at - last) // BLOCK, (at - first) // BLOCK + 1)
        high = at - BLOCK * k  # the last window that a whole block would have
        low = high - BLOCK + 1
        a, b = np.maximum(low, first), np.minimum(high, last)
        core = mixed(hashes(total, high, low + LENGTH) + k.astype(np.uint64))
        block = mixed(hashes(total, a, b + LENGTH) + (k * 4096 + (a - low) * 64 + b - a).astype(np.uint64))
        found.append((core.view(np.int64), block.view(np.int64), a, b))
    return tuple(map(np.concatenate, zip(*found)))


def windows(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """The hash of each window, twice, and its start, twice."""
    total = sums(text)
    own = hashes(total, slice(None, -LENGTH), slice(LENGTH, None)).view(np.int64)
    starts = np.arange(len(own))
    return own, own, starts, starts


def within(cut):
    """Apply ``cut`` to the listed stretches of each text."""
    def run(batches):
        for batch in batches:
            found, keys, size = [], [], 0
            for k, key in enumerate(batch["key"].to_pylist()):
                data = bytes_of(batch["text"][k].as_py())
                for packed in batch["listed"][k].as_py():
                    first, last = packed >> 31, packed & (1 << 31) - 1
                    digit, whole, a, b = cut(data[first: last + LENGTH])
                    found.append((digit, whole, (a + first) << 31 | b + first))
                    keys.append(np.full(len(digit), key, np.int64))
                    size += len(digit)
                if found and (size > 100_000 or k == len(batch) - 1):
                    digit, whole, packed = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(digit), pa.array(whole), pa.array(np.concatenate(keys)), pa.array(packed)],
                                                     ["digit", "whole", "key", "windows"])
                    found, keys, size = [], [], 0
    return run


FOUND = "digit long, whole long, key long, windows long"


def sort_pass(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group rows by digit and drop those that are alone.

    Returns the runs of windows (key, windows) that are repeated as a whole, and one run of each
    kind that shares its digit with other kinds, for the next pass.
    """
    found = stored(found, "digits")
    digits = stored(found.groupBy("digit").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
                    .where("n > 1").select("digit", (F.col("low") != F.col("high")).alias("mixed")), "shared-digits")
    shared = stored(found.join(digits, "digit").select("whole", "key", "windows", "mixed"), "shared")
    kinds = stored(shared.where("mixed").groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "windows")).alias("one")), "kinds")
    whole = shared.where("mixed").join(kinds.where("n > 1").select("whole"), "whole")
    return shared.where("not mixed").select("key", "windows").union(whole.select("key", "windows")), kinds.select("one.*")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Starts of all windows that occur more than once, as (key, windows): first and last start
    packed into one number. ``texts`` has a key that tells different rows apart, and a text."""
    repeated, rest = sort_pass(texts.mapInArrow(find_stretches, FOUND))
    for cut in (blocks, windows):
        listed = rest.groupBy("key").agg(F.collect_list("windows").alias("listed"))
        more, rest = sort_pass(texts.join(listed, "key").dropDuplicates(["key"]).mapInArrow(within(cut), FOUND))
        repeated = repeated.union(more)
    return repeated


def cut_out(texts: pa.Array, windows: pa.Array) -> pa.Array:
    """The bytes that no repeated window covers, and the numbers of bytes and runs removed."""
    rows = []
    for text, listed in zip(texts, windows):
        data = bytes_of(text.as_py())
        packed = np.array(listed.as_py() or [], np.int64)
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, packed >> 31, 1)
        np.add.at(edges, (packed & (1 << 31) - 1) + LENGTH, -1)
        gone = np.cumsum(edges[:-1]) > 0
        starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), starts))
    kept, size, removed, spans = zip(*rows) if rows else [()] * 4
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, removed, spans))],
                                      ["kept", "n_bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text every byte covered by a 200-byte string that also starts elsewhere,
    in the same text or another.

    Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (removed runs).
    Null texts count as empty. Rows may repeat: two rows with one text repeat each other.
    """
    # Equal rows share a key; each adds its own stretches, so they still repeat each other.
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    windows = repeated_windows(texts.select("key", "text"))
    removed = windows.groupBy("key").agg(F.collect_set("windows").alias("windows"))
    cut = F.arrow_udf(cut_out, "kept binary, n_bytes long, n_removed long, n_spans long")
    return texts.join(removed, "key", "left").select("doc_id", cut("text", "windows").alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once long repeated strings are removed, as a digest."""
    cut = without_repeats(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
