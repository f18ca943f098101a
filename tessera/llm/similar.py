"""Near-duplicate documents by an exact Jaccard join over parity sketches.

A text is the set of its distinct five-word shingles. Its sketch has a row of blocks; each
shingle flips bits (XOR of a 64-bit hash) in one block. Two sets that differ in d shingles
differ in at most d blocks, and for a Jaccard similarity of 0.75 d is at most a third of either
set. So among any d + 1 non-empty blocks of one set at least one is equal in the other, and
texts are joined on so many of their blocks, within bands of set sizes. Blocks that few texts
have come first, by a common order, which keeps passages found everywhere out of the join.
Candidate pairs are dropped if parity sketches of 1024 bits, then of 4096 and 8192 bits, differ in more
bits than similar sets can, and what is left is verified on the whole texts: no link is missed and none is made up.

Equal sets are one node. Groups of many similar texts are not compared pair by pair: in each round every
text meets the pivots of a few of its blocks, and what these connect counts as one part. In the end only
texts of different parts that share a block are compared, each pair once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import discard, read_columns, small, stored
from tessera.llm.components import components
from tessera.llm.hashing import MIX, mixed, word_hashes

WORDS = 5
#: Binary digits of the number of blocks, by the set sizes it serves: sizes below the first bound, and so on.
BANDS = ((64, 20), (1024, 10), (1 << 14, 14), (1 << 19, 19), (1 << 60, 24))
#: Blocks are counted in 2**COUNTED counters, by which they are ordered from rare to common. A task passes on
#: only counts that stand out from those of its other blocks.
COUNTED = 22
#: 64-bit words of the short sketch that each text carries.
SHORT = [f"s{k}" for k in range(16)]
#: 64-bit words of the longer sketch that candidates are compared by before their texts, and of its folded form that
#: comes first: most candidates end there, and it is shuffled for each.
LONG, FOLDED = 128, 64
#: Texts and bytes handled at once; a longer text is handled alone.
SLICE = 256
SLICE_BYTES = 1 << 21


def shingle_sets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles, in a row, and where each set begins."""
    words, at = word_hashes(texts)
    count, place = np.diff(at), np.arange(len(words))
    end = np.repeat(at[1:], count)
    total = words
    for k in range(1, WORDS):
        after = np.concatenate([words[k:], np.zeros(min(k, len(words)), np.uint64)])
        after[place + k >= end] = 0
        total = total * MIX[0] + after
    own = mixed(total)[(place + WORDS <= end) | (place == np.repeat(at[:-1], count))]
    at = np.concatenate([[0], np.cumsum(np.where(count > 0, np.maximum(count - WORDS + 1, 1), 0))])
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        own[a:b].sort()
    new = np.ones(len(own) + 1, bool)
    new[1:-1] = own[1:] != own[:-1]
    new[at] = True
    return own[new[:-1]], np.concatenate([[0], np.cumsum(new[:-1])])[at]


def set_keys(own: np.ndarray, at: np.ndarray) -> pa.Array:
    """Numbers that name the sets; null for the empty set."""
    size = np.diff(at)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(own + np.uint64(1)))])
    return pa.array(mixed(total[at[1:]] - total[at[:-1]] + size.astype(np.uint64)).view(np.int64), mask=size == 0)


def blocks(own: np.ndarray, at: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the non-empty blocks of each set's sketch, each made to tell its place and the
    band, and the numbers of the sets. ``digits`` has the band of each set, or 0 to leave it out."""
    owner = np.repeat(np.arange(len(digits)), np.diff(at))
    use = digits[owner] > 0
    own, owner = own[use], owner[use]
    if not len(own):
        return own, owner
    band = digits[owner].astype(np.uint64)
    place = own >> (np.uint64(64) - band)  # the hashes are sorted, so blocks are runs
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])]))
    return mixed(np.bitwise_xor.reduceat(mixed(own), first) ^ mixed(place[first] * np.uint64(31) + band[first])), owner[first]


def parities(own: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """A row of bits for each set, one for each residue of the hashes: is the number of shingles
    with it odd?"""
    bits, sets = 64 * words, len(at) - 1
    place = np.repeat(np.arange(sets) * bits, np.diff(at)) + (own % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=bits * sets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(sets, words)


def serving(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bands of sets of these sizes: their own, and the next if a similar set may be that
    large (else 0). Sets of one or two shingles are only similar to equal ones and have none."""
    bounds, digits = np.array(BANDS).T
    k = np.searchsorted(bounds, size, side="right")
    own = np.where(size > 2, digits[k], 0)
    return own, np.where((own > 0) & (4 * size >= 3 * bounds[k]), np.append(digits, 0)[k + 1], 0)


def steps(texts: pa.StringArray):
    """Start and length of runs of texts that are handled at once."""
    size, at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while at < len(texts):
        most = (size[at - 1] if at else 0) + SLICE_BYTES
        to = max(at + 1, min(at + SLICE, int(np.searchsorted(size, most, side="right"))))
        yield at, to - at
        at = to


def slices(batches):
    for batch in batches:
        for at, n in steps(batch["text"]):
            yield batch.slice(at, n)


DESCRIBED = ["doc_id", "n_shingles", "key", *SHORT, "often", "counts"]


def describe(batches):
    """Per document its set's size and key; at the end of a task, its blocks' counters that stand out."""
    counts, kind = np.zeros(1 << COUNTED, np.int32), None
    for some in slices(batches):
        own, at = shingle_sets(some["text"])
        found, _ = blocks(own, at, serving(np.diff(at))[0])
        np.add.at(counts, (found % np.uint64(len(counts))).astype(np.int64), 1)
        kind, none = some["doc_id"].type, pa.nulls(len(some), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(np.diff(at)), set_keys(own, at), *(
            pa.array(b.copy()) for b in parities(own, at, len(SHORT)).T), none, none], DESCRIBED)
    if kind is not None:
        usual = counts.mean()
        often = np.flatnonzero(counts >= 2 + usual + 4 * np.sqrt(usual)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), *[pa.nulls(1, pa.int64())] * (len(DESCRIBED) - 3), *(
            pa.array([x], pa.list_(pa.int32())) for x in (often, counts[often]))], DESCRIBED)


def rarest_blocks(ranks):
    """Per document the blocks it is joined on: one more than two similar sets can differ in.

    ``ranks`` has the place of each counter in the order from rare to common. Of equal sets in a task only
    the first gives blocks. A block is passed on as 40 bits, which are shuffled in less space; different blocks
    that agree in them only make candidates that are dropped later.
    """
    def run(batches):
        seen = set()
        for some in slices(batches):
            own, at = shingle_sets(some["text"])
            size, keys = np.diff(at), set_keys(own, at).fill_null(0).to_numpy()
            new = np.array([k not in seen and not seen.add(k) for k in keys.tolist()], bool)
            for digits in serving(size):
                digits = np.where(new, digits, 0)
                values, owner = blocks(own, at, digits)
                rank = ranks.value[(values % np.uint64(1 << COUNTED)).astype(np.int64)].astype(np.uint64)
                order = np.argsort(owner.astype(np.uint64) << np.uint64(55) | rank << np.uint64(40) | values >> np.uint64(24))
                begin = np.searchsorted(owner, owner)
                chosen = np.arange(len(owner)) - begin <= size[owner] // 3
                values, owner = values[order][chosen], owner[chosen]
                yield pa.RecordBatch.from_arrays([pa.array((values >> np.uint64(24)).view(np.int64)), pa.array(keys[owner])], ["block", "key"])
    return run


def long_sketches(batches):
    """Each text with its set's key and longer sketch; of equal sets in a task only the first."""
    seen = set()
    for some in slices(batches):
        own, at = shingle_sets(some["text"])
        new = pa.array([k is not None and k not in seen and not seen.add(k) for k in set_keys(own, at).to_pylist()], pa.bool_())
        bits = parities(own, at, LONG)
        folded = np.bitwise_xor.reduce(bits.reshape(len(some), LONG // FOLDED, FOLDED), axis=1)
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel())) for x in (folded, bits)]
        yield pa.RecordBatch.from_arrays([set_keys(own, at), *lists, some["text"]], ["key", "folded", "bits", "text"]).filter(new)


def alike(x: pa.Array, y: pa.Array) -> pa.Array:
    """For each pair of texts: is the similarity of their shingle sets 0.75 or more?"""
    out = np.zeros(len(x), bool)
    for low, n in steps(x):
        (a, at), (b, bt) = shingle_sets(x.slice(low, n)), shingle_sets(y.slice(low, n))
        for k in range(len(at) - 1):
            one, other = a[at[k]: at[k + 1]], b[bt[k]: bt[k + 1]]
            both = np.sort(np.concatenate([one, other]))
            shared = int((both[1:] == both[:-1]).sum())
            out[low + k] = shared > 0 and 100 * shared >= 75 * (len(both) - shared)
    return pa.array(out)


#: Blocks by which a text meets pivots in each round.
MEETINGS = 4
#: Open pairs are compared at once when there are at most so many for each row of a text and block.
PAIRS_PER_MEMBER = 4


def shared_blocks(members: DataFrame) -> DataFrame:
    """The rows (block, key) of blocks that more than one key has. Rows are dealt by block and distinct.

    Blocks are renamed after the keys that have them. Blocks with the same keys, of which similar texts have very
    many, then count as one: each would only bring the same pairs again.
    """
    own = Window.partitionBy("block")
    shared = members.select(F.bit_xor(F.xxhash64("key")).over(own).alias("name"), "key", (F.min("key").over(own) < F.max("key").over(own)).alias("shared"))
    return stored(shared.where("shared").select(F.col("name").alias("block"), "key"), "blocks")


def differing(a: str, b: str) -> str:
    """SQL for the number of bits in which the short sketches of two structs differ."""
    return " + ".join(f"bit_count({a}.{c} ^ {b}.{c})" for c in SHORT)


def verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, compared: bool = False) -> DataFrame:
    """Of pairs (a, b) of set keys, those with a similarity of 0.75 or more. ``compared`` tells that their short
    sketches are known to be close."""
    spark = docs.sparkSession
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sides = [classes.select(F.col("key").alias(k), F.col("doc_id").alias(f"id_{k}"), F.struct("n_shingles", *([] if compared else SHORT)).alias(k * 2)) for k in "ab"]
    sizes = F.col("aa.n_shingles") + F.col("bb.n_shingles")
    pairs = pairs.join(sides[0], "a").join(sides[1], "b")
    if not compared:
        pairs = pairs.where(f"7 * ({differing('aa', 'bb')}) <= aa.n_shingles + bb.n_shingles")
    pairs = stored(pairs.select("a", "b", "id_a", "id_b", sizes.alias("sizes")), "pairs")
    wanted = stored(pairs.select(F.col("id_a").alias("wanted")).distinct().union(pairs.select("id_b").distinct()).distinct(), "wanted")
    texts = docs.select("doc_id", "text").join(small(wanted), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    texts = stored(texts.select("text").mapInArrow(long_sketches, "key long, folded array<long>, bits array<long>, text string"), "sketches")
    differ = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    close = pairs.select("a", "b", "sizes")
    for sketch in ("folded", "bits"):
        bits = texts.select("key", sketch).dropDuplicates(["key"])
        both = close.join(bits.select(F.col("key").alias("a"), F.col(sketch).alias("x")), "a").join(
            bits.select(F.col("key").alias("b"), F.col(sketch).alias("y")), "b")
        close = both.where(7 * differ <= F.col("sizes")).select("a", "b", "sizes")
    close = stored(close.select("a", "b").distinct(), "close-pairs")
    ends = close.select(F.explode(F.array("a", "b")).alias("key")).distinct()  # only their texts are shuffled
    whole = texts.select("key", "text").join(small(ends), "key", "left_semi").dropDuplicates(["key"])
    both = close.join(whole.select(F.col("key").alias("a"), F.col("text").alias("x")), "a").join(
        whole.select(F.col("key").alias("b"), F.col("text").alias("y")), "b")
    links = stored(both.where(F.arrow_udf(alike, "boolean")("x", "y")).select("a", "b"), "links")
    discard(spark, pairs, wanted, texts, close)
    return links


def similar_links(docs: DataFrame, described: DataFrame, classes: DataFrame) -> DataFrame:
    """Edges (a, b) between set keys that connect all texts with a similarity of 0.75 or more.

    Not every link is listed, but each linked pair is connected through listed ones.
    """
    spark = docs.sparkSession
    often = described.where("counts is not null").select(F.explode(F.arrays_zip("often", "counts")).alias("c"))
    often = often.groupBy("c.often").agg(F.sum("c.counts").alias("n")).toArrow()  # at most a row for each counter
    ranks = np.zeros(1 << COUNTED, np.uint8)
    ranks[often["often"].to_numpy()] = 8 * np.log2(often["n"].to_numpy().astype(float)).clip(0, 31)
    members = docs.select("text").mapInArrow(rarest_blocks(spark.sparkContext.broadcast(ranks)), "block long, key long")
    shared = shared_blocks(members.repartition("block").distinct())
    texts = shared.groupBy("key", "block").agg(F.count("*").alias("weight"))  # of how many blocks this one is made
    texts = texts.groupBy("key").agg(F.collect_list(F.struct("block", "weight")).alias("blocks"))
    texts = stored(texts.join(classes.select("key", F.col("n_shingles").alias("n")), "key"), "blocks-by-text")
    discard(spark, shared)

    links, labels, turn, before = None, None, 0, float("inf")
    while True:
        labelled = texts.withColumn("part", F.col("key")) if labels is None else texts.join(
            labels.withColumnRenamed("node", "key"), "key", "left").withColumn("part", F.coalesce("component", "key"))
        rows = labelled.select(F.inline("blocks"), "key", "n", "part")
        in_part, whole = Window.partitionBy("block", "part"), Window.partitionBy("block")
        # A block's parts and pivot are found where its rows are, so these are shuffled once. Pivots are chosen by one
        # order for all blocks, so similar blocks have the same.
        rows = rows.repartition("block").withColumn("own", F.count("*").over(in_part)).select(
            "block", "weight", "key", "n", "part", F.count("*").over(whole).alias("all"), F.max(F.struct("own", "part")).over(whole).alias("main"),
            F.min(F.struct(F.xxhash64("key", F.lit(turn)).alias("place"), "key", "n", "part")).over(whole).alias("p")).where("main.own < all")
        rows = stored(rows.selectExpr("block", "weight", "key", "n", "part", "main.part AS main", "all - main.own AS others", "p"), "open")
        left, members = rows.agg(F.sum(F.col("weight") * F.col("others")), F.sum("weight")).first()
        if not members:
            discard(spark, rows)
            break
        last = left <= PAIRS_PER_MEMBER * members or 2 * left > before
        near = "m.part <> p.part AND 4 * least(p.n, m.n) >= 3 * greatest(p.n, m.n)"
        if last:  # of two texts of different parts at least one is not in the main part of the block
            sides = rows.select("block", "key", "n", "part", "main")
            # The main part is passed on by the block's rows once more, so that both sides of the join are shuffled as one.
            sides = sides.join(classes.select("key", F.struct(*SHORT).alias("sketch")), "key").withColumn("main", F.max("main").over(whole))
            pairs = sides.alias("m").join(sides.where("part <> main").alias("p"), "block").where(
                f"{near} AND (m.part = m.main OR m.key < p.key) AND 7 * ({differing('m.sketch', 'p.sketch')}) <= m.n + p.n")
        else:
            # Drawn at random by weight: what near copies share weighs more than a passage that is found everywhere.
            drawn = (F.pmod(F.xxhash64("block", F.lit(turn)), F.lit(1 << 31)) + 1) / (1 << 31)
            few = Window.partitionBy("key").orderBy(-F.ln(drawn) / F.col("weight"))
            pairs = rows.withColumn("place", F.row_number().over(few)).where(F.col("place") <= MEETINGS).alias("m").where(near)
        found = verified(pairs.select(F.col("m.key").alias("a"), F.col("p.key").alias("b")), docs, classes, compared=last)
        links = found if links is None else links.union(found)
        discard(spark, rows)
        if last:
            break
        turn, before, labels = turn + 1, left, components(links)
    return links if links is not None else spark.createDataFrame([], "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, n_shingles and component_id, the smallest doc_id among the texts
    it is connected with by similarities of 0.75 or more.

    Null texts and texts without words have no shingles and are linked with nothing. Rows with
    equal texts are linked; a missing doc_id is never the smallest unless all are missing.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *(f"{c} long" for c in DESCRIBED[1:-2]), "often array<int>", "counts array<int>"])
    described = stored(docs.mapInArrow(describe, schema), "documents")
    rows = described.where("n_shingles is not null").select("doc_id", "n_shingles", "key")
    first = stored(described.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", *SHORT))), "sets-by-key")
    labels = components(similar_links(docs, described, first))
    first = stored(first.join(labels, first["key"] == labels["node"], "left").select("key", "doc_id", F.coalesce("component", "key").alias("component")), "classes")
    least = stored(first.groupBy("component").agg(F.min("doc_id").alias("component_id")), "least")
    classes = stored(first.join(least, "component").select("key", "component_id"), "components")
    return rows.join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose texts are at least 0.75 alike, directly or through others."""
    return near_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
