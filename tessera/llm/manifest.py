"""A Merkle manifest of a dataset: one digest that fixes every row, and proofs for single rows.

Leaves are digests of rows. The leaves of a source form a tree, the roots of the sources form another
one above them. Each tree is an append log that holds its nodes in the order of their completion, so
children come before their parent. The log is cut into pages, aligned subtrees of at most ARITY ** LEVELS
leaves, which are built side by side; the pages' roots are the leaves of the next tier. Where a node lies
in its page follows from the sizes of the subtrees before it, and so a proof finds all siblings without
a search.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_fold, numbered, read_columns, stored

ARITY = 3
#: Levels of a page.
LEVELS = 6
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value after its length in bytes, or - where it is missing."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text)).cast("binary"), 256)


def depth(leaves: int, most: int) -> int:
    """Levels above the leaves of a page, in a tree with so many leaves."""
    levels = 0
    while levels < most and ARITY ** levels < leaves:
        levels += 1
    return levels


def positions(level: int, number: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Where the nodes of a level lie in the log of a page with so many leaves and levels.

    Before a node come all nodes over the leaves up to its last one: those of its own and lower
    levels that begin there, and those of higher levels that end before it.
    """
    done = np.minimum(leaves, (number + 1) * ARITY ** level)
    low = sum(-(-done // ARITY ** k) for k in range(level + 1))
    return low + sum(number // ARITY ** (k - level) for k in range(level + 1, levels + 1)) - 1


def append(leaves: list[str], levels: int) -> list[str]:
    """The log of a page: each node is written once its last leaf is there."""
    log, runs = [], [[] for _ in range(levels)]
    for k, node in enumerate(leaves):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < ARITY and k < len(leaves) - 1:
                break
            node = digest("".join(run))
            log.append(node)
            run.clear()
    return log


def pages(nodes: DataFrame) -> DataFrame:
    """One row for each page of the trees: tree, page, leaves (of the whole tree), log.

    ``nodes`` has tree, at (from 0 in each tree), leaves and node.
    """
    most = LEVELS

    def build(key, rows):
        log = append(rows.sort_by("at")["node"].to_pylist(), depth(rows["leaves"][0].as_py(), most))
        return pa.table([pa.array([key[0].as_py()]), pa.array([key[1].as_py()]), rows["leaves"].slice(0, 1), pa.array([log])], ["tree", "page", "leaves", "log"])

    nodes = nodes.select("tree", F.expr(f"at div {ARITY ** LEVELS}").alias("page"), "at", "leaves", "node")
    return nodes.groupBy("tree", "page").applyInArrow(build, "tree long, page long, leaves long, log array<string>")


def tiers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The pages of all trees, tier by tier, and the roots (tree, node)."""
    built, roots, size = [], None, ARITY ** LEVELS
    while True:
        built.append(stored(pages(nodes), "pages"))
        top = built[-1].select("tree", "page", "leaves", F.element_at("log", -1).alias("node"))
        own = top.where(F.col("leaves") <= size).select("tree", "node")
        roots = own if roots is None else roots.union(own)
        nodes = top.where(F.col("leaves") > size).select("tree", F.col("page").alias("at"), F.expr(f"(leaves + {size - 1}) div {size}").alias("leaves"), "node")
        if nodes.isEmpty():
            return built, stored(roots, "roots")


def with_proofs(asked: DataFrame, built: DataFrame) -> DataFrame:
    """Add ``proof`` to rows that name a leaf by tree and at: the siblings on its way up, left and
    right, level by level. ``built`` has pages with what comes above each of them in ``above``."""
    schema, most, size = asked.schema, LEVELS, ARITY ** LEVELS

    def find(rows, page):
        if not len(rows):
            return pa.table([pa.array([], pa.null())] * (len(schema) + 1), [*schema.names, "proof"])
        log, above = np.array(page["log"][0].as_py(), object), page["above"][0].as_py()
        at, total = rows["at"].to_numpy() % size, page["leaves"][0].as_py()
        leaves, levels = min(size, total - page["page"][0].as_py() * size), depth(total, most)
        left, right, index = [], [], []
        for level in range(levels):
            own = log[positions(level, np.arange(-(-leaves // ARITY ** level)), leaves, levels)].tolist()
            index.append(len(left) + at // ARITY ** level)
            for k in range(len(own)):
                first = k - k % ARITY
                left.append("".join(own[first:k]))
                right.append("".join(own[k + 1: first + ARITY]))
        for step in above:
            index.append(np.full(len(at), len(left)))
            left.append(step["left"])
            right.append(step["right"])
        order = pa.array(np.array(index, np.int64).T.ravel())
        steps = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(order) for x in (left, right)], ["left", "right"])
        ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(index))
        return rows.drop_columns("_page").append_column("proof", pa.ListArray.from_arrays(ends, steps))

    asked = asked.withColumn("_page", F.expr(f"at div {size}"))
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return asked.groupBy("tree", "_page").cogroup(built.groupBy("tree", "page")).applyInArrow(find, f"{names}, proof {PROOF}")


def with_above(built: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest tier of pages with all that comes above each page. ``roots`` has tree and the
    proof of each tree's root in the trees above."""
    lower = None
    for page in reversed(built):
        top = page.where(F.col("leaves") <= ARITY ** LEVELS).join(roots.select("tree", F.col("proof").alias("above")), "tree")
        if lower is not None:
            below = page.where(F.col("leaves") > ARITY ** LEVELS)
            known = with_proofs(below.select("tree", F.col("page").alias("at")), lower)
            top = top.unionByName(below.join(known.select("tree", F.col("at").alias("page"), F.col("proof").alias("above")), ["tree", "page"]))
        lower = stored(top, "pages-with-above")
    return lower


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def prove(rows: DataFrame, source: str = "source", order: str = "doc_id") -> DataFrame:
    """Add subroot, root and proof to rows that have a digest in ``leaf``.

    Leaves stand in the order of ``order``, missing values first and equal ones by their digests; the
    sources' trees likewise. Columns of these names and tree, at and leaves are replaced. Any row is
    proven by ``folded(leaf, proof) = root``. An empty table has no root and gives no row.
    """
    made = ("tree", "at", "leaves", "subroot", "root", "proof")
    rows = rows.drop(*made)
    rows = stored(numbered(rows, [F.asc_nulls_first(source), F.asc_nulls_first(order), F.asc("leaf")], "at"), "leaves")
    sources = rows.groupBy(F.col(source).alias("_source")).agg(F.min("at").alias("_first"), F.count("*").alias("leaves"))
    sources = stored(numbered(sources, [F.asc("_first")], "tree"), "sources")
    leaves = rows.join(sources, F.col(source).eqNullSafe(F.col("_source"))).withColumn("at", F.col("at") - F.col("_first")).drop("_source", "_first")
    built, subroots = tiers(leaves.select("tree", "at", "leaves", F.col("leaf").alias("node")))
    trees = sources.count()
    top, root = tiers(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("leaves"), "node"))
    above = with_above(top, root.select("tree", F.array().cast(PROOF).alias("proof")))
    found = with_proofs(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "node"), above)
    found = stored(found.select(F.col("at").alias("tree"), F.col("node").alias("subroot"), "proof"), "subroots")
    proven = with_proofs(leaves.drop("leaves"), with_above(built, found))
    top = root.first()  # one digest, or none for an empty table
    return proven.join(found.drop("proof"), "tree").withColumn("root", F.lit(top and top["node"]).cast("string")).drop("tree", "at")


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document, and check the proofs against rows of which half have lost their line breaks."""
    docs = read_columns(spark, tables_dir, "documents", *COLUMNS)
    columns = [F.col(c) for c in COLUMNS]
    tampered = row_digest(*columns[:-1], F.translate("text", "\n", ""))
    leaves = docs.select("doc_id", "source", row_digest(*columns).alias("leaf"), F.when(in_fold(F.col("doc_id"), 2), tampered).alias("tampered"))
    proven = prove(leaves).withColumn("folded_root", folded(F.coalesce("tampered", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
