"""Sharding by a tree of weighted hash draws: region, then rack, then shard.

At each level a key draws a number for every child of the node it has reached and goes to the
lowest draw; a heavier child draws lower more often, in proportion to its weight. A draw depends
only on the key and the child's name and weight, so when a weight changes, keys move only into
or out of the children on the path to that change. A shard in a new region takes keys only into
itself and moves no other.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_columns

#: Rows of a shard that one task numbers.
ROWS_PER_PIECE = 10_000
LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def layout(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Equal shards, filled rack by rack and region by region."""
    return [Shard(k // (per_rack * racks), k // per_rack, k) for k in range(shards)]


def draw(key: Column, level: str, node: Column, weight: Column) -> Column:
    """An exponential waiting time with rate ``weight``, fixed by the key and the node's name."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), node), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def place(docs: DataFrame, shards: list[Shard], key: str, into: str = "shard") -> DataFrame:
    """Add the shard number that each row's ``key`` descends to. Null keys share one shard."""
    parent_of = {"region": lambda s: 0, "rack": lambda s: s.region, "shard": lambda s: s.rack}
    at = F.lit(0)
    for level in LEVELS:
        children: dict = defaultdict(lambda: defaultdict(float))
        for s in shards:
            if s.weight > 0:
                children[parent_of[level](s)][getattr(s, level)] += s.weight
        # A constant table, so the plan stays small however many shards there are.
        table = F.create_map(*(x for parent, nodes in children.items() for x in (F.lit(parent), F.array(*(
            F.struct(F.lit(node).alias("node"), F.lit(weight).alias("weight")) for node, weight in nodes.items())))))
        draws = F.transform(table[at], lambda c: F.struct(
            draw(F.col(key), level, c["node"], c["weight"]).alias("draw"), c["node"].alias("node")))
        docs = docs.withColumn(f"_{level}", F.array_min(draws)["node"])
        at = F.col(f"_{level}")
    return docs.withColumn(into, at).drop(*(f"_{x}" for x in LEVELS))


def number_within(docs: DataFrame, shard: str, key: str, order: list[str], into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is numbered in pieces, each after the rows of the pieces before it, so no task
    holds a whole shard.
    """
    pieces = max(1, docs.count() // ROWS_PER_PIECE)
    docs = docs.withColumn("_piece", F.pmod(F.xxhash64(key, F.lit("piece")), F.lit(pieces)))
    before = Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy(shard, "_piece").agg(F.count("*").alias("_n")).select(
        shard, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(shard, "_piece").orderBy(*order)) - 1
    return (docs.withColumn("_own", own).join(starts, [shard, "_piece"])
            .withColumn(into, (F.col("_start") + F.col("_own")).cast("long")).drop("_piece", "_own", "_start"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Place every document by its id, and show where it would be with one more shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = place(place(docs, layout(shards), "doc_id"), [*layout(shards), Shard(shards, shards, shards)], "doc_id", "grown_shard")
    return number_within(placed, "shard", "doc_id", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
