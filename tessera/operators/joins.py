"""Join strategies for attaching a lookup table (titles, profiles) to a large fact table.

``auto``      leave the choice to adaptive execution, which broadcasts the lookup side only
              when its measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
              and otherwise shuffles both sides, splitting skewed partitions.
``broadcast`` copy the lookup side to every task, after checking its rows and the length of its
              texts against ``max_rows`` and ``max_bytes``; above either it shuffles instead.
``shuffle``   hash-partition both sides on the key (sort-merge join).
``salted``    like ``shuffle``, but the rows of each hot key are spread over many tasks, to which its
              lookup rows are copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import write_aside

STRATEGIES = ("auto", "broadcast", "shuffle", "salted")
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame | None:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows and its columns, texts
    included, take at most ``max_bytes``; else None. Both are summed where the rows are."""
    size = F.lit(16)
    for name, kind in small.dtypes:
        size = size + (F.coalesce(F.octet_length(name), F.lit(0)) if kind == "string" else F.lit(8))
    n, total = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(small) if n <= max_rows and total <= max_bytes else None


#: A key with more than this share of all rows is hot, so there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.005
SALTS_PER_SHARE = 2


def hot_keys(big: DataFrame, on: Sequence[str]) -> DataFrame:
    """The keys that hold more than HOT_SHARE of the rows of ``big``, and over how many tasks to spread each:
    in proportion to its share, so that every piece has about the same size. Rows are counted where
    they are before anything is sent."""
    counts = write_aside(big.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")), "key-counts")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    pieces = F.ceil(F.col("_n") * SALTS_PER_SHARE / (HOT_SHARE * max(total, 1))).cast("int")
    return counts.where(F.col("_n") > HOT_SHARE * total).select(*on, pieces.alias("_pieces"))


def salted_join(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join with the rows of hot keys spread over several tasks by a hash of the whole row, which a
    repeated task computes again. ``big`` is read twice, once to count its keys."""
    on = [on] if isinstance(on, str) else list(on)
    hot = F.broadcast(hot_keys(big, on))
    pieces = F.coalesce("_pieces", F.lit(1))
    spread = big.join(hot, on, "left").withColumn("_salt", F.pmod(F.xxhash64(*big.columns), pieces).cast("int")).drop("_pieces")
    copied = small.join(hot, on, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("_pieces")
    return spread.join(copied.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a lookup table onto a large table with the chosen strategy.

    Only ``inner``, ``left``, ``left_semi`` and ``left_anti`` keep ``big`` on the streamed
    side, which is what lets the lookup side be broadcast."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    if strategy == "broadcast":
        marked = checked_broadcast(small, max_broadcast_rows)
        if marked is not None:
            return big.join(marked, on, how)
        strategy = "shuffle"
    if strategy == "salted":
        return salted_join(big, small, on, how)
    if strategy == "shuffle":
        return big.join(small.hint("merge"), on, how)
    return big.join(small, on, how)
