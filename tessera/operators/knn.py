"""Exact k-nearest-neighbour rating classification on two integer features.

Training rows carry an integer feature pair (here title length and rating year), a label
and tie-break columns; queries carry the same pair. Neighbours are ordered by Euclidean
distance, then by the tie-break columns; the first k vote, and the most frequent label wins
with ties settled by a fixed label priority.

No query is paired with every training row. The search works in three steps:

1. Cells. Rows sharing a feature pair are equally far from any query, so only the first k of
   each cell in tie order can ever be neighbours (a partial top-k per cell, which Spark
   limits inside each task before the shuffle).
2. Candidate cells. Within one training year all cells are equally far in that coordinate,
   so a query's best rows of that year lie in the k nearest cells on each side of its first
   coordinate. An as-of window over (cells + queries) of one year numbers the cells and gives
   each query the number of cells at or left of it; the 2k cells around that position are
   fetched by an equi-join on (year, cell number).
3. Ranking. The candidates (at most years x 2k cells x k rows per query) are ranked exactly.

Every query gets exactly the neighbours an exhaustive scan would give.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import sort_within_groups, top_k_per_key
from tessera.session import write_aside

DEFAULT_TIE_ORDER = ("Good", "Average", "Bad")


def compress_cells(train: DataFrame, fx: str, fy: str, tie: Sequence[str], k: int) -> DataFrame:
    """The first k training rows of every (fx, fy) cell in tie-break order."""
    return top_k_per_key(train, [fx, fy], [F.col(c).asc() for c in tie], k, "cell_rank").drop("cell_rank")


def candidate_rows(train: DataFrame, query_cells: DataFrame, k: int, fx: str = "fx", fy: str = "fy",
                   tie: Sequence[str] = ("title", "rating_year", "movie_id")) -> DataFrame:
    """For each query cell (qx, qy), the training rows that can be among its k nearest.

    ``train`` has integer columns fx, fy plus tie-break columns; ``query_cells`` has
    distinct integer qx, qy."""
    cells_rows = write_aside(compress_cells(train, fx, fy, tie, k), "knn-cells")  # three steps below use them
    cells = cells_rows.select(fx, fy).distinct()
    years = cells.select(F.array_sort(F.collect_set(fy))).scalar()
    q = query_cells.select("qx", "qy", F.explode(years).alias(fy))
    union = cells.select(fy, F.col(fx).alias("pos"), F.lit(0).alias("kind"), F.lit(None).cast("int").alias("qx"),
                         F.lit(None).cast("int").alias("qy")).unionByName(
        q.select(fy, F.col("qx").alias("pos"), F.lit(1).alias("kind"), "qx", "qy")
    )
    # Cells sort before queries at an equal position, so "at" counts cells with fx <= qx.
    w = Window.partitionBy(fy).orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = union.withColumn("at", F.sum(1 - F.col("kind")).over(w))
    cell_no = numbered.where(F.col("kind") == 0).select(fy, F.col("pos").alias(fx), F.col("at").alias("cell_no"))
    wanted = numbered.where(F.col("kind") == 1).select(
        "qx", "qy", fy,
        F.explode(F.sequence(F.col("at") - F.lit(k - 1), F.col("at") + F.lit(k))).alias("cell_no"),
    )
    near_cells = wanted.join(cell_no, [fy, "cell_no"]).select("qx", "qy", fx, fy)
    return near_cells.join(cells_rows, [fx, fy])


def nearest_neighbours(train: DataFrame, query_cells: DataFrame, k: int, fx: str = "fx", fy: str = "fy",
                       tie: Sequence[str] = ("title", "rating_year", "movie_id")) -> DataFrame:
    """Per query cell, ranks 1..k of its nearest training rows with ``distance``."""
    cand = candidate_rows(train, query_cells, k, fx, fy, tie)
    dx = (F.col(fx) - F.col("qx")).cast("double")
    dy = (F.col(fy) - F.col("qy")).cast("double")
    scored = cand.withColumn("distance", F.sqrt(dx * dx + dy * dy))
    return top_k_per_key(scored, ["qx", "qy"], [F.col("distance").asc(), *[F.col(c).asc() for c in tie]], k)


def _priority(label: F.Column, tie_order: Sequence[str]) -> F.Column:
    expr = F.lit(0)
    for i, lab in enumerate(reversed(tie_order)):
        expr = F.when(label == lab, F.lit(i + 1)).otherwise(expr)
    return expr


def majority_vote(neighbours: DataFrame, keys: Sequence[str], label: str = "label",
                  tie_order: Sequence[str] = DEFAULT_TIE_ORDER) -> DataFrame:
    """Per key: the most frequent label and its votes; ties follow ``tie_order``, then
    labels not listed tie to the smallest."""
    votes = neighbours.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("votes"))
    ranked = votes.select(*keys, label, "votes", _priority(F.col(label), tie_order).alias("_p"))
    order = F.struct("votes", "_p", (-F.ascii(F.col(label))).alias("_a"))
    return ranked.groupBy(*keys).agg(
        F.max_by(F.struct(label, "votes"), order).alias("w")
    ).select(*keys, F.col(f"w.{label}").alias("label"), F.col("w.votes").alias("votes"))


def vote_first_k_sorted(candidates: DataFrame, keys: Sequence[str], order: Sequence[str], k: int,
                        tie_order: Sequence[str] = DEFAULT_TIE_ORDER) -> DataFrame:
    """Secondary-sort vote: each key's candidates are delivered together in ``order`` and
    only the first k of them vote. Each sorted partition is processed one Arrow batch at a
    time with vectorised pandas steps; the rows of the batch's last key are carried into the
    next batch, since a key may straddle a batch boundary."""
    keys, order = list(keys), list(order)
    sorted_df = sort_within_groups(candidates.select(*keys, *order, "label"), keys, order)
    prio = {lab: len(tie_order) - i for i, lab in enumerate(tie_order)}
    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sorted_df.schema.fields if f.name in keys)
    schema = f"{key_types}, label string, votes bigint"

    def vote(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = pdf.groupby([*keys, "label"], sort=False).size().reset_index(name="votes")
        counts["_p"] = counts["label"].map(prio).fillna(0)
        best = counts.sort_values([*keys, "votes", "_p", "label"], ascending=[True] * len(keys) + [False, False, True])
        return best.drop_duplicates(keys, keep="first")[[*keys, "label", "votes"]].astype({"votes": "int64"})

    def run(batches):
        carry = None
        for pdf in batches:
            pdf = pdf[[*keys, "label"]]
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf.iloc[-1]
            is_last = pd.Series(True, index=pdf.index)
            for c in keys:
                is_last &= pdf[c] == last[c]
            done, carry = pdf[~is_last], pdf[is_last].head(k)
            done = done[done.groupby(keys, sort=False).cumcount() < k]
            if not done.empty:
                yield vote(done)
        if carry is not None and not carry.empty:
            yield vote(carry)

    return sorted_df.mapInPandas(run, schema)
