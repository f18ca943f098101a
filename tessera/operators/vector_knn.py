"""Exact nearest neighbours over any list of numeric features.

Training rows are divided among the nearest of a few pivots. A pivot's cell is summed up by its radius
and its rows closest to the pivot, and by the triangle inequality these sums bound how far a query's
k-th neighbour can be. A query then meets only the cells that reach within that bound, and of their rows
only those whose own distance to the pivot fits. No query is paired with every training row, and each
gets exactly the neighbours that an exhaustive scan would give. A task compares the rows of one cell with
the queries that meet it, and only the rows that may be among a query's k nearest leave it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ranking import top_k_per_key
from tessera.session import write_aside

#: Cells into which training rows are divided, at least and at most; the sums of all of them go to every task.
CELLS, MOST_CELLS = 64, 1024
#: Distances held at once.
STEP = 1 << 18


def distances(columns: Sequence[pa.Array], pivots: np.ndarray):
    """Distances of points, given by column, to all pivots, a run of points at a time."""
    points = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in columns])
    step = max(1, STEP // len(pivots))
    for at in range(0, len(points), step):
        yield np.sqrt(sum((points[at: at + step, j, None] - pivots[None, :, j]) ** 2 for j in range(points.shape[1])))


def with_cell(train: DataFrame, features: Sequence[str], pivots: np.ndarray) -> DataFrame:
    """Add each row's nearest pivot, ``_cell``, and its distance to it, ``_reach``."""
    def nearest(*columns: pa.Array) -> pa.Array:
        found = [(d.argmin(axis=1), d.min(axis=1)) for d in distances(columns, pivots)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["cell", "reach"])

    own = F.arrow_udf(nearest, "struct<cell: long, reach: double>")(*features)
    return train.withColumn("_own", own).select("*", F.col("_own.cell").alias("_cell"), F.col("_own.reach").alias("_reach")).drop("_own")


def with_probes(queries: DataFrame, features: Sequence[str], pivots: np.ndarray, closest: np.ndarray, radius: np.ndarray, k: int, slack: float) -> DataFrame:
    """One row for each query and each cell that may hold one of its neighbours, with the range of
    distances to the pivot (``_low`` to ``_high``) in which they lie."""
    def probe(*columns: pa.Array) -> pa.Array:
        ends, cells, low, high = [0], [], [], []
        for to in distances(columns, pivots):
            known = (to[:, :, None] + closest[None]).reshape(len(to), -1)  # k for each cell
            bound = np.partition(known, k - 1, axis=1)[:, k - 1] * (1 + 1e-9) + slack
            query, cell = np.nonzero(to - radius[None] <= bound[:, None])
            cells.append(cell)
            low.append(to[query, cell] - bound[query])
            high.append(to[query, cell] + bound[query])
            ends += (ends[-1] + np.cumsum(np.bincount(query, minlength=len(to)))).tolist()
        rows = [pa.array(np.concatenate(x)) for x in (cells, low, high)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(rows, ["_cell", "_low", "_high"]))

    found = F.arrow_udf(probe, "array<struct<_cell: long, _low: double, _high: double>>")(*features)
    return queries.select("*", F.inline(found))


def nearest_of_cell(features: Sequence[str], names: Sequence[str], k: int, slack: float):
    """For each query of a cell, its rows that are at most ``slack`` farther than the k-th nearest of them."""
    def nearest(asked: pa.Table, rows: pa.Table) -> pa.Table:
        reach = rows["_reach"].to_numpy()
        order = np.argsort(reach, kind="stable")
        reach, columns = reach[order], [rows[f].to_numpy().astype(float)[order] for f in features]
        low, high = asked["_low"].to_numpy(), asked["_high"].to_numpy()
        margin = 1e-9 * np.maximum(1.0, np.abs(high))
        start, end = np.searchsorted(reach, low - margin), np.searchsorted(reach, high + margin, "right")
        points, turn, at = [asked[n].to_numpy() for n in names], np.argsort(start, kind="stable"), 0
        query, row, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        while at < len(turn):  # queries that meet about the same rows
            some = turn[at: at + max(1, STEP // max(1, len(reach)))]
            at += len(some)
            a, b = start[some].min(), end[some].max()
            if a >= b:
                continue
            to = np.sqrt(sum((c[None, a:b] - p[some, None]) ** 2 for c, p in zip(columns, points)))
            last = np.partition(to, k - 1, axis=1)[:, k - 1] if b - a > k else np.full(len(some), np.inf)
            x, y = np.nonzero(to <= last[:, None] + slack)
            query.append(some[x])
            row.append(order[a + y])
            distance.append(to[x, y])
        found = asked.select(["_query"]).take(pa.array(np.concatenate(query)))
        near = rows.drop_columns(["_cell", "_reach"]).take(pa.array(np.concatenate(row)))
        return pa.table([*found.columns, *near.columns, pa.array(np.concatenate(distance))], ["_query", *near.column_names, "distance"])

    return nearest


def nearest_rows(train: DataFrame, queries: DataFrame, query_id: str, features: Sequence[str], k: int,
                 tie: Sequence[str], decimals: int = 6, cells: int | None = None) -> DataFrame:
    """Per query, its k nearest training rows: query_id, the columns of ``train``, distance and rank.

    Distances are rounded to ``decimals`` places before they are compared; of equal ones the row that is
    first by ``tie`` is nearer. Training rows and queries with a missing feature take no part. With
    fewer than k training rows a query gets them all. The number of cells grows with the square root of
    the training rows unless ``cells`` gives it.
    """
    complete = [F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double")) for f in features]
    for known in complete:
        train, queries = train.where(known), queries.where(known)
    # Of rows with equal features only the first k can be neighbours.
    train = write_aside(top_k_per_key(train, features, [F.asc(c) for c in tie], k, "_place").drop("_place"), "knn-rows")
    cells = cells or min(MOST_CELLS, max(CELLS, math.isqrt(train.count())))
    order = F.xxhash64(*features)
    pivots = np.array([[float(x) for x in r] for r in train.select(*features).distinct().orderBy(order, *features).limit(cells).collect()])
    if not len(pivots):
        return train.select(F.lit(None).cast(queries.schema[query_id].dataType).alias(query_id), "*", F.lit(0.0).alias("distance"), F.lit(1).alias("rank")).limit(0)
    placed = write_aside(with_cell(train, features, pivots), "knn-cells")
    radius, closest = np.full(len(pivots), -np.inf), np.full((len(pivots), k), np.inf)
    for r in placed.groupBy("_cell").agg(F.max("_reach").alias("radius")).collect():
        radius[r["_cell"]] = r["radius"]
    for r in top_k_per_key(placed.select("_cell", "_reach"), ["_cell"], [F.asc("_reach")], k).collect():
        closest[r["_cell"], r["rank"] - 1] = r["_reach"]
    asked = queries.select(F.col(query_id).alias("_query"), *(F.col(f).cast("double").alias(f"_q{j}") for j, f in enumerate(features)))
    names = [f"_q{j}" for j in range(len(features))]
    probes = with_probes(asked, names, pivots, closest, radius, k, 10.0 ** -decimals)
    schema = T.StructType([probes.schema["_query"], *train.schema, T.StructField("distance", T.DoubleType())])
    near = probes.groupBy("_cell").cogroup(placed.groupBy("_cell")).applyInArrow(nearest_of_cell(features, names, k, 2 * 10.0 ** -decimals), schema)
    scored = near.withColumn("distance", F.round("distance", decimals))
    ranked = top_k_per_key(scored, ["_query"], [F.asc("distance"), *(F.asc(c) for c in tie)], k)
    return ranked.select(F.col("_query").alias(query_id), *train.columns, "distance", "rank")
