"""Neighbours over any number of features against exhaustive scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators.vector_knn import nearest_of_cell, nearest_rows
from tessera.plans import forecast
from tests.conftest import assert_matches_sql, data_root, duck_for
from tests.test_plans import plan_text


@pytest.mark.parametrize("width,cells", [(1, 3), (3, 10), (12, 64)])
def test_equals_exhaustive_scoring(spark, width, cells):
    """Made-up points, a third of them equal, with missing features and queries that are training rows."""
    rng = np.random.default_rng(width)
    points = rng.normal(size=(400, width)).round(2)
    points[:130] = points[0]
    asked = np.vstack([rng.normal(size=(40, width)) * 3, points[[0, 200, 399]]])
    names = [f"f{j}" for j in range(width)]
    schema = ", ".join(f"{n} double" for n in names)
    train = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(points)] + [(999, *[None] * width)], f"row_id long, {schema}").repartition(5)
    queries = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(asked)] + [(999, *[None] * width)], f"q long, {schema}")
    near = nearest_rows(train, queries, "q", names, 7, ["row_id"], cells=cells)
    want = set()
    for q, point in enumerate(asked):
        d = np.sqrt(((points - point) ** 2).sum(axis=1)).round(6)
        want |= {(q, int(i), rank + 1) for rank, i in enumerate(np.lexsort((np.arange(len(d)), d))[:7])}
    assert {(r.q, r.row_id, r["rank"]) for r in near.collect()} == want
    assert "CartesianProduct" not in plan_text(near) and "BroadcastNestedLoopJoin" not in plan_text(near)
    assert nearest_rows(train.limit(0), queries, "q", names, 7, ["row_id"]).count() == 0
    assert nearest_rows(train.where("row_id in (3, 200)"), queries, "q", names, 7, ["row_id"]).count() == 2 * len(asked)


def test_only_near_rows_leave_a_cell():
    """Made-up points: of 1,000 rows that all fit a query's range, the nearest and those that may tie leave."""
    rows = pa.table({"row_id": np.arange(1000), "f": np.arange(1000) / 10, "_cell": np.zeros(1000, int), "_reach": np.arange(1000) / 10})
    asked = pa.table({"_query": [7, 8], "_q0": [0.0, 50.02], "_cell": [0, 0], "_low": [-1.0, -1.0], "_high": [200.0, 200.0]})
    near = nearest_of_cell(["f"], ["_q0"], 3, 2e-6)(asked, rows).to_pydict()
    assert sorted(zip(near["_query"], near["row_id"])) == [(7, 0), (7, 1), (7, 2), (8, 499), (8, 500), (8, 501)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_next_year_forecast_against_sql(spark, folder):
    d = f"{data_root()}/{folder}"
    assert_matches_sql(forecast.next_year_rating_class(spark, d), duck_for(d), forecast.NEXT_YEAR_RATING_CLASS_SQL)
