"""Approximate jobs checked against their error guarantees on exact answers."""

from __future__ import annotations

import bisect

import pytest

from tessera.plans import flights, ratings
from tests.conftest import data_root, duck_for

EXACT_RATERS = """
SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings
WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY movie_id"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_raters_error_bounds(spark, folder):
    d = f"{data_root()}/{folder}"
    exact = dict(duck_for(d).execute(EXACT_RATERS).fetchall())
    approx = {r.movie_id: r.approx_raters for r in ratings.approx_distinct_raters_per_movie(spark, d).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.02


def _rank_ok(values: list, p: float, v) -> bool:
    """v occurs and one of its 1-based ranks is within 0.01 N of p N; with fewer than 100
    values no rank may be that close, so the tolerance never goes below one rank."""
    n = len(values)
    tol = max(0.01 * n, 1.0)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    return lo <= hi and hi >= p * n - tol and lo <= p * n + tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_count_quantiles_rank_bounds(spark, folder):
    d = f"{data_root()}/{folder}"
    counts = sorted(r.n_ratings for r in ratings.user_profile(spark, d).collect())
    rows = ratings.approx_user_count_quantiles(spark, d).collect()
    assert [r.p for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(counts, r.p, r.value), (r.p, r.value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_percentiles_rank_bounds(spark, folder):
    d = f"{data_root()}/{folder}"
    totals = sorted(r.total_delay for r in flights.two_leg_connections(spark, d).collect() if r.total_delay is not None)
    rows = flights.approx_connection_delay_percentiles(spark, d).collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        if totals:
            assert _rank_ok(totals, r.p, r.value), (r.p, r.value)
        else:
            assert r.value is None


def test_rater_sketches_grow_with_the_raters(spark):
    """A full sketch for each movie would fill a task's memory where there are very many movies."""
    from tessera.operators.ratings import approx_distinct_raters
    from tests.test_plans import plan_text

    raters = approx_distinct_raters(spark.range(300).selectExpr("id % 100 AS movie_id", "id AS user_id"))
    assert "hll_sketch_agg" in plan_text(raters) and {r.approx_raters for r in raters.collect()} == {3}
