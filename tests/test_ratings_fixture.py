"""Rating aggregates on a small hand-worked table, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import ratings as ops
from tessera.plans import ratings as plans
from tessera.sources.ratings import clean_ratings, rating_rejects
from tessera.sources.titles import parse_title_lines
from tests.conftest import assert_same_rows, rows_of

# Invented title lines: a shared title, a title with commas and quotes, a NULL year, an
# unrated movie, and lines the parser must refuse.
TITLE_LINES = [
    "1,1999,Harbor Lights", "2,2003,Harbor Lights", '3,NULL,Salt, Smoke and "Rain"',
    "4,2001,Never Rated", "4,2001,Never Rated", "", "no commas here", "x7,2001,Bad Id",
]

T0 = dt.datetime(2006, 1, 1)
# Invented rating events: (movie, user, stars, day, arrival). The last four rows are a
# redelivered copy and three rows that validation refuses.
RATINGS = [
    (1, 10, 5, "2004-01-05", T0), (1, 11, 4, "2004-07-19", T0), (1, 10, 3, "2005-02-01", T0),
    (2, 12, 1, "2004-03-03", T0), (3, 11, 4, "2005-12-31", T0), (9, 12, 2, "2005-06-06", T0),
    (1, 10, 5, "2004-01-05", T0 + dt.timedelta(days=3)),
    (1, None, 4, "2004-02-02", T0), (1, 13, 6, "2004-02-02", T0), (None, 13, 3, "2004-02-02", T0),
]


@pytest.fixture()
def inputs(spark):
    titles = parse_title_lines(spark.createDataFrame([(x,) for x in TITLE_LINES], "line string"))
    raw = spark.createDataFrame(RATINGS, "movie_id long, user_id long, rating int, d string, arrived_at timestamp")
    raw = raw.select("movie_id", "user_id", "rating", F.col("d").cast("date").alias("rated_on"), "arrived_at")
    return raw, clean_ratings(raw), titles


def test_titles_keep_whole_text(inputs):
    _, _, titles = inputs
    got = {r.movie_id: (r.release_year, r.title) for r in titles.collect()}
    assert got == {1: (1999, "Harbor Lights"), 2: (2003, "Harbor Lights"),
                   3: (None, 'Salt, Smoke and "Rain"'), 4: (2001, "Never Rated")}


def test_rejects(inputs):
    raw, valid, _ = inputs
    assert valid.count() == 6
    got = {r.reason: r.n_rows for r in rating_rejects(raw).collect()}
    assert got == {"null_movie": 1, "null_user": 1, "bad_rating": 1, "redelivery": 1}
    first = valid.where((F.col("movie_id") == 1) & (F.col("user_id") == 10) & (F.col("rating") == 5)).collect()[0]
    assert first.first_arrived_at == T0


def test_yearly_and_title_means(inputs):
    _, valid, titles = inputs
    got = {(r.movie_id, r.rating_year): r.avg_rating for r in ops.movie_year_avg(valid, titles).collect()}
    assert got == {(1, 2004): 4.5, (1, 2005): 3.0, (2, 2004): 1.0, (3, 2005): 4.0}
    pooled = {(r.title, r.rating_year): (r.avg_rating, r.n_ratings) for r in ops.title_year_avg(valid, titles).collect()}
    assert len(pooled) == 3 and pooled[("Harbor Lights", 2004)] == pytest.approx((10 / 3, 3))


def test_profiles_and_quadrants(inputs):
    _, valid, titles = inputs
    prof = {r.movie_id: r for r in ops.movie_profile(valid, titles).collect()}
    assert {m: (r.n_ratings, r.avg_rating) for m, r in prof.items()} == {1: (3, 4.0), 2: (1, 1.0), 3: (1, 4.0), 9: (1, 2.0)}
    assert (prof[1].first_rated, prof[1].last_rated) == (dt.date(2004, 1, 5), dt.date(2005, 2, 1))
    assert prof[9].title is None and 4 not in prof
    users = ops.user_profile(valid)
    assert {(r.user_id, r.n_ratings, r.avg_rating) for r in users.collect()} == {(10, 2, 4.0), (11, 2, 4.0), (12, 2, 1.5)}
    mq = {r.movie_id: r.quadrant for r in ops.movie_quadrants(ops.movie_profile(valid, titles), 2, 3.5).collect()}
    assert mq == {1: 1, 2: 4, 3: 3, 9: 4}
    uq = {r.user_id: r.quadrant for r in ops.user_quadrants(users, 2, 3.5).collect()}
    assert uq == {10: 1, 11: 1, 12: 2}


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(plans.movie_year_avg(spark, tables_dir))
        prof_one = rows_of(plans.movie_profile(spark, tables_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(plans.movie_year_avg(spark, tables_dir))
        prof_many = rows_of(plans.movie_profile(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)
    assert_same_rows(prof_one, prof_many)
