"""KNN jobs against exhaustive SQL scoring, and the vote rules on invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import knn as ops
from tessera.plans import knn as plans
from tests.conftest import assert_matches_sql, assert_same_rows, data_root, duck_for, rows_of

CASES = [
    ("knn_nearest_neighbours", plans.knn_nearest_neighbours, plans.KNN_NEAREST_NEIGHBOURS_SQL),
    ("knn_rating_class", plans.knn_rating_class, plans.KNN_RATING_CLASS_SQL),
    ("knn_rating_class_map_side", plans.knn_rating_class_map_side, plans.KNN_RATING_CLASS_MAP_SIDE_SQL),
    ("knn_secondary_sort", plans.knn_secondary_sort, plans.KNN_RATING_CLASS_SQL),
    ("knn_accuracy", plans.knn_accuracy, plans.KNN_ACCURACY_SQL),
    ("knn_rating_class_written", plans.knn_rating_class_written, plans.KNN_RATING_CLASS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_exhaustive_sql(spark, name, job, sql, folder):
    d = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, d), duck_for(d), sql)


def _train(spark, rows):
    # Invented training rows: title, year, mean rating.
    df = spark.createDataFrame(rows, "title string, rating_year int, avg_rating double")
    from tessera.functions.scalar import rating_class

    return df.select(
        F.monotonically_increasing_id().alias("movie_id"), "title", "rating_year",
        rating_class("avg_rating").alias("label"), F.length("title").alias("fx"), F.col("rating_year").alias("fy"),
    )


def test_vote_tie_goes_to_good(spark):
    train = _train(spark, [("Aaaa", 2000, 2.2), ("Bbbb", 2001, 3.2), ("Cccc", 2002, 4.0),
                           ("Dddd", 2003, 3.0), ("Eeee", 2004, 1.0), ("Ffff", 2010, 2.5)])
    labels = [r.label for r in train.orderBy("title").collect()]
    assert labels == ["Average", "Good", "Good", "Average", "Bad", "Average"]
    cells = spark.createDataFrame([(4, 2000)], "qx int, qy int")
    nn = ops.nearest_neighbours(train, cells, 5)
    assert sorted(r.title for r in nn.collect()) == ["Aaaa", "Bbbb", "Cccc", "Dddd", "Eeee"]
    vote = ops.majority_vote(nn, ["qx", "qy"]).collect()[0]
    assert (vote.label, vote.votes) == ("Good", 2)


def test_fewer_training_rows_than_k(spark):
    train = _train(spark, [("Aaaa", 2000, 1.0), ("Bb", 2003, 4.0)])
    cells = spark.createDataFrame([(3, 2001)], "qx int, qy int")
    assert ops.nearest_neighbours(train, cells, 5).count() == 2


def test_crowded_cell_keeps_tie_order(spark):
    rows = [(f"T{i:03d}", 2000, 1.0) for i in range(50)] + [("Zzzz", 2000, 4.0)]
    train = _train(spark, rows)
    cells = spark.createDataFrame([(4, 2000)], "qx int, qy int")
    got = [r.title for r in ops.nearest_neighbours(train, cells, 5).orderBy("rank").collect()]
    assert got == ["T000", "T001", "T002", "T003", "T004"]


def test_secondary_sort_equals_grouped_vote(spark):
    d = f"{data_root()}/sf0.01"
    assert_same_rows(rows_of(plans.knn_secondary_sort(spark, d)), rows_of(plans.knn_rating_class(spark, d)))


def test_approx_mostly_agrees(spark):
    d = f"{data_root()}/sf0.01"
    exact = {(r.title, r.year): r.label for r in plans.knn_rating_class(spark, d).collect()}
    approx = {(r.title, r.year): r.label for r in plans.approx_knn_rating_class(spark, d).collect()}
    agree = sum(1 for key, lab in approx.items() if exact.get(key) == lab)
    assert approx and agree / len(approx) >= 0.6


def test_secondary_sort_across_small_batches(spark):
    d = f"{data_root()}/sf0.01"
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        # Tiny Arrow batches make many queries' candidates straddle batch boundaries.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
        got = rows_of(plans.knn_secondary_sort(spark, d))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert_same_rows(got, rows_of(plans.knn_rating_class(spark, d)))
