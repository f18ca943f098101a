"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import flights, knn, ratings, words


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    flights.two_leg_avg_delay, flights.hub_connection_delays, flights.two_leg_delay_by_route,
    flights.two_leg_connections, flights.missed_connections_by_hub, knn.knn_nearest_neighbours, knn.knn_rating_class,
    knn.knn_rating_class_map_side, knn.approx_knn_rating_class,
], ids=lambda f: f.__name__)
def test_no_pairwise_product(spark, tables_dir, job):
    text = plan_text(job(spark, tables_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [ratings.top_movies_per_year, words.top_words_per_initial], ids=lambda f: f.__name__)
def test_top_k_limits_before_shuffle(spark, tables_dir, job):
    assert "WindowGroupLimit" in plan_text(job(spark, tables_dir))


def test_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan_text(ratings.user_profile(spark, tables_dir))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("arrived_at" not in line for line in read)


def test_leg_filter_reaches_below_line_merge(spark, tables_dir):
    text = plan_text(flights.flight_legs(spark, tables_dir))
    first_agg = text.index("HashAggregate")
    # In formatted output the operator tree is listed top-down; the filter on the origin airport
    # must sit under the first aggregate, i.e. be applied before the merge shuffle.
    tree = text[: text.index("\n\n")]
    assert tree.rfind("Filter") > tree.find("HashAggregate") >= 0 and first_agg >= 0


def test_broadcast_strategy_broadcasts_titles(spark, tables_dir):
    text = plan_text(ratings.movie_year_avg_broadcast(spark, tables_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    text = plan_text(ratings.movie_year_avg_shuffle(spark, tables_dir))
    assert "SortMergeJoin" in text


@pytest.mark.parametrize("job", [knn.knn_nearest_neighbours, knn.knn_rating_class, knn.approx_knn_rating_class], ids=lambda f: f.__name__)
def test_neighbour_search_starts_from_stored_cells(spark, tables_dir, job):
    """The ratings are read once, where the cells are written; the search itself reads only those."""
    text = plan_text(job(spark, tables_dir))
    assert "movie_ratings" not in text and "knn-cells" in text


def test_hot_movies_are_split(spark, tables_dir, monkeypatch):
    """The most-rated movie's rows go to many partitions, and the joined rows stay the same."""
    from pyspark.sql import functions as F

    from tessera.operators import joins

    for job in (ratings.rated_titles_join, ratings.quadrant_cross_tab):
        assert "_salt" in plan_text(job(spark, tables_dir))
    monkeypatch.setattr(joins, "HOT_SHARE", 0.02)
    big = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 100).otherwise(1).alias("movie_id"), "id")
    small = spark.range(90).select(F.col("id").alias("movie_id"), F.concat(F.lit("t"), "id").alias("title"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small partitions are joined again
    try:
        joined = joins.salted_join(big, small, "movie_id", "left")
        parts = joined.where("movie_id = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts >= 4
    assert sorted(map(str, joined.collect())) == sorted(map(str, big.join(small, "movie_id", "left").collect()))
