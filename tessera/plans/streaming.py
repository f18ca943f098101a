"""Streaming jobs run over a tables folder as their source.

Each function streams the table's files from ``tables_dir`` until it has caught up, keeps
its checkpoints and outputs in a fresh folder under the shared checkpoint dir, and returns
the result read back from there. Passing the same output folder to the ``run_*`` functions in
``tessera.streaming.jobs`` again continues where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_dir
from tessera.sources import keyed
from tessera.sources.titles import load_titles
from tessera.streaming import jobs


def stream_movie_year_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_movie_year_avg")
    jobs.run_movie_year_avg(spark, tables_dir, load_titles(spark, tables_dir), out)
    return jobs.read_movie_year_avg(spark, out)


def stream_movie_year_avg_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_movie_year_avg_bounded")
    jobs.run_movie_year_avg_bounded(spark, tables_dir, load_titles(spark, tables_dir), out)
    return jobs.read_movie_year_avg(spark, out)


def stream_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_user_profile")
    jobs.run_user_profile(spark, tables_dir, out)
    return jobs.read_user_profile(spark, out)


def stream_movie_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_movie_profile")
    jobs.run_movie_profile(spark, tables_dir, load_titles(spark, tables_dir), out)
    return jobs.read_movie_profile(spark, out)


def stream_daily_ratings_late_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_daily_ratings_late_cut")
    jobs.run_daily_ratings_late_cut(spark, tables_dir, out)
    return jobs.read_daily_ratings_late_cut(spark, out)


def stream_two_leg_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_two_leg_delay")
    jobs.run_two_leg_delay(spark, tables_dir, out)
    return jobs.read_two_leg_delay(spark, out)


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_word_count")
    jobs.run_word_count(spark, tables_dir, out)
    return jobs.read_word_count(spark, out)


def stream_upsert_title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_upsert_title_changes")
    table = keyed.KeyedTable(spark, f"{out}/table")
    keyed.load_titles(table, load_titles(spark, tables_dir))
    jobs.run_upsert_title_changes(spark, tables_dir, table, f"{out}/checkpoints/main")
    return table.read()


DAILY_RATINGS_LATE_CUT_SQL = """
WITH firsts AS (
  SELECT movie_id, user_id, rating, rated_on, min(arrived_at) AS first_arrived_at FROM movie_ratings
  WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5
  GROUP BY ALL)
SELECT rated_on,
       count(*) FILTER (WHERE first_arrived_at <= CAST(rated_on AS TIMESTAMPTZ) + INTERVAL 30 DAY) AS n_on_time,
       count(*) FILTER (WHERE first_arrived_at > CAST(rated_on AS TIMESTAMPTZ) + INTERVAL 30 DAY) AS n_late
FROM firsts GROUP BY rated_on"""
