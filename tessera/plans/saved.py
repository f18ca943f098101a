"""Quadrants from saved profiles: the ratings are read once, and any thresholds can be tried later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import quadrant
from tessera.operators import ratings as ops
from tessera.plans.ratings import MOVIE_PROFILE_SQL, USER_PROFILE_SQL
from tessera.session import fresh_dir, write_aside
from tessera.sources.ratings import load_valid_ratings
from tessera.sources.titles import load_titles

MOVIE_COUNTS, USER_COUNTS, MIN_AVG = (6000, 300), (1130, 200), 3.5


def save_profiles(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Job: write the movie and user profiles as Parquet to ``out_dir/movies`` and ``out_dir/users``."""
    valid = write_aside(load_valid_ratings(spark, tables_dir), "valid-ratings")
    ops.movie_profile(valid, load_titles(spark, tables_dir)).write.parquet(f"{out_dir}/movies")
    ops.user_profile(valid).write.parquet(f"{out_dir}/users")


def quadrants_from_profiles(spark: SparkSession, profiles_dir: str, movie_counts: Sequence[int] = MOVIE_COUNTS,
                            user_counts: Sequence[int] = USER_COUNTS, min_avg: float = MIN_AVG) -> DataFrame:
    """Job: the quadrant of every saved movie and user under each least number of ratings."""
    def placed(entity: str, key: str, title, counts: Sequence[int]) -> DataFrame:
        rows = spark.read.parquet(f"{profiles_dir}/{entity}s").select(
            F.lit(entity).alias("entity"), F.col(key).alias("id"), F.explode(F.array(*(F.lit(int(n)).cast("long") for n in counts))).alias("min_count"),
            title.alias("title"), "n_ratings", "avg_rating")
        return rows.select("entity", "id", "min_count", "title", quadrant("n_ratings", "avg_rating", F.col("min_count"), min_avg).alias("quadrant"))

    return placed("movie", "movie_id", F.col("title"), movie_counts).unionByName(placed("user", "user_id", F.lit(None).cast("string"), user_counts))


def saved_profile_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save both profiles, then place movies and users in quadrants under two thresholds each."""
    path = fresh_dir(spark, "profiles")
    save_profiles(spark, tables_dir, path)
    return quadrants_from_profiles(spark, path)


# Reference SQL (DuckDB dialect).
_QUADRANT = f"CASE WHEN n_ratings >= c THEN CASE WHEN avg_rating >= {MIN_AVG} THEN 1 ELSE 2 END ELSE CASE WHEN avg_rating >= {MIN_AVG} THEN 3 ELSE 4 END END"

SAVED_PROFILE_QUADRANTS_SQL = f"""
SELECT 'movie' AS entity, movie_id AS id, c AS min_count, title, {_QUADRANT} AS quadrant FROM ({MOVIE_PROFILE_SQL}), (SELECT unnest({list(MOVIE_COUNTS)}) AS c)
UNION ALL
SELECT 'user', user_id, c, NULL, {_QUADRANT} FROM ({USER_PROFILE_SQL}), (SELECT unnest({list(USER_COUNTS)}) AS c)"""
