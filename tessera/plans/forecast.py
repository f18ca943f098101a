"""Forecasts of ratings from how earlier ratings were spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import rating_class
from tessera.operators.knn import majority_vote
from tessera.operators.vector_knn import nearest_rows
from tessera.plans.ratings import VALID_RATINGS_CTE
from tessera.session import write_aside
from tessera.sources.ratings import MAX_STARS, MIN_STARS, load_valid_ratings

STARS = range(MIN_STARS, MAX_STARS + 1)
STAR_SHARES = [f"share_{s}" for s in STARS]


def star_shares(valid: DataFrame, *keys) -> DataFrame:
    """Per key: n_ratings, rating_sum, and the percentage of ratings with each number of stars."""
    counted = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum"),
        *(F.count(F.when(F.col("rating") == s, 1)).alias(name) for s, name in zip(STARS, STAR_SHARES)))
    return counted.withColumns({name: 100.0 * F.col(name) / F.col("n_ratings") for name in STAR_SHARES})


def movie_year_cases(valid: DataFrame) -> DataFrame:
    """Each movie and rating year with its star shares and the class of the next year's mean, null when
    the movie has no ratings then."""
    years = star_shares(valid, "movie_id", F.year("rated_on").alias("rating_year"))
    after = Window.partitionBy("movie_id").orderBy("rating_year")
    mean = F.col("rating_sum").cast("double") / F.col("n_ratings")
    follows = F.lead("rating_year").over(after) == F.col("rating_year") + 1
    return years.select("movie_id", "rating_year", *STAR_SHARES, F.when(follows, rating_class(F.lead(mean).over(after))).alias("label"))


def next_year_rating_class(spark: SparkSession, tables_dir: str, target: int = 2005, k: int = 5,
                           features: Sequence[str] = tuple(STAR_SHARES)) -> DataFrame:
    """Forecast each movie's rating class in ``target`` from the k earlier movie-years most alike."""
    cases = write_aside(movie_year_cases(load_valid_ratings(spark, tables_dir)), "movie-years")
    queries = cases.where(F.col("rating_year") == target - 1)
    train = cases.where((F.col("rating_year") < target - 1) & F.col("label").isNotNull()).withColumnRenamed("movie_id", "other_id")
    near = nearest_rows(train, queries, "movie_id", features, k, ["other_id", "rating_year"])
    votes = majority_vote(near, ["movie_id"])
    return queries.select("movie_id", F.col("label").alias("actual")).join(votes, "movie_id", "left").select(
        "movie_id", F.col("label").alias("predicted"), F.coalesce("votes", F.lit(0)).cast("long").alias("votes"), "actual")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): every query against every training case.

_CLASS = "CASE WHEN {m} < 2.2 THEN 'Bad' WHEN {m} < 3.2 THEN 'Average' WHEN {m} IS NOT NULL THEN 'Good' END"
_SHARES = ", ".join(f"100.0::DOUBLE * count(*) FILTER (rating = {s}) / count(*) AS f{s}" for s in STARS)
_SQUARES = " + ".join(f"(q.f{s} - t.f{s}) * (q.f{s} - t.f{s})" for s in STARS)

NEXT_YEAR_RATING_CLASS_SQL = f"""
WITH {VALID_RATINGS_CTE},
y AS (SELECT movie_id, CAST(year(rated_on) AS INTEGER) AS yr, avg(rating) AS m, {_SHARES} FROM valid GROUP BY ALL),
cases AS (SELECT y.*, {_CLASS.format(m='n.m')} AS label FROM y LEFT JOIN y n ON n.movie_id = y.movie_id AND n.yr = y.yr + 1),
near AS (SELECT q.movie_id, t.label, row_number() OVER (
           PARTITION BY q.movie_id ORDER BY round(sqrt({_SQUARES}), 6), t.movie_id, t.yr) AS place
         FROM cases q JOIN cases t ON q.yr = 2004 AND t.yr < 2004 AND t.label IS NOT NULL),
votes AS (SELECT movie_id, label, count(*) AS n FROM near WHERE place <= 5 GROUP BY ALL),
won AS (SELECT movie_id, label, n FROM votes QUALIFY row_number() OVER (
          PARTITION BY movie_id ORDER BY n DESC, CASE label WHEN 'Good' THEN 0 WHEN 'Average' THEN 1 ELSE 2 END) = 1)
SELECT c.movie_id, won.label AS predicted, coalesce(won.n, 0) AS votes, c.label AS actual
FROM cases c LEFT JOIN won ON won.movie_id = c.movie_id WHERE c.yr = 2004"""
