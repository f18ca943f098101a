"""Rating aggregates: yearly means, profiles, quadrants and reports.

Every aggregate is computed before its join with titles or profiles. Partial aggregation in
each task collapses even the most-rated movie or most active user to a handful of rows before
the shuffle, and the join then sees aggregated rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import quadrant, rating_class, utf16_length
from tessera.operators.joins import lookup_join
from tessera.operators.ranking import top_k_per_key

MOVIE_QUADRANT_DEFAULTS = (6000, 3.5)
USER_QUADRANT_DEFAULTS = (1130, 3.5)


def _mean(sum_col: str, n_col: str):
    return (F.col(sum_col).cast("double") / F.col(n_col)).alias("avg_rating")


def yearly_sums(valid: DataFrame) -> DataFrame:
    """(movie_id, rating_year) -> n_ratings, rating_sum."""
    return valid.groupBy("movie_id", F.year("rated_on").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def movie_year_avg(valid: DataFrame, titles: DataFrame, strategy: str = "auto") -> DataFrame:
    """Mean rating per titled movie and calendar year of rating, labelled with its title.

    Movies that share a title stay separate rows; untitled movies are left out."""
    joined = lookup_join(yearly_sums(valid), titles.select("movie_id", "title"), "movie_id", "inner", strategy)
    return joined.select("movie_id", "title", "rating_year", _mean("rating_sum", "n_ratings"))


def title_year_avg(valid: DataFrame, titles: DataFrame, strategy: str = "auto") -> DataFrame:
    """Mean rating per exact title and rating year, pooling every movie with that title
    (weighted by rating count, not a mean of per-movie means)."""
    joined = lookup_join(yearly_sums(valid), titles.select("movie_id", "title"), "movie_id", "inner", strategy)
    pooled = joined.groupBy("title", "rating_year").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias("rating_sum")
    )
    return pooled.select("title", "rating_year", _mean("rating_sum", "n_ratings"), "n_ratings")


def rated_titles(valid: DataFrame, titles: DataFrame, strategy: str = "auto") -> DataFrame:
    """Every valid rating of a titled movie with its release year and title."""
    joined = lookup_join(
        valid.select("movie_id", "user_id", "rating", "rated_on"),
        titles.select("movie_id", "release_year", "title"),
        "movie_id",
        "inner",
        strategy,
    )
    return joined.select("movie_id", "user_id", "rating", "rated_on", "release_year", "title")


def movie_stats(valid: DataFrame) -> DataFrame:
    return valid.groupBy("movie_id").agg(
        F.min("rated_on").alias("first_rated"),
        F.max("rated_on").alias("last_rated"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )


def movie_profile(valid: DataFrame, titles: DataFrame, strategy: str = "auto") -> DataFrame:
    """Per rated movie: first and last rating day, release year, count, mean and title
    (release year and title null for an untitled movie)."""
    joined = lookup_join(movie_stats(valid), titles.select("movie_id", "release_year", "title"), "movie_id", "left", strategy)
    return joined.select(
        "movie_id", "first_rated", "last_rated", "release_year", "n_ratings",
        _mean("rating_sum", "n_ratings"), "title",
    )


def user_profile(valid: DataFrame) -> DataFrame:
    """Per user: number of valid ratings and their mean."""
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")
    ).select("user_id", "n_ratings", _mean("rating_sum", "n_ratings"))


def movie_quadrants(profile: DataFrame, min_count: int = MOVIE_QUADRANT_DEFAULTS[0], min_avg: float = MOVIE_QUADRANT_DEFAULTS[1]) -> DataFrame:
    return profile.select(
        "movie_id", "title", "n_ratings", "avg_rating",
        quadrant("n_ratings", "avg_rating", min_count, min_avg).alias("quadrant"),
    )


def user_quadrants(profile: DataFrame, min_count: int = USER_QUADRANT_DEFAULTS[0], min_avg: float = USER_QUADRANT_DEFAULTS[1]) -> DataFrame:
    return profile.select(
        "user_id", "n_ratings", "avg_rating",
        quadrant("n_ratings", "avg_rating", min_count, min_avg).alias("quadrant"),
    )


def quadrant_sizes(movie_quads: DataFrame, user_quads: DataFrame) -> DataFrame:
    """Eight rows: movies and users per quadrant 1..4, zero when a quadrant is empty."""
    counts = (
        movie_quads.select(F.lit("movie").alias("entity"), "quadrant")
        .unionByName(user_quads.select(F.lit("user").alias("entity"), "quadrant"))
        .groupBy("entity", "quadrant")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = movie_quads.sparkSession
    grid = spark.createDataFrame(
        [(e, q) for e in ("movie", "user") for q in (1, 2, 3, 4)], "entity string, quadrant int"
    )
    return grid.join(counts, ["entity", "quadrant"], "left").select(
        "entity", "quadrant", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def quadrant_cross_tab(valid: DataFrame, movie_quads: DataFrame, user_quads: DataFrame, strategy: str = "auto") -> DataFrame:
    """Rating count and mean per (user quadrant, movie quadrant).

    Ratings first meet the movie quadrants, then collapse to (user, movie quadrant) sums, so
    the user-side join handles at most four rows per user instead of every rating."""
    with_mq = lookup_join(
        valid.select("movie_id", "user_id", "rating"),
        movie_quads.select("movie_id", F.col("quadrant").alias("movie_quadrant")),
        "movie_id", "inner", strategy,
    )
    per_user = with_mq.groupBy("user_id", "movie_quadrant").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    with_uq = lookup_join(
        per_user, user_quads.select("user_id", F.col("quadrant").alias("user_quadrant")),
        "user_id", "inner", "auto" if strategy == "salted" else strategy,
    )
    return (
        with_uq.groupBy("user_quadrant", "movie_quadrant")
        .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("rating_sum"))
        .select("user_quadrant", "movie_quadrant", "n_ratings", _mean("rating_sum", "n_ratings"))
    )


def untitled_rated_movies(valid: DataFrame, titles: DataFrame) -> DataFrame:
    """Movies with valid ratings but no title: count and first and last rating day."""
    stats = movie_stats(valid)
    return stats.join(titles.select("movie_id"), "movie_id", "left_anti").select(
        "movie_id", "n_ratings", "first_rated", "last_rated"
    )


def shared_titles(titles: DataFrame) -> DataFrame:
    """Titles borne by two or more movie ids, with the ids in ascending order."""
    return (
        titles.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") >= 2)
    )


def user_rated_movies(valid: DataFrame) -> DataFrame:
    """Per user, the distinct movies rated, ascending, and their number.

    The set is built partially in every task, so a very active user's rows are reduced to
    its distinct movies before the shuffle; a list never exceeds the number of movies.
    Redelivered copies name the same movie, so raw valid rows give the same answer."""
    return valid.groupBy("user_id").agg(
        F.array_sort(F.collect_set("movie_id")).alias("movie_ids")
    ).select("user_id", F.size("movie_ids").cast("long").alias("n_movies"), "movie_ids")


def movie_year_over_year(yearly: DataFrame) -> DataFrame:
    """Change of each movie's yearly mean from its previous rated year.

    The window holds one movie's yearly rows, a handful per movie however many ratings it
    has."""
    w = Window.partitionBy("movie_id").orderBy("rating_year")
    return (
        yearly.select(
            "movie_id", "rating_year", "avg_rating",
            F.lag("rating_year").over(w).alias("prev_year"),
            F.lag("avg_rating").over(w).alias("prev_avg"),
        )
        .where(F.col("prev_year").isNotNull())
        .select(
            "movie_id", "rating_year", "prev_year", "prev_avg", "avg_rating",
            (F.col("avg_rating") - F.col("prev_avg")).alias("delta"),
        )
    )


def top_movies_per_year(valid: DataFrame, titles: DataFrame, k: int = 10, min_ratings: int = 50, strategy: str = "auto") -> DataFrame:
    """Per rating year, the k best-rated titled movies with at least ``min_ratings`` ratings
    that year; ties by count descending, then movie id."""
    sums = yearly_sums(valid).where(F.col("n_ratings") >= min_ratings)
    joined = lookup_join(sums, titles.select("movie_id", "title"), "movie_id", "inner", strategy)
    scored = joined.select("rating_year", "movie_id", "title", _mean("rating_sum", "n_ratings"), "n_ratings")
    ranked = top_k_per_key(
        scored, ["rating_year"],
        [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()], k,
    )
    return ranked.select("rating_year", "rank", "movie_id", "title", "avg_rating", "n_ratings")


def yearly_avg_rating_class(yearly: DataFrame) -> DataFrame:
    """Each movie-year mean with its title length (UTF-16 units) and Bad/Average/Good label."""
    return yearly.select(
        "movie_id", "rating_year", "title", "avg_rating",
        utf16_length("title").alias("title_length"),
        rating_class("avg_rating").alias("label"),
    )


def approx_distinct_raters(valid_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie (relative std. error ``rsd`` at most).

    A movie's sketch grows with its raters up to a fixed size, so a task that meets very many movies
    doesn't hold a full sketch for each. Redelivered copies share their user, so raw valid rows give
    the same answer as merged ratings and the merge shuffle is skipped."""
    digits = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    return valid_rows.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", digits)).cast("long").alias("approx_raters")
    )


def approx_quantiles(df: DataFrame, col: str, probabilities, accuracy: int = 10000, value_type: str = "double") -> DataFrame:
    """One row per probability p: an approximate quantile of ``col`` whose rank error is
    at most 1/accuracy of the row count; null when there are no values."""
    probs = [float(p) for p in probabilities]
    summary = df.agg(F.percentile_approx(col, probs, accuracy).alias("q"))
    rows = F.array(*[
        F.struct(F.lit(p).alias("p"), F.get(F.col("q"), i).cast(value_type).alias("value"))
        for i, p in enumerate(probs)
    ])
    return summary.select(F.inline(rows))
