"""Rating jobs: validated ratings, yearly means, profiles, quadrants and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import ratings as ops
from tessera.session import fresh_dir, write_aside
from tessera.sources.ratings import clean_ratings as _clean
from tessera.sources.ratings import load_valid_ratings
from tessera.sources.ratings import rating_rejects as _rejects
from tessera.sources.ratings import valid_rows
from tessera.sources.tables import read_table
from tessera.sources.titles import load_titles, rejected_title_lines
from tessera.sources.titles import parse_title_lines as _parse_titles
from tessera.sources.tsv import scan_tsv, sink_tsv


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings with redelivered copies merged, keeping the first arrival."""
    return _clean(read_table(spark, tables_dir, "movie_ratings"))


def rating_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating rows refused or merged, counted by reason."""
    return _rejects(read_table(spark, tables_dir, "movie_ratings"))


def parse_title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed title row per movie from the raw title file."""
    return _parse_titles(read_table(spark, tables_dir, "title_lines"))


def title_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of the title file, as read, and how often each occurs; they are written as
    a table, which is returned."""
    rejected = rejected_title_lines(read_table(spark, tables_dir, "title_lines"))
    return write_aside(rejected.groupBy("line").count().withColumnRenamed("count", "n_lines"), "title-line-quarantine")


def rating_histogram_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many valid ratings of one to five stars each movie has."""
    stars = [F.count_if(F.col("rating") == k).alias(f"stars_{k}") for k in range(1, 6)]
    return load_valid_ratings(spark, tables_dir).groupBy("movie_id").agg(*stars)


def movie_year_avg(spark: SparkSession, tables_dir: str, strategy: str = "auto") -> DataFrame:
    """Mean rating per titled movie and rating year (the flagship job)."""
    return ops.movie_year_avg(load_valid_ratings(spark, tables_dir), load_titles(spark, tables_dir), strategy)


def movie_year_avg_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_year_avg(spark, tables_dir, "shuffle")


def movie_year_avg_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_year_avg(spark, tables_dir, "broadcast")


def title_year_avg(spark: SparkSession, tables_dir: str, strategy: str = "auto") -> DataFrame:
    """Mean rating per exact title and rating year, pooling movies that share a title."""
    return ops.title_year_avg(load_valid_ratings(spark, tables_dir), load_titles(spark, tables_dir), strategy)


def rated_titles_join(spark: SparkSession, tables_dir: str, strategy: str = "salted") -> DataFrame:
    """Every valid rating of a titled movie with release year and title. The ratings of very popular
    movies are spread over several tasks."""
    valid = write_aside(load_valid_ratings(spark, tables_dir), "valid-ratings")
    return ops.rated_titles(valid, load_titles(spark, tables_dir), strategy)


def movie_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: first/last day, release year, count, mean and title."""
    return ops.movie_profile(load_valid_ratings(spark, tables_dir), load_titles(spark, tables_dir))


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: number of valid ratings and mean rating."""
    return ops.user_profile(load_valid_ratings(spark, tables_dir))


def movie_quadrants(spark: SparkSession, tables_dir: str, min_count: int = 6000, min_avg: float = 3.5) -> DataFrame:
    """Popularity/quality quadrant of every rated movie."""
    return ops.movie_quadrants(movie_profile(spark, tables_dir), min_count, min_avg)


def user_quadrants(spark: SparkSession, tables_dir: str, min_count: int = 1130, min_avg: float = 3.5) -> DataFrame:
    """Activity/generosity quadrant of every rating user."""
    return ops.user_quadrants(user_profile(spark, tables_dir), min_count, min_avg)


def quadrant_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies and users per quadrant, eight rows."""
    return ops.quadrant_sizes(movie_quadrants(spark, tables_dir), user_quadrants(spark, tables_dir))


def quadrant_cross_tab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean per (user quadrant, movie quadrant)."""
    valid = write_aside(load_valid_ratings(spark, tables_dir), "valid-ratings")
    titles = load_titles(spark, tables_dir)
    movie_quads = ops.movie_quadrants(ops.movie_profile(valid, titles))
    user_quads = ops.user_quadrants(ops.user_profile(valid))
    return ops.quadrant_cross_tab(valid, movie_quads, user_quads, "salted")


def untitled_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report: rated movies without a title line."""
    return ops.untitled_rated_movies(load_valid_ratings(spark, tables_dir), load_titles(spark, tables_dir))


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles borne by more than one movie id."""
    return ops.shared_titles(load_titles(spark, tables_dir))


def user_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the sorted distinct movies rated."""
    return ops.user_rated_movies(valid_rows(read_table(spark, tables_dir, "movie_ratings")))


def movie_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each movie's yearly mean from its previous rated year."""
    return ops.movie_year_over_year(movie_year_avg(spark, tables_dir))


def top_movies_per_year(spark: SparkSession, tables_dir: str, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """Per rating year, the k best-rated titled movies with enough ratings."""
    return ops.top_movies_per_year(load_valid_ratings(spark, tables_dir), load_titles(spark, tables_dir), k, min_ratings)


def yearly_avg_rating_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie-year means labelled Bad/Average/Good: the classifier's training set."""
    return ops.yearly_avg_rating_class(movie_year_avg(spark, tables_dir))


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct raters per movie."""
    return ops.approx_distinct_raters(valid_rows(read_table(spark, tables_dir, "movie_ratings")))


USER_COUNT_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_user_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of ratings per user, for choosing quadrant thresholds."""
    return ops.approx_quantiles(user_profile(spark, tables_dir), "n_ratings", USER_COUNT_PROBABILITIES, value_type="long")


YEARLY_AVG_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("rating_year", T.IntegerType()),
    T.StructField("avg_rating", T.DoubleType()),
])


def export_yearly_avgs(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the yearly means as TSV to ``out_dir/tsv`` (refused rows as Parquet to
    ``out_dir/refused``) and return the files read back by position."""
    refused = sink_tsv(movie_year_avg(spark, tables_dir), f"{out_dir}/tsv")
    refused.write.mode("errorifexists").parquet(f"{out_dir}/refused")
    return scan_tsv(spark, f"{out_dir}/tsv", YEARLY_AVG_SCHEMA)


def tsv_export_yearly_avgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the yearly means through TSV in a fresh folder under the shared dir."""
    return export_yearly_avgs(spark, tables_dir, fresh_dir(spark, "tsv_export_yearly_avgs"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views by name.

VALID_RATINGS_CTE = """
valid AS (
  SELECT movie_id, user_id, rating, rated_on, min(arrived_at) AS first_arrived_at
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rated_on IS NOT NULL
    AND rating BETWEEN 1 AND 5
  GROUP BY movie_id, user_id, rating, rated_on
)"""

TITLES_CTE = """
titles AS (
  SELECT DISTINCT
    CAST(regexp_extract(line, '^([^,]*),', 1) AS BIGINT) AS movie_id,
    CASE WHEN regexp_full_match(regexp_extract(line, '^[^,]*,([^,]*),', 1), '[0-9]+')
         THEN TRY_CAST(regexp_extract(line, '^[^,]*,([^,]*),', 1) AS INTEGER) END AS release_year,
    regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1) AS title
  FROM title_lines
  WHERE regexp_matches(line, '(?s)^[0-9]+,[^,]*,')
)"""

CLEAN_RATINGS_SQL = f"WITH {VALID_RATINGS_CTE} SELECT * FROM valid"

RATING_REJECTS_SQL = """
WITH tagged AS (
  SELECT *, CASE WHEN movie_id IS NULL THEN 'null_movie' WHEN user_id IS NULL THEN 'null_user'
    WHEN rated_on IS NULL THEN 'null_date' WHEN rating IS NULL THEN 'null_rating'
    WHEN rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END AS reason
  FROM movie_ratings),
counted AS (
  SELECT reason, count(*) AS n_rows FROM tagged WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL
  SELECT 'redelivery', count(*) - count(DISTINCT (movie_id, user_id, rating, rated_on))
  FROM tagged WHERE reason IS NULL)
SELECT reason, n_rows FROM counted WHERE n_rows > 0"""

PARSE_TITLE_LINES_SQL = f"WITH {TITLES_CTE} SELECT * FROM titles"

MOVIE_YEAR_AVG_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TITLES_CTE}
SELECT v.movie_id, t.title, CAST(year(v.rated_on) AS INTEGER) AS rating_year,
       avg(v.rating) AS avg_rating
FROM valid v JOIN titles t ON v.movie_id = t.movie_id
GROUP BY v.movie_id, t.title, year(v.rated_on)"""

TITLE_YEAR_AVG_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TITLES_CTE}
SELECT t.title, CAST(year(v.rated_on) AS INTEGER) AS rating_year,
       avg(v.rating) AS avg_rating, count(*) AS n_ratings
FROM valid v JOIN titles t ON v.movie_id = t.movie_id
GROUP BY t.title, year(v.rated_on)"""

RATED_TITLES_JOIN_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TITLES_CTE}
SELECT v.movie_id, v.user_id, v.rating, v.rated_on, t.release_year, t.title
FROM valid v JOIN titles t ON v.movie_id = t.movie_id"""

MOVIE_PROFILE_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TITLES_CTE},
stats AS (SELECT movie_id, min(rated_on) AS first_rated, max(rated_on) AS last_rated,
                 count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id)
SELECT s.movie_id, s.first_rated, s.last_rated, t.release_year, s.n_ratings, s.avg_rating, t.title
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id"""

USER_PROFILE_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY user_id"""

_QUAD = """CAST(CASE WHEN n_ratings >= {c} AND avg_rating >= {a} THEN 1
  WHEN n_ratings >= {c} THEN 2 WHEN avg_rating >= {a} THEN 3 ELSE 4 END AS INTEGER)"""

MOVIE_QUADRANTS_SQL = f"""
WITH profile AS ({MOVIE_PROFILE_SQL})
SELECT movie_id, title, n_ratings, avg_rating, {_QUAD.format(c=6000, a=3.5)} AS quadrant
FROM profile"""

USER_QUADRANTS_SQL = f"""
WITH profile AS ({USER_PROFILE_SQL})
SELECT user_id, n_ratings, avg_rating, {_QUAD.format(c=1130, a=3.5)} AS quadrant
FROM profile"""

QUADRANT_SIZES_SQL = f"""
WITH mq AS ({MOVIE_QUADRANTS_SQL}), uq AS ({USER_QUADRANTS_SQL}),
grid AS (SELECT e AS entity, CAST(q AS INTEGER) AS quadrant
         FROM (VALUES ('movie'), ('user')) g(e), range(1, 5) r(q)),
counts AS (SELECT 'movie' AS entity, quadrant, count(*) AS n FROM mq GROUP BY quadrant
           UNION ALL SELECT 'user', quadrant, count(*) FROM uq GROUP BY quadrant)
SELECT g.entity, g.quadrant, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON g.entity = c.entity AND g.quadrant = c.quadrant"""

QUADRANT_CROSS_TAB_SQL = f"""
WITH {VALID_RATINGS_CTE}, mq AS ({MOVIE_QUADRANTS_SQL}), uq AS ({USER_QUADRANTS_SQL})
SELECT uq.quadrant AS user_quadrant, mq.quadrant AS movie_quadrant,
       count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM valid v JOIN mq ON v.movie_id = mq.movie_id JOIN uq ON v.user_id = uq.user_id
GROUP BY uq.quadrant, mq.quadrant"""

UNTITLED_RATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TITLES_CTE}
SELECT movie_id, count(*) AS n_ratings, min(rated_on) AS first_rated, max(rated_on) AS last_rated
FROM valid WHERE movie_id NOT IN (SELECT movie_id FROM titles) GROUP BY movie_id"""

SHARED_TITLES_SQL = f"""
WITH {TITLES_CTE}
SELECT title, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM titles GROUP BY title HAVING count(*) >= 2"""

USER_RATED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(DISTINCT movie_id) AS n_movies, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM valid GROUP BY user_id"""

MOVIE_YEAR_OVER_YEAR_SQL = f"""
WITH y AS ({MOVIE_YEAR_AVG_SQL}),
l AS (SELECT movie_id, rating_year, avg_rating,
             lag(rating_year) OVER (PARTITION BY movie_id ORDER BY rating_year) AS prev_year,
             lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY rating_year) AS prev_avg
      FROM y)
SELECT movie_id, rating_year, prev_year, prev_avg, avg_rating, avg_rating - prev_avg AS delta
FROM l WHERE prev_year IS NOT NULL"""

TOP_MOVIES_PER_YEAR_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TITLES_CTE},
s AS (SELECT v.movie_id, t.title, CAST(year(v.rated_on) AS INTEGER) AS rating_year,
             avg(v.rating) AS avg_rating, count(*) AS n_ratings
      FROM valid v JOIN titles t ON v.movie_id = t.movie_id
      GROUP BY v.movie_id, t.title, year(v.rated_on) HAVING count(*) >= 50),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY rating_year
        ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank FROM s)
SELECT rating_year, rank, movie_id, title, avg_rating, n_ratings FROM r WHERE rank <= 10"""

YEARLY_AVG_RATING_CLASS_SQL = f"""
WITH y AS ({MOVIE_YEAR_AVG_SQL})
SELECT movie_id, rating_year, title, avg_rating,
       CAST(length(title) + length(regexp_replace(title, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')) AS INTEGER)
         AS title_length,
       CASE WHEN avg_rating < 2.2 THEN 'Bad' WHEN avg_rating < 3.2 THEN 'Average' ELSE 'Good' END AS label
FROM y"""


RATING_FILE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_on", T.DateType()),
])


def movie_year_avg_from_files(spark: SparkSession, ratings_paths, titles_paths, encoding: str = "UTF-8",
                              strategy: str = "auto") -> DataFrame:
    """Yearly means from a headerless ratings CSV (movie, user, stars, day) and a raw title
    file. Files carry no arrival time, so merged copies keep a null first arrival."""
    from pyspark.sql import functions as F

    from tessera.sources.files import scan_csv, scan_title_file

    raw = scan_csv(spark, ratings_paths, RATING_FILE_SCHEMA).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    titles = _parse_titles(scan_title_file(spark, titles_paths, encoding))
    return ops.movie_year_avg(_clean(raw), titles, strategy)
