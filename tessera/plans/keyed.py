"""Keyed title table jobs: load, merge the change log, prefix scans and the yearly means
read through the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.plans.ratings import TITLES_CTE, VALID_RATINGS_CTE, YEARLY_AVG_SCHEMA
from tessera.operators.ratings import yearly_sums
from tessera.session import fresh_dir, write_aside
from tessera.sources import keyed
from tessera.sources.ratings import load_valid_ratings
from tessera.sources.tables import read_table
from tessera.sources.titles import load_titles
from tessera.sources.tsv import scan_tsv, sink_tsv


def build_keyed_table(spark: SparkSession, tables_dir: str, path: str, apply_changes: bool = True) -> keyed.KeyedTable:
    """Load the parsed titles into the keyed table at ``path`` and, optionally, merge the
    whole change log as one later batch."""
    table = keyed.KeyedTable(spark, path)
    keyed.load_titles(table, load_titles(spark, tables_dir))
    if apply_changes:
        keyed.upsert_changes(table, read_table(spark, tables_dir, "title_changes"))
    return table


def load_keyed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table's rows after loading the titles into a new table."""
    table = build_keyed_table(spark, tables_dir, fresh_dir(spark, "keyed_titles"), apply_changes=False)
    return table.read().drop("changed_at")


def upsert_keyed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after the change log is merged into the loaded titles."""
    return build_keyed_table(spark, tables_dir, fresh_dir(spark, "keyed_titles")).read()


def keyed_title_prefix_scan(spark: SparkSession, tables_dir: str, prefix: str = "movie1") -> DataFrame:
    """Current keyed rows whose row key starts with ``prefix``."""
    return build_keyed_table(spark, tables_dir, fresh_dir(spark, "keyed_titles")).prefix_scan(prefix)


def movie_year_avg_from_table(spark: SparkSession, tables_dir: str, table: keyed.KeyedTable, strategy: str = "auto") -> DataFrame:
    """Yearly means per movie with the titles scanned from ``table`` by the key prefix."""
    titles = table.prefix_scan(keyed.KEY_PREFIX).select("movie_id", "title")
    joined = lookup_join(yearly_sums(load_valid_ratings(spark, tables_dir)), titles, "movie_id", "inner", strategy)
    return joined.select(
        "movie_id", "title", "rating_year",
        (F.col("rating_sum").cast("double") / F.col("n_ratings")).alias("avg_rating"),
    )


def movie_year_avg_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means with the current titles of the keyed table (change log applied)."""
    table = build_keyed_table(spark, tables_dir, fresh_dir(spark, "keyed_titles"))
    return movie_year_avg_from_table(spark, tables_dir, table)


def load_titles_job(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    """Job: load the title file into the keyed table at ``table_path``, which is made if it isn't there."""
    keyed.load_titles(keyed.KeyedTable(spark, table_path), load_titles(spark, tables_dir))


def apply_changes_job(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    """Job: apply the change log to the keyed table at ``table_path``."""
    keyed.upsert_changes(keyed.KeyedTable(spark, table_path), read_table(spark, tables_dir, "title_changes"))


def yearly_means_job(spark: SparkSession, tables_dir: str, table_path: str, out_dir: str) -> None:
    """Job: write yearly means with the titles that the keyed table has now, as tab-separated text to
    ``out_dir/tsv``, and the rows that text cannot hold to ``out_dir/refused``. The table is only read."""
    means = write_aside(movie_year_avg_from_table(spark, tables_dir, keyed.KeyedTable(spark, table_path)), "yearly-means")
    sink_tsv(means, f"{out_dir}/tsv").write.parquet(f"{out_dir}/refused")


def read_yearly_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``yearly_means_job`` has written, whole."""
    return scan_tsv(spark, f"{out_dir}/tsv", YEARLY_AVG_SCHEMA).unionByName(spark.read.schema(YEARLY_AVG_SCHEMA).parquet(f"{out_dir}/refused"))


def keyed_table_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means from one lasting table before and after the change log, with both titles."""
    table, before, after = (fresh_dir(spark, name) for name in ("titles", "means-before", "means-after"))
    load_titles_job(spark, tables_dir, table)
    yearly_means_job(spark, tables_dir, table, before)
    apply_changes_job(spark, tables_dir, table)
    yearly_means_job(spark, tables_dir, table, after)
    old = read_yearly_means(spark, before).select("movie_id", "rating_year", F.col("title").alias("title_before"))
    return read_yearly_means(spark, after).join(old, ["movie_id", "rating_year"], "left").select(
        "movie_id", "rating_year", "title_before", F.col("title").alias("title_after"), "avg_rating")


def title_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title that each movie has had, and from when to when; the current one has no end."""
    return keyed.title_versions(load_titles(spark, tables_dir), read_table(spark, tables_dir, "title_changes"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).



LATEST_CTE = """
latest AS (SELECT movie_id, arg_max(release_year, changed_at) AS release_year,
                  arg_max(title, changed_at) AS title, max(changed_at) AS changed_at
           FROM title_changes GROUP BY movie_id),
upserted AS (
  SELECT 'movie' || CAST(coalesce(l.movie_id, t.movie_id) AS VARCHAR) AS row_key,
         coalesce(l.movie_id, t.movie_id) AS movie_id,
         CASE WHEN l.movie_id IS NOT NULL THEN l.release_year ELSE t.release_year END AS release_year,
         CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE t.title END AS title,
         l.changed_at
  FROM titles t FULL OUTER JOIN latest l ON t.movie_id = l.movie_id)"""

LOAD_KEYED_TITLES_SQL = f"""
WITH {TITLES_CTE}
SELECT 'movie' || CAST(movie_id AS VARCHAR) AS row_key, movie_id, release_year, title FROM titles"""

UPSERT_KEYED_TITLES_SQL = f"WITH {TITLES_CTE}, {LATEST_CTE} SELECT * FROM upserted"

KEYED_TITLE_PREFIX_SCAN_SQL = f"WITH {TITLES_CTE}, {LATEST_CTE} SELECT * FROM upserted WHERE starts_with(row_key, 'movie1')"

MOVIE_YEAR_AVG_KEYED_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TITLES_CTE}, {LATEST_CTE}
SELECT v.movie_id, u.title, CAST(year(v.rated_on) AS INTEGER) AS rating_year, avg(v.rating) AS avg_rating
FROM valid v JOIN upserted u ON v.movie_id = u.movie_id
GROUP BY v.movie_id, u.title, year(v.rated_on)"""

KEYED_TABLE_LIFECYCLE_SQL = f"""
WITH {VALID_RATINGS_CTE}, {TITLES_CTE}, {LATEST_CTE}
SELECT v.movie_id, CAST(year(v.rated_on) AS INTEGER) AS rating_year, t.title AS title_before, u.title AS title_after, avg(v.rating) AS avg_rating
FROM valid v JOIN upserted u ON v.movie_id = u.movie_id LEFT JOIN titles t ON t.movie_id = v.movie_id
GROUP BY ALL"""

TITLE_CHANGE_HISTORY_SQL = f"""
WITH {TITLES_CTE},
v AS (SELECT movie_id, release_year, title, NULL AS valid_from FROM titles
      UNION ALL SELECT DISTINCT movie_id, release_year, title, changed_at FROM title_changes)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS version, release_year, title, valid_from, lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)"""
