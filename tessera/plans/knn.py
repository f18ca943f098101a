"""Rating classification of query movies by their nearest labelled movie-years.

Training rows are the yearly means with their Bad/Average/Good label; features are the
title's length in UTF-16 units and the rating year. A query's features are its title's
length and its year; its own rating is never used for the prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import rating_class, utf16_length
from tessera.operators import knn as ops
from tessera.operators.ranking import top_k_per_key
from tessera.plans.ratings import MOVIE_YEAR_AVG_SQL, yearly_avg_rating_class
from tessera.session import fresh_dir, write_aside
from tessera.sources.tables import read_table
from tessera.sources.tsv import sink_tsv

K = 5
TIE = ("title", "rating_year", "movie_id")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_avg_rating_class(spark, tables_dir).select(
        "movie_id", "rating_year", "title", "label",
        F.col("title_length").alias("fx"), F.col("rating_year").alias("fy"),
    )


def query_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries with a title and a year, with their feature cell (qx, qy)."""
    q = read_table(spark, tables_dir, "knn_queries")
    return q.where(F.col("title").isNotNull() & F.col("year").isNotNull()).select(
        "query_id", "title", "year", "rating",
        utf16_length("title").alias("qx"), F.col("year").alias("qy"),
    )


def _cell_neighbours(spark, tables_dir, k):
    queries = query_rows(spark, tables_dir)
    cells = queries.select("qx", "qy").distinct()
    return queries, ops.nearest_neighbours(training_rows(spark, tables_dir), cells, k, tie=TIE)


def knn_nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Per query, its k nearest training movie-years with distance and label."""
    queries, nn = _cell_neighbours(spark, tables_dir, k)
    return queries.select("query_id", "qx", "qy").join(nn, ["qx", "qy"]).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "movie_id", "rating_year", "title", "distance", "label"
    )


def _cell_votes(spark, tables_dir, k):
    queries, nn = _cell_neighbours(spark, tables_dir, k)
    return queries, ops.majority_vote(nn, ["qx", "qy"])


def knn_rating_class(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Label and votes per distinct query (title, year)."""
    queries, votes = _cell_votes(spark, tables_dir, k)
    distinct_q = queries.select("title", "year", "qx", "qy").distinct()
    return distinct_q.join(votes, ["qx", "qy"]).select("title", "year", "label", "votes")


def knn_rating_class_map_side(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Label and votes for every query row."""
    queries, votes = _cell_votes(spark, tables_dir, k)
    return queries.select("query_id", "qx", "qy").join(votes, ["qx", "qy"]).select("query_id", "label", "votes")


def knn_secondary_sort(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """The classification with each query's candidates delivered together in neighbour
    order; only the first k of them vote."""
    queries = query_rows(spark, tables_dir)
    cells = queries.select("qx", "qy").distinct()
    cand = ops.candidate_rows(training_rows(spark, tables_dir), cells, k, tie=TIE)
    dx = (F.col("fx") - F.col("qx")).cast("double")
    dy = (F.col("fy") - F.col("qy")).cast("double")
    scored = cand.withColumn("distance", F.sqrt(dx * dx + dy * dy))
    votes = ops.vote_first_k_sorted(scored, ["qx", "qy"], ["distance", *TIE], k)
    distinct_q = queries.select("title", "year", "qx", "qy").distinct()
    return distinct_q.join(votes, ["qx", "qy"]).select("title", "year", "label", "votes")


def knn_accuracy(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Share of queries whose vote matches the class of their own known rating, per class."""
    queries, votes = _cell_votes(spark, tables_dir, k)
    judged = queries.where(F.col("rating").isNotNull()).join(votes, ["qx", "qy"]).select(
        rating_class("rating").alias("true_label"), (F.col("label") == rating_class("rating")).alias("hit")
    )
    return judged.groupBy("true_label").agg(
        F.count(F.lit(1)).alias("n_queries"), F.sum(F.col("hit").cast("long")).alias("n_correct")
    ).select("true_label", "n_queries", "n_correct", (F.col("n_correct") / F.col("n_queries")).alias("accuracy"))


def approx_knn_rating_class(spark: SparkSession, tables_dir: str, k: int = K, width: int = 4) -> DataFrame:
    """Approximate classification: neighbours are searched only in the query's grid square
    and the eight around it (squares ``width`` title-length units by ``width`` years), by
    equi-joins on the square. Exact whenever the k nearest lie that close; a query with
    no training row nearby is searched for everywhere."""
    train = training_rows(spark, tables_dir)
    queries = query_rows(spark, tables_dir)
    cells = queries.select("qx", "qy").distinct()

    def sq(c):
        return F.floor(F.col(c) / F.lit(width)).cast("long")

    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probes = cells.select("qx", "qy", F.explode(offsets).alias("o")).select(
        "qx", "qy", (sq("qx") + F.col("o.i")).alias("bx"), (sq("qy") + F.col("o.j")).alias("by")
    )
    compressed = write_aside(ops.compress_cells(train, "fx", "fy", TIE, k), "knn-cells").withColumn("bx", sq("fx")).withColumn("by", sq("fy"))
    cand = probes.join(compressed, ["bx", "by"])
    dx = (F.col("fx") - F.col("qx")).cast("double")
    dy = (F.col("fy") - F.col("qy")).cast("double")
    scored = cand.withColumn("distance", F.sqrt(dx * dx + dy * dy))
    nn = top_k_per_key(scored, ["qx", "qy"], [F.col("distance").asc(), *[F.col(c).asc() for c in TIE]], k)
    far = cells.join(probes.join(compressed.select("bx", "by").distinct(), ["bx", "by"]), ["qx", "qy"], "left_anti")
    everywhere = ops.nearest_neighbours(compressed.drop("bx", "by"), far, k, tie=TIE)
    votes = ops.majority_vote(nn.select("qx", "qy", "label").unionByName(everywhere.select("qx", "qy", "label")), ["qx", "qy"])
    distinct_q = queries.select("title", "year", "qx", "qy").distinct()
    return distinct_q.join(votes, ["qx", "qy"]).select("title", "year", "label", "votes")


def write_knn_rating_class(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Job: one tab-separated line per distinct query (title, year, label, votes).
    Returns the rows refused for holding tabs or line breaks."""
    return sink_tsv(knn_rating_class(spark, tables_dir), out_path)


def write_knn_rating_class_map_side(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Job: one tab-separated line per query row (query_id, label, votes)."""
    return sink_tsv(knn_rating_class_map_side(spark, tables_dir), out_path)


def knn_rating_class_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classification written as TSV to a fresh shared folder and read back, together with the
    rows that TSV cannot hold."""
    from pyspark.sql import types as T

    from tessera.sources.tsv import scan_tsv

    path = fresh_dir(spark, "knn_rating_class")
    refused = sink_tsv(write_aside(knn_rating_class(spark, tables_dir), "knn_votes"), path)
    schema = T.StructType([
        T.StructField("title", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("label", T.StringType()), T.StructField("votes", T.LongType()),
    ])
    return scan_tsv(spark, path, schema).unionByName(refused.select(*schema.names))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): exhaustive scoring of every query against every row.

_U16 = "CAST(length({t}) + length(regexp_replace({t}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')) AS INTEGER)"

KNN_NEIGHBOURS_CTE = f"""
y AS ({MOVIE_YEAR_AVG_SQL}),
train AS (SELECT movie_id, rating_year, title, {_U16.format(t='title')} AS fx,
                 CASE WHEN avg_rating < 2.2 THEN 'Bad' WHEN avg_rating < 3.2 THEN 'Average' ELSE 'Good' END AS label
          FROM y),
q AS (SELECT query_id, title, year, rating, {_U16.format(t='title')} AS qx FROM knn_queries
      WHERE title IS NOT NULL AND year IS NOT NULL),
scored AS (SELECT q.query_id, t.movie_id, t.rating_year, t.title, t.label,
                  sqrt(CAST((t.fx - q.qx) * (t.fx - q.qx) + (t.rating_year - q.year) * (t.rating_year - q.year) AS DOUBLE)) AS distance,
                  row_number() OVER (PARTITION BY q.query_id ORDER BY
                    sqrt(CAST((t.fx - q.qx) * (t.fx - q.qx) + (t.rating_year - q.year) * (t.rating_year - q.year) AS DOUBLE)),
                    t.title, t.rating_year, t.movie_id) AS rank
           FROM q, train t),
nn AS (SELECT * FROM scored WHERE rank <= 5),
votes AS (SELECT query_id, label, count(*) AS votes FROM nn GROUP BY query_id, label),
winner AS (SELECT query_id, arg_max(label, (votes, CASE label WHEN 'Good' THEN 3 WHEN 'Average' THEN 2 ELSE 1 END)) AS label,
                  max(votes) AS votes FROM votes GROUP BY query_id)"""

KNN_NEAREST_NEIGHBOURS_SQL = f"""
WITH {KNN_NEIGHBOURS_CTE}
SELECT query_id, CAST(rank AS INTEGER) AS rank, movie_id, rating_year, title, distance, label FROM nn"""

KNN_RATING_CLASS_MAP_SIDE_SQL = f"WITH {KNN_NEIGHBOURS_CTE} SELECT query_id, label, votes FROM winner"

KNN_RATING_CLASS_SQL = f"""
WITH {KNN_NEIGHBOURS_CTE}
SELECT DISTINCT q.title, q.year, w.label, w.votes FROM q JOIN winner w ON q.query_id = w.query_id"""

KNN_ACCURACY_SQL = f"""
WITH {KNN_NEIGHBOURS_CTE},
j AS (SELECT CASE WHEN q.rating < 2.2 THEN 'Bad' WHEN q.rating < 3.2 THEN 'Average' ELSE 'Good' END AS true_label,
             w.label AS predicted
      FROM q JOIN winner w ON q.query_id = w.query_id WHERE q.rating IS NOT NULL)
SELECT true_label, count(*) AS n_queries, count(*) FILTER (WHERE predicted = true_label) AS n_correct,
       count(*) FILTER (WHERE predicted = true_label) / count(*) AS accuracy
FROM j GROUP BY true_label"""


def classify_from_files(spark: SparkSession, train_paths, query_paths, k: int = K) -> DataFrame:
    """Classification from a yearly-means TSV (movie_id, title, rating_year, avg_rating, as the
    yearly-means job writes it) and a query TSV (query_id, title, year, rating): one row per
    distinct query (title, year)."""
    from pyspark.sql import types as T

    from tessera.operators.ratings import yearly_avg_rating_class as label_rows
    from tessera.plans.ratings import YEARLY_AVG_SCHEMA
    from tessera.sources.tsv import scan_tsv

    yearly = scan_tsv(spark, train_paths, YEARLY_AVG_SCHEMA)
    train = label_rows(yearly).select(
        "movie_id", "rating_year", "title", "label", F.col("title_length").alias("fx"), F.col("rating_year").alias("fy")
    )
    query_schema = T.StructType([
        T.StructField("query_id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()), T.StructField("rating", T.DoubleType()),
    ])
    queries = scan_tsv(spark, query_paths, query_schema).where(F.col("title").isNotNull() & F.col("year").isNotNull())
    cells = queries.select(utf16_length("title").alias("qx"), F.col("year").alias("qy"), "title", "year")
    votes = ops.majority_vote(ops.nearest_neighbours(train, cells.select("qx", "qy").distinct(), k, tie=TIE), ["qx", "qy"])
    return cells.select("title", "year", "qx", "qy").distinct().join(votes, ["qx", "qy"]).select("title", "year", "label", "votes")
