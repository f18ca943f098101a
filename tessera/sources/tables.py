"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its schema stated up front, so a file whose columns drift fails at
the scan instead of producing silently retyped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "movie_ratings": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_on", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]),
    "title_lines": T.StructType([T.StructField("line", T.StringType())]),
    "title_changes": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    "flight_lines": T.StructType([
        T.StructField("line", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]),
    "corpus_lines": T.StructType([
        T.StructField("doc_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "movie_points": T.StructType([
        T.StructField("point_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
    ]),
    "seed_sets": T.StructType([
        T.StructField("config_id", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]),
    "knn_queries": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
