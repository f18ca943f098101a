"""Shared fixtures: one local Spark session, the test tables, and a DuckDB connection with
the same tables registered as views for the reference SQL."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "movie_ratings", "title_lines", "title_changes", "flight_lines", "corpus_lines",
    "movie_points", "seed_sets", "knn_queries",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_for(tables_dir)


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, date):
        return ("d", v)
    if v is None:
        return ("n",)
    return ("v", v)


def _sort_key(row):
    return tuple(repr(x) if x[0] != "f" else repr(round(x[1], 6)) for x in row)


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] == "f" or b[0] == "f":
        try:
            return math.isclose(float(a[-1]), float(b[-1]), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got, expected, rel=1e-9):
    """Order-insensitive multiset comparison with a float tolerance."""
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    g = sorted(got, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for a, b in zip(g, e):
        assert len(a) == len(b), (a, b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    expected = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert_same_rows(rows_of(df), expected, rel)
