"""Keyed title table: load, merge, prefix scans, atomic versions and replays."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import keyed as plans
from tessera.plans.ratings import MOVIE_YEAR_AVG_SQL
from tessera.sources import keyed
from tests.conftest import assert_matches_sql, data_root, duck_for, rows_of

CASES = [
    ("load_keyed_titles", plans.load_keyed_titles, plans.LOAD_KEYED_TITLES_SQL),
    ("upsert_keyed_titles", plans.upsert_keyed_titles, plans.UPSERT_KEYED_TITLES_SQL),
    ("keyed_title_prefix_scan", plans.keyed_title_prefix_scan, plans.KEYED_TITLE_PREFIX_SCAN_SQL),
    ("movie_year_avg_keyed", plans.movie_year_avg_keyed, plans.MOVIE_YEAR_AVG_KEYED_SQL),
    ("keyed_table_lifecycle", plans.keyed_table_lifecycle, plans.KEYED_TABLE_LIFECYCLE_SQL),
    ("title_change_history", plans.title_change_history, plans.TITLE_CHANGE_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, name, job, sql, folder):
    d = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, d), duck_for(d), sql)


def test_without_changes_equals_plain_join(spark, tables_dir, duck, tmp_path):
    table = plans.build_keyed_table(spark, tables_dir, str(tmp_path / "t"), apply_changes=False)
    assert_matches_sql(plans.movie_year_avg_from_table(spark, tables_dir, table), duck, MOVIE_YEAR_AVG_SQL)


def _titles(spark, rows):
    return spark.createDataFrame(rows, "movie_id long, release_year int, title string")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "movie_id long, release_year int, title string, changed_at timestamp")


def test_fixture_upsert_and_prefix(spark, tmp_path):
    # Invented titles and changes.
    table = keyed.KeyedTable(spark, str(tmp_path / "t"))
    keyed.load_titles(table, _titles(spark, [(1, 1999, "Harbor Lights"), (2, 2003, "Harbor Lights"),
                                             (3, None, 'Salt, Smoke and "Rain"'), (4, 2001, "Never Rated")]))
    t1 = dt.datetime(2006, 1, 2)
    changes = _changes(spark, [(2, 2004, "New Lights", t1), (10, None, " Ten ", t1), (2, 2002, "Older", t1 - dt.timedelta(days=1))])
    assert keyed.upsert_changes(table, changes, batch_id=0)
    rows = {r.row_key: r for r in table.read().collect()}
    assert len(rows) == 5 and rows["movie2"].title == "New Lights" and rows["movie10"].title == " Ten "
    assert sorted(r.row_key for r in table.prefix_scan("movie1").collect()) == ["movie1", "movie10"]
    assert table.prefix_scan("").count() == 5 and table.prefix_scan("Movie1").count() == 0
    before = sorted(rows_of(table.read()))
    assert not keyed.upsert_changes(table, changes, batch_id=0)
    keyed.upsert_changes(table, changes)
    assert sorted(rows_of(table.read())) == before
    stale = _changes(spark, [(2, 1900, "Stale", t1 - dt.timedelta(days=30))])
    keyed.upsert_changes(table, stale)
    # A later batch wins, whatever the times of its changes.
    assert {r.row_key: r.title for r in table.read().collect()}["movie2"] == "Stale"


def test_streams_count_their_batches_separately(spark, tmp_path):
    # Invented titles and changes.
    table = keyed.KeyedTable(spark, str(tmp_path / "t"))
    keyed.load_titles(table, _titles(spark, [(1, 1999, "A"), (2, 2000, "B")]))
    t1, t2 = dt.datetime(2006, 1, 2), dt.datetime(2006, 1, 3)
    one, two = _changes(spark, [(1, 1, "from one", t2)]), _changes(spark, [(1, 2, "older", t1), (2, 2, "from two", t1)])
    assert keyed.upsert_changes(table, one, 0, as_delta=True, stream="one")
    assert keyed.upsert_changes(table, two, 0, as_delta=True, stream="two")
    assert not keyed.upsert_changes(table, two, 0, as_delta=True, stream="two")
    assert {r.row_key: r.title for r in table.read().collect()} == {"movie1": "from one", "movie2": "from two"}


def test_reload_is_stable_and_keeps_other_rows(spark, tmp_path):
    table = keyed.KeyedTable(spark, str(tmp_path / "t"))
    keyed.load_titles(table, _titles(spark, [(1, 1999, "A"), (2, 2000, "B")]))
    keyed.load_titles(table, _titles(spark, [(2, 2001, "B2")]))
    got = {r.row_key: (r.release_year, r.title) for r in table.read().collect()}
    assert got == {"movie1": (1999, "A"), "movie2": (2001, "B2")}
    keyed.load_titles(table, _titles(spark, [(2, 2001, "B2")]))
    assert {r.row_key: (r.release_year, r.title) for r in table.read().collect()} == got


def test_versions_are_sorted_and_prefix_is_pushed(spark, tmp_path):
    table = keyed.KeyedTable(spark, str(tmp_path / "t"))
    keyed.load_titles(table, _titles(spark, [(i, 2000, f"T{i}") for i in range(200)]))
    keys = [r.row_key for r in table.read().collect()]
    assert keys == sorted(keys)
    plan = table.prefix_scan("movie1")._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(row_key,movie1)" in plan


def test_deltas_merge_like_snapshots(spark, tmp_path):
    # Invented titles and three change batches, applied as deltas with compaction after two.
    base = _titles(spark, [(1, 1999, "A"), (2, 2000, "B"), (3, 2001, "C")])
    t = dt.datetime(2006, 1, 2)
    batches = [
        _changes(spark, [(2, 2002, "B2", t), (9, None, "Nine", t)]),
        _changes(spark, [(2, 1990, "Old B", t - dt.timedelta(days=5)), (3, 2003, "C2", t)]),
        _changes(spark, [(1, 1998, "A2", t + dt.timedelta(days=1)), (9, 2005, "Nine2", t + dt.timedelta(days=2))]),
    ]
    delta_table = keyed.KeyedTable(spark, str(tmp_path / "d"))
    snap_table = keyed.KeyedTable(spark, str(tmp_path / "s"))
    keyed.load_titles(delta_table, base)
    keyed.load_titles(snap_table, base)
    for i, b in enumerate(batches):
        keyed.upsert_changes(delta_table, b, batch_id=i, as_delta=True, compact_every=2, stream="s")
        keyed.upsert_changes(snap_table, b, batch_id=i, stream="s")
    assert not keyed.upsert_changes(delta_table, batches[0], batch_id=0, as_delta=True, stream="s")
    assert sorted(rows_of(delta_table.read())) == sorted(rows_of(snap_table.read()))
    assert delta_table.deltas_since_snapshot() == 1
    assert sorted(r.row_key for r in delta_table.prefix_scan("movie9").collect()) == ["movie9"]
    got = {r.row_key: r.title for r in delta_table.read().collect()}
    assert got == {"movie1": "A2", "movie2": "B2", "movie3": "C2", "movie9": "Nine2"}


def test_jobs_share_a_lasting_table(spark, tables_dir, tmp_path):
    """Computing neither loads nor changes the table, and gives the same rows each time."""
    path = str(tmp_path / "titles")
    plans.load_titles_job(spark, tables_dir, path)
    commits = lambda: spark.read.parquet(f"{path}/_commits").count()
    for out in ("one", "two"):
        plans.yearly_means_job(spark, tables_dir, path, str(tmp_path / out))
    assert commits() == 1
    one, two = (sorted(rows_of(plans.read_yearly_means(spark, str(tmp_path / out)))) for out in ("one", "two"))
    assert one == two
    plans.apply_changes_job(spark, tables_dir, path)
    assert commits() == 2
    with pytest.raises(FileNotFoundError):
        plans.yearly_means_job(spark, tables_dir, str(tmp_path / "missing"), str(tmp_path / "out"))


def test_current_versions_equal_the_table(spark, tables_dir):
    current = plans.title_change_history(spark, tables_dir).where("valid_to IS NULL").select("movie_id", "release_year", "title", "valid_from")
    assert sorted(map(str, rows_of(current))) == sorted(map(str, rows_of(plans.upsert_keyed_titles(spark, tables_dir).drop("row_key"))))
