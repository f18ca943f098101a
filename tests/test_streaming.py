"""Streaming jobs: after all input has arrived the result equals the batch job, whether the
input comes as one file, as many small batches, or in two runs with a restart between."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.plans import flights, keyed, ratings, streaming, words
from tessera.sources import keyed as keyed_store
from tessera.sources.titles import load_titles
from tessera.streaming import jobs
from tests.conftest import assert_matches_sql, assert_same_rows, data_root, duck_for, rows_of

PAIRS = [
    (streaming.stream_movie_year_avg, ratings.movie_year_avg),
    (streaming.stream_user_profile, ratings.user_profile),
    (streaming.stream_movie_profile, ratings.movie_profile),
    (streaming.stream_two_leg_delay, flights.two_leg_avg_delay),
    (streaming.stream_word_count, words.word_count_m_to_q),
    (streaming.stream_upsert_title_changes, keyed.upsert_keyed_titles),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_one_pass_equals_batch(spark, stream_job, batch_job, folder):
    d = f"{data_root()}/{folder}"
    assert_same_rows(rows_of(stream_job(spark, d)), rows_of(batch_job(spark, d)))


def test_daily_late_cut_against_sql(spark, tables_dir, duck):
    assert_matches_sql(streaming.stream_daily_ratings_late_cut(spark, tables_dir), duck, streaming.DAILY_RATINGS_LATE_CUT_SQL)


def _split(src: str, name: str, dest: str, parts: int, order: str | None = None) -> list[str]:
    """Copy a table into ``parts`` files, in ``order`` when given, else shuffled."""
    table = pq.read_table(f"{src}/{name}.parquet")
    if order:
        table = table.sort_by(order)
    else:
        table = table.take(np.random.default_rng(3).permutation(table.num_rows))
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = i * table.num_rows // parts, (i + 1) * table.num_rows // parts
        p = f"{dest}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def _restart_run(tmp_path, name, order, run, parts=6):
    """Stage half the files, run, stage the rest, run again with the same output."""
    staged = str(tmp_path / "staged")
    source = str(tmp_path / "source")
    os.makedirs(source)
    files = _split(f"{data_root()}/sf0.01", name, staged, parts, order)
    out = str(tmp_path / "out")

    def stage(i: int, f: str) -> None:
        # The file source takes new files in modification-time order; make that the file order.
        target = shutil.copy(f, source)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))

    for i, f in enumerate(files[: parts // 2]):
        stage(i, f)
    run(source, out, 1)
    for i, f in enumerate(files[parts // 2:], start=parts // 2):
        stage(i, f)
    run(source, out, 2)
    return out


def test_ratings_stream_restart(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    titles = load_titles(spark, d)
    out = _restart_run(tmp_path, "movie_ratings", "arrived_at",
                       lambda src, out, m: jobs.run_movie_year_avg(spark, src, titles, out, max_files=m))
    assert_same_rows(rows_of(jobs.read_movie_year_avg(spark, out)), rows_of(ratings.movie_year_avg(spark, d)))
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    raw = spark.read.parquet(f"{d}/movie_ratings.parquet")
    from tessera.sources.ratings import rejection_reason

    assert quarantined == raw.where(rejection_reason().isNotNull()).count()


def test_user_profile_restart(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    out = _restart_run(tmp_path, "movie_ratings", "arrived_at",
                       lambda src, out, m: jobs.run_user_profile(spark, src, out, max_files=m))
    assert_same_rows(rows_of(jobs.read_user_profile(spark, out)), rows_of(ratings.user_profile(spark, d)))


def test_late_cut_restart(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    out = _restart_run(tmp_path, "movie_ratings", "arrived_at",
                       lambda src, out, m: jobs.run_daily_ratings_late_cut(spark, src, out, max_files=m))
    assert_matches_sql(jobs.read_daily_ratings_late_cut(spark, out), duck_for(d), streaming.DAILY_RATINGS_LATE_CUT_SQL)
    late = spark.read.parquet(f"{out}/late").select("movie_id", "user_id", "rating", "rated_on").distinct().count()
    n_late = sum(r.n_late for r in jobs.read_daily_ratings_late_cut(spark, out).collect())
    assert late == n_late == jobs.read_late_ratings(spark, out).count()


def test_flight_stream_any_order(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    out = _restart_run(tmp_path, "flight_lines", None,
                       lambda src, out, m: jobs.run_two_leg_delay(spark, src, out, max_files=m))
    assert_same_rows(rows_of(jobs.read_two_leg_delay(spark, out)), rows_of(flights.two_leg_avg_delay(spark, d)))


def test_word_stream_restart(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    out = _restart_run(tmp_path, "corpus_lines", None,
                       lambda src, out, m: jobs.run_word_count(spark, src, out, max_files=m))
    assert_same_rows(rows_of(jobs.read_word_count(spark, out)), rows_of(words.word_count_m_to_q(spark, d)))


def test_title_change_stream_any_order(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    table = keyed_store.KeyedTable(spark, str(tmp_path / "table"))
    keyed_store.load_titles(table, load_titles(spark, d))
    ck = str(tmp_path / "ck")
    _restart_run(tmp_path, "title_changes", None,
                 lambda src, out, m: jobs.run_upsert_title_changes(spark, src, table, ck, max_files=m))
    assert_same_rows(rows_of(table.read()), rows_of(keyed.upsert_keyed_titles(spark, d)))


def test_compacted_change_tables_read_the_same(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    out = _restart_run(tmp_path, "corpus_lines", None,
                       lambda src, out, m: jobs.run_word_count(spark, src, out, max_files=m, compact_every=2))
    assert os.path.isdir(f"{out}/changes_snapshots")
    assert_same_rows(rows_of(jobs.read_word_count(spark, out)), rows_of(words.word_count_m_to_q(spark, d)))


def test_compacted_user_profile_restart(spark, tmp_path):
    d = f"{data_root()}/sf0.01"
    out = _restart_run(tmp_path, "movie_ratings", "arrived_at",
                       lambda src, out, m: jobs.run_user_profile(spark, src, out, max_files=m, compact_every=2))
    assert_same_rows(rows_of(jobs.read_user_profile(spark, out)), rows_of(ratings.user_profile(spark, d)))


def test_title_changes_after_a_lost_checkpoint(spark, tmp_path):
    """Made-up changes: the stream starts again under the same checkpoint path and still applies new ones."""
    table, source, checkpoint = keyed_store.KeyedTable(spark, str(tmp_path / "table")), tmp_path / "source", tmp_path / "checkpoint"
    keyed_store.load_titles(table, spark.createDataFrame([(1, 1999, "A"), (2, 2000, "B")], "movie_id long, release_year int, title string"))
    changes = lambda *rows: spark.createDataFrame(rows, "movie_id long, release_year int, title string, changed_at string").selectExpr(
        "movie_id", "release_year", "title", "CAST(changed_at AS timestamp) AS changed_at").toPandas().to_parquet
    source.mkdir()
    changes((1, 2001, "A2", "2006-01-02"))(source / "title_changes-0.parquet", coerce_timestamps="us")
    changes((1, 1900, "not a part of the stream", "2007-01-02"))(source / "title_changes_old.parquet", coerce_timestamps="us")
    jobs.run_upsert_title_changes(spark, str(source), table, str(checkpoint))
    checkpoint.rename(tmp_path / "lost")
    changes((2, 2002, "B2", "2006-01-03"))(source / "title_changes-1.parquet", coerce_timestamps="us")
    jobs.run_upsert_title_changes(spark, str(source), table, str(checkpoint))
    assert {r.row_key: r.title for r in table.read().collect()} == {"movie1": "A2", "movie2": "B2"}


def _bounded_means(folder, hours=72):
    """Yearly means where a copy of a rating counts unless a counted one came at most so many hours before."""
    from collections import defaultdict
    from datetime import timedelta

    con, last, sums = duck_for(folder), {}, defaultdict(lambda: [0, 0])
    rows = con.execute("SELECT movie_id, user_id, rating, rated_on, arrived_at FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL "
                       "AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5 ORDER BY arrived_at").fetchall()
    for *key, at in rows:
        if tuple(key) not in last or at - last[tuple(key)] > timedelta(hours=hours):
            last[tuple(key)] = at
            own = sums[key[0], key[3].year]
            own[0], own[1] = own[0] + key[2], own[1] + 1
    titles = dict(con.execute(f"WITH {ratings.TITLES_CTE} SELECT movie_id, title FROM titles").fetchall())
    return {(m, titles[m], y): s / n for (m, y), (s, n) in sums.items() if m in titles}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bounded_redeliveries_in_one_pass(spark, folder):
    d = f"{data_root()}/{folder}"
    got = {tuple(r)[:3]: r.avg_rating for r in streaming.stream_movie_year_avg_bounded(spark, d).collect()}
    assert got == pytest.approx(_bounded_means(d))


def test_bounded_redeliveries_over_batches(spark, tmp_path):
    """Made-up ratings: copies at hours 0, 50 and 100 count twice, one at exactly 72 hours once, whatever the batches;
    ratings whose copies can no longer come are forgotten."""
    import pandas as pd

    day, hour = pd.Timestamp("2005-01-01"), pd.Timedelta(hours=1)
    rows = [(1, 1, 5, day.date(), day + h * hour) for h in (0, 50, 100)] + [(1, 2, 1, day.date(), day + h * hour) for h in (0, 72)]
    rows += [(2, k, 3, day.date(), day + (200 + k) * hour) for k in range(300)] + [(1, 2, 1, day.date(), day + 501 * hour)]
    rows = sorted(rows, key=lambda r: r[4])
    titles = spark.createDataFrame([(1, 2000, "One"), (2, 2000, "Two")], "movie_id long, release_year int, title string")
    for n in (1, 7):
        source, out = tmp_path / f"in{n}", str(tmp_path / f"out{n}")
        source.mkdir()
        for k in range(n):
            part = pd.DataFrame(rows[k * len(rows) // n: (k + 1) * len(rows) // n], columns=["movie_id", "user_id", "rating", "rated_on", "arrived_at"])
            part.astype({"rating": "int32"}).to_parquet(source / f"movie_ratings-{k}.parquet", coerce_timestamps="us")
            os.utime(source / f"movie_ratings-{k}.parquet", (1_000_000 + k, 1_000_000 + k))
        jobs.run_movie_year_avg_bounded(spark, str(source), titles, out, max_files=1)
        means = {r.movie_id: r.avg_rating for r in jobs.read_movie_year_avg(spark, out).collect()}
        assert means == {1: (5 + 5 + 1 + 1) / 4, 2: 3.0}
    state = spark.read.format("statestore").load(f"{out}/checkpoints/counted").count()
    assert 0 < state < 200


def test_arrivals_of_many_ratings_are_judged_at_once():
    """Made-up arrivals of three ratings: one is remembered from before, one has copies within and beyond the span."""
    import numpy as np

    ratings, at = np.array([[1, 1, 5, 0]] * 3 + [[1, 2, 4, 0]] * 2 + [[2, 1, 3, 0]]), np.array([100, 0, 50, 73, 60, 7])
    counted, last = jobs.count_arrivals(ratings, at, np.array([[1, 2, 4, 0, 0]]), 72)
    assert counted.tolist() == [[1, 1, 5, 0, 2], [1, 2, 4, 0, 1], [2, 1, 3, 0, 1]]
    assert last.tolist() == [[1, 1, 5, 0, 100], [1, 2, 4, 0, 73], [2, 1, 3, 0, 7]]
