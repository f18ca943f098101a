"""Standalone jobs write readable TSV and per-initial word folders."""

from __future__ import annotations

from pyspark.sql import types as T

from tessera.jobs import job_names, run
from tessera.plans import flights, ratings
from tests.conftest import assert_same_rows, rows_of


def test_word_job_folders(spark, tables_dir, tmp_path):
    out = str(tmp_path / "words")
    run("word_count_m_to_q", tables_dir, out, spark)
    back = spark.read.option("sep", "\t").option("quote", "\u0000").schema("word string, n long").csv(out)
    assert sorted(r.bucket for r in back.select("bucket").distinct().collect()) == [0, 1, 2, 3, 4]
    for b in range(5):
        part = spark.read.option("sep", "\t").option("quote", "\u0000").schema("word string, n long").csv(f"{out}/bucket={b}")
        ws = [r.word for r in part.collect()]
        assert ws == sorted(ws)


def test_job_list():
    assert "movie_year_avg" in job_names() and "word_count_m_to_q" in job_names()


def test_file_jobs_match_table_jobs(spark, tables_dir, tmp_path):
    import argparse

    import pyarrow.parquet as pq

    from tessera.jobs import run_files
    from tessera.plans import knn, words

    # Raw inputs rebuilt from the test tables: text lines, flight lines, title lines, ratings CSV.
    corpus = pq.read_table(f"{tables_dir}/corpus_lines.parquet").column("value").to_pylist()
    (tmp_path / "corpus.txt").write_text("\n".join(corpus) + "\n")
    flines = pq.read_table(f"{tables_dir}/flight_lines.parquet").to_pylist()
    by_file = {}
    for r in flines:
        by_file.setdefault(r["source_file"], []).append(r["line"])
    fdir = tmp_path / "flights"
    fdir.mkdir()
    for name, ls in by_file.items():
        (fdir / name).write_text("\n".join(ls) + "\n")
    out = str(tmp_path / "w")
    run_files("word_count_files", argparse.Namespace(input=[str(tmp_path / "corpus.txt")], output=out), spark)
    back = spark.read.option("sep", "\t").option("quote", "\u0000").schema("word string, n long").csv(out)
    assert_same_rows(rows_of(back.select("word", "n", "bucket")), rows_of(words.word_count_m_to_q(spark, tables_dir)))
    delay = flights.two_leg_avg_delay_from_files(spark, [str(p) for p in fdir.iterdir()])
    assert_same_rows(rows_of(delay), rows_of(flights.two_leg_avg_delay(spark, tables_dir)))

    yearly_out = str(tmp_path / "yearly")
    run("movie_year_avg", tables_dir, yearly_out, spark)
    q = pq.read_table(f"{tables_dir}/knn_queries.parquet").to_pylist()
    qtext = "\n".join("\t".join("\\N" if r[c] is None else str(r[c]) for c in ("query_id", "title", "year", "rating")) for r in q)
    (tmp_path / "queries.tsv").write_text(qtext + "\n")
    got = knn.classify_from_files(spark, yearly_out, str(tmp_path / "queries.tsv"))
    assert_same_rows(rows_of(got), rows_of(knn.knn_rating_class(spark, tables_dir)))


def test_yearly_means_from_raw_files(spark, tables_dir, tmp_path):
    import pyarrow.parquet as pq

    r = pq.read_table(f"{tables_dir}/movie_ratings.parquet").to_pylist()
    (tmp_path / "ratings.csv").write_text("\n".join(
        ",".join("" if row[c] is None else str(row[c]) for c in ("movie_id", "user_id", "rating", "rated_on")) for row in r
    ) + "\n")
    lines = pq.read_table(f"{tables_dir}/title_lines.parquet").column("line").to_pylist()
    (tmp_path / "titles.txt").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    got = ratings.movie_year_avg_from_files(spark, str(tmp_path / "ratings.csv"), str(tmp_path / "titles.txt"))
    assert_same_rows(rows_of(got), rows_of(ratings.movie_year_avg(spark, tables_dir)))
