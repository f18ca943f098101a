"""Refused lines are set aside whole, long fields parse, and tables may be folders of files."""

from __future__ import annotations

from pyspark.sql import functions as F
from tessera.plans import flights, ratings
from tessera.sources.flights import parse_flight_lines, short_flight_lines
from tessera.streaming import jobs


def test_long_quoted_fields_and_short_lines(spark):
    # Made-up flight lines: one with a very long quoted field, one cut off.
    fields = ["2007", "1", "6", "1", "1", "2007-06-01"] + ["x"] * 44
    fields[12] = '"' + 'a,""' * 50_000 + '"'
    lines = [(",".join(fields), "f"), ("2007,1,6", "f"), ("2007,1,6", "f"), ("", "f"), ('2007,"no end,,,,' + "," * 60, "g")]
    lines = spark.createDataFrame(lines, "line string, source_file string")
    assert [str(r.flight_date) for r in parse_flight_lines(lines).collect()] == ["2007-06-01"]
    assert {(r.source_file, r.line[:10], r.n_lines) for r in short_flight_lines(lines).collect()} == {("f", "2007,1,6", 2), ("g", '2007,"no e', 1)}


def test_quarantines_hold_what_the_reports_count(spark, tables_dir):
    short = {r.source_file: r.n for r in flights.flight_line_quarantine(spark, tables_dir).groupBy("source_file").agg(F.sum("n_lines").alias("n")).collect()}
    report = {r.source_file: r.n_lines for r in flights.flight_line_rejects(spark, tables_dir).where("reason = 'short'").collect()}
    assert short == report
    lines = spark.read.parquet(f"{tables_dir}/title_lines.parquet")
    rejected = ratings.title_line_quarantine(spark, tables_dir)
    kept = lines.join(rejected, "line", "left_anti")
    assert kept.distinct().count() == ratings.parse_title_lines(spark, tables_dir).count()
    assert lines.count() - kept.count() == (rejected.agg(F.sum("n_lines")).first()[0] or 0)


def test_histogram_agrees_with_the_profile(spark, tables_dir):
    total = sum(F.col(f"stars_{k}") for k in range(1, 6))
    mean = sum(k * F.col(f"stars_{k}") for k in range(1, 6)) / total
    both = ratings.rating_histogram_per_movie(spark, tables_dir).join(ratings.movie_profile(spark, tables_dir), "movie_id")
    assert both.where((total != F.col("n_ratings")) | (F.abs(mean - F.col("avg_rating")) > 1e-9)).isEmpty()
    assert both.count() == ratings.movie_profile(spark, tables_dir).count()


def test_streams_read_tables_stored_as_folders(spark, tables_dir, tmp_path):
    spark.read.parquet(f"{tables_dir}/corpus_lines.parquet").limit(500).repartition(3).write.parquet(str(tmp_path / "in" / "corpus_lines.parquet"))
    jobs.run_word_count(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not jobs.read_word_count(spark, str(tmp_path / "out")).isEmpty()


def test_lateness_is_judged_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("select timestamp'2000-02-01 01:00:00Z' as at, date'2000-01-02' as day, true as late union all select timestamp'2000-01-31 23:00:00Z', date'2000-01-02', false")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows.where(jobs._late(F.col("at"), F.col("day")) != F.col("late")).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
