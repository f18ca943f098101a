"""Standalone jobs: read the tables from an input folder, write the result to an output path.

Most results are written as headerless, unquoted tab-separated part files; the word counts are
written as one folder per initial bucket, sorted by word. Rows holding a tab or line break are
refused to ``<output>_refused`` as Parquet instead of being written as broken lines.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import flights, keyed, kmeans, knn, ratings, words
from tessera.session import build_session
from tessera.sources.ratings import write_clean_ratings
from tessera.sources.tsv import sink_by_initial, sink_tsv

TSV_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "movie_year_avg": ratings.movie_year_avg,
    "title_year_avg": ratings.title_year_avg,
    "movie_profile": ratings.movie_profile,
    "user_profile": ratings.user_profile,
    "movie_quadrants": ratings.movie_quadrants,
    "user_quadrants": ratings.user_quadrants,
    "movie_year_avg_keyed": keyed.movie_year_avg_keyed,
    "two_leg_avg_delay": flights.two_leg_avg_delay,
    "hub_connection_delays": flights.hub_connection_delays,
    "monthly_two_leg_delay": flights.monthly_two_leg_delay,
    "two_leg_delay_by_route": flights.two_leg_delay_by_route,
    "kmeans_converge": kmeans.kmeans_converge,
    "kmeans_multi_seed": kmeans.kmeans_multi_seed,
    "knn_rating_class": knn.knn_rating_class,
    "knn_rating_class_map_side": knn.knn_rating_class_map_side,
}

# Quadrant files carry the quadrant first, then the id (and the title for movies).
COLUMN_ORDER = {
    "movie_quadrants": ["quadrant", "movie_id", "title"],
    "user_quadrants": ["quadrant", "user_id"],
}


def run(job: str, input_dir: str, output: str, spark: SparkSession | None = None,
        min_count: int | None = None, min_avg: float | None = None) -> None:
    spark = spark or build_session(app_name=f"tessera-{job}")
    if job in ("movie_quadrants", "user_quadrants") and (min_count is not None or min_avg is not None):
        fn = ratings.movie_quadrants if job == "movie_quadrants" else ratings.user_quadrants
        defaults = (6000, 3.5) if job == "movie_quadrants" else (1130, 3.5)
        df = fn(spark, input_dir, min_count if min_count is not None else defaults[0],
                min_avg if min_avg is not None else defaults[1])
        _write_tsv(df.select(*COLUMN_ORDER[job]), output)
        return
    if job == "word_count_m_to_q":
        words.write_word_count_m_to_q(spark, input_dir, output)
    elif job == "clean_ratings":
        write_clean_ratings(spark, input_dir, output)
    elif job in TSV_JOBS:
        df = TSV_JOBS[job](spark, input_dir)
        if job in COLUMN_ORDER:
            df = df.select(*COLUMN_ORDER[job])
        refused = sink_tsv(df, output)
        if not refused.isEmpty():
            refused.write.mode("errorifexists").parquet(f"{output}_refused")
    else:
        raise SystemExit(f"unknown job {job!r}; known: {', '.join(job_names())}")


def job_names() -> list[str]:
    return sorted([*TSV_JOBS, "word_count_m_to_q", "clean_ratings"])


def run_files(job: str, args: argparse.Namespace, spark: SparkSession | None = None) -> None:
    """Jobs that start from raw files instead of a tables folder."""
    spark = spark or build_session(app_name=f"tessera-{job}")
    if job == "word_count_files":
        sink_by_initial(words.word_count_from_files(spark, args.input), "word", args.output)
    elif job == "two_leg_delay_files":
        df = flights.two_leg_avg_delay_from_files(spark, args.input, args.origin, args.dest, args.start, args.end)
        sink_tsv(df, args.output, n_files=1)
    elif job == "movie_year_avg_files":
        df = ratings.movie_year_avg_from_files(spark, args.ratings, args.titles, args.encoding)
        _write_tsv(df, args.output)
    elif job == "kmeans_files":
        _write_tsv(kmeans.kmeans_from_files(spark, args.input, args.seeds, args.rounds), args.output)
    elif job == "knn_classify":
        _write_tsv(knn.classify_from_files(spark, args.train, args.queries, args.k), args.output)
    else:
        raise SystemExit(f"unknown job {job!r}")


def _write_tsv(df: DataFrame, output: str) -> None:
    refused = sink_tsv(df, output)
    if not refused.isEmpty():
        refused.write.mode("errorifexists").parquet(f"{output}_refused")


FILE_JOBS = ("word_count_files", "two_leg_delay_files", "movie_year_avg_files", "knn_classify", "kmeans_files")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--input", nargs="+", help="tables folder, or raw files for the *_files jobs")
    parser.add_argument("--output", help="output path")
    parser.add_argument("--origin", default="ORD")
    parser.add_argument("--dest", default="JFK")
    parser.add_argument("--start", default="2007-06", help="first month, YYYY-MM")
    parser.add_argument("--end", default="2008-05", help="last month, YYYY-MM")
    parser.add_argument("--ratings", nargs="+", help="headerless ratings CSV files")
    parser.add_argument("--titles", nargs="+", help="raw title files")
    parser.add_argument("--encoding", default="UTF-8", help="title file encoding")
    parser.add_argument("--train", nargs="+", help="yearly-means TSV files")
    parser.add_argument("--queries", nargs="+", help="query TSV files")
    parser.add_argument("--k", type=int, default=5)
    parser.add_argument("--seeds", nargs="+", help="seed centroid file")
    parser.add_argument("--rounds", type=int, help="fixed k-means rounds (default: until converged)")
    parser.add_argument("--min-count", type=int, help="quadrant count threshold")
    parser.add_argument("--min-avg", type=float, help="quadrant mean threshold")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join([*job_names(), *FILE_JOBS]))
        return
    if not args.output:
        parser.error("--output is required")
    if args.job in FILE_JOBS:
        run_files(args.job, args)
        return
    if not args.input:
        parser.error("--input is required")
    run(args.job, args.input[0], args.output, min_count=args.min_count, min_avg=args.min_avg)
