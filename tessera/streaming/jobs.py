"""Streaming jobs. Each ``run_*`` function processes what is available in the source folder
and stops; calling it again with the same output folder continues from its checkpoints. Each
``read_*`` function returns the current result from the job's output folder.

Output folder layout: ``checkpoints/`` (stream progress), ``changes/`` (changed rows, one
folder per batch), ``changes_snapshots/`` (periodic compactions of ``changes/``), plus
job-specific side outputs such as ``quarantine/`` or ``late/``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalar import initial_bucket
from tessera.operators import connections
from tessera.operators.joins import lookup_join
from tessera.operators.words import qualifying_tokens
from tessera.sources import keyed
from tessera.sources.flights import line_reason, split_lines, typed_flight
from tessera.sources.ratings import RATING_KEY, rejection_reason
from tessera.streaming.io import (
    BATCH_COL,
    append_and_maybe_compact,
    append_changes,
    read_latest,
    run_available,
    run_file_sink,
    stream_table,
)

COMPACT_EVERY = 50

LATE_AFTER = dt.timedelta(days=30)


def _ratings_stream(spark, source_dir, out_dir, max_files):
    """(valid rows stream, with quarantine of invalid rows started as its own stream)."""
    raw = stream_table(spark, source_dir, "movie_ratings", max_files)
    refused = raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    run_file_sink(refused, f"{out_dir}/checkpoints/quarantine", f"{out_dir}/quarantine")
    return raw.where(rejection_reason().isNull())


# --- yearly means -------------------------------------------------------------------------

YEARLY_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("rating_year", T.IntegerType()), T.StructField("avg_rating", T.DoubleType()),
])


def run_movie_year_avg(spark: SparkSession, source_dir: str, titles: DataFrame, out_dir: str, max_files: int | None = None,
                       compact_every: int | None = COMPACT_EVERY) -> None:
    """Keep yearly means per titled movie current as rating files arrive."""
    valid = _ratings_stream(spark, source_dir, out_dir, max_files)
    _keep_yearly_means(valid.dropDuplicates(RATING_KEY).withColumn("n", F.lit(1)), titles, out_dir, compact_every)


def _keep_yearly_means(counted: DataFrame, titles: DataFrame, out_dir: str, compact_every: int | None) -> None:
    """Keep yearly means current from a stream of ratings that count ``n`` times each."""
    sums = counted.groupBy("movie_id", F.year("rated_on").alias("rating_year")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("rating")).alias("s")
    )
    t = titles.select("movie_id", "title")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        changed = lookup_join(df, t, "movie_id", "inner").select(
            "movie_id", "title", "rating_year", (F.col("s").cast("double") / F.col("n")).alias("avg_rating")
        )
        append_and_maybe_compact(changed, batch_id, f"{out_dir}/changes", ["movie_id", "rating_year"], YEARLY_SCHEMA, compact_every)

    run_available(sums, f"{out_dir}/checkpoints/main", on_batch)


def read_movie_year_avg(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/changes", ["movie_id", "rating_year"], YEARLY_SCHEMA)


# --- yearly means with a bound on redeliveries ---------------------------------------------

COUNTED_SCHEMA = "movie_id long, user_id long, rating int, rated_on date, n long"
#: Files may hold rows that arrived up to so long before rows of earlier files.
DISORDER = dt.timedelta(days=1)
#: Groups of ratings whose last counted arrivals are remembered together.
GROUPS = 4096


def count_arrivals(ratings: np.ndarray, at: np.ndarray, live: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each rating counts, and its last counted arrival: rows (rating's four columns, number or time).

    ``live`` has the last counted arrivals so far. Arrivals of different ratings are judged at once,
    first the earliest of each rating, then the second, and so on."""
    keys, of = np.unique(np.vstack([live[:, :4], ratings]), axis=0, return_inverse=True)
    known, of = of.ravel()[:len(live)], of.ravel()[len(live):]
    last, seen, n = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    last[known], seen[known] = live[:, 4], True
    order = np.lexsort((at, of))
    of, at = of[order], at[order]
    turn = np.arange(len(of)) - np.searchsorted(of, of)
    order = np.argsort(turn, kind="stable")
    for some in np.split(order, np.cumsum(np.bincount(turn))[:-1]) if len(of) else ():
        some = some[~seen[of[some]] | (at[some] - last[of[some]] > span)]
        last[of[some]], seen[of[some]] = at[some], True
        n[of[some]] += 1
    return np.column_stack([keys, n])[n > 0], np.column_stack([keys, last])


def first_deliveries(valid: DataFrame, max_delay: dt.timedelta) -> DataFrame:
    """Per rating and batch, how many of its rows count: those with no counted one at most ``max_delay``
    before. Only the last counted arrival of each rating is remembered, and only until no row that is
    still to come can be its copy. Ratings are judged in groups, each with one entry in the state."""
    micros = dt.timedelta(microseconds=1)
    span, disorder = max_delay // micros, DISORDER // micros

    def count(key, batches, state):
        live = np.frombuffer(state.get[0], np.int64).reshape(-1, 5) if state.exists else np.zeros((0, 5), np.int64)
        passed = state.getCurrentWatermarkMs() * 1000
        if not state.hasTimedOut:
            rows = np.vstack([b[["movie_id", "user_id", "rating", "day", "at"]].to_numpy(np.int64) for b in batches])
            counted, live = count_arrivals(rows[:, :4], rows[:, 4], live, span)
            passed = max(passed, int(rows[:, 4].max()) - disorder)
            if len(counted):
                yield pd.DataFrame(counted, columns=["movie_id", "user_id", "rating", "day", "n"]).astype({"rating": "int32", "day": "int32"})
        live = live[live[:, 4] + span >= passed]
        if len(live):
            state.update((live.tobytes(),))
            state.setTimeoutTimestamp(max((int(live[:, 4].max()) + span) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()

    arrivals = valid.withWatermark("arrived_at", f"{DISORDER.days} days").select(
        F.pmod(F.xxhash64(*RATING_KEY), F.lit(GROUPS)).alias("part"), "movie_id", "user_id", "rating", F.unix_date("rated_on").alias("day"),
        "arrived_at", F.unix_micros("arrived_at").alias("at"))
    counted = arrivals.groupBy("part").applyInPandasWithState(
        count, "movie_id long, user_id long, rating int, day int, n long", "live binary", "append", "EventTimeTimeout")
    return counted.select("movie_id", "user_id", "rating", F.date_from_unix_date("day").alias("rated_on"), "n")


def run_movie_year_avg_bounded(spark: SparkSession, source_dir: str, titles: DataFrame, out_dir: str, max_delay: dt.timedelta = dt.timedelta(hours=72),
                               max_files: int | None = None, compact_every: int | None = COMPACT_EVERY) -> None:
    """Keep yearly means current as rating files arrive in order, merging copies of a rating that come
    within ``max_delay``. What counts is written to ``counted/``, from where the means are kept."""
    valid = _ratings_stream(spark, source_dir, out_dir, max_files)
    run_file_sink(first_deliveries(valid, max_delay), f"{out_dir}/checkpoints/counted", f"{out_dir}/counted")
    counted = spark.readStream.schema(COUNTED_SCHEMA).parquet(f"{out_dir}/counted")
    _keep_yearly_means(counted, titles, out_dir, compact_every)


# --- user profile -------------------------------------------------------------------------

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("n_ratings", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
])


def run_user_profile(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None,
                     compact_every: int | None = COMPACT_EVERY) -> None:
    """Keep per-user rating count and mean current as rating files arrive."""
    valid = _ratings_stream(spark, source_dir, out_dir, max_files)
    sums = valid.dropDuplicates(RATING_KEY).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s")
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        changed = df.select("user_id", "n_ratings", (F.col("s").cast("double") / F.col("n_ratings")).alias("avg_rating"))
        append_and_maybe_compact(changed, batch_id, f"{out_dir}/changes", ["user_id"], USER_SCHEMA, compact_every)

    run_available(sums, f"{out_dir}/checkpoints/main", on_batch)


def read_user_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/changes", ["user_id"], USER_SCHEMA)


# --- movie profile ------------------------------------------------------------------------

PROFILE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("first_rated", T.DateType()),
    T.StructField("last_rated", T.DateType()), T.StructField("release_year", T.IntegerType()),
    T.StructField("n_ratings", T.LongType()), T.StructField("avg_rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
])


def run_movie_profile(spark: SparkSession, source_dir: str, titles: DataFrame, out_dir: str, max_files: int | None = None,
                      compact_every: int | None = COMPACT_EVERY) -> None:
    """Keep the per-movie profile current as rating files arrive."""
    valid = _ratings_stream(spark, source_dir, out_dir, max_files)
    stats = valid.dropDuplicates(RATING_KEY).groupBy("movie_id").agg(
        F.min("rated_on").alias("first_rated"), F.max("rated_on").alias("last_rated"),
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s"),
    )
    t = titles.select("movie_id", "release_year", "title")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        changed = lookup_join(df, t, "movie_id", "left").select(
            "movie_id", "first_rated", "last_rated", "release_year", "n_ratings",
            (F.col("s").cast("double") / F.col("n_ratings")).alias("avg_rating"), "title",
        )
        append_and_maybe_compact(changed, batch_id, f"{out_dir}/changes", ["movie_id"], PROFILE_SCHEMA, compact_every)

    run_available(stats, f"{out_dir}/checkpoints/main", on_batch)


def read_movie_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/changes", ["movie_id"], PROFILE_SCHEMA)


# --- daily counts with a late cut ---------------------------------------------------------

FIRST_SCHEMA = T.StructType([
    *[T.StructField(n, t) for n, t in zip(RATING_KEY, [T.LongType(), T.LongType(), T.IntegerType(), T.DateType()])],
    T.StructField("first_arrived_at", T.TimestampType()),
])


def _late(first_arrived: F.Column, day: F.Column) -> F.Column:
    """Did the rating arrive more than LATE_AFTER past 00:00 UTC of its day, in any session zone?"""
    midnight = F.unix_date(day).cast("long") * 86_400_000_000
    return F.unix_micros(first_arrived) > midnight + LATE_AFTER.days * 86_400_000_000


def run_daily_ratings_late_cut(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Track each valid rating's first arrival; ratings arriving more than 30 days after
    their day are also written to the ``late/`` side output."""
    valid = _ratings_stream(spark, source_dir, out_dir, max_files)
    firsts = valid.groupBy(*RATING_KEY).agg(F.min("arrived_at").alias("first_arrived_at"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        append_changes(df, batch_id, f"{out_dir}/changes")
        append_changes(df.where(_late(F.col("first_arrived_at"), F.col("rated_on"))), batch_id, f"{out_dir}/late")
        df.unpersist()

    run_available(firsts, f"{out_dir}/checkpoints/main", on_batch)


def _first_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    full = T.StructType([*FIRST_SCHEMA.fields, T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(f"{out_dir}/changes").groupBy(*RATING_KEY).agg(
        F.min("first_arrived_at").alias("first_arrived_at")
    )


def read_late_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ratings whose first arrival, over everything processed so far, is late. The ``late/``
    side output records lateness as known at each batch; when files arrive out of order a
    later batch can bring an earlier copy, and this reader reflects that."""
    return _first_arrivals(spark, out_dir).where(_late(F.col("first_arrived_at"), F.col("rated_on")))


def read_daily_ratings_late_cut(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day: ratings that arrived on time and late (first arrival over 30 days after)."""
    firsts = _first_arrivals(spark, out_dir)
    late = _late(F.col("first_arrived_at"), F.col("rated_on"))
    return firsts.groupBy("rated_on").agg(
        F.count(F.when(~late, F.lit(1))).alias("n_on_time"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
    )


# --- two-leg delay ------------------------------------------------------------------------

SIDE_SCHEMA = T.StructType([
    T.StructField("side", T.IntegerType()), T.StructField("hub", T.StringType()),
    T.StructField("flight_date", T.DateType()), T.StructField("end", T.StringType()),
    T.StructField("t", T.IntegerType()), T.StructField("c", T.LongType()),
    T.StructField("nn", T.LongType()), T.StructField("s", T.DoubleType()),
])
SIDE_KEYS = ["side", "hub", "flight_date", "end", "t"]
RESULT_SCHEMA = T.StructType([
    T.StructField("avg_delay", T.DoubleType()), T.StructField("n_pairs", T.LongType()),
    T.StructField("n_with_delay", T.LongType()),
])


def _summary_from_sides(sides: DataFrame, origin: str) -> DataFrame:
    first = sides.where(F.col("side") == 1).select(
        F.col("end").alias("origin"), "hub", "flight_date", "t", "c", "nn", "s")
    second = sides.where(F.col("side") == 2).select(
        F.col("end").alias("dest"), "hub", "flight_date", "t", "c", "nn", "s")
    stats = connections.stats_from_side_sums(first, second, origin)
    return connections.summarize(stats).select("avg_delay", "n_pairs", "n_with_delay")


def run_two_leg_delay(spark: SparkSession, source_dir: str, out_dir: str, origin: str = "ORD", dest: str = "JFK",
                      start: str = "2007-06", end: str = "2008-05", max_files: int | None = None,
                      compact_every: int | None = COMPACT_EVERY) -> None:
    """Keep the one-stop mean delay current as flight files arrive, in any order. Repeated
    lines count once; legs of one connection may arrive in different batches. After each
    batch the updated one-row result is appended to ``results/``."""
    lines = stream_table(spark, source_dir, "flight_lines", max_files)
    split = split_lines(lines.select("line", "source_file"))
    accepted = split.where(line_reason(F.col("line"), F.col("n_fields"), F.col("f")).isNull())
    flights = accepted.select(*typed_flight(F.col("f")), "source_file", "line")
    legs = connections.flight_legs(connections.flights_in_window(flights, start, end), origin, dest,
                                   keep=("line", "source_file"))
    unique = legs.dropDuplicates(["line", "source_file"])
    side = unique.select(
        "leg",
        F.when(F.col("leg") == 1, F.col("dest")).otherwise(F.col("origin")).alias("hub"),
        "flight_date",
        F.when(F.col("leg") == 1, F.col("origin")).otherwise(F.col("dest")).alias("end"),
        F.when(F.col("leg") == 1, F.col("arr_time")).otherwise(F.col("dep_time")).alias("t"),
        "arr_delay",
    ).where(F.col("t").isNotNull() & F.col("hub").isNotNull())
    sums = side.groupBy(F.col("leg").alias("side"), "hub", "flight_date", "end", "t").agg(
        F.count(F.lit(1)).alias("c"), F.count("arr_delay").alias("nn"),
        F.coalesce(F.sum("arr_delay"), F.lit(0.0)).alias("s"),
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        append_and_maybe_compact(df, batch_id, f"{out_dir}/changes", SIDE_KEYS, SIDE_SCHEMA, compact_every)
        current = read_latest(spark, f"{out_dir}/changes", SIDE_KEYS, SIDE_SCHEMA)
        append_changes(_summary_from_sides(current, origin), batch_id, f"{out_dir}/results")

    run_available(sums, f"{out_dir}/checkpoints/main", on_batch)


def read_two_leg_delay(spark: SparkSession, out_dir: str, origin: str = "ORD") -> DataFrame:
    sides = read_latest(spark, f"{out_dir}/changes", SIDE_KEYS, SIDE_SCHEMA)
    return _summary_from_sides(sides, origin)


# --- word counts --------------------------------------------------------------------------

WORD_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("n", T.LongType()), T.StructField("bucket", T.IntegerType()),
])


def run_word_count(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None,
                   compact_every: int | None = COMPACT_EVERY) -> None:
    """Keep the m-to-q word counts current as text files arrive; a line, identified by
    (doc_name, line_no), counts once even if its file is delivered again."""
    lines = stream_table(spark, source_dir, "corpus_lines", max_files).dropDuplicates(["doc_name", "line_no"])
    counts = qualifying_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        counts = df.select("word", "n", initial_bucket("word").alias("bucket"))
        append_and_maybe_compact(counts, batch_id, f"{out_dir}/changes", ["word"], WORD_SCHEMA, compact_every)

    run_available(counts, f"{out_dir}/checkpoints/main", on_batch)


def read_word_count(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/changes", ["word"], WORD_SCHEMA)


# --- title changes ------------------------------------------------------------------------


def run_upsert_title_changes(spark: SparkSession, source_dir: str, table: keyed.KeyedTable, checkpoint: str,
                             max_files: int | None = None, compact_every: int = 20) -> None:
    """Apply title changes to the keyed table as they arrive: each batch commits its latest
    change per movie as one atomic delta, folded into a new snapshot every ``compact_every``
    deltas. The latest ``changed_at`` wins, so a batch that is applied twice changes nothing. No batch is
    skipped by its number, which starts again at 0 when a checkpoint is lost."""
    changes = stream_table(spark, source_dir, "title_changes", max_files)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        keyed.upsert_changes(table, df, as_delta=True, compact_every=compact_every, stream=checkpoint)

    run_available(changes, checkpoint, on_batch, output_mode="append")
