"""Validated rating events.

Raw rating events may be incomplete, out of range or delivered more than once. Every rating
job runs on the *valid ratings*: rows with a movie, a user, a day and a star value 1..5,
with redelivered copies (same movie, user, stars and day) merged into one rating that keeps
the earliest arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

RATING_KEY = ["movie_id", "user_id", "rating", "rated_on"]
MIN_STARS, MAX_STARS = 1, 5


def rejection_reason(
    movie="movie_id", user="user_id", day="rated_on", stars="rating"
):
    """First applicable reason a raw rating row is refused, or null for a valid row."""
    return (
        F.when(F.col(movie).isNull(), F.lit("null_movie"))
        .when(F.col(user).isNull(), F.lit("null_user"))
        .when(F.col(day).isNull(), F.lit("null_date"))
        .when(F.col(stars).isNull(), F.lit("null_rating"))
        .when(~F.col(stars).between(MIN_STARS, MAX_STARS), F.lit("bad_rating"))
    )


def split_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, quarantined rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", rejection_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that pass validation, copies not yet merged.

    Enough for aggregates that redeliveries cannot change (distinct users, first and last
    day), which then skip the merge shuffle."""
    return raw.where(rejection_reason().isNull())


def clean_ratings(raw: DataFrame) -> DataFrame:
    """One row per distinct valid rating with its earliest arrival.

    The merge shuffles on the full rating key, which spreads even a movie or user holding a
    large share of all rows evenly over tasks."""
    return (
        valid_rows(raw)
        .groupBy(*RATING_KEY)
        .agg(F.min("arrived_at").alias("first_arrived_at"))
    )


def rating_rejects(raw: DataFrame) -> DataFrame:
    """Rows refused or merged, by reason: the five validation reasons plus 'redelivery' for
    every copy of a valid rating beyond the first. One scan; invalid rows collapse to one
    group per reason in the partial aggregate."""
    reason = rejection_reason()
    keyed = raw.select(
        reason.alias("reason"),
        *[F.when(reason.isNull(), F.col(k)).alias(k) for k in RATING_KEY],
    )
    per_key = keyed.groupBy("reason", *RATING_KEY).agg(F.count(F.lit(1)).alias("copies"))
    counted = per_key.select(
        F.coalesce("reason", F.lit("redelivery")).alias("reason"),
        F.when(F.col("reason").isNull(), F.col("copies") - 1)
        .otherwise(F.col("copies"))
        .alias("n"),
    )
    return (
        counted.groupBy("reason")
        .agg(F.sum("n").cast("long").alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )


def load_valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, tables_dir, "movie_ratings"))


def write_clean_ratings(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Job: write the valid ratings to ``out_dir/valid`` and the refused rows, with their
    reason, to ``out_dir/quarantine``."""
    raw = read_table(spark, tables_dir, "movie_ratings")
    _, quarantined = split_ratings(raw)
    clean_ratings(raw).write.mode("errorifexists").parquet(f"{out_dir}/valid")
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
