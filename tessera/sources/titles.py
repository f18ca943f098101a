"""The raw title file: headerless ``movie_id,release_year,title`` lines without quoting.

Only the first two commas separate fields; everything after the second comma is the title,
kept byte for byte (commas, quotes, semicolons, outer spaces, accents, astral characters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

DIGITS = "^[0-9]+$"


def _parts(line: str = "line"):
    return F.split(F.col(line), ",", 3)


def title_rejection_reason(line: str = "line"):
    parts = _parts(line)
    return (
        F.when(F.col(line) == "", F.lit("empty"))
        .when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(~parts.getItem(0).rlike(DIGITS), F.lit("bad_movie_id"))
        .when(parts.getItem(0).try_cast("long").isNull(), F.lit("bad_movie_id"))
    )


def parse_title_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One typed row per movie: movie_id, release_year (null unless all digits), title.

    Identical repeated lines collapse to one row; should two different lines ever carry one
    id, the smallest line wins so the result stays deterministic."""
    parts = _parts(line)
    accepted = (
        lines.select(line)
        .where(title_rejection_reason(line).isNull())
        .select(
            parts.getItem(0).try_cast("long").alias("movie_id"),
            F.when(parts.getItem(1).rlike(DIGITS), parts.getItem(1).try_cast("int"))
            .alias("release_year"),
            parts.getItem(2).alias("title"),
            F.col(line).alias("_line"),
        )
    )
    return (
        accepted.groupBy("movie_id")
        .agg(F.min_by(F.struct("release_year", "title"), F.col("_line")).alias("t"))
        .select("movie_id", "t.release_year", "t.title")
    )


def rejected_title_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines set aside by the parser, with their text and reason."""
    reason = title_rejection_reason(line)
    return lines.select(F.col(line).alias("line"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def load_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_title_lines(read_table(spark, tables_dir, "title_lines"))
