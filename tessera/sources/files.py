"""Raw file inputs: text lines, headerless CSV, title files and flight CSV files.

These turn files as they are delivered into the line tables the parsers expect, so a job can
start from raw files as well as from Parquet tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row (column ``value``) per text line of the files."""
    return spark.read.text(_paths(paths))


def scan_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Headerless, quote-aware CSV read by position into ``schema``; a doubled quote inside a
    quoted field stands for one quote, and unparsable values become null."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(_paths(paths))
    )


def scan_whole_lines(spark: SparkSession, paths: str | Sequence[str], encoding: str = "UTF-8") -> DataFrame:
    """Every line of the files intact (column ``line``), decoded with ``encoding``.

    The CSV reader is used with quoting off and a separator that never occurs, so commas,
    quotes and outer spaces survive, and bytes are decoded with the stated charset."""
    return (
        spark.read.schema("line string")
        .option("sep", "\u0000")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(_paths(paths))
        .select(F.coalesce(F.col("line"), F.lit("")).alias("line"))
    )


def scan_title_file(spark: SparkSession, paths: str | Sequence[str], encoding: str = "UTF-8") -> DataFrame:
    """The raw title file as the ``line`` table ``parse_title_lines`` takes."""
    return scan_whole_lines(spark, paths, encoding)


def scan_flight_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw on-time CSV files as the (line, source_file) table ``parse_flight_lines`` takes;
    ``source_file`` is the file's name."""
    lines = spark.read.text(_paths(paths)).select("value", "_metadata.file_name")
    return lines.select(F.col("value").alias("line"), F.col("file_name").alias("source_file"))


def scan_seed_file(spark: SparkSession, paths: str | Sequence[str]) -> dict[int, list[tuple[int, float, float]]]:
    """Seed centroids from a small text file, numbered in file order.

    Either one ``x,y`` per line (one seed set, config 0, clusters 0, 1, ...) or one seed set
    per line with its ``x,y`` pairs joined by ``;`` (config = line number from 0). Blank
    lines are skipped. The file is a handful of lines by nature, so it is read to the driver."""
    lines = [r.value.strip() for r in spark.read.text(_paths(paths)).collect()]
    lines = [x for x in lines if x]
    if any(";" in x for x in lines):
        sets = {}
        for cfg, line in enumerate(lines):
            pairs = [p.split(",") for p in line.split(";") if p.strip()]
            sets[cfg] = [(c, float(x), float(y)) for c, (x, y) in enumerate(pairs)]
        return sets
    return {0: [(c, float(x), float(y)) for c, (x, y) in enumerate(line.split(",") for line in lines)]}


def scan_points_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Points (x, y) from the last two tab-separated fields of each line, whatever its width;
    lines whose last two fields are not numbers are left out."""
    from tessera.sources.tsv import scan_tsv

    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    pts = scan_tsv(spark, paths, schema, from_end=True)
    return pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
