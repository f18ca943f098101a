"""Raw on-time flight CSV lines, parsed by field position.

A line is split as CSV: commas separate fields, a double-quoted field may hold commas, and a
doubled quote inside it stands for one quote. An unterminated quote runs to the end of the
line. Header lines (field 0 not an integer), empty lines and lines of fewer than 44 fields
yield no flight. Fields used, by zero-based position: 0 year, 2 month, 5 flight date,
11 origin, 17 destination, 24 actual departure (HHmm), 35 actual arrival (HHmm),
37 arrival delay (minutes), 41 cancelled, 43 diverted; for planned connections also 23 and 34 planned
departure and arrival (HHmm), 25 and 36 their delays (minutes, negative when early).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# One CSV field per match, each preceded by a comma (one is put before the line): quoted
# with doubled quotes and unterminated only at the end of the line, or plain. The possessive
# repetitions need no stack, however long a field is.
FIELD_PATTERN = ',(?:"(?:[^"]|"")*+(?:"|$)|[^,]*+)'
MIN_FIELDS = 44

POSITIONS = {
    "year": 0,
    "month": 2,
    "flight_date": 5,
    "origin": 11,
    "dest": 17,
    "dep_time": 24,
    "arr_time": 35,
    "arr_delay": 37,
    "cancelled": 41,
    "diverted": 43,
    "planned_dep": 23,
    "dep_lateness": 25,
    "planned_arr": 34,
    "arr_lateness": 36,
    "carrier": 8,
    "flight_number": 10,
}

#: Fields that are read on request, and their types.
FURTHER_FIELDS = {
    "planned_dep": "int", "planned_arr": "int", "dep_lateness": "double", "arr_lateness": "double", "carrier": "string", "flight_number": "string"}
SCHEDULE = ("planned_dep", "planned_arr", "dep_lateness", "arr_lateness")


# Values are read with Spark's CSV parser; 60 columns leave room beyond the 50 of a record.
CSV_WIDTH = 60
CSV_DDL = ", ".join(f"c{i} string" for i in range(CSV_WIDTH))
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def field_count(line: Column) -> Column:
    """Number of CSV fields of the line, quotes respected."""
    return F.regexp_count(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _field(fields: Column, name: str) -> Column:
    return _blank_to_null(fields.getField(f"c{POSITIONS[name]}"))


def _flag(text: Column) -> Column:
    v = text.try_cast("double")
    return F.when(v == 1.0, F.lit(True)).when(v == 0.0, F.lit(False))


def line_reason(line: Column, n_fields: Column, fields: Column) -> Column:
    """'empty', 'short' or 'header' for lines that yield no flight, else null."""
    return (
        F.when(line == "", F.lit("empty"))
        .when(n_fields < MIN_FIELDS, F.lit("short"))
        .when(_field(fields, "year").try_cast("int").isNull(), F.lit("header"))
    )


def typed_flight(fields: Column) -> list[Column]:
    date_text = _field(fields, "flight_date")
    return [
        _field(fields, "year").try_cast("int").alias("year"),
        _field(fields, "month").try_cast("int").alias("month"),
        F.when(date_text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_text.try_cast("date"))
        .alias("flight_date"),
        _field(fields, "origin").alias("origin"),
        _field(fields, "dest").alias("dest"),
        _field(fields, "dep_time").try_cast("int").alias("dep_time"),
        _field(fields, "arr_time").try_cast("int").alias("arr_time"),
        _field(fields, "arr_delay").try_cast("double").alias("arr_delay"),
        _flag(_field(fields, "cancelled")).alias("cancelled"),
        _flag(_field(fields, "diverted")).alias("diverted"),
    ]


def split_lines(lines: DataFrame) -> DataFrame:
    """Each line with its field count and parsed fields (struct ``f``), parsed once.

    The parse runs inside a one-row generator, so filters written later on parsed columns
    read the materialized values instead of re-parsing the line for every reference."""
    parsed = F.struct(
        field_count(F.col("line")).alias("n_fields"),
        F.from_csv(F.col("line"), CSV_DDL, CSV_OPTIONS).alias("f"),
    )
    return lines.select("*", F.inline(F.array(parsed)))


def parse_flight_lines(lines: DataFrame, further: Iterable[str] = ()) -> DataFrame:
    """Typed flights, one per distinct accepted (line, source_file), with the ``further`` fields named.

    Copies are merged last, grouping on the parsed columns together with the raw line;
    filters applied to the result on parsed columns are therefore pushed below the merge
    and shrink its shuffle to the rows they keep."""
    split = split_lines(lines.select("line", "source_file"))
    accepted = split.where(line_reason(F.col("line"), F.col("n_fields"), F.col("f")).isNull())
    extra = [_field(F.col("f"), name).try_cast(FURTHER_FIELDS[name]).alias(name) for name in further]
    typed = accepted.select(*typed_flight(F.col("f")), *extra, "source_file", "line")
    return typed.distinct().drop("line")


def short_flight_lines(lines: DataFrame) -> DataFrame:
    """The lines with too few fields, as read, and how often each occurs in its source file."""
    counted = lines.groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("n_lines"))
    reason = line_reason(F.col("line"), F.col("n_fields"), F.col("f"))
    return split_lines(counted).where(reason == "short").select("source_file", "line", "n_lines")


def flight_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines refused or merged per (source_file, reason): empty, short, header, and
    'duplicate' for each further copy of an accepted line in the same file."""
    per_line = lines.groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("copies"))
    split = split_lines(per_line.withColumnRenamed("copies", "_c"))
    reason = line_reason(F.col("line"), F.col("n_fields"), F.col("f"))
    counted = split.select(
        "source_file",
        F.coalesce(reason, F.lit("duplicate")).alias("reason"),
        F.when(reason.isNull(), F.col("_c") - 1).otherwise(F.col("_c")).alias("n"),
    )
    return (
        counted.groupBy("source_file", "reason")
        .agg(F.sum("n").cast("long").alias("n_lines"))
        .where(F.col("n_lines") > 0)
    )


def load_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_flight_lines(read_table(spark, tables_dir, "flight_lines"))
