"""Flight jobs: parsing the raw on-time files, the ORD to JFK one-stop delay and its
breakdowns by hub, month and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import connections as ops
from tessera.operators.ratings import approx_quantiles
from tessera.sources.flights import flight_line_rejects as _rejects
from tessera.sources.flights import SCHEDULE, load_flights, short_flight_lines
from tessera.sources.flights import parse_flight_lines as parse_planned
from tessera.session import write_aside
from tessera.sources.tables import read_table

ORIGIN, DEST = "ORD", "JFK"
START, END = "2007-06", "2008-05"
DELAY_PROBABILITIES = (0.5, 0.9, 0.99)


def parse_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights from the raw CSV lines, headers and malformed lines skipped."""
    return load_flights(spark, tables_dir)


def flight_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight lines refused or merged, per source file and reason."""
    return _rejects(read_table(spark, tables_dir, "flight_lines"))


def flight_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed flight lines with their source file, to be repaired and loaded again; they are
    written as a table, which is returned."""
    return write_aside(short_flight_lines(read_table(spark, tables_dir, "flight_lines")), "flight-line-quarantine")


def flights_in_window(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Parsed flights dated within an inclusive range of calendar months."""
    return ops.flights_in_window(load_flights(spark, tables_dir), start, end)


def flight_legs(spark: SparkSession, tables_dir: str, origin: str = ORIGIN, dest: str = DEST, start: str = START, end: str = END) -> DataFrame:
    """Flown flights in the window tagged as first or second legs."""
    return ops.flight_legs(flights_in_window(spark, tables_dir, start, end), origin, dest)


def two_leg_connections(spark: SparkSession, tables_dir: str, origin: str = ORIGIN, dest: str = DEST, start: str = START, end: str = END) -> DataFrame:
    """Every same-day one-stop connection with both legs' delays."""
    return ops.two_leg_pairs(flight_legs(spark, tables_dir, origin, dest, start, end))


def _leg_stats(spark, tables_dir, origin, dest, start, end):
    return ops.leg_stats(flight_legs(spark, tables_dir, origin, dest, start, end), origin)


def two_leg_avg_delay(spark: SparkSession, tables_dir: str, origin: str = ORIGIN, dest: str = DEST, start: str = START, end: str = END) -> DataFrame:
    """One row: mean total delay of the connections, pair count and pairs with known delays."""
    s = ops.summarize(_leg_stats(spark, tables_dir, origin, dest, start, end))
    return s.select("avg_delay", "n_pairs", "n_with_delay")


def hub_connection_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection count and mean total delay per connecting airport."""
    s = ops.summarize(_leg_stats(spark, tables_dir, ORIGIN, DEST, START, END), "hub")
    return s.select("hub", "n_pairs", "n_with_delay", "avg_delay")


def monthly_two_leg_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection count and mean total delay per calendar month of travel."""
    stats = _leg_stats(spark, tables_dir, ORIGIN, DEST, START, END).select(
        F.year("flight_date").alias("year"), F.month("flight_date").alias("month"),
        "n_pairs", "n_with_delay", "delay_sum",
    )
    return ops.summarize(stats, "year", "month")


def two_leg_delay_by_route(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Mean total delay of one-stop connections for every ordered airport pair."""
    stats = ops.route_stats(flights_in_window(spark, tables_dir, start, end))
    return ops.summarize(stats, "origin", "dest")


def route_connection_delays_by_hub(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Mean total delay of one-stop connections for every origin, destination and connecting airport."""
    stats = ops.route_stats(flights_in_window(spark, tables_dir, start, end))
    return ops.summarize(stats, "origin", "dest", "hub")


def missed_connections_by_hub(spark: SparkSession, tables_dir: str, start: str = START, end: str = END) -> DataFrame:
    """How many planned same-day connections at each airport were made, missed or not flown."""
    flights = parse_planned(read_table(spark, tables_dir, "flight_lines"), SCHEDULE)
    return ops.connection_outcomes(ops.flights_in_window(flights, start, end))


def approx_connection_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the connections' total delay."""
    pairs = two_leg_connections(spark, tables_dir).where(F.col("total_delay").isNotNull())
    return approx_quantiles(pairs, "total_delay", DELAY_PROBABILITIES)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views by name.


def _uq(x: str) -> str:
    return (f"NULLIF(CASE WHEN starts_with({x}, '\"') THEN replace(regexp_replace({x}, '^\"|\"$', '', 'g'), "
            f"'\"\"', '\"') ELSE {x} END, '')")


_F = {name: f"fl[{pos + 1}]" for name, pos in {
    "year": 0, "month": 2, "date": 5, "origin": 11, "dest": 17, "dep": 24, "arr": 35,
    "delay": 37, "cancelled": 41, "diverted": 43}.items()}

PARSED_FLIGHTS_CTE = f"""
raw AS (SELECT DISTINCT line, source_file FROM flight_lines),
split AS (SELECT line, source_file,
  regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^,]*)', 1) AS fl FROM raw),
flights AS (
  SELECT TRY_CAST({_uq(_F['year'])} AS INTEGER) AS year,
         TRY_CAST({_uq(_F['month'])} AS INTEGER) AS month,
         CASE WHEN regexp_full_match({_uq(_F['date'])}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_uq(_F['date'])} AS DATE) END AS flight_date,
         {_uq(_F['origin'])} AS origin, {_uq(_F['dest'])} AS dest,
         TRY_CAST({_uq(_F['dep'])} AS INTEGER) AS dep_time,
         TRY_CAST({_uq(_F['arr'])} AS INTEGER) AS arr_time,
         TRY_CAST({_uq(_F['delay'])} AS DOUBLE) AS arr_delay,
         CASE TRY_CAST({_uq(_F['cancelled'])} AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END AS cancelled,
         CASE TRY_CAST({_uq(_F['diverted'])} AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END AS diverted,
         source_file
  FROM split
  WHERE line <> '' AND len(fl) >= 44 AND TRY_CAST({_uq(_F['year'])} AS INTEGER) IS NOT NULL)"""

WINDOW_CTE = """
win AS (SELECT * FROM flights WHERE flight_date >= DATE '2007-06-01' AND flight_date < DATE '2008-06-01')"""

LEGS_CTE = """
legs AS (
  SELECT flight_date, origin, dest, dep_time, arr_time, arr_delay,
         CASE WHEN origin = 'ORD' AND dest <> 'JFK' THEN 1
              WHEN dest = 'JFK' AND origin <> 'ORD' THEN 2 END AS leg
  FROM win WHERE cancelled = false AND diverted = false
    AND ((origin = 'ORD' AND dest <> 'JFK') OR (dest = 'JFK' AND origin <> 'ORD')))"""

PAIRS_CTE = """
pairs AS (
  SELECT a.flight_date, a.dest AS hub, a.dep_time AS dep1, a.arr_time AS arr1,
         b.dep_time AS dep2, b.arr_time AS arr2, a.arr_delay AS delay1, b.arr_delay AS delay2,
         a.arr_delay + b.arr_delay AS total_delay
  FROM legs a JOIN legs b ON a.leg = 1 AND b.leg = 2 AND a.dest = b.origin
   AND a.flight_date = b.flight_date AND a.arr_time < b.dep_time)"""

PARSE_FLIGHT_LINES_SQL = f"WITH {PARSED_FLIGHTS_CTE} SELECT * FROM flights"

FLIGHT_LINE_REJECTS_SQL = """
WITH per_line AS (SELECT source_file, line, count(*) AS copies FROM flight_lines GROUP BY ALL),
split AS (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^,]*)', 1) AS fl
          FROM per_line),
tagged AS (SELECT source_file, copies,
  CASE WHEN line = '' THEN 'empty' WHEN len(fl) < 44 THEN 'short'
       WHEN TRY_CAST(""" + _uq("fl[1]") + """ AS INTEGER) IS NULL THEN 'header' END AS reason
  FROM split),
counted AS (SELECT source_file, coalesce(reason, 'duplicate') AS reason,
                   CASE WHEN reason IS NULL THEN copies - 1 ELSE copies END AS n FROM tagged)
SELECT source_file, reason, sum(n) AS n_lines FROM counted GROUP BY ALL HAVING sum(n) > 0"""

FLIGHTS_IN_WINDOW_SQL = f"WITH {PARSED_FLIGHTS_CTE}, {WINDOW_CTE} SELECT * FROM win"

FLIGHT_LEGS_SQL = f"WITH {PARSED_FLIGHTS_CTE}, {WINDOW_CTE}, {LEGS_CTE} SELECT * FROM legs"

TWO_LEG_CONNECTIONS_SQL = f"WITH {PARSED_FLIGHTS_CTE}, {WINDOW_CTE}, {LEGS_CTE}, {PAIRS_CTE} SELECT * FROM pairs"

TWO_LEG_AVG_DELAY_SQL = f"""
WITH {PARSED_FLIGHTS_CTE}, {WINDOW_CTE}, {LEGS_CTE}, {PAIRS_CTE}
SELECT avg(total_delay) AS avg_delay, count(*) AS n_pairs, count(total_delay) AS n_with_delay FROM pairs"""

HUB_CONNECTION_DELAYS_SQL = f"""
WITH {PARSED_FLIGHTS_CTE}, {WINDOW_CTE}, {LEGS_CTE}, {PAIRS_CTE}
SELECT hub, count(*) AS n_pairs, count(total_delay) AS n_with_delay, avg(total_delay) AS avg_delay
FROM pairs GROUP BY hub"""

MONTHLY_TWO_LEG_DELAY_SQL = f"""
WITH {PARSED_FLIGHTS_CTE}, {WINDOW_CTE}, {LEGS_CTE}, {PAIRS_CTE}
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS n_pairs, count(total_delay) AS n_with_delay, avg(total_delay) AS avg_delay
FROM pairs GROUP BY ALL"""

TWO_LEG_DELAY_BY_ROUTE_SQL = f"""
WITH {PARSED_FLIGHTS_CTE}, {WINDOW_CTE},
f AS (SELECT * FROM win WHERE cancelled = false AND diverted = false AND origin <> dest)
SELECT a.origin, b.dest, count(*) AS n_pairs, count(a.arr_delay + b.arr_delay) AS n_with_delay,
       avg(a.arr_delay + b.arr_delay) AS avg_delay
FROM f a JOIN f b ON a.dest = b.origin AND a.flight_date = b.flight_date
 AND a.arr_time < b.dep_time AND a.origin <> b.dest
GROUP BY a.origin, b.dest"""


ROUTE_CONNECTION_DELAYS_BY_HUB_SQL = TWO_LEG_DELAY_BY_ROUTE_SQL.replace("SELECT a.origin, b.dest,", "SELECT a.origin, b.dest, a.dest AS hub,").replace(
    "GROUP BY a.origin, b.dest", "GROUP BY a.origin, b.dest, a.dest")

_PLAN = {name: _uq(f"fl[{pos + 1}]") for name, pos in {"dep": 23, "late_dep": 25, "arr": 34, "late_arr": 36}.items()}
_CLOCK = "({c} // 100 * 60 + {c} % 100)"

_SCHEDULE = f"""source_file,
         TRY_CAST({_PLAN['dep']} AS INTEGER) AS dep, TRY_CAST({_PLAN['arr']} AS INTEGER) AS arr,
         TRY_CAST({_PLAN['late_dep']} AS DOUBLE) AS late_dep, TRY_CAST({_PLAN['late_arr']} AS DOUBLE) AS late_arr
  FROM split"""

MISSED_CONNECTIONS_BY_HUB_SQL = f"""
WITH {PARSED_FLIGHTS_CTE.replace("source_file\n  FROM split", _SCHEDULE)}, {WINDOW_CTE},
f AS (SELECT *, coalesce(cancelled = false AND diverted = false, false) AS ran FROM win WHERE origin <> dest),
p AS (SELECT a.dest AS hub, CASE WHEN NOT (a.ran AND b.ran) THEN 'not_flown' WHEN a.late_arr IS NULL OR b.late_dep IS NULL THEN 'unknown'
        WHEN {_CLOCK.format(c='a.arr')} + a.late_arr < {_CLOCK.format(c='b.dep')} + b.late_dep THEN 'made' ELSE 'missed' END AS outcome
      FROM f a JOIN f b ON a.dest = b.origin AND a.flight_date = b.flight_date AND a.origin <> b.dest AND a.arr < b.dep)
SELECT hub, count(*) AS n_planned, count(*) FILTER (outcome = 'made') AS n_made, count(*) FILTER (outcome = 'missed') AS n_missed,
       count(*) FILTER (outcome = 'not_flown') AS n_not_flown, count(*) FILTER (outcome = 'unknown') AS n_unknown
FROM p GROUP BY hub"""


def two_leg_avg_delay_from_files(spark: SparkSession, paths, origin: str = ORIGIN, dest: str = DEST,
                                 start: str = START, end: str = END) -> DataFrame:
    """The one-stop mean delay computed straight from raw on-time CSV files."""
    from tessera.sources.files import scan_flight_files
    from tessera.sources.flights import parse_flight_lines as parse

    window = ops.flights_in_window(parse(scan_flight_files(spark, paths)), start, end)
    stats = ops.leg_stats(ops.flight_legs(window, origin, dest), origin)
    return ops.summarize(stats).select("avg_delay", "n_pairs", "n_with_delay")
