"""Punctuality jobs over the raw on-time files: monthly reports, expected delays and the fastest trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import delays, trips
from tessera.plans.flights import PARSED_FLIGHTS_CTE, WINDOW_CTE, _uq, flights_in_window
from tessera.session import fresh_dir
from tessera.sources.flights import parse_flight_lines
from tessera.sources.tables import read_table

CUTOFF = "2008-06-01"


def on_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights on time, late, cancelled and diverted per month, with subtotals by carrier and departure airport."""
    return delays.on_time_report(parse_flight_lines(read_table(spark, tables_dir, "flight_lines"), ["carrier"]))


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day and pair of airports, the earliest arrival with any number of connections."""
    return trips.earliest_arrivals(flights_in_window(spark, tables_dir))


def landed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated flights that ran and whose delays at both ends are known."""
    flights = parse_flight_lines(read_table(spark, tables_dir, "flight_lines"), ["carrier", "flight_number", "dep_lateness", "arr_lateness"])
    return flights.where("NOT cancelled AND NOT diverted AND flight_date IS NOT NULL AND dep_lateness IS NOT NULL AND arr_lateness IS NOT NULL")


def train_delay_model(spark: SparkSession, tables_dir: str, path: str, cutoff: str = CUTOFF) -> None:
    """Job: learn from all flights before ``cutoff`` and save the model at ``path``."""
    delays.learn_delays(landed_flights(spark, tables_dir).where(F.col("flight_date") < F.lit(cutoff).cast("date"))).write.parquet(path)


def forecast_flights(spark: SparkSession, tables_dir: str, path: str, cutoff: str = CUTOFF) -> DataFrame:
    """Job: the flights from ``cutoff`` on, each with the arrival delay that the saved model expects."""
    later = landed_flights(spark, tables_dir).where(F.col("flight_date") >= F.lit(cutoff).cast("date"))
    return delays.forecast_delays(later, spark.read.parquet(path)).select(
        "flight_date", "carrier", "flight_number", "origin", "dest", F.col("dep_lateness").alias("dep_delay"), F.col("arr_lateness").alias("arr_delay"), "predicted")


def arrival_delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the delays of later flights from earlier ones, with a model saved in between."""
    path = fresh_dir(spark, "delay-model")
    train_delay_model(spark, tables_dir, path)
    return forecast_flights(spark, tables_dir, path)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


def _flights_with(**positions: int) -> str:
    more = ", ".join(f"{_uq(f'fl[{at + 1}]')} AS {name}" for name, at in positions.items())
    return PARSED_FLIGHTS_CTE.replace("source_file\n  FROM split", f"source_file, {more}\n  FROM split")


ON_TIME_REPORT_SQL = f"""
WITH {_flights_with(carrier=8)}, f AS (SELECT *, CASE WHEN NOT cancelled AND NOT diverted THEN arr_delay < 15 END AS on_time FROM flights)
SELECT CASE grouping(carrier, origin) WHEN 3 THEN 'all' WHEN 1 THEN 'carrier' WHEN 2 THEN 'origin' ELSE 'carrier_origin' END AS level,
       year, month, carrier, origin, count(*) AS n_flights, count(*) FILTER (cancelled) AS n_cancelled, count(*) FILTER (diverted) AS n_diverted,
       count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late, avg(CAST(on_time AS INTEGER)) AS on_time_share
FROM f GROUP BY GROUPING SETS ((year, month), (year, month, carrier), (year, month, origin), (year, month, carrier, origin))"""

#: Every trip, flight by flight.
EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE {PARSED_FLIGHTS_CTE}, {WINDOW_CTE},
f AS (SELECT DISTINCT flight_date, origin, dest, dep_time, arr_time FROM win WHERE NOT cancelled AND NOT diverted AND dep_time < arr_time
      AND origin IS NOT NULL AND dest IS NOT NULL),
trips AS (SELECT flight_date, origin, dest, arr_time, 1 AS n_legs FROM f
          UNION SELECT t.flight_date, t.origin, f.dest, f.arr_time, t.n_legs + 1
          FROM trips t JOIN f ON f.flight_date = t.flight_date AND f.origin = t.dest AND t.arr_time < f.dep_time)
SELECT flight_date, origin, dest, min(arr_time) AS arr_time, arg_min(n_legs, (arr_time, n_legs)) AS n_legs
FROM trips WHERE origin <> dest GROUP BY ALL"""

#: Forecasts by the delay at departure and the mean gain on the way alone.
SIMPLE_DELAYS_SQL = f"""
WITH {_flights_with(carrier=8, flight_number=10, late_dep=25, late_arr=36)},
f AS (SELECT flight_date, carrier, flight_number, origin, dest, TRY_CAST(late_dep AS DOUBLE) AS dep_delay, TRY_CAST(late_arr AS DOUBLE) AS arrived
      FROM flights WHERE NOT cancelled AND NOT diverted)
SELECT *, dep_delay + (SELECT avg(arrived - dep_delay) FROM f WHERE flight_date < DATE '{CUTOFF}') AS predicted
FROM f WHERE flight_date >= DATE '{CUTOFF}' AND dep_delay IS NOT NULL AND arrived IS NOT NULL"""
