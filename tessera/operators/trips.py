"""Earliest arrivals with any number of same-day connections.

Trips grow by one flight a round. A round only continues from airports that the round before reached
earlier than any shorter trip: whoever arrives earlier can take every later flight, so nothing is missed and
trips are never listed. Flights between two airports on one day are one row, which holds at most one arrival
for each minute of departure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.connections import flown
from tessera.session import write_aside

TRIP = ["flight_date", "origin", "dest"]


def earliest_arrivals(flights: DataFrame) -> DataFrame:
    """Per day and pair of airports: ``arr_time``, the earliest arrival, and ``n_legs``, the fewest flights that arrive then.

    Flights that did not run, lack a time or airport or arrive after midnight are left out. A flight can
    be taken when it leaves after the one before has arrived.
    """
    usable = flown(flights).where("flight_date IS NOT NULL AND origin <> dest AND dep_time < arr_time")
    departures = usable.groupBy(*TRIP, "dep_time").agg(F.min("arr_time").alias("arr_time"))
    routes = write_aside(departures.groupBy(*TRIP).agg(F.collect_list(F.struct("dep_time", "arr_time")).alias("flights")), "routes")
    best = write_aside(routes.select(*TRIP, F.array_min("flights.arr_time").alias("arr_time"), F.lit(1).alias("n_legs")), "trips")
    onward = routes.select("flight_date", F.col("origin").alias("via"), "dest", "flights")
    n_legs = 1
    while not best.where(F.col("n_legs") == n_legs).isEmpty():
        reached = best.where(F.col("n_legs") == n_legs).select("flight_date", "origin", F.col("dest").alias("via"), F.col("arr_time").alias("at"))
        n_legs += 1
        next_arrival = F.expr("array_min(transform(filter(flights, f -> f.dep_time > at), f -> f.arr_time))")
        longer = reached.join(onward, ["flight_date", "via"]).where("origin <> dest").select(
            *TRIP, next_arrival.alias("arr_time"), F.lit(n_legs).alias("n_legs")).where("arr_time IS NOT NULL")
        first = best.union(longer).groupBy(*TRIP).agg(F.min(F.struct("arr_time", "n_legs")).alias("first"))
        best = write_aside(first.select(*TRIP, "first.*"), "trips")
    return best
