"""Punctuality jobs against their reference SQL, all trips of random flights, and a simple forecast."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import delays, trips
from tessera.plans import punctuality as plans
from tests.conftest import assert_matches_sql, data_root, duck_for

CASES = [
    ("on_time_report", plans.on_time_report, plans.ON_TIME_REPORT_SQL),
    ("earliest_arrivals", plans.earliest_arrivals, plans.EARLIEST_ARRIVALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, folder, name, job, sql):
    d = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, d), duck_for(d), sql)


def test_trips_of_random_flights(spark):
    """Made-up flights of two days among seven airports, so that the earliest trips take up to several flights."""
    rng = random.Random(3)
    rows = []
    for _ in range(90):
        dep = rng.randrange(0, 2000)
        rows.append((rng.choice("12"), *rng.choices("ABCDEFG", k=2), dep, dep + rng.randrange(-50, 400), rng.random() < 0.1))
    rows += rows[:5] + [("1", None, "A", 1, 2, False), ("1", "A", "B", None, 5, False)]
    want = {}

    def fly(day, start, at, now, legs):
        for d, origin, dest, dep, arr, cancelled in rows:
            if d == day and origin == at and dep is not None and now < dep < arr and not cancelled:
                if dest != start:
                    want[day, start, dest] = min(want.get((day, start, dest), (9999, 0)), (arr, legs))
                fly(day, start, dest, arr, legs + 1)

    for day in "12":
        for start in "ABCDEFG":
            fly(day, start, start, -1, 1)
    flights = spark.createDataFrame(rows, "day string, origin string, dest string, dep_time int, arr_time int, cancelled boolean")
    flights = flights.select("*", F.concat(F.lit("2008-01-0"), "day").cast("date").alias("flight_date"), F.lit(False).alias("diverted"))
    got = {(str(r.flight_date.day), r.origin, r.dest): (r.arr_time, r.n_legs) for r in trips.earliest_arrivals(flights).collect()}
    assert got == want and max(legs for _, legs in want.values()) > 2
    assert trips.earliest_arrivals(flights.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_are_about_as_good_as_the_simple_rule(spark, folder):
    d = f"{data_root()}/{folder}"
    got = plans.arrival_delay_forecast(spark, d).collect()
    simple = duck_for(d).execute(plans.SIMPLE_DELAYS_SQL).fetchall()
    assert sorted(map(str, (tuple(r)[:7] for r in got))) == sorted(map(str, (r[:7] for r in simple)))
    error = lambda rows: math.sqrt(sum((r[6] - r[7]) ** 2 for r in rows) / len(simple))
    assert error(got) <= 1.02 * error(simple)


def test_forecast_without_knowledge_is_the_departure_delay(spark):
    """Made-up flights."""
    schema = "origin string, dest string, carrier string, dep_time int, dep_lateness double, arr_lateness double"
    flights = spark.createDataFrame([("A", "B", "X", 900, 10.0, 4.0), (None, "B", None, None, 0.0, -6.0), ("A", "C", "X", 900, None, 3.0)], schema)
    assert [r.predicted for r in delays.forecast_delays(flights.limit(1), delays.learn_delays(flights.limit(0))).collect()] == [10.0]
    model = delays.learn_delays(flights)
    assert sorted(r.predicted for r in delays.forecast_delays(flights.where("dep_lateness IS NOT NULL"), model).collect()) == pytest.approx([-6.0, 4.0])
