"""Flight jobs against their reference SQL, and the pair-free aggregates against pair
enumeration."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import connections as ops
from tessera.plans import flights as plans
from tests.conftest import assert_matches_sql, assert_same_rows, duck_for, rows_of

CASES = [
    ("parse_flight_lines", plans.parse_flight_lines, plans.PARSE_FLIGHT_LINES_SQL),
    ("flight_line_rejects", plans.flight_line_rejects, plans.FLIGHT_LINE_REJECTS_SQL),
    ("flights_in_window", plans.flights_in_window, plans.FLIGHTS_IN_WINDOW_SQL),
    ("flight_legs", plans.flight_legs, plans.FLIGHT_LEGS_SQL),
    ("two_leg_connections", plans.two_leg_connections, plans.TWO_LEG_CONNECTIONS_SQL),
    ("two_leg_avg_delay", plans.two_leg_avg_delay, plans.TWO_LEG_AVG_DELAY_SQL),
    ("hub_connection_delays", plans.hub_connection_delays, plans.HUB_CONNECTION_DELAYS_SQL),
    ("monthly_two_leg_delay", plans.monthly_two_leg_delay, plans.MONTHLY_TWO_LEG_DELAY_SQL),
    ("two_leg_delay_by_route", plans.two_leg_delay_by_route, plans.TWO_LEG_DELAY_BY_ROUTE_SQL),
    ("route_connection_delays_by_hub", plans.route_connection_delays_by_hub, plans.ROUTE_CONNECTION_DELAYS_BY_HUB_SQL),
    ("missed_connections_by_hub", plans.missed_connections_by_hub, plans.MISSED_CONNECTIONS_BY_HUB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, tables_dir, duck, name, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_route_row_equals_single_pair_job(spark, tables_dir):
    routes = plans.two_leg_delay_by_route(spark, tables_dir)
    one = routes.where((F.col("origin") == "ORD") & (F.col("dest") == "JFK")).select(
        "avg_delay", "n_pairs", "n_with_delay"
    )
    assert_same_rows(rows_of(one), rows_of(plans.two_leg_avg_delay(spark, tables_dir)))


# Hand-made flights; the times, delays and flags are invented for this test.
FIXTURE = [
    ("2007-06-01", "ORD", "ATL", 700, 1000, 10.0, False, False),
    ("2007-06-01", "ATL", "JFK", 1100, 1300, 20.0, False, False),
    ("2007-06-01", "ATL", "JFK", 1000, 1200, 5.0, False, False),
    ("2007-06-01", "ATL", "JFK", 1500, 1700, None, False, False),
    ("2007-06-01", "ATL", "JFK", 1600, 1800, 0.0, True, False),
    ("2007-06-01", "ATL", "JFK", 1700, 1900, 0.0, False, True),
    ("2007-06-01", "ORD", "JFK", 600, 900, 50.0, False, False),
    ("2008-05-31", "ORD", "DEN", 800, 930, 0.0, False, False),
    ("2008-05-31", "DEN", "JFK", 2400, 530, 10.0, False, False),
    ("2008-06-01", "ORD", "DEN", 800, 930, 99.0, False, False),
    ("2008-06-01", "DEN", "JFK", 1200, 1700, 99.0, False, False),
]


def _fixture(spark):
    df = spark.createDataFrame(
        FIXTURE,
        "d string, origin string, dest string, dep_time int, arr_time int, arr_delay double, "
        "cancelled boolean, diverted boolean",
    )
    return df.select(F.col("d").cast("date").alias("flight_date"), *df.columns[1:])


def test_fixture_pairs_and_mean(spark):
    legs = ops.flight_legs(ops.flights_in_window(_fixture(spark)))
    pairs = ops.two_leg_pairs(legs)
    assert sorted((r.total_delay for r in pairs.collect()), key=lambda v: (v is None, v)) == [10.0, 30.0, None]
    row = ops.summarize(ops.leg_stats(legs)).collect()[0]
    assert (row.avg_delay, row.n_pairs, row.n_with_delay) == (20.0, 3, 2)


def test_no_pairs_gives_null_mean(spark):
    legs = ops.flight_legs(ops.flights_in_window(_fixture(spark), "2001-01", "2001-02"))
    row = ops.summarize(ops.leg_stats(legs)).collect()[0]
    assert (row.avg_delay, row.n_pairs, row.n_with_delay) == (None, 0, 0)


def test_single_origin_shortcut_equals_general_match(spark, tables_dir):
    legs = plans.flight_legs(spark, tables_dir)
    general = ops.summarize(ops.leg_stats(legs), "hub")
    single = ops.summarize(ops.leg_stats(legs, "ORD"), "hub")
    assert_same_rows(rows_of(single), rows_of(general))


def test_outcomes_of_random_flights(spark):
    """Made-up flights of one day among four airports, with equal times, missing values and early flights."""
    rng = random.Random(6)
    clock = lambda: rng.choice([None, 2400, 0, *(100 * rng.randrange(24) + rng.randrange(60) for _ in range(20))])
    late = lambda: rng.choice([None, 0.0, float(rng.randrange(-30, 300))])
    rows = [(rng.choice(["A", "B", "C", "D", None]), rng.choice("ABCD"), clock(), clock(), late(), late(), rng.random() < 0.1, rng.choice([False] * 9 + [None]))
            for _ in range(300)]
    minutes = lambda t: t // 100 * 60 + t % 100
    want = {}
    for x, hub, _, arr, _, late_a, *a in rows:
        for hub_b, y, dep, _, late_b, _, *b in rows:
            if hub == hub_b and None not in (x, arr, dep) and len({x, hub, y}) == 3 and arr < dep:
                made = None not in (late_a, late_b) and minutes(arr) + late_a < minutes(dep) + late_b
                outcome = 3 if a != [False, False] or b != [False, False] else 4 if None in (late_a, late_b) else 1 if made else 2
                own = want.setdefault(hub, [0] * 5)
                own[0] += 1
                own[outcome] += 1
    flights = spark.createDataFrame(rows, "origin string, dest string, planned_dep int, planned_arr int, dep_lateness double, "
                                    "arr_lateness double, cancelled boolean, diverted boolean").withColumn("flight_date", F.lit("2008-01-01").cast("date"))
    assert {r.hub: list(r)[1:] for r in ops.connection_outcomes(flights).collect()} == want


def test_outcomes_pass_each_flight_on_twice(spark, tables_dir):
    """Flights are read and merged once, and not repeated for each digit of their times."""
    plan = plans.missed_connections_by_hub(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "explode" not in plan and "Window" not in plan
