"""Same-day one-stop flight connections and their delays.

A connection is a first-leg flight a into a hub and a second-leg flight b out of it on the
same date with ``a.arr_time < b.dep_time`` (HHmm integers: no layover minimum, no rollover
past midnight; a null time never pairs). Its total delay is the sum of both arrival delays.

Listing the pairs (``two_leg_pairs``) is an equi-join on (hub, date) with a residual time
condition. Aggregates over the pairs (``connection_stats``) never list them: each side is
first reduced to per-(hub, date, clock time) counts and delay sums, and an as-of running sum
inside each (hub, date) window yields, for every departure time, the first legs that arrived
strictly earlier. A window holds at most the distinct clock times of one hub-day, so even a
hub carrying a large share of all flights is split by day and bounded by the clock.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_bounds(start: str, end: str) -> tuple[date, date]:
    """First day of month ``start`` and first day after month ``end`` (both ``YYYY-MM``)."""
    sy, sm = (int(x) for x in start.split("-"))
    ey, em = (int(x) for x in end.split("-"))
    ey, em = (ey + 1, 1) if em == 12 else (ey, em + 1)
    return date(sy, sm, 1), date(ey, em, 1)


def flights_in_window(flights: DataFrame, start: str = "2007-06", end: str = "2008-05", col: str = "flight_date") -> DataFrame:
    """Flights dated from the first day of ``start`` through the last day of ``end``."""
    lo, hi = month_bounds(start, end)
    return flights.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def flown(df: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted (a null flag is not false)."""
    return df.where((F.col("cancelled") == F.lit(False)) & (F.col("diverted") == F.lit(False)))


def flight_legs(window_flights: DataFrame, origin: str = "ORD", dest: str = "JFK", keep=()) -> DataFrame:
    """Flown flights tagged leg 1 (out of ``origin`` to anywhere but ``dest``) or leg 2
    (into ``dest`` from anywhere but ``origin``); all others are left out. ``keep`` names
    extra columns to carry along."""
    leg = (
        F.when((F.col("origin") == origin) & (F.col("dest") != dest), F.lit(1))
        .when((F.col("dest") == dest) & (F.col("origin") != origin), F.lit(2))
    )
    return (
        flown(window_flights)
        .select("flight_date", "origin", "dest", "dep_time", "arr_time", "arr_delay", *keep, leg.alias("leg"))
        .where(F.col("leg").isNotNull())
    )


def two_leg_pairs(legs: DataFrame) -> DataFrame:
    """Every qualifying (leg 1, leg 2) pair with both delays and their total."""
    a = legs.where(F.col("leg") == 1).select(
        "flight_date", F.col("dest").alias("hub"), F.col("dep_time").alias("dep1"),
        F.col("arr_time").alias("arr1"), F.col("arr_delay").alias("delay1"),
    )
    b = legs.where(F.col("leg") == 2).select(
        F.col("flight_date").alias("b_date"), F.col("origin").alias("b_hub"),
        F.col("dep_time").alias("dep2"), F.col("arr_time").alias("arr2"),
        F.col("arr_delay").alias("delay2"),
    )
    cond = (a.flight_date == b.b_date) & (a.hub == b.b_hub) & (a.arr1 < b.dep2)
    return a.join(b, cond, "inner").select(
        "flight_date", "hub", "dep1", "arr1", "dep2", "arr2", "delay1", "delay2",
        (F.col("delay1") + F.col("delay2")).alias("total_delay"),
    )


def _side_sums(df: DataFrame, end_col: str, time_col: str) -> DataFrame:
    return (
        df.where(F.col("hub").isNotNull() & F.col(time_col).isNotNull() & F.col(end_col).isNotNull())
        .groupBy("hub", "flight_date", end_col, F.col(time_col).alias("t"))
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.count("arr_delay").alias("nn"),
            F.coalesce(F.sum("arr_delay"), F.lit(0.0)).alias("s"),
        )
    )


def connection_stats(first: DataFrame, second: DataFrame, single_origin: str | None = None) -> DataFrame:
    """Pair statistics per (origin, dest, hub, flight_date) without listing pairs.

    ``first``: flights into the hub, columns origin, hub, flight_date, arr_time, arr_delay.
    ``second``: flights out of the hub, columns dest, hub, flight_date, dep_time, arr_delay.
    Pairs need ``origin != dest``. Output columns n_pairs, n_with_delay (pairs whose delays
    are both known) and delay_sum (sum of their totals). When every first leg leaves
    ``single_origin``, the departures need not be matched to the set of origins."""
    return stats_from_side_sums(
        _side_sums(first, "origin", "arr_time"), _side_sums(second, "dest", "dep_time"), single_origin
    )


def stats_from_side_sums(a: DataFrame, b: DataFrame, single_origin: str | None = None) -> DataFrame:
    """``connection_stats`` from pre-aggregated sides: ``a`` rows (origin, hub, flight_date,
    t = arrival, c, nn, s) and ``b`` rows (dest, hub, flight_date, t = departure, c, nn, s),
    where c counts flights, nn those with a known delay and s sums the known delays."""
    if single_origin is None:
        origins = a.select("hub", "flight_date", "origin").distinct()
        b_per_origin = b.join(origins, ["hub", "flight_date"]).where(F.col("origin") != F.col("dest"))
    else:
        b_per_origin = b.withColumn("origin", F.lit(single_origin)).where(F.col("origin") != F.col("dest"))
    union = a.select(
        "hub", "flight_date", "origin", F.lit(None).cast("string").alias("dest"), "t",
        F.lit(1).alias("kind"), "c", "nn", "s",
    ).unionByName(
        b_per_origin.select(
            "hub", "flight_date", "origin", "dest", "t", F.lit(0).alias("kind"), "c", "nn", "s"
        )
    )
    # At equal clock time departures (kind 0) sort before arrivals, so only strictly
    # earlier arrivals are in the running sums.
    w = (
        Window.partitionBy("hub", "flight_date", "origin")
        .orderBy("t", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_a = F.col("kind") == 1
    with_cum = union.select(
        "*",
        F.sum(F.when(is_a, F.col("c")).otherwise(F.lit(0))).over(w).alias("ac"),
        F.sum(F.when(is_a, F.col("nn")).otherwise(F.lit(0))).over(w).alias("ann"),
        F.sum(F.when(is_a, F.col("s")).otherwise(F.lit(0.0))).over(w).alias("as_"),
    )
    return (
        with_cum.where((F.col("kind") == 0) & (F.col("ac") > 0))
        .groupBy("origin", "dest", "hub", "flight_date")
        .agg(
            F.sum(F.col("c") * F.col("ac")).alias("n_pairs"),
            F.sum(F.col("nn") * F.col("ann")).alias("n_with_delay"),
            F.sum(F.col("s") * F.col("ann") + F.col("nn") * F.col("as_")).alias("delay_sum"),
        )
    )


def summarize(stats: DataFrame, *group_cols) -> DataFrame:
    """n_pairs, n_with_delay and avg_delay (null when no pair has both delays) per group."""
    agg = stats.groupBy(*group_cols).agg(
        F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce(F.sum("n_with_delay"), F.lit(0)).cast("long").alias("n_with_delay"),
        F.sum("delay_sum").alias("delay_sum"),
    )
    avg = F.when(F.col("n_with_delay") > 0, F.col("delay_sum") / F.col("n_with_delay"))
    out = agg.select(*agg.columns[: len(group_cols)], "n_pairs", "n_with_delay", avg.alias("avg_delay"))
    # A grouped summary has one row per group with a pair; the overall one always has a row.
    return out.where(F.col("n_pairs") > 0) if group_cols else out


def leg_stats(legs: DataFrame, origin: str | None = None) -> DataFrame:
    """``connection_stats`` for tagged legs of one origin-destination pair; pass the origin
    airport when known so departures skip the match against the set of origins."""
    first = legs.where(F.col("leg") == 1).select("origin", F.col("dest").alias("hub"), "flight_date", "arr_time", "arr_delay")
    second = legs.where(F.col("leg") == 2).select("dest", F.col("origin").alias("hub"), "flight_date", "dep_time", "arr_delay")
    return connection_stats(first, second, origin)


def route_stats(window_flights: DataFrame) -> DataFrame:
    """``connection_stats`` for every ordered airport pair, through any third airport."""
    f = flown(window_flights).where(F.col("origin") != F.col("dest"))
    first = f.select("origin", F.col("dest").alias("hub"), "flight_date", "arr_time", "arr_delay")
    second = f.select("dest", F.col("origin").alias("hub"), "flight_date", "dep_time", "arr_delay")
    return connection_stats(first, second)


#: Binary digits of a clock time HHmm.
CLOCK_BITS = 12


def _minutes(clock: str):
    return F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def hub_day_outcomes(key: tuple, legs: pa.Table) -> pa.Table:
    """For one hub and day: its planned connections, those whose flights both ran, those with known actual
    times, and those made. ``legs`` has the flights in (side 0) and out (side 1).

    Pairs are counted without being listed. Of two clock times the earlier one has a 0 in the first binary
    digit in which they differ: flights are grouped by each digit with all digits before it, where every planned
    pair meets exactly once. Within a group a running sum over the actual times counts those made. Pairs that
    return to where they came from are counted the same way per airport and taken off.
    """
    side, clock, actual = (legs[c].to_numpy() for c in ("side", "t", "actual"))
    is_known = legs["actual"].is_valid().to_numpy()
    order = np.lexsort((1 - side, actual))  # departures come first at equal times
    flags = np.stack([np.ones(len(side), np.int64), legs["ran"].to_numpy(), is_known], 1)[order]
    side, clock = side[order], clock[order].astype(np.int64)
    airport = legs["airport"].combine_chunks().dictionary_encode().indices.to_numpy()[order].astype(np.int64) + 1
    total = np.zeros(4, np.int64)
    for sign, place in ((1, np.zeros_like(airport)), (-1, airport)):
        for digit in range(CLOCK_BITS):
            use = np.flatnonzero((clock >> digit) & 1 == side)
            group = (place[use] << CLOCK_BITS | clock[use]) >> (digit + 1)
            by = np.argsort(group, kind="stable")
            use, group = use[by], group[by]
            first = np.flatnonzero(np.diff(group, prepend=-1))
            if not len(first):
                continue
            departs = side[use, None]
            arrivals, departures = flags[use] * (1 - departs), flags[use] * departs
            a, d = np.add.reduceat(arrivals, first), np.add.reduceat(departures, first)
            before = np.repeat(np.cumsum(a[:, 2]) - a[:, 2], np.diff(first, append=len(use)))
            made = (departures[:, 2] * (np.cumsum(arrivals[:, 2]) - before)).sum()
            total += sign * np.append((a * d).sum(0), made)
    return pa.table({"hub": [key[0].as_py()], **{c: [n] for c, n in zip(("planned", "ran", "known", "made"), total.tolist())}})


def connection_outcomes(flights: DataFrame) -> DataFrame:
    """Per hub, its planned connections and how many were made, missed, not flown or cannot be judged.

    A connection is planned when a flight's planned arrival is before another's planned departure, and
    made when the actual times are in that order too. Each flight is passed on twice, to the hub and day of its
    arrival and of its departure, where the pairs are counted.

    Times beyond HHmm and null airports never pair.
    """
    ran = F.coalesce((F.col("cancelled") == F.lit(False)) & (F.col("diverted") == F.lit(False)), F.lit(False))

    def side(number: int, hub: str, other: str, clock: str, lateness: str):
        return F.struct(F.lit(number).alias("side"), F.col(hub).alias("hub"), F.col(other).alias("airport"), F.col(clock).alias("t"),
                        F.when(F.col("ran"), _minutes(clock) + F.col(lateness)).alias("actual"))

    sides = F.array(side(0, "dest", "origin", "planned_arr", "arr_lateness"), side(1, "origin", "dest", "planned_dep", "dep_lateness"))
    flights = flights.where((F.col("origin") != F.col("dest")) & F.col("flight_date").isNotNull()).withColumn("ran", ran)
    legs = flights.select("flight_date", "ran", F.inline(sides)).where((F.col("t") >= 0) & (F.col("t") < 1 << CLOCK_BITS))
    days = legs.groupBy("hub", "flight_date").applyInArrow(hub_day_outcomes, "hub string, planned long, ran long, known long, made long")
    total = days.groupBy("hub").agg(*(F.sum(c).alias(c) for c in ("planned", "ran", "known", "made"))).where("planned > 0")
    return total.selectExpr("hub", "planned AS n_planned", "made AS n_made", "known - made AS n_missed", "planned - ran AS n_not_flown", "ran - known AS n_unknown")
