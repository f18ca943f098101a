"""On-time counts at several levels, and a forecast of arrival delays for flights that leave the gate.

The forecast is the delay at departure plus what flights gain or lose on the way: in general, on the
route, with the carrier and at the hour. Each part is learned from what those before it leave
unexplained and is drawn towards 0 where there are few flights. The model is one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import write_aside

#: A flight that arrives so many minutes late, or more, is late.
LATE = 15


def on_time_report(flights: DataFrame) -> DataFrame:
    """Counts per year and month: overall, per carrier, per departure airport and per pair of both.

    A missing value is a group of its own; ``level`` tells it from a column that the level leaves out.
    """
    ran = "cancelled = false AND diverted = false AND arr_delay"
    counts = {"n_flights": "true", "n_cancelled": "cancelled", "n_diverted": "diverted", "n_on_time": f"{ran} < {LATE}", "n_late": f"{ran} >= {LATE}"}
    month = ["year", "month"]
    pairs = flights.groupBy(*month, "carrier", "origin").agg(*(F.count_if(F.expr(rule)).alias(name) for name, rule in counts.items()))
    levels = pairs.groupingSets([month, [*month, "carrier"], [*month, "origin"], [*month, "carrier", "origin"]], *month, "carrier", "origin").agg(
        F.grouping("carrier").alias("any_carrier"), F.grouping("origin").alias("any_origin"), *(F.sum(name).alias(name) for name in counts))
    level = F.expr("CASE WHEN any_carrier + any_origin = 2 THEN 'all' WHEN any_origin = 1 THEN 'carrier' WHEN any_carrier = 1 THEN 'origin' ELSE 'carrier_origin' END")
    return levels.select(level.alias("level"), *month, "carrier", "origin", *counts, F.expr("try_divide(n_on_time, n_on_time + n_late)").alias("on_time_share"))


#: What a flight's gain on the way depends on, in the order of learning, and how many flights without any gain are added.
FEATURES = {
    "all": ("''", 0.0),
    "route": ("concat(coalesce(origin, ''), '>', coalesce(dest, ''))", 20.0),
    "carrier": ("coalesce(carrier, '')", 20.0),
    "hour": ("coalesce(cast(dep_time div 100 AS string), '')", 20.0),
}


def learn_delays(flights: DataFrame) -> DataFrame:
    """The model (feature, value, part) of flights with ``dep_lateness`` and ``arr_lateness``; rows without either don't count."""
    gain = F.col("arr_lateness") - F.col("dep_lateness")
    alike = flights.where(gain.isNotNull()).groupBy(*(F.expr(value).alias(name) for name, (value, _) in FEATURES.items()))
    rest = write_aside(alike.agg(F.count(F.lit(1)).alias("n"), F.sum(gain).alias("rest")), "delay-sums")
    model = None
    for name, (_, caution) in FEATURES.items():
        part = write_aside(rest.groupBy(F.lit(name).alias("feature"), F.col(name).alias("value")).agg(
            (F.sum("rest") / (F.sum("n") + caution)).alias("part")), f"delay-{name}")
        model = part if model is None else model.union(part)
        rest = rest.join(part.select(F.col("value").alias(name), "part"), name).withColumn("rest", F.col("rest") - F.col("n") * F.col("part")).drop("part")
    return model


def forecast_delays(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted``, the arrival delay expected when the flight leaves the gate. Unknown routes, carriers and hours count as average."""
    general = model.where("feature = 'all'").first()
    predicted = F.col("dep_lateness") + F.lit(general["part"] if general else 0.0)
    rows = flights
    for name in [name for name in FEATURES if name != "all"]:
        part = model.where(F.col("feature") == name).select(F.col("value").alias(f"_{name}"), F.col("part").alias(f"_{name}_part"))
        rows = rows.withColumn(f"_{name}", F.expr(FEATURES[name][0])).join(part, f"_{name}", "left")
        predicted = predicted + F.coalesce(f"_{name}_part", F.lit(0.0))
    return rows.select(*flights.columns, predicted.alias("predicted"))
