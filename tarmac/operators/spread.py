"""How lateness spreads: the late arrivals to expect once an aircraft leaves an airport.

An aircraft leaves an airport on any of its flights with equal chance. Where it arrives late, it
leaves that airport in the same way, until it arrives on time or cannot leave. The expected number
of late arrivals ``s`` solves ``s(a) = sum over b of P(a, b) * (1 + s(b))``, where ``P(a, b)`` is the
share of the flights from ``a`` that go to ``b`` and arrive late.

The equation is solved by doubling: with the late arrivals of the first ``k`` flights and the chances
of being at each airport after ``k`` late ones, those of ``2k`` follow by one join. So a network where
nearly all flights are late takes a few more rounds, not very many. Chances of all pairs of airports
stay in a distributed table; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.scratch import stored

TOLERANCE = 1e-9  # relative, for each airport


def _leading_to(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """``airports`` and all others with a way to one of them along ``routes``."""
    found, known = airports.select("airport"), -1
    while (n := found.count()) != known:
        known = n
        before = routes.join(found, F.col("dest") == F.col("airport")).select(F.col("origin").alias("airport"))
        found = stored(found.union(before).distinct(), "leading-to")
    return found


def expected_late_arrivals(flights: DataFrame) -> DataFrame:
    """``airport``, ``departures``, ``late_flights`` and ``expected_late`` of every airport in ``flights``.

    ``flights`` has ``origin``, ``dest`` and the boolean ``late``, none of them null. ``expected_late`` is 0
    without late departures and null where it is infinite: from there, an aircraft can come to airports
    which it only leaves late, for ever.
    """
    counted = flights.groupBy("origin", "dest").agg(F.count("*").alias("n"), F.count_if("late").alias("n_late"))
    routes = stored(counted, "routes")
    leaving = routes.select(F.col("origin").alias("airport"), "n", "n_late")
    reached = routes.select(F.col("dest").alias("airport"), F.lit(0).alias("n"), F.lit(0).alias("n_late"))
    sums = leaving.union(reached).groupBy("airport").agg(F.sum("n").alias("departures"), F.sum("n_late").alias("late_flights"))
    airports = stored(sums, "airports")

    late_routes = routes.filter("n_late > 0").select("origin", "dest", "n_late")
    ending = _leading_to(late_routes, airports.filter("departures = 0 or late_flights < departures"))
    endless = _leading_to(late_routes, airports.join(ending, "airport", "left_anti"))

    settled = airports.join(endless, "airport", "left_anti").filter("late_flights > 0")
    expected = stored(settled.select("airport", (F.col("late_flights") / F.col("departures")).alias("expected")), "expected")
    chance = (F.col("n_late") / F.col("departures")).alias("chance")
    steps = stored(late_routes.join(settled, F.col("origin") == F.col("airport")).select("origin", "dest", chance), "steps")
    while True:
        later = steps.join(expected, F.col("dest") == F.col("airport")).groupBy("origin")
        more = later.agg(F.sum(F.col("chance") * F.col("expected")).alias("more")).withColumnRenamed("origin", "airport")
        grown = expected.join(more, "airport", "left").select(
            "airport", (F.col("expected") + F.coalesce("more", F.lit(0.0))).alias("expected"), "more"
        )
        expected = stored(grown, "expected")
        if expected.filter(F.col("more") > TOLERANCE * F.col("expected")).isEmpty():
            break
        expected = expected.drop("more")
        onward = steps.select(F.col("origin").alias("dest"), F.col("dest").alias("next"), F.col("chance").alias("onward"))
        twice = steps.join(onward, "dest").groupBy("origin", F.col("next").alias("dest"))
        steps = stored(twice.agg(F.sum(F.col("chance") * F.col("onward")).alias("chance")).filter("chance > 0"), "steps")
    result = airports.join(expected, "airport", "left").join(endless.withColumn("endless", F.lit(True)), "airport", "left")
    finite = F.when(F.col("endless").isNull(), F.coalesce("expected", F.lit(0.0)))
    return result.select("airport", "departures", "late_flights", finite.alias("expected_late"))
