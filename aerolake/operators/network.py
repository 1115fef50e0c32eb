"""How central each airport is in the network of flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.latest import dedupe_flight_records


def _kept(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to ``path`` and read it back, so that later steps don't compute it again."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def airport_importance(flights: DataFrame, work: str, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """``code``, ``departures``, ``arrivals`` and ``score`` of every airport.

    The score is the share of time that a traveller spends at the airport who takes
    any departing flight with probability ``follow`` and else, or where none departs,
    goes on from any airport. Scores add up to 1, and each is right up to the relative
    ``error``. Flights are counted per route once; each step then reads only routes.
    Its results go to the folder ``work``, which must not exist yet.
    """
    flown = dedupe_flight_records(flights).where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    routes = _kept(flown.groupBy(F.col("Origin").alias("code"), F.col("Dest").alias("to")).agg(F.count("*").alias("n")), f"{work}/routes")
    none = F.lit(0).cast("bigint")
    ends = routes.select("code", F.col("n").alias("out"), none.alias("in")).union(routes.select("to", none, "n"))
    airports = ends.groupBy("code").agg(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"))
    airports = _kept(airports, f"{work}/airports")
    count, total = airports.agg(F.count("*"), F.sum("arrivals")).first()
    if not count:
        return airports.withColumn("score", F.lit(0.0))
    shares = routes.join(airports, "code").select("code", "to", (F.col("n") / F.col("departures")).alias("share"), F.lit(0.0).alias("own"))
    # A link of each airport to itself carries its last score along, and keeps airports without arrivals.
    links = _kept(shares.union(airports.select("code", "code", F.lit(0.0), F.lit(1.0))), f"{work}/links")
    scores = airports.select("code", ((1 - follow) / count + follow * F.col("arrivals") / total).alias("score"))
    step = 0
    while True:
        step += 1
        moved = links.join(scores, "code").groupBy(F.col("to").alias("code")).agg(
            (follow * F.sum(F.col("share") * F.col("score"))).alias("flow"), F.sum(F.col("own") * F.col("score")).alias("before")
        )
        moved = _kept(moved, f"{work}/step-{step}")
        rest = (1 - moved.agg(F.sum("flow")).first()[0]) / count
        scores = moved.select("code", (F.col("flow") + rest).alias("score"), "before")
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        # Each step shrinks the distance to the solution by ``follow``, and no score is below ``rest``.
        if change * follow / (1 - follow) <= error * rest:
            return airports.join(scores.drop("before"), "code")
