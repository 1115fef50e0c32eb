"""Delay summaries that can be put together: subtotals of sums, percentiles of sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_number
from aerolake.operators.delays import flight_date
from aerolake.operators.latest import dedupe_flight_records, latest_airport_records

#: Size of a quantile sketch; its rank error is under 1% at any number of values.
SKETCH = 400


def delay_subtotals(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights and mean delays for every combination of carrier, month and state, with all subtotals.

    ``level`` adds 4, 2 and 1 where carrier, month and state are totalled over,
    which tells a subtotal from a real NULL. Flights are summed up by origin before they
    meet the airports, and the few sums are then expanded to all eight levels.
    """
    latest = dedupe_flight_records(flights)
    rows = latest.select(
        "UniqueCarrier", F.date_format(flight_date(latest), "yyyy-MM").alias("month"), "Origin",
        to_number("DepDelay").alias("dep_delay"), to_number("ArrDelay").alias("arr_delay"),
    )
    delays = ("dep_delay", "arr_delay")
    sums = [F.sum(name).alias(f"{name}_sum") for name in delays] + [F.count(name).alias(f"{name}_n") for name in delays]
    by_origin = rows.groupBy("UniqueCarrier", "month", "Origin").agg(F.count("*").alias("flights"), *sums)
    states = latest_airport_records(airports).select("iata", "state")
    located = by_origin.join(states, F.col("Origin") == F.col("iata"), "left")
    mean = lambda name: (F.sum(f"{name}_sum") / F.nullif(F.sum(f"{name}_n"), F.lit(0))).alias(f"avg_{name}")
    levels = located.cube("UniqueCarrier", "month", "state").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("flights").alias("flights"), *map(mean, delays)
    )
    return levels.select("level", "UniqueCarrier", "month", "state", "flights", "avg_dep_delay", "avg_arr_delay")


def monthly_delay_sketches(flights: DataFrame) -> DataFrame:
    """One mergeable summary of departure delays for each origin, year and month."""
    whole = lambda name: F.when(F.col(name).rlike(r"^[0-9]+\z"), F.col(name).try_cast("int"))
    rows = flights.select("Origin", whole("Year").alias("year"), whole("Month").alias("month"), to_number("DepDelay").alias("delay"))
    rows = rows.where(F.col("year").isNotNull() & F.col("month").between(1, 12) & F.col("delay").isNotNull())
    return rows.groupBy("Origin", "year", "month").agg(
        F.count("*").alias("delays"), F.kll_sketch_agg_double("delay", SKETCH).alias("sketch")
    )


def delay_percentiles(sketches: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Estimated percentiles per origin for each month and, merged from the months, for each year."""
    years = sketches.groupBy("Origin", "year").agg(
        F.lit(None).cast("int").alias("month"), F.sum("delays").alias("delays"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    quantile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}")
    return sketches.unionByName(years).select("Origin", "year", "month", "delays", *map(quantile, percents))
