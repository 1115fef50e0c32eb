"""Delay reports over flights.

Every delay field is text; ``to_number`` turns decimal text into doubles and
everything else ('NA', empty, NULL) into NULL, so sums and means skip missing
values and counts still see every row. Reports aggregate the large flights
table first and join dimension tables to the small aggregate afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_number
from aerolake.operators.approx import distinct_estimate
from aerolake.operators.latest import latest_airport_records, latest_carrier_records
from aerolake.operators.ranking import top_k
from aerolake.schemas import DELAY_CAUSES

AIRPORT_JOIN_FIELDS = ["iata", "airport", "city", "state", "country", "lat", "longt"]


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """One row: the sum of each of the five delay causes over all flights."""
    return flights.agg(*[F.sum(to_number(src)).alias(name) for name, src in DELAY_CAUSES])


def delay_causes_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin: number of flights and the sum of each delay cause."""
    return flights.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.sum(to_number(src)).alias(name) for name, src in DELAY_CAUSES],
    )


def delay_by_origin(flights: DataFrame) -> DataFrame:
    """Per origin: flight count (all rows) and mean departure delay (numbers only)."""
    return flights.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("conFlight"),
        F.avg(to_number("DepDelay")).alias("delay"),
    )


def delay_order() -> list[Column]:
    """Delay descending with NULL last, ties by origin code with NULL last."""
    return [F.desc_nulls_last("delay"), F.asc_nulls_last("Origin")]


def most_delayed_origins(flights: DataFrame, k: int = 20) -> DataFrame:
    """The k origins with the greatest mean departure delay, ranked from 1.

    NULL delays rank after all numbers; ties go to the smaller code, NULL last.
    """
    return top_k(delay_by_origin(flights), delay_order(), k)


def airport_columns(airports: DataFrame) -> DataFrame:
    """Airport fields for joining, audit columns renamed so they cannot clash."""
    return airports.select(
        *AIRPORT_JOIN_FIELDS,
        F.col("insert_time").alias("airport_insert_time"),
        F.col("uuid").alias("airport_uuid"),
    )


def join_flights_airports(flights: DataFrame, airports: DataFrame, flight_key: str, airport_key: str) -> DataFrame:
    """Inner equi-join of flights to airport rows; every matching pair is a row.

    The airport table is a dimension of fixed size, so Spark's planner
    broadcasts it when its size estimate is under the broadcast threshold
    and otherwise falls back to a sort-merge join (split on skew by AQE).
    """
    a = airport_columns(airports)
    joined = flights.join(a, flights[flight_key] == a[airport_key], "inner")
    return joined.select(*[flights[c] for c in flights.columns], *[a[c] for c in a.columns])


def flights_with_origin_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight paired with each airport record of its origin code."""
    return join_flights_airports(flights, airports, "Origin", "iata")


def ranked_origins_with_airports(flights: DataFrame, airports: DataFrame, k: int = 20) -> DataFrame:
    """The k most delayed origins with name, city and state of their latest airport record."""
    ranked = most_delayed_origins(flights, k)
    places = latest_airport_records(airports).select("iata", "airport", "city", "state")
    # The ranking holds at most k rows; join the places onto it.
    joined = ranked.join(places, ranked["Origin"] == places["iata"], "left")
    return joined.select("rank", "Origin", "conFlight", "delay", "airport", "city", "state")


def delay_by_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier code: flights, mean departure and arrival delay, and the carrier's name."""
    stats = flights.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(to_number("DepDelay")).alias("avg_dep_delay"),
        F.avg(to_number("ArrDelay")).alias("avg_arr_delay"),
    )
    names = latest_carrier_records(carriers).select("code", "description")
    joined = stats.join(names, stats["UniqueCarrier"] == names["code"], "left")
    return joined.select("UniqueCarrier", "description", "flights", "avg_dep_delay", "avg_arr_delay")


def flights_per_origin_state(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per state of the origin's latest airport record: flights and mean departure delay.

    Flights are first reduced to one row per origin (count, sum and count of
    delays), so the join and the regrouping by state touch only that summary.
    """
    delay = to_number("DepDelay")
    per_origin = flights.where(F.col("Origin").isNotNull()).groupBy("Origin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(delay).alias("delay_sum"),
        F.count(delay).alias("delay_n"),
    )
    places = latest_airport_records(airports).select("iata", "state")
    joined = per_origin.join(places, per_origin["Origin"] == places["iata"], "inner")
    return joined.groupBy("state").agg(
        F.sum("n").alias("flights"),
        F.try_divide(F.sum("delay_sum"), F.sum("delay_n").cast("double")).alias("avg_dep_delay"),
    )


def unmatched_flight_origins(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes that fail the flight-to-airport join, from both sides, with row counts.

    Both sides are reduced to one row per code before the anti-joins.
    """
    origins = flights.where(F.col("Origin").isNotNull()).groupBy(F.col("Origin").alias("code")).count()
    codes = airports.where(F.col("iata").isNotNull()).groupBy(F.col("iata").alias("code")).count()
    flight_side = origins.join(codes.select("code"), "code", "left_anti").select(
        F.lit("flight_origin").alias("side"), "code", F.col("count").alias("row_count")
    )
    airport_side = codes.join(origins.select("code"), "code", "left_anti").select(
        F.lit("airport_code").alias("side"), "code", F.col("count").alias("row_count")
    )
    return flight_side.unionByName(airport_side)


def numeric_delays(flights: DataFrame) -> DataFrame:
    """Each flight's uuid with its seven delay fields read as doubles."""
    fields = ["ArrDelay", "DepDelay", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
    return flights.select("uuid", *[to_number(f).alias(f) for f in fields])


def tail_numbers_per_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier: an estimate of the number of distinct non-NULL tail numbers."""
    return distinct_estimate(flights, ["UniqueCarrier"], "TailNum", "tails_estimate")



CANCELLATION_CODES = ["A", "B", "C", "D"]


def cancellations_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, cancelled flights, the cancellation rate and cancellations by code."""
    cancelled = F.col("Cancelled") == "1"
    return flights.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(cancelled, 1)).alias("cancelled"),
        (F.count(F.when(cancelled, 1)) / F.count(F.lit(1))).alias("cancel_rate"),
        *[F.count(F.when(cancelled & (F.col("CancellationCode") == c), 1)).alias(f"code_{c}") for c in CANCELLATION_CODES],
    )


def scheduled_hour(c: Column | str) -> Column:
    """The hour of a clock time written hmm or hhmm (0..2359); NULL for anything else."""
    text = F.col(c) if isinstance(c, str) else c
    valid = text.rlike("^[0-9]{1,4}\\z") & (text.try_cast("int") < 2400) & (F.pmod(text.try_cast("int"), F.lit(100)) < 60)
    return F.when(valid, F.floor(text.try_cast("int") / 100).cast("int"))


def delay_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Per scheduled departure hour: flights and mean departure and arrival delays."""
    return flights.groupBy(scheduled_hour("CRSDepTime").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(to_number("DepDelay")).alias("avg_dep_delay"),
        F.avg(to_number("ArrDelay")).alias("avg_arr_delay"),
    )


def flight_date(flights: DataFrame) -> Column:
    """The flight's date when Year, Month and DayofMonth are whole numbers forming a real date."""
    whole = F.col("Year").rlike("^[0-9]{1,4}\\z") & F.col("Month").rlike("^[0-9]{1,2}\\z") & F.col("DayofMonth").rlike("^[0-9]{1,2}\\z")
    text = F.concat_ws("-", F.lpad("Year", 4, "0"), F.lpad("Month", 2, "0"), F.lpad("DayofMonth", 2, "0"))
    return F.when(whole, F.try_to_date(text, "yyyy-MM-dd"))


def late_arriving_records(flights: DataFrame, late_days: int = 30) -> DataFrame:
    """Per flight month: records, records decomposed more than ``late_days`` after the flight, and the longest lag.

    Rows whose flight date or insert_time does not parse are left out.
    """
    date = flight_date(flights)
    inserted = F.try_to_date(F.substring("insert_time", 1, 10), "yyyy-MM-dd")
    lag = F.datediff(inserted, date)
    dated = flights.select(F.date_format(date, "yyyy-MM").alias("flight_month"), lag.alias("lag")).where(F.col("lag").isNotNull())
    return dated.groupBy("flight_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag") > late_days, 1)).alias("late_records"),
        F.max("lag").alias("max_lag_days"),
    )


def busiest_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The k origin-destination pairs with the most flights, with their mean arrival delay."""
    routes = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(to_number("ArrDelay")).alias("avg_arr_delay"),
    )
    return top_k(routes, [F.desc("flights"), F.asc("Origin"), F.asc("Dest")], k)


def tail_utilisation(flights: DataFrame) -> DataFrame:
    """Per tail number (placeholders 'NA', '0' and NULL as their own groups): flights and distinct routes.

    A route is an (Origin, Dest) pair with both codes present. Spark counts
    the distinct pairs in two aggregation steps, each task first reducing
    its rows to distinct (tail, route) pairs, so a placeholder tail shared
    by many rows stays spread over tasks.
    """
    route = F.when(F.col("Origin").isNotNull() & F.col("Dest").isNotNull(), F.struct("Origin", "Dest"))
    return flights.groupBy("TailNum").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct(route).alias("routes"),
    )


def most_delayed_routes(flights: DataFrame, min_flights: int = 50, k: int = 20) -> DataFrame:
    """The k routes with the worst mean arrival delay among routes flown at least ``min_flights`` times.

    NULL means rank last; ties go to the smaller codes.
    """
    routes = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(to_number("ArrDelay")).alias("avg_arr_delay"),
    )
    busy = routes.where(F.col("flights") >= min_flights)
    return top_k(busy, [F.desc_nulls_last("avg_arr_delay"), F.asc("Origin"), F.asc("Dest")], k)


def on_time_rate_by_carrier_month(flights: DataFrame, within: float = 15.0) -> DataFrame:
    """Per carrier and flight month: operated flights and the share arriving within ``within`` minutes.

    Operated flights are those not cancelled ('1'). The rate counts operated
    flights whose ArrDelay is a number; NULL when none is. Rows without a
    real flight date are left out.
    """
    arr = to_number("ArrDelay")
    operated = ~F.col("Cancelled").eqNullSafe("1")
    dated = flights.select(
        "UniqueCarrier",
        F.date_format(flight_date(flights), "yyyy-MM").alias("flight_month"),
        operated.alias("operated"),
        arr.alias("arr"),
    ).where(F.col("flight_month").isNotNull())
    timed = F.col("operated") & F.col("arr").isNotNull()
    return dated.groupBy("UniqueCarrier", "flight_month").agg(
        F.count(F.when(F.col("operated"), 1)).alias("operated"),
        F.try_divide(
            F.count(F.when(timed & (F.col("arr") <= within), 1)).cast("double"),
            F.count(F.when(timed, 1)).cast("double"),
        ).alias("on_time_rate"),
    )


# Mean earth radius in statute miles, the unit of the Distance field.
EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))


def distance_check(flights: DataFrame, airports: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Per route whose airports both have coordinates: flights, and flights whose Distance is off.

    A flight is off when its Distance is not a number or differs from the
    great-circle distance between the latest coordinates of its airports
    by more than ``tolerance`` of that distance. Flights are reduced to one
    row per (route, Distance) before the join with the airports.
    """
    per_distance = flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).groupBy(
        "Origin", "Dest", to_number("Distance").alias("stated")
    ).agg(F.count(F.lit(1)).alias("n"))
    places = latest_airport_records(airports).select(
        "iata", to_number("lat").alias("lat"), to_number("longt").alias("lon")
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    o = places.select(F.col("iata").alias("Origin"), F.col("lat").alias("olat"), F.col("lon").alias("olon"))
    d = places.select(F.col("iata").alias("Dest"), F.col("lat").alias("dlat"), F.col("lon").alias("dlon"))
    joined = per_distance.join(o, "Origin").join(d, "Dest").withColumn(
        "gc", F.round(great_circle_miles(F.col("olat"), F.col("olon"), F.col("dlat"), F.col("dlon")), 3)
    )
    off = F.col("stated").isNull() | (F.abs(F.col("stated") - F.col("gc")) > F.lit(tolerance) * F.col("gc"))
    return joined.groupBy("Origin", "Dest").agg(
        F.sum("n").alias("flights"),
        F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).cast("bigint").alias("mismatched"),
        F.max("gc").alias("great_circle_miles"),
    )
