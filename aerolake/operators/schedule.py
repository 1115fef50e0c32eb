"""What flight schedules add up to: connections at an airport, aircraft in the air."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_number
from aerolake.operators.delays import flight_date
from aerolake.operators.latest import FLIGHT_KEY, dedupe_flight_records

DAY = 1440


def _latest(flights: DataFrame, *fields: str) -> DataFrame:
    """The latest record of each flight with its key and ``fields`` only.

    Finding the latest record moves every column it is given. The others cannot
    change the choice: records with equal ``insert_time`` and ``uuid`` are copies.
    """
    return dedupe_flight_records(flights.select(*FLIGHT_KEY, *fields, "insert_time", "uuid"))


def clock_minutes(name: str) -> Column:
    """Minutes since midnight of a clock time written h, hmm or hhmm; NULL for any other text."""
    clock = F.when(F.col(name).rlike(r"^[0-9]{1,4}\z"), F.col(name).try_cast("int"))
    hours, minutes = F.floor(clock / 100), clock % 100
    return F.when((hours < 24) & (minutes < 60), hours * 60 + minutes)


def _whole_number(name: str) -> Column:
    return F.when(F.col(name).rlike(r"^[+-]?[0-9]+\z"), F.col(name).try_cast("bigint"))


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 240) -> DataFrame:
    """``uuid``, ``Dest``, ``connections`` and ``missed`` of each flight that has a connection.

    A connection leaves the flight's destination with the same carrier ``shortest`` to
    ``longest`` minutes after the scheduled arrival. It is missed unless both delays are
    known and leave ``shortest`` minutes. Flights meet within slices of ``longest``
    minutes, so even a hub's flights are compared with those of a few hours only.
    An arrival is in one slice; a departure, which has fewer columns to move, is in
    every slice whose arrivals can reach it.
    """
    latest = _latest(flights, "CRSArrTime", "ArrDelay", "DepDelay")
    midnight = F.unix_date(flight_date(latest)).cast("bigint") * DAY
    out, arrival = clock_minutes("CRSDepTime"), clock_minutes("CRSArrTime")
    timed = latest.select(
        "uuid", "UniqueCarrier", "Origin", "Dest", (midnight + out).alias("out"),
        (midnight + arrival + F.when(arrival < out, DAY).otherwise(0)).alias("in"),
        to_number("DepDelay").alias("dep_delay"), to_number("ArrDelay").alias("arr_delay"),
    ).where(F.col("UniqueCarrier").isNotNull() & F.col("out").isNotNull() & F.col("in").isNotNull())
    # Both sides of the join are read from one list, so the latest records are looked for once.
    calls = timed.unpivot(["uuid", "UniqueCarrier", "out", "in", "dep_delay", "arr_delay"], ["Dest", "Origin"], "role", "airport")
    first = calls.where("role = 'Dest'").select(
        "uuid", "UniqueCarrier", F.col("airport").alias("Dest"), "in", "arr_delay", F.floor(F.col("in") / longest).alias("slice"),
    )
    slices = F.sequence(F.floor((F.col("out") - longest) / longest), F.floor((F.col("out") - shortest) / longest))
    second = calls.where("role = 'Origin'").select(
        F.col("UniqueCarrier").alias("carrier"), F.col("airport").alias("from"), "out", "dep_delay", F.explode(slices).alias("of"),
    )
    gap = F.col("out") - F.col("in")
    pairs = first.join(
        second,
        (F.col("UniqueCarrier") == F.col("carrier")) & (F.col("Dest") == F.col("from"))
        & (F.col("slice") == F.col("of")) & gap.between(shortest, longest),
    )
    holds = F.coalesce(gap + F.col("dep_delay") - F.col("arr_delay") >= shortest, F.lit(False))
    return pairs.groupBy("uuid", "Dest").agg(F.count("*").alias("connections"), F.count_if(~holds).alias("missed"))


def peak_aircraft_aloft(flights: DataFrame) -> DataFrame:
    """The most aircraft that each carrier had in the air in one minute of each day, and the first such minute.

    Take-offs add one and landings take one away. They are summed per minute
    before any sort, and every day begins with those already in the air, so a
    sweep never passes more than a day's minutes.
    """
    latest = _latest(flights, "AirTime", "DepDelay", "TaxiOut")
    start = (
        F.unix_date(flight_date(latest)).cast("bigint") * DAY + clock_minutes("CRSDepTime")
        + _whole_number("DepDelay") + _whole_number("TaxiOut")
    )
    air_time = _whole_number("AirTime")
    aloft = latest.select("UniqueCarrier", start.alias("start"), (start + air_time).alias("end"), air_time.alias("air_time"))
    aloft = aloft.where((F.col("air_time") > 0) & F.col("start").isNotNull())
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    aloft = aloft.select("UniqueCarrier", "start", "end", F.explode(days).alias("day"))
    begins = F.greatest(F.col("start") - F.col("day") * DAY, F.lit(0))
    ends = F.least(F.col("end") - F.col("day") * DAY, F.lit(DAY))
    events = F.array(
        F.struct(begins.alias("minute"), F.lit(1).alias("change")), F.struct(ends.alias("minute"), F.lit(-1).alias("change"))
    )
    changes = aloft.select("UniqueCarrier", "day", F.inline(events)).groupBy("UniqueCarrier", "day", "minute")
    by_minute = Window.partitionBy("UniqueCarrier", "day").orderBy("minute")
    counts = changes.agg(F.sum("change").alias("change")).withColumn("aircraft", F.sum("change").over(by_minute))
    peak = F.max(F.struct("aircraft", (-F.col("minute")).alias("before"))).alias("peak")
    return counts.groupBy("UniqueCarrier", "day").agg(peak).select(
        "UniqueCarrier", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.aircraft").alias("aircraft"), (-F.col("peak.before")).cast("int").alias("peak_minute"),
    )
