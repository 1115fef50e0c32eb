"""Records in order of time: the versions of an airport, the flights of an aircraft."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_number
from aerolake.operators.delays import flight_date
from aerolake.operators.latest import dedupe_flight_records, latest_per_key

#: What a delay is blamed on; of equal delays the first counts.
DELAY_CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

AIRPORT_ATTRIBUTES = ["airport", "city", "state", "country", "lat", "longt"]


def airport_history(airports: DataFrame) -> DataFrame:
    """Every version of each airport's record with the time span in which it held.

    A re-sent record without a change makes no version. Of records with the same
    ``insert_time`` only the one with the greatest uuid counts. The current version has
    no ``valid_to``.
    """
    coded = airports.where(F.col("iata").isNotNull())
    sent = latest_per_key(coded, ["iata", "insert_time"], order=["uuid"], drop_null_keys=False)
    by_time = Window.partitionBy("iata").orderBy("insert_time")
    content = F.struct(*AIRPORT_ATTRIBUTES)
    changed = sent.withColumn("_changed", ~content.eqNullSafe(F.lag(content).over(by_time))).where("_changed")
    return changed.select(
        "iata",
        F.row_number().over(by_time).alias("version"),
        *AIRPORT_ATTRIBUTES,
        F.col("insert_time").alias("valid_from"),
        F.lead("insert_time").over(by_time).alias("valid_to"),
    )


def airports_as_of(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each dated flight with the records of its airports that held on its date.

    A record holds from the day it was written until the day of the next one of its
    code; of one day's records the last counts. These spans never overlap, so a
    flight meets one record at most, and a record added later changes no earlier
    flight. Rows that share a uuid are copies and give one row.
    """
    dated = flights.select("uuid", flight_date(flights).alias("flight_date"), "Origin", "Dest")
    joined = dated.where(F.col("flight_date").isNotNull()).dropDuplicates(["uuid"])
    days = airports.withColumn("_day", F.substring("insert_time", 1, 10).try_cast("date")).where(F.col("_day").isNotNull())
    spans = latest_per_key(days, ["iata", "_day"])
    until = F.lead("_day").over(Window.partitionBy("iata").orderBy("_day"))
    spans = spans.select("iata", "airport", "city", F.col("_day").alias("held_from"), until.alias("held_until"))
    for end, column in (("origin", "Origin"), ("dest", "Dest")):
        span = spans.withColumnsRenamed({"airport": f"{end}_airport", "city": f"{end}_city"})
        held = (F.col("flight_date") >= F.col("held_from")) & (
            F.col("held_until").isNull() | (F.col("flight_date") < F.col("held_until"))
        )
        joined = joined.join(span, (F.col(column) == F.col("iata")) & held, "left").drop("iata", "held_from", "held_until")
    return joined


def operated_flights(flights: DataFrame, numbers: Sequence[str] = ()) -> DataFrame:
    """Flights that an aircraft can be followed by, once each and in their latest version.

    Left out are those cancelled, without a real tail number or date, or without a
    scheduled ``departure`` of one to four digits. Columns named in ``numbers`` are added as numbers.
    """
    latest = dedupe_flight_records(flights)
    return latest.select(
        "uuid", "TailNum", flight_date(latest).alias("flight_date"), "Origin", "Dest",
        to_number("DepDelay").alias("dep_delay"), to_number("ArrDelay").alias("arr_delay"),
        F.when(F.col("CRSDepTime").rlike(r"^[0-9]{1,4}\z"), F.col("CRSDepTime").try_cast("int")).alias("departure"),
        "Cancelled", *[to_number(name).alias(name) for name in numbers],
    ).where(
        (F.col("Cancelled") == "0") & ~F.col("TailNum").isin("", "NA", "0")
        & F.col("departure").isNotNull() & F.col("flight_date").isNotNull()
    ).drop("Cancelled")


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each operated flight beside the one its aircraft flew before.

    An aircraft flies a few legs a day, which bounds the rows that are sorted together.
    """
    in_order = Window.partitionBy("TailNum").orderBy("flight_date", "departure", "uuid")
    before = F.lag(F.struct("uuid", "flight_date", "Dest", "arr_delay")).over(in_order)
    return operated_flights(flights).withColumn("before", before).select(
        "uuid", "TailNum", "flight_date", "Origin", "dep_delay",
        F.col("before.uuid").alias("previous_uuid"),
        F.col("before.flight_date").alias("previous_date"),
        F.col("before.Dest").alias("previous_dest"),
        F.col("before.arr_delay").alias("previous_arr_delay"),
    )


def late_aircraft_roots(flights: DataFrame) -> DataFrame:
    """Each flight that was late because its aircraft was, with the flight where that began.

    A flight inherits its delay when it blames a late aircraft and the aircraft's flight
    before it was delayed for any cause. The root is the last flight before it that
    inherits nothing, ``legs`` flights back, so one sweep per aircraft finds all roots.
    """
    in_order = Window.partitionBy("TailNum").orderBy("flight_date", "departure", "uuid")
    worst = F.greatest(*DELAY_CAUSES)
    cause = F.coalesce(*[F.when(F.col(name) == worst, F.lit(name)) for name in DELAY_CAUSES])
    legs = operated_flights(flights, DELAY_CAUSES).select(
        "uuid", "TailNum", "flight_date", "departure", "Origin", F.col("LateAircraftDelay").alias("late_minutes"),
        cause.alias("cause"), F.row_number().over(in_order).alias("place"),
        F.coalesce((F.col("LateAircraftDelay") > 0) & (F.lag(worst).over(in_order) > 0), F.lit(False)).alias("inherits"),
    )
    start = F.when(~F.col("inherits"), F.struct("uuid", "Origin", "cause", "place"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traced = legs.withColumn("root", F.last(start, ignorenulls=True).over(so_far)).where("inherits")
    return traced.select(
        "uuid", F.col("root.uuid").alias("root_uuid"), F.col("root.Origin").alias("root_origin"),
        (F.col("place") - F.col("root.place")).alias("legs"), "late_minutes", F.col("root.cause").alias("root_cause"),
    )
