"""Profiles, histories and the flight mart over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_number
from aerolake.operators import history, network, quality
from aerolake.operators.changes import table_changes
from aerolake.operators.delays import flight_date
from aerolake.operators.latest import FLIGHT_KEY, dedupe_flight_records, latest_airport_records, latest_carrier_records
from aerolake.plans.messages import topic_messages
from aerolake.plans.reports import load_airports, load_carriers, load_flights
from aerolake.plans.sql import FLIGHT_DATE_SQL, LATEST_AIRPORTS_SQL, LATEST_CARRIERS_SQL, number
from aerolake.plans.tables import DEDUPE_FLIGHT_RECORDS_SQL
from aerolake.session import work_folder
from aerolake.sinks.files import create_parquet, overwrite_parquet


def flight_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What every column of flights lacks, and what it holds as a number."""
    return quality.column_profile(load_flights(spark, folder))


OFFSET_GAPS_SQL = (
    'SELECT topic, "partition", "offset" + 1 AS first_missing, after - 1 AS last_missing, '
    "after - \"offset\" - 1 AS missing, timezone('UTC', timestamp) AS before_gap, "
    "timezone('UTC', after_time) AS after_gap FROM ("
    'SELECT *, lead("offset") OVER w AS after, lead(timestamp) OVER w AS after_time FROM topic_records '
    'WHERE "offset" IS NOT NULL WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset", timestamp)) '
    'WHERE after > "offset" + 1'
)


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets that no message of a topic partition has."""
    return quality.offset_gaps(topic_messages(spark, folder))


AIRPORT_HISTORY_SQL = (
    "WITH sent AS (SELECT * FROM airports WHERE iata IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY iata, insert_time ORDER BY uuid DESC) = 1), "
    "compared AS (SELECT *, row(airport, city, state, country, lat, longt) AS content, "
    "lag(row(airport, city, state, country, lat, longt)) OVER (PARTITION BY iata ORDER BY insert_time) AS before "
    "FROM sent) "
    "SELECT iata, CAST(row_number() OVER w AS INTEGER) AS version, airport, city, state, country, lat, longt, "
    "insert_time AS valid_from, lead(insert_time) OVER w AS valid_to FROM compared "
    "WHERE before IS NULL OR content IS DISTINCT FROM before WINDOW w AS (PARTITION BY iata ORDER BY insert_time)"
)


def airport_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of every airport's record and when each held."""
    return history.airport_history(load_airports(spark, folder))


AIRCRAFT_ROTATIONS_SQL = (
    f"WITH flown AS (SELECT uuid, TailNum, CAST({FLIGHT_DATE_SQL} AS DATE) AS flight_date, Origin, Dest, "
    f"{number('DepDelay')} AS dep_delay, {number('ArrDelay')} AS arr_delay, CAST(CRSDepTime AS INTEGER) AS departure "
    f"FROM ({DEDUPE_FLIGHT_RECORDS_SQL}) WHERE Cancelled = '0' AND TailNum NOT IN ('', 'NA', '0') "
    "AND regexp_full_match(CRSDepTime, '[0-9]{1,4}')) "
    "SELECT uuid, TailNum, flight_date, Origin, dep_delay, lag(uuid) OVER w AS previous_uuid, "
    "lag(flight_date) OVER w AS previous_date, lag(Dest) OVER w AS previous_dest, "
    "lag(arr_delay) OVER w AS previous_arr_delay FROM flown WHERE flight_date IS NOT NULL "
    "WINDOW w AS (PARTITION BY TailNum ORDER BY flight_date, departure, uuid)"
)


def aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight with the one before it by the same aircraft, to follow delays from leg to leg."""
    return history.aircraft_rotations(load_flights(spark, folder))


LATE_AIRCRAFT_ROOTS_SQL = (
    "WITH RECURSIVE legs AS MATERIALIZED (SELECT r.uuid, r.previous_uuid, f.Origin, "
    + ", ".join(f"{number('f.' + name)} AS {name}" for name in history.DELAY_CAUSES)
    + f" FROM ({AIRCRAFT_ROTATIONS_SQL}) r JOIN ({DEDUPE_FLIGHT_RECORDS_SQL}) f USING (uuid)), "
    f"worst AS MATERIALIZED (SELECT *, greatest({', '.join(history.DELAY_CAUSES)}) AS most FROM legs), "
    "inherits AS MATERIALIZED (SELECT a.uuid, a.previous_uuid, a.LateAircraftDelay AS late_minutes "
    "FROM worst a JOIN worst b ON b.uuid = a.previous_uuid WHERE a.LateAircraftDelay > 0 AND b.most > 0), "
    "back AS (SELECT uuid, previous_uuid AS root_uuid, 1 AS legs, late_minutes FROM inherits UNION ALL "
    "SELECT back.uuid, i.previous_uuid, legs + 1, back.late_minutes FROM back JOIN inherits i ON i.uuid = back.root_uuid) "
    "SELECT back.uuid, root_uuid, w.Origin AS root_origin, legs, late_minutes, CASE most "
    + " ".join(f"WHEN {name} THEN '{name}'" for name in history.DELAY_CAUSES)
    + " END AS root_cause FROM back JOIN worst w ON w.uuid = root_uuid "
    "WHERE root_uuid NOT IN (SELECT uuid FROM inherits)"
)


def trace_late_aircraft_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Delays blamed on a late aircraft, each with the flight and the cause that began them."""
    return history.late_aircraft_roots(load_flights(spark, folder))


def airport_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How central each airport is in the network of flights."""
    return network.airport_importance(load_flights(spark, folder), work_folder(spark, "airport_importance"))


AIRPORTS_AS_OF_SQL = (
    "WITH dated AS (SELECT DISTINCT ON (uuid) uuid, flight_date, Origin, Dest FROM "
    f"(SELECT *, CAST({FLIGHT_DATE_SQL} AS DATE) AS flight_date FROM flights) WHERE flight_date IS NOT NULL), "
    + ", ".join(
        f"{end} AS (SELECT f.uuid, a.airport, a.city FROM dated f JOIN airports a ON a.iata = f.{column} "
        "AND CAST(a.insert_time[:10] AS DATE) <= f.flight_date "
        "QUALIFY row_number() OVER (PARTITION BY f.uuid ORDER BY a.insert_time DESC, a.uuid DESC) = 1)"
        for end, column in (("origin", "Origin"), ("dest", "Dest"))
    )
    + " SELECT dated.*, origin.airport AS origin_airport, origin.city AS origin_city, "
    "dest.airport AS dest_airport, dest.city AS dest_city "
    "FROM dated LEFT JOIN origin USING (uuid) LEFT JOIN dest USING (uuid)"
)


def flights_with_airports_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated flight with the names that its airports had on that day."""
    return history.airports_as_of(load_flights(spark, folder), load_airports(spark, folder))


#: Columns of flights that the mart stores as numbers.
MART_NUMBERS = [
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Distance", "TaxiIn", "TaxiOut",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

FLIGHT_MART_SQL = (
    "SELECT f.* REPLACE (" + ", ".join(f"{number('f.' + name)} AS {name}" for name in MART_NUMBERS) + "), "
    "c.description AS carrier_name, o.airport AS origin_airport, o.city AS origin_city, "
    "d.airport AS dest_airport, d.city AS dest_city "
    f"FROM (SELECT *, CAST({FLIGHT_DATE_SQL} AS DATE) AS flight_date FROM ({DEDUPE_FLIGHT_RECORDS_SQL})) f "
    f"LEFT JOIN ({LATEST_CARRIERS_SQL}) c ON c.code = f.UniqueCarrier "
    f"LEFT JOIN ({LATEST_AIRPORTS_SQL}) o ON o.iata = f.Origin "
    f"LEFT JOIN ({LATEST_AIRPORTS_SQL}) d ON d.iata = f.Dest WHERE f.flight_date IS NOT NULL"
)


def write_flight_mart(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame, target: str, undated: str
) -> DataFrame:
    """Replace the mart at ``target`` by the latest version of each flight, typed and with names.

    The mart is stored by year and month of the flight's date, and a month is cut into files
    of like size however many flights it has. Flights without a real date go to ``undated``.
    Returns the mart read back.
    """
    spark = flights.sparkSession
    latest = dedupe_flight_records(flights)
    # Both tables below are written from one de-duplication.
    staged = work_folder(spark, "latest_flights")
    latest.withColumn("flight_date", flight_date(latest)).write.parquet(staged)
    dated = spark.read.parquet(staged)
    overwrite_parquet(dated.where("flight_date is null").drop("flight_date"), undated)
    typed = dated.where("flight_date is not null").withColumns({name: to_number(name) for name in MART_NUMBERS})
    names = latest_carrier_records(carriers).select("code", F.col("description").alias("carrier_name"))
    mart = typed.join(names, F.col("UniqueCarrier") == F.col("code"), "left").drop("code")
    places = latest_airport_records(airports)
    for end, column in (("origin", "Origin"), ("dest", "Dest")):
        place = places.select(
            F.col("iata").alias("code"), F.col("airport").alias(f"{end}_airport"), F.col("city").alias(f"{end}_city")
        )
        mart = mart.join(place, F.col(column) == F.col("code"), "left").drop("code")
    parts = {"flight_year": F.year("flight_date"), "flight_month": F.month("flight_date")}
    stored = mart.withColumns(parts).hint("rebalance", *parts)
    overwrite_parquet(stored, target, partition_by=list(parts))
    return spark.read.schema(stored.schema).parquet(target).select(*mart.columns)


def build_flight_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The typed flight mart, written under the shared folder and read back."""
    work = work_folder(spark, "flight_mart")
    tables = load_flights(spark, folder), load_airports(spark, folder), load_carriers(spark, folder)
    return write_flight_mart(*tables, f"{work}/modelled/flight_mart", f"{work}/quarantine/flight_mart")


def write_flight_changes(old: DataFrame, new: DataFrame, target: str) -> DataFrame:
    """Write what changed between two builds of the flights to the new folder ``target``.

    Each row of the table holds the flight's old and new values, so that
    ``operators.changes.apply_changes`` brings a copy of the old build up to date.
    Returns the changes with the uuid of each flight in both builds.
    """
    found = table_changes(old, new, FLIGHT_KEY, ignored=["insert_time", "uuid"], parts=["Year", "Month"])
    create_parquet(found, target)
    return old.sparkSession.read.schema(found.schema).parquet(target).select(
        *FLIGHT_KEY, "change", "changed_columns", F.col("old.uuid").alias("old_uuid"), F.col("new.uuid").alias("new_uuid")
    )
