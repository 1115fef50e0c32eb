"""Table operations over the modelled flights, airports and carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import latest, relational
from aerolake.plans.reports import load_airports, load_carriers, load_flights
from aerolake.plans.sql import AIRPORT_COLUMNS_SQL, FLIGHT_COLUMNS_SQL, LATEST_AIRPORTS_SQL, LATEST_CARRIERS_SQL
from aerolake.session import work_folder

FILTER_MISSING_CARRIER_DELAY_SQL = "SELECT * FROM flights WHERE CarrierDelay <> 'NA'"


def filter_missing_carrier_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Flights whose carrier delay is recorded (neither NULL nor 'NA')."""
    return relational.filter_missing(load_flights(spark, folder), "CarrierDelay", "NA")


PROJECT_COLUMNS_SQL = "SELECT Origin, Dest, DepDelay FROM flights"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Origin, Dest and DepDelay of every flight."""
    return relational.project_columns(load_flights(spark, folder), ["Origin", "Dest", "DepDelay"])


SQL_OVER_VIEW_SQL = FILTER_MISSING_CARRIER_DELAY_SQL

# The filter as users write it, column name in another case than the table's.
TEMP_TABLE_FILTER = "SELECT * FROM temp_table WHERE carrierdelay <> 'NA'"


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """Flights registered as the session view temp_table, filtered in SQL."""
    return relational.sql_over_view(spark, load_flights(spark, folder), "temp_table", TEMP_TABLE_FILTER)


JOIN_ORIGIN_COUNTRY_SQL = (
    f"SELECT {FLIGHT_COLUMNS_SQL}, {AIRPORT_COLUMNS_SQL} FROM flights f JOIN airports a ON f.Origin = a.country"
)


def join_origin_country(spark: SparkSession, folder: str) -> DataFrame:
    """Flights joined to every airport of the country whose code equals the origin."""
    return relational.join_origin_country(load_flights(spark, folder), load_airports(spark, folder))


FULL_OUTER_JOIN_AIRPORTS_SQL = (
    "SELECT coalesce(f.Origin, a.iata) AS iata, f.Year, f.Month, f.DayofMonth, f.DayOfWeek, f.DepTime, "
    "f.CRSDepTime, f.ArrTime, f.CRSArrTime, f.UniqueCarrier, f.FlightNum, f.TailNum, f.ActualElapsedTime, "
    "f.CRSElapsedTime, f.AirTime, f.ArrDelay, f.DepDelay, f.Dest, f.Distance, f.TaxiIn, f.TaxiOut, "
    "f.Cancelled, f.CancellationCode, f.Diverted, f.CarrierDelay, f.WeatherDelay, f.NASDelay, "
    "f.SecurityDelay, f.LateAircraftDelay, f.insert_time, f.uuid, a.airport, a.city, a.state, a.country, "
    "a.lat, a.longt, a.insert_time AS airport_insert_time, a.uuid AS airport_uuid "
    "FROM flights f FULL OUTER JOIN airports a ON f.Origin = a.iata"
)


def full_outer_join_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and airports joined on the airport code, unmatched rows of both kept."""
    return relational.full_outer_join_airports(load_flights(spark, folder), load_airports(spark, folder))


DISTINCT_VALUES_SQL = "SELECT DISTINCT Origin FROM flights"


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct origin codes of flights."""
    return relational.distinct_values(load_flights(spark, folder), "Origin")


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM flights"


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flights without exactly repeated rows."""
    return relational.distinct_rows(load_flights(spark, folder))


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One airport record per pair of code and state (the latest of the pair's rows)."""
    return latest.dedupe_by_key(load_airports(spark, folder), ["iata", "state"])


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A 20-row preview of flights."""
    return relational.preview_rows(load_flights(spark, folder), 20)


LATEST_AIRPORT_RECORDS_SQL = LATEST_AIRPORTS_SQL


def latest_airport_records(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record of each airport code."""
    return latest.latest_airport_records(load_airports(spark, folder))


LATEST_CARRIER_RECORDS_SQL = LATEST_CARRIERS_SQL


def latest_carrier_records(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record of each carrier code."""
    return latest.latest_carrier_records(load_carriers(spark, folder))


DEDUPE_FLIGHT_RECORDS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Year, Month, DayofMonth, "
    "UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime ORDER BY insert_time DESC, uuid DESC) AS rn "
    "FROM flights) WHERE rn = 1"
)


def dedupe_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated flights written as a modelled table and read back."""
    from aerolake.sinks.files import overwrite_parquet

    target = f"{work_folder(spark, 'dedupe_flight_records')}/modelled/flights"
    overwrite_parquet(latest.dedupe_flight_records(load_flights(spark, folder)), target)
    return spark.read.parquet(target)
