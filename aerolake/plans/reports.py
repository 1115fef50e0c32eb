"""Delay reports over the modelled flights, airports and carriers tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import delays
from aerolake.plans.sql import (
    AIRPORT_COLUMNS_SQL, FLIGHT_COLUMNS_SQL, FLIGHT_DATE_SQL, LATEST_AIRPORTS_SQL, LATEST_CARRIERS_SQL, number,
)
from aerolake.schemas import AIRPORTS, CARRIERS, FLIGHTS, bind_schema
from aerolake.session import read_table


def load_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The flights table bound to its declared schema."""
    return bind_schema(read_table(spark, folder, "flights"), FLIGHTS)


def load_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airports table bound to its declared schema."""
    return bind_schema(read_table(spark, folder, "airports"), AIRPORTS)


def load_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """The carriers table bound to its declared schema."""
    return bind_schema(read_table(spark, folder, "carriers"), CARRIERS)


DELAY_CAUSE_TOTALS_SQL = (
    f"SELECT sum({number('WeatherDelay')}) AS Weather, sum({number('NASDelay')}) AS NAS, "
    f"sum({number('SecurityDelay')}) AS Security, sum({number('LateAircraftDelay')}) AS lateAircraft, "
    f"sum({number('CarrierDelay')}) AS Carrier FROM flights"
)


def delay_cause_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the five delay causes over all flights: the primary causes of delay."""
    return delays.delay_cause_totals(load_flights(spark, folder))


DELAY_BY_ORIGIN_SQL = (
    f"SELECT Origin, count(*) AS conFlight, avg({number('DepDelay')}) AS delay "
    "FROM flights GROUP BY Origin"
)


def delay_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Flight count and mean departure delay of every origin airport."""
    return delays.delay_by_origin(load_flights(spark, folder))


MOST_DELAYED_ORIGINS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY delay DESC NULLS LAST, Origin ASC NULLS LAST) AS INTEGER) AS rank, "
    f"Origin, conFlight, delay FROM ({DELAY_BY_ORIGIN_SQL}) ORDER BY rank LIMIT 20"
)


def most_delayed_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 origin airports with the worst mean departure delay."""
    return delays.most_delayed_origins(load_flights(spark, folder), 20)


FLIGHTS_WITH_ORIGIN_AIRPORTS_SQL = (
    f"SELECT {FLIGHT_COLUMNS_SQL}, {AIRPORT_COLUMNS_SQL} FROM flights f JOIN airports a ON f.Origin = a.iata"
)


def flights_with_origin_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight joined to the airport records of its origin."""
    return delays.flights_with_origin_airports(load_flights(spark, folder), load_airports(spark, folder))


DELAY_CAUSES_BY_ORIGIN_SQL = (
    f"SELECT Origin, count(*) AS flights, sum({number('WeatherDelay')}) AS Weather, "
    f"sum({number('NASDelay')}) AS NAS, sum({number('SecurityDelay')}) AS Security, "
    f"sum({number('LateAircraftDelay')}) AS lateAircraft, sum({number('CarrierDelay')}) AS Carrier "
    "FROM flights GROUP BY Origin"
)


def delay_causes_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the five delay causes per origin airport: which causes dominate where."""
    return delays.delay_causes_by_origin(load_flights(spark, folder))


RANKED_ORIGINS_WITH_AIRPORTS_SQL = (
    f"SELECT r.rank, r.Origin, r.conFlight, r.delay, a.airport, a.city, a.state "
    f"FROM ({MOST_DELAYED_ORIGINS_SQL}) r LEFT JOIN ({LATEST_AIRPORTS_SQL}) a ON r.Origin = a.iata"
)


def ranked_origins_with_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most delayed origins with the name, city and state of each airport."""
    return delays.ranked_origins_with_airports(load_flights(spark, folder), load_airports(spark, folder), 20)


DELAY_BY_CARRIER_SQL = (
    f"SELECT s.UniqueCarrier, c.description, s.flights, s.avg_dep_delay, s.avg_arr_delay FROM "
    f"(SELECT UniqueCarrier, count(*) AS flights, avg({number('DepDelay')}) AS avg_dep_delay, "
    f"avg({number('ArrDelay')}) AS avg_arr_delay FROM flights GROUP BY UniqueCarrier) s "
    f"LEFT JOIN ({LATEST_CARRIERS_SQL}) c ON s.UniqueCarrier = c.code"
)


def delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean departure and arrival delays of every carrier, with its name."""
    return delays.delay_by_carrier(load_flights(spark, folder), load_carriers(spark, folder))


FLIGHTS_PER_ORIGIN_STATE_SQL = (
    f"SELECT a.state, count(*) AS flights, avg({number('f.DepDelay')}) AS avg_dep_delay "
    f"FROM flights f JOIN ({LATEST_AIRPORTS_SQL}) a ON f.Origin = a.iata GROUP BY a.state"
)


def flights_per_origin_state(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean departure delay by the state of the origin airport."""
    return delays.flights_per_origin_state(load_flights(spark, folder), load_airports(spark, folder))


UNMATCHED_FLIGHT_ORIGINS_SQL = (
    "SELECT 'flight_origin' AS side, Origin AS code, count(*) AS row_count FROM flights "
    "WHERE Origin IS NOT NULL AND Origin NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) "
    "GROUP BY Origin UNION ALL "
    "SELECT 'airport_code' AS side, iata AS code, count(*) AS row_count FROM airports "
    "WHERE iata IS NOT NULL AND iata NOT IN (SELECT Origin FROM flights WHERE Origin IS NOT NULL) "
    "GROUP BY iata"
)


def unmatched_flight_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Codes failing the flight-to-airport join: unknown origins and airports without flights."""
    return delays.unmatched_flight_origins(load_flights(spark, folder), load_airports(spark, folder))


TEXT_TO_NUMBER_SQL = (
    f"SELECT uuid, {number('ArrDelay')} AS ArrDelay, {number('DepDelay')} AS DepDelay, "
    f"{number('CarrierDelay')} AS CarrierDelay, {number('WeatherDelay')} AS WeatherDelay, "
    f"{number('NASDelay')} AS NASDelay, {number('SecurityDelay')} AS SecurityDelay, "
    f"{number('LateAircraftDelay')} AS LateAircraftDelay FROM flights"
)


def text_to_number(spark: SparkSession, folder: str) -> DataFrame:
    """The seven delay fields of every flight read as numbers, missing ones as NULL."""
    return delays.numeric_delays(load_flights(spark, folder))


def tail_numbers_per_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate of the distinct aircraft tail numbers flown by each carrier."""
    return delays.tail_numbers_per_carrier(load_flights(spark, folder))


CANCELLATIONS_BY_CARRIER_SQL = (
    "SELECT UniqueCarrier, count(*) AS flights, count(*) FILTER (WHERE Cancelled = '1') AS cancelled, "
    "count(*) FILTER (WHERE Cancelled = '1') / count(*) AS cancel_rate, "
    + ", ".join(
        f"count(*) FILTER (WHERE Cancelled = '1' AND CancellationCode = '{c}') AS code_{c}" for c in delays.CANCELLATION_CODES
    )
    + " FROM flights GROUP BY UniqueCarrier"
)


def cancellations_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """How often each carrier cancels flights, and for which reason code."""
    return delays.cancellations_by_carrier(load_flights(spark, folder))


DELAY_BY_DEPARTURE_HOUR_SQL = (
    "SELECT CASE WHEN regexp_full_match(CRSDepTime, '[0-9]{1,4}') AND CAST(CRSDepTime AS INTEGER) < 2400 "
    "AND CAST(CRSDepTime AS INTEGER) % 100 < 60 THEN CAST(CRSDepTime AS INTEGER) // 100 END AS hour, "
    f"count(*) AS flights, avg({number('DepDelay')}) AS avg_dep_delay, avg({number('ArrDelay')}) AS avg_arr_delay "
    "FROM flights GROUP BY 1"
)


def delay_by_departure_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean delays by the hour of the scheduled departure."""
    return delays.delay_by_departure_hour(load_flights(spark, folder))


LATE_ARRIVING_RECORDS_SQL = (
    "SELECT strftime(fd, '%Y-%m') AS flight_month, count(*) AS records, "
    "count(*) FILTER (WHERE date_diff('day', fd, ins) > 30) AS late_records, "
    "CAST(max(date_diff('day', fd, ins)) AS INTEGER) AS max_lag_days FROM ("
    f"SELECT {FLIGHT_DATE_SQL} AS fd, try_cast(substr(insert_time, 1, 10) AS DATE) AS ins FROM flights"
    ") WHERE fd IS NOT NULL AND ins IS NOT NULL GROUP BY 1"
)


def late_arriving_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight month, how many records reached the lake more than 30 days after the flight."""
    return delays.late_arriving_records(load_flights(spark, folder), 30)


BUSIEST_ROUTES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY flights DESC, Origin, Dest) AS INTEGER) AS rank, Origin, Dest, "
    f"flights, avg_arr_delay FROM (SELECT Origin, Dest, count(*) AS flights, avg({number('ArrDelay')}) AS avg_arr_delay "
    "FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest) ORDER BY rank LIMIT 20"
)


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest routes with their mean arrival delay."""
    return delays.busiest_routes(load_flights(spark, folder), 20)


TAIL_UTILISATION_SQL = (
    "SELECT TailNum, count(*) AS flights, "
    "count(DISTINCT CASE WHEN Origin IS NOT NULL AND Dest IS NOT NULL THEN struct_pack(o := Origin, d := Dest) END) AS routes "
    "FROM flights GROUP BY TailNum"
)


def tail_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """How many flights and distinct routes each aircraft tail number flies."""
    return delays.tail_utilisation(load_flights(spark, folder))


MOST_DELAYED_ROUTES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC NULLS LAST, Origin, Dest) AS INTEGER) AS rank, "
    f"Origin, Dest, flights, avg_arr_delay FROM (SELECT Origin, Dest, count(*) AS flights, "
    f"avg({number('ArrDelay')}) AS avg_arr_delay FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL "
    "GROUP BY Origin, Dest HAVING count(*) >= 50) ORDER BY rank LIMIT 20"
)


def most_delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 routes with the worst mean arrival delay among those with at least 50 flights."""
    return delays.most_delayed_routes(load_flights(spark, folder), 50, 20)


ON_TIME_RATE_BY_CARRIER_MONTH_SQL = (
    "SELECT UniqueCarrier, strftime(fd, '%Y-%m') AS flight_month, "
    "count(*) FILTER (WHERE Cancelled IS DISTINCT FROM '1') AS operated, "
    "CAST(count(*) FILTER (WHERE Cancelled IS DISTINCT FROM '1' AND arr IS NOT NULL AND arr <= 15) AS DOUBLE) "
    "/ nullif(count(*) FILTER (WHERE Cancelled IS DISTINCT FROM '1' AND arr IS NOT NULL), 0) AS on_time_rate "
    f"FROM (SELECT UniqueCarrier, Cancelled, {FLIGHT_DATE_SQL} AS fd, {number('ArrDelay')} AS arr FROM flights) "
    "WHERE fd IS NOT NULL GROUP BY 1, 2"
)


def on_time_rate_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality of each carrier per month: the share of operated flights arriving within 15 minutes."""
    return delays.on_time_rate_by_carrier_month(load_flights(spark, folder), 15.0)


DISTANCE_CHECK_SQL = (
    "WITH places AS (SELECT iata, " + number("lat") + " AS lat, " + number("longt") + " AS lon "
    f"FROM ({LATEST_AIRPORTS_SQL})), "
    "per AS (SELECT Origin, Dest, " + number("Distance") + " AS stated, count(*) AS n FROM flights "
    "WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1, 2, 3), "
    "j AS (SELECT per.*, round(2 * 3958.8 * asin(sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2) + "
    "cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))), 3) AS gc "
    "FROM per JOIN places o ON per.Origin = o.iata JOIN places d ON per.Dest = d.iata "
    "WHERE o.lat IS NOT NULL AND o.lon IS NOT NULL AND d.lat IS NOT NULL AND d.lon IS NOT NULL) "
    "SELECT Origin, Dest, sum(n) AS flights, "
    "CAST(coalesce(sum(n) FILTER (WHERE stated IS NULL OR abs(stated - gc) > 0.1 * gc), 0) AS BIGINT) AS mismatched, "
    "max(gc) AS great_circle_miles FROM j GROUP BY Origin, Dest"
)


def distance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Routes whose stated distances disagree with their airports' coordinates."""
    return delays.distance_check(load_flights(spark, folder), load_airports(spark, folder), 0.1)
