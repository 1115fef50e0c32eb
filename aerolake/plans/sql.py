"""Pieces of the SQL statements that restate what each job returns.

The statements restate what each job returns in plain SQL over views named
after the tables; they serve as the jobs' own checks.
"""

# A field as a number: decimal text without surrounding spaces, else NULL.
NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim({0}) AS DOUBLE) END"
)


def number(field: str) -> str:
    """SQL reading ``field`` as a number."""
    return NUMBER_SQL.format(field)


LATEST_AIRPORTS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY iata ORDER BY insert_time DESC, uuid DESC) AS rn "
    "FROM airports WHERE iata IS NOT NULL) WHERE rn = 1"
)

LATEST_CARRIERS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY code ORDER BY insert_time DESC, uuid DESC) AS rn "
    "FROM carriers WHERE code IS NOT NULL) WHERE rn = 1"
)

FLIGHT_COLUMNS_SQL = (
    "f.Year, f.Month, f.DayofMonth, f.DayOfWeek, f.DepTime, f.CRSDepTime, f.ArrTime, "
    "f.CRSArrTime, f.UniqueCarrier, f.FlightNum, f.TailNum, f.ActualElapsedTime, "
    "f.CRSElapsedTime, f.AirTime, f.ArrDelay, f.DepDelay, f.Origin, f.Dest, f.Distance, "
    "f.TaxiIn, f.TaxiOut, f.Cancelled, f.CancellationCode, f.Diverted, f.CarrierDelay, "
    "f.WeatherDelay, f.NASDelay, f.SecurityDelay, f.LateAircraftDelay, f.insert_time, f.uuid"
)

AIRPORT_COLUMNS_SQL = (
    "a.iata, a.airport, a.city, a.state, a.country, a.lat, a.longt, "
    "a.insert_time AS airport_insert_time, a.uuid AS airport_uuid"
)

# The flight's date when its date fields are whole numbers forming a real date.
FLIGHT_DATE_SQL = (
    "CASE WHEN regexp_full_match(Year, '[0-9]{1,4}') AND regexp_full_match(Month, '[0-9]{1,2}') "
    "AND regexp_full_match(DayofMonth, '[0-9]{1,2}') "
    "THEN try(make_date(CAST(Year AS INTEGER), CAST(Month AS INTEGER), CAST(DayofMonth AS INTEGER))) END"
)
