"""Declared schemas of the lake's tables and of a topic message.

Every stored field is text: numbers, dates and coordinates arrive as strings
and are read as numbers only where a report needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names of the three tables, in their declared order.
AIRPORT_FIELDS = [
    "iata", "airport", "city", "state", "country", "lat", "longt",
    "insert_time", "uuid",
]

CARRIER_FIELDS = ["code", "description", "insert_time", "uuid"]

FLIGHT_FIELDS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay", "insert_time", "uuid",
]

AUDIT_FIELDS = ["insert_time", "uuid"]

# The five delay causes, as (report column, source field).
DELAY_CAUSES = [
    ("Weather", "WeatherDelay"),
    ("NAS", "NASDelay"),
    ("Security", "SecurityDelay"),
    ("lateAircraft", "LateAircraftDelay"),
    ("Carrier", "CarrierDelay"),
]


def text_schema(fields: list[str]) -> T.StructType:
    """A schema of nullable string fields."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


AIRPORTS = text_schema(AIRPORT_FIELDS)
CARRIERS = text_schema(CARRIER_FIELDS)
FLIGHTS = text_schema(FLIGHT_FIELDS)

TABLE_SCHEMAS = {"airports": AIRPORTS, "carriers": CARRIERS, "flights": FLIGHTS}

# Line layout of each decomposed table: the record fields without audit columns.
LINE_FIELDS = {
    name: [f.name for f in schema.fields if f.name not in AUDIT_FIELDS]
    for name, schema in TABLE_SCHEMAS.items()
}

# One message as a Kafka source delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])


class SchemaMismatch(ValueError):
    """A table lacks fields that its declared schema requires."""


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a table to a declared schema by field name.

    Names match regardless of case. Every declared field must be present,
    otherwise SchemaMismatch is raised before any data is touched. Declared
    fields come first, in declared order, with declared names and types;
    any extra columns follow unchanged.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise SchemaMismatch(f"missing declared fields: {', '.join(missing)}")
    used = set()
    cols = []
    for field in schema.fields:
        actual = by_lower[field.name.lower()]
        used.add(actual)
        c = F.col(f"`{actual}`")
        if df.schema[actual].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    extras = [F.col(f"`{n}`") for n in df.columns if n not in used]
    return df.select(*cols, *extras)
