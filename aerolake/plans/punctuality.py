"""Connections, aircraft in the air and delay summaries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import schedule, summaries
from aerolake.plans.reports import load_airports, load_flights
from aerolake.plans.sql import FLIGHT_DATE_SQL, LATEST_AIRPORTS_SQL, number
from aerolake.plans.tables import DEDUPE_FLIGHT_RECORDS_SQL
from aerolake.session import stream_path, work_folder
from aerolake.streaming import windows
from aerolake.streaming.flights import append_rows
from aerolake.streaming.runner import AVAILABLE_NOW, run_to_end


def _clock(name: str) -> str:
    """SQL reading a clock time as minutes since midnight."""
    value = f"TRY_CAST({name} AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({name}, '[0-9]{{1,4}}') AND {value} % 100 < 60 AND {value} < 2400 "
        f"THEN {value} // 100 * 60 + {value} % 100 END"
    )


_MIDNIGHT = f"datediff('day', DATE '1970-01-01', CAST({FLIGHT_DATE_SQL} AS DATE)) * 1440"

MISSED_CONNECTIONS_SQL = (
    f"WITH timed AS (SELECT *, {_MIDNIGHT} + {_clock('CRSDepTime')} AS leaves, "
    f"{_MIDNIGHT} + {_clock('CRSArrTime')} + "
    f"CASE WHEN {_clock('CRSArrTime')} < {_clock('CRSDepTime')} THEN 1440 ELSE 0 END AS arrives "
    f"FROM ({DEDUPE_FLIGHT_RECORDS_SQL})) "
    "SELECT a.uuid, a.Dest, count(*) AS connections, count(*) FILTER (WHERE NOT coalesce("
    f"b.leaves - a.arrives + {number('b.DepDelay')} - {number('a.ArrDelay')} >= 45, false)) AS missed "
    "FROM timed a JOIN timed b ON a.UniqueCarrier = b.UniqueCarrier AND a.Dest = b.Origin "
    "AND b.leaves - a.arrives BETWEEN 45 AND 240 AND a.leaves IS NOT NULL AND b.arrives IS NOT NULL "
    "GROUP BY a.uuid, a.Dest"
)


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """How many onward connections each flight had by schedule, and how many delays broke."""
    return schedule.missed_connections(load_flights(spark, folder))


def peak_aircraft_aloft(spark: SparkSession, folder: str) -> DataFrame:
    """When each carrier had most aircraft in the air on each day, and how many."""
    return schedule.peak_aircraft_aloft(load_flights(spark, folder))


DELAY_SUBTOTALS_SQL = (
    "SELECT CAST(grouping(UniqueCarrier, month, state) AS INTEGER) AS level, UniqueCarrier, month, state, "
    "count(*) AS flights, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay FROM ("
    f"SELECT UniqueCarrier, strftime(CAST({FLIGHT_DATE_SQL} AS DATE), '%Y-%m') AS month, a.state, "
    f"{number('DepDelay')} AS dep_delay, {number('ArrDelay')} AS arr_delay FROM ({DEDUPE_FLIGHT_RECORDS_SQL}) f "
    f"LEFT JOIN ({LATEST_AIRPORTS_SQL}) a ON a.iata = f.Origin) GROUP BY CUBE (UniqueCarrier, month, state)"
)


def delay_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean delays by carrier, month and state, with every subtotal in one table."""
    return summaries.delay_subtotals(load_flights(spark, folder), load_airports(spark, folder))


def delay_percentiles_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Usual and worst departure delays of each origin by month and year, from stored monthly sketches."""
    stored = work_folder(spark, "monthly_delay_sketches")
    summaries.monthly_delay_sketches(load_flights(spark, folder)).write.parquet(stored)
    return summaries.delay_percentiles(spark.read.parquet(stored))


SLIDING_DEPARTURES_SQL = (
    "WITH sent AS (SELECT DISTINCT ON (uuid) Origin, CAST(insert_time AS TIMESTAMP) AS written, "
    f"TIMESTAMP '1970-01-01' + ({_MIDNIGHT} + {_clock('CRSDepTime')}) * INTERVAL 1 MINUTE AS departure FROM flights) "
    "SELECT date_trunc('hour', departure) - back * INTERVAL 1 HOUR AS window_start, "
    "window_start + INTERVAL 3 HOURS AS window_end, Origin, count(*) AS departures "
    "FROM sent, (SELECT unnest([0, 1, 2]) AS back) WHERE written <= departure + INTERVAL 168 HOURS GROUP BY ALL"
)


def sliding_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per airport in sliding windows of three hours, from a stream that ends with the table.

    Records that came too late to count are kept in a table beside the windows.
    """
    work = work_folder(spark, "sliding_departures")
    table = load_flights(spark, folder)
    # The end of the stream is announced in a folder of its own.
    table.limit(0).write.parquet(f"{work}/end")
    paths = stream_path(folder, "flights"), f"{work}/end"

    def run_windows() -> DataFrame:
        stream, end = (spark.readStream.schema(table.schema).parquet(path) for path in paths)
        found = windows.sliding_departures(stream.union(end))
        run_to_end(append_rows(found, f"{work}/windows", f"{work}/checkpoints/windows", trigger=AVAILABLE_NOW))
        return found

    late = windows.late_records(spark.readStream.schema(table.schema).parquet(paths[0]))
    run_to_end(append_rows(late, f"{work}/late", f"{work}/checkpoints/late", trigger=AVAILABLE_NOW))
    run_windows()
    end = [F.lit(windows.END_TIME if name == "insert_time" else None).cast("string").alias(name) for name in table.columns]
    spark.range(1).select(*end).write.mode("append").parquet(f"{work}/end")
    return spark.read.schema(run_windows().schema).parquet(f"{work}/windows")
