"""Departures counted over sliding windows of a stream of flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.delays import flight_date
from aerolake.operators.schedule import clock_minutes

#: Written last, this time tells a stream that no record will follow.
END_TIME = "9999-12-31 00:00:00"


def _timed(flights: DataFrame, days: int) -> DataFrame:
    """Records with the time ``_sent``, the scheduled ``_departure`` and whether they are late (``_is_late``)."""
    sent = F.concat("insert_time", F.lit("+00:00")).try_cast("timestamp")
    seconds = F.unix_date(flight_date(flights)).cast("bigint") * 86_400 + clock_minutes("CRSDepTime") * 60
    timed = flights.withColumns({"_sent": sent, "_departure": F.timestamp_seconds(seconds)})
    timed = timed.withWatermark("_sent", f"{days * 24} hours")
    return timed.withColumn("_is_late", F.expr(f"coalesce(_sent > _departure + INTERVAL {days * 24} HOURS, false)"))


def _once(timed: DataFrame) -> DataFrame:
    """Each record once. Copies are late together, so only the records that a job needs have to be compared."""
    return timed.dropDuplicates(["uuid", "_sent"])


def late_records(flights: DataFrame, days: int = 7) -> DataFrame:
    """Records written more than ``days`` days after the departure, which no window counts."""
    return _once(_timed(flights, days).where("_is_late")).select(*flights.columns)


def sliding_departures(flights: DataFrame, hours: int = 3, days: int = 7) -> DataFrame:
    """Scheduled departures per ``Origin`` in windows of ``hours`` hours, one starting every hour.

    ``flights`` is a stream in order of ``insert_time``. A window is final, and comes out,
    once a record was written more than ``days`` days after its end: departures may lie
    ahead of the time of writing, so only the latter tells how far the stream is.
    A record written at ``END_TIME`` closes all windows.
    """
    sent = F.concat("insert_time", F.lit("+00:00")).try_cast("timestamp")
    # These rows count nothing; they bring the time of writing to the windows.
    clock = flights.select(sent.alias("at")).withWatermark("at", f"{days * 24} hours")
    clock = clock.select("at", F.lit(None).cast("string").alias("Origin"), F.lit(0).alias("counted"))
    in_time = _once(_timed(flights, days).where("NOT _is_late"))
    departures = in_time.select(F.col("_departure").alias("at"), "Origin", F.lit(1).alias("counted"))
    windows = clock.union(departures).groupBy(F.window("at", f"{hours} hours", "1 hour"), "Origin")
    return windows.agg(F.sum("counted").alias("departures")).where("departures > 0").select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "Origin", "departures"
    )
