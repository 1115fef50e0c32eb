"""Keeping the latest record of each key.

Re-sent records carry a later ``insert_time`` (fixed-width text, so text order
is time order) and a new ``uuid``; ties on time go to the greatest uuid.
The winner is row number 1 of its key. Spark applies that limit in every task
before the shuffle too, which leaves one row per key and task, so a hot key
never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fields identifying one flight across re-sends.
FLIGHT_KEY = [
    "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin",
    "Dest", "CRSDepTime",
]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("insert_time", "uuid"),
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the row greatest in ``order``, all columns unchanged.

    Keys compare as exact values; NULL keys are left out when
    ``drop_null_keys``, else NULL equals NULL.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = list(order) + [c for c in rest if c not in order]
    source = df
    if drop_null_keys:
        for k in keys:
            source = source.where(F.col(k).isNotNull())
    newest_first = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in packed])
    ranked = source.withColumn("_place", F.row_number().over(newest_first))
    return ranked.where("_place = 1").select(*df.columns)


def latest_airport_records(airports: DataFrame) -> DataFrame:
    """The latest record of each non-NULL airport code."""
    return latest_per_key(airports, ["iata"])


def latest_carrier_records(carriers: DataFrame) -> DataFrame:
    """The latest record of each non-NULL carrier code."""
    return latest_per_key(carriers, ["code"])


def dedupe_flight_records(flights: DataFrame) -> DataFrame:
    """One row per flight: the latest of its re-sent versions and copies."""
    return latest_per_key(flights, FLIGHT_KEY, drop_null_keys=False)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One of each key group's own rows (the latest), NULL keys grouped together."""
    return latest_per_key(df, keys, drop_null_keys=False)


def upsert_latest(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge changes into a latest-per-key table; merging the same changes again is a no-op."""
    merged = current.unionByName(changes.select(*current.columns))
    return latest_per_key(merged, keys)
