"""Streams of flight records: corrections paired with what they correct, and aircraft followed leg by leg."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerolake.functions.numbers import to_number
from aerolake.operators.latest import FLIGHT_KEY
from aerolake.sinks.files import remove_folder
from aerolake.streaming.runner import with_trigger

_ALERT = "uuid string, alert string, TailNum string, airport string, alert_date date"
_STATE = "uuid string, day long, Dest string, reported boolean"
_DAY_MS = 86_400_000
_EPOCH = date(1970, 1, 1).toordinal()


def _sent() -> Column:
    """When a record was written; the text is read as UTC, so that 30 days are 30 times 24 hours in any session."""
    return F.concat("insert_time", F.lit("+00:00")).try_cast("timestamp")


def _versions(records: DataFrame, prefix: str) -> DataFrame:
    """Each record once, with the time it was written and its delays, all columns prefixed."""
    rows = records.select(
        *FLIGHT_KEY, "uuid", _sent().alias("sent"), to_number("DepDelay").alias("dep_delay"), to_number("ArrDelay").alias("arr_delay")
    )
    rows = rows.withWatermark("sent", "0 seconds").dropDuplicates(["uuid", "sent"])
    return rows.withColumnsRenamed({name: prefix + name for name in rows.columns})


def pair_corrections(records: DataFrame, again: DataFrame, days: int = 30) -> DataFrame:
    """Each record of a flight with every version of it sent later, within ``days`` days.

    ``records`` and ``again`` are two streams of the same records in order of
    ``insert_time``. Either side forgets a record when no partner can come any more.
    Both can also be tables; ``write_corrections`` pairs a stream batch by batch that way.
    """
    first, second = _versions(records, "a_"), _versions(again, "b_")
    same = [F.col(f"a_{name}").eqNullSafe(F.col(f"b_{name}")) for name in FLIGHT_KEY]
    later = F.expr(f"b_sent > a_sent AND b_sent <= a_sent + INTERVAL {days * 24} HOURS")
    condition = later
    for part in same:
        condition = part & condition
    return first.join(second, condition).select(
        F.col("a_uuid").alias("uuid"), F.col("b_uuid").alias("resent_uuid"),
        F.col("a_dep_delay").alias("dep_delay"), F.col("b_dep_delay").alias("resent_dep_delay"),
        F.col("a_arr_delay").alias("arr_delay"), F.col("b_arr_delay").alias("resent_arr_delay"),
    )


def write_corrections(
    records: DataFrame, out: str, checkpoint: str, days: int = 30, trigger: dict | None = None
) -> StreamingQuery:
    """Write the pairs of ``pair_corrections`` for a stream of records, each batch to its own folder in ``out``.

    Records wait for their partners in files at ``{out}_waiting``, not in memory, so a whole
    backfill can be one batch. Each batch reads what the one before it left waiting and
    leaves the records whose ``days`` days are not over. A replayed batch replaces its folders.
    Records sent before the newest of earlier batches come too late and are left out.
    """
    waiting = out.rstrip("/") + "_waiting"
    made: set[str] = set()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, known = batch.sparkSession, batch
        if batch_id:
            before = spark.read.schema(batch.schema).parquet(f"{waiting}/{batch_id - 1}")
            newest = before.agg(F.max("at")).first()[0]
            if newest is not None:
                # Copies of a record have its time, so only the newest can come again.
                seen = before.where(F.col("at") == newest).select("uuid")
                batch = batch.where(F.col("at") >= newest).join(seen, "uuid", "left_anti")
            known = before.unionByName(batch)
        pair_corrections(known, batch, days).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        newest = known.agg(F.max("at")).first()[0] or 0
        known.where(F.col("at") >= newest - days * _DAY_MS * 1000).write.mode("overwrite").parquet(f"{waiting}/{batch_id}")
        made.add(f"{waiting}/{batch_id}")
        # The batch before this one is kept, as this one may have to be replayed.
        if (over := f"{waiting}/{batch_id - 2}") in made:
            remove_folder(spark, over)

    rows = records.select(*FLIGHT_KEY, "uuid", "insert_time", "DepDelay", "ArrDelay", F.unix_micros(_sent()).alias("at"))
    writer = rows.where("at is not null").writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def _follower(days: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Alerts of one aircraft; its state is the last flight, and whether that was reported as overdue."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        uuid, day, dest, is_reported = state.get if state.exists else (None, None, None, False)
        now = state.getCurrentWatermarkMs()
        found = []
        legs = [leg for batch in batches for leg in zip(*(batch[name] for name in ("day", "departure", "uuid", "Origin", "Dest")))]
        for next_day, _, next_uuid, origin, next_dest in sorted(legs, key=lambda leg: leg[:3]):
            if day is not None and next_day - day > days and not is_reported:
                found.append((uuid, "overdue", dest, day + days + 1))
            if dest is not None and origin is not None and dest != origin:
                found.append((next_uuid, "broken", dest, next_day))
            uuid, day, dest, is_reported = next_uuid, int(next_day), next_dest, False
        due = (day + days + 1) * _DAY_MS
        if now >= due and not is_reported:
            found.append((uuid, "overdue", dest, day + days + 1))
            is_reported = True
        state.update((uuid, day, dest, is_reported))
        if now < due:
            # Goes off once any aircraft has flown on the day the next flight is overdue.
            state.setTimeoutTimestamp(due - 1)
        if found:
            uuids, kinds, airports, dates = zip(*found)
            dates = [date.fromordinal(_EPOCH + int(x)) for x in dates]
            yield pd.DataFrame({"uuid": uuids, "alert": kinds, "TailNum": key[0], "airport": airports, "alert_date": dates})

    return follow


def aircraft_alerts(flights: DataFrame, days: int = 30) -> DataFrame:
    """Alerts for aircraft that leave from elsewhere than they arrived, or stand for more than ``days`` days.

    ``flights`` is a stream of operated flights in order of their date. A 'broken' alert
    names the flight that leaves and the airport where its aircraft was; an 'overdue' one
    the last flight and its destination. Only an aircraft's last flight is kept.
    """
    day = F.unix_date("flight_date").cast("bigint")
    legs = flights.select("TailNum", "uuid", "Origin", "Dest", "departure", day.alias("day"))
    legs = legs.withColumn("at", F.timestamp_seconds(F.col("day") * 86_400)).withWatermark("at", "0 seconds")
    return legs.groupBy("TailNum").applyInPandasWithState(
        _follower(days), _ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def append_rows(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to Parquet files, each once, also after a restart."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(out)
