"""Departures in sliding windows of a stream that arrives in batches."""

import datetime as dt
from collections import Counter

from aerolake.schemas import FLIGHT_FIELDS
from aerolake.streaming.flights import append_rows
from aerolake.streaming.runner import AVAILABLE_NOW, run_to_end
from aerolake.streaming.windows import END_TIME, late_records, sliding_departures
from tests.conftest import bag

SCHEMA = ", ".join(f"{name} string" for name in FLIGHT_FIELDS)


def _record(uuid, written, day, clock, origin="AAA"):
    return {"uuid": uuid, "insert_time": written, "Year": "2016", "Month": "1", "DayofMonth": day, "CRSDepTime": clock, "Origin": origin}


def test_windows_come_once_when_final(spark, scratch):
    batches = [
        # A departure months ahead must not close the windows of the next ones.
        [_record("a", "2016-01-01 00:00:00", "1", "859"), _record("b", "2016-01-01 00:00:00", "31", "0")],
        [_record("c", "2016-01-08 08:30:00", "1", "830"), _record("d", "2016-01-08 08:30:01", "1", "830")],
        [_record("e", "2016-01-08 08:40:00", "1", "900", None), _record("e", "2016-01-08 08:40:00", "1", "900", None)],
        [_record("f", "2016-01-20 00:00:00", "20", "2460"), _record("g", "2016-01-20 00:00:00", "32", "100")],
        [_record("h", "2016-01-20 00:00:00", "20", "5"), {"insert_time": END_TIME}],
    ]
    counted = {"a": (1, 8), "b": (31, 0), "c": (1, 8), "e": (1, 9), "h": (20, 0)}
    seen = []
    for batch in batches:
        rows = [tuple(row.get(name) for name in FLIGHT_FIELDS) for row in batch]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/flights")
        for name, job in (("windows", sliding_departures), ("late", late_records)):
            found = job(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/flights"))
            run_to_end(append_rows(found, f"{scratch}/{name}", f"{scratch}/checkpoints/{name}", trigger=AVAILABLE_NOW))
        seen.append(spark.read.schema("departures bigint").parquet(f"{scratch}/windows").count())
    wanted = Counter()
    for uuid, (day, hour) in counted.items():
        for back in range(3):
            start = dt.datetime(2016, 1, day, hour) - dt.timedelta(hours=back)
            wanted[start, start + dt.timedelta(hours=3), None if uuid == "e" else "AAA"] += 1
    assert bag(spark.read.parquet(f"{scratch}/windows").collect()) == bag([(*key, n) for key, n in wanted.items()])
    assert seen[:3] == [0, 0, 0] and seen[3] == 6 and seen[4] == len(wanted)
    assert [r.uuid for r in spark.read.parquet(f"{scratch}/late").collect()] == ["d"]


def test_each_job_compares_only_the_records_it_needs(spark, scratch):
    """Copies count once, and no job moves or remembers the records of the other."""
    late, in_time = _record("a", "2016-01-20 00:00:00", "1", "830"), _record("b", "2016-01-20 00:00:00", "20", "5")
    undated, no_time = _record("c", "2016-01-20 00:00:00", None, "5"), _record("d", "made up", "20", "5", None)
    rows = [tuple(row.get(name) for name in FLIGHT_FIELDS) for row in (late, late, in_time, in_time, undated, no_time, no_time)]
    spark.createDataFrame([*rows, tuple({"insert_time": END_TIME}.get(name) for name in FLIGHT_FIELDS)], SCHEMA).write.parquet(f"{scratch}/flights")
    compared = {}
    for name, job in (("windows", sliding_departures), ("late", late_records)):
        found = job(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/flights"))
        run = run_to_end(append_rows(found, f"{scratch}/{name}", f"{scratch}/checkpoints/{name}", trigger=AVAILABLE_NOW))
        states = [state for progress in run.recentProgress for state in progress["stateOperators"]]
        compared[name] = sum(state["numRowsUpdated"] for state in states if state["operatorName"] == "dedupe")
    assert compared == {"windows": 4, "late": 1}
    assert [r.uuid for r in spark.read.parquet(f"{scratch}/late").collect()] == ["a"]
    assert bag(spark.read.parquet(f"{scratch}/windows").select("Origin", "departures").collect()) == bag([("AAA", 1), (None, 1)] * 3)
