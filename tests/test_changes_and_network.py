"""Changes between builds, the roots of late aircraft, central airports and bursts of messages."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.operators.changes import apply_changes, table_changes
from aerolake.operators.history import late_aircraft_roots
from aerolake.operators.network import airport_importance
from aerolake.plans import history, streams
from aerolake.schemas import FLIGHT_FIELDS
from aerolake.session import work_folder
from aerolake.sources.topics import TOPIC_RECORD, TopicSource
from aerolake.streaming.bursts import stream_bursts
from aerolake.streaming.runner import AVAILABLE_NOW, run_to_end
from tests.conftest import bag


@pytest.mark.parametrize("query, sql", [
    (history.trace_late_aircraft_delay, history.LATE_AIRCRAFT_ROOTS_SQL),
    (streams.topic_bursts, streams.TOPIC_BURSTS_SQL),
])
def test_queries_equal_their_sql(spark, duck, sf001, query, sql):
    wanted = duck.execute(sql).fetchall()
    assert wanted and bag(query(spark, sf001).collect()) == bag(wanted)


def _flights(spark, rows):
    """Flights with the given fields, all others NULL."""
    filled = [tuple(row.get(name) for name in FLIGHT_FIELDS) for row in rows]
    return spark.createDataFrame(filled, ", ".join(f"{name} string" for name in FLIGHT_FIELDS))


BUILD = "year string, id string, a string, b string, stamp string"
OLD = [("1", "x", "p", "q", "s1"), ("1", None, "p", None, "s1"), (None, "y", "p", "q", "s1"), ("2", "z", None, "q", "s1"), ("3", "gone", "p", "q", "s1")]
NEW = [("1", "x", "p", "q", "s2"), ("1", None, None, "p", "s2"), (None, "y", "P", "q", "s2"), ("2", "z", None, "q", "s2"), ("4", None, None, None, None)]


@pytest.mark.parametrize("parts", [[], ["year"]])
def test_changes_turn_the_old_build_into_the_new_one(spark, parts):
    old, new = spark.createDataFrame(OLD, BUILD), spark.createDataFrame(NEW, BUILD)
    found = table_changes(old, new, ["year", "id"], ["stamp"], parts)
    assert bag(found.select("year", "id", "change", "changed_columns").collect()) == bag([
        ("1", None, "changed", ["a", "b"]), (None, "y", "changed", ["a"]), ("3", "gone", "removed", []), ("4", None, "added", []),
    ])
    assert bag(apply_changes(old, found, ["year", "id"]).drop("stamp").collect()) == bag([row[:4] for row in NEW])
    back = table_changes(new, old, ["year", "id"], ["stamp"], parts)
    assert {(r.id, r.change) for r in back.collect()} == {(None, "changed"), ("y", "changed"), ("gone", "added"), (None, "removed")}
    assert table_changes(old, old, ["year", "id"], ["stamp"], parts).count() == 0
    assert table_changes(old.limit(0), new, ["year", "id"], ["stamp"], parts).where("change = 'added'").count() == len(NEW)


def test_only_the_comparison_itself_shuffles_the_builds(spark, scratch):
    """Picking the parts that differ leaves the rows where they are, however large the builds are."""
    spark.createDataFrame(OLD, BUILD).write.parquet(f"{scratch}/old")
    spark.createDataFrame(NEW, BUILD).write.parquet(f"{scratch}/new")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1")  # so that every table counts as large
    try:
        old, new = spark.read.parquet(f"{scratch}/old"), spark.read.parquet(f"{scratch}/new")
        found = table_changes(old, new, ["year", "id"], ["stamp"], ["year"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 2)
        assert found.count() == 4
    finally:
        spark.conf.set(limit, before)


def test_delays_lead_back_to_the_flight_that_fell_behind(spark):
    def leg(uuid, hour, tail="N1", **causes):
        return {
            "uuid": uuid, "Year": "2016", "Month": "1", "DayofMonth": "2", "CRSDepTime": f"{hour}00", "TailNum": tail,
            "Cancelled": "0", "Origin": f"from {uuid}", "FlightNum": uuid, "insert_time": "2016-02-01 00:00:00", **causes,
        }

    rows = [
        leg("a", 5, LateAircraftDelay="9"), leg("b", 6, LateAircraftDelay=" 7 ", NASDelay="20"), leg("c", 7, LateAircraftDelay="5"),
        leg("d", 8, NASDelay="30", WeatherDelay="30", LateAircraftDelay="0"), leg("e", 9, LateAircraftDelay="1e1"),
        leg("f", 10), leg("g", 11, LateAircraftDelay="4"), leg("h", 12, "N2", LateAircraftDelay="4"), leg("i", 13, "N2", CarrierDelay="NA"),
    ]
    found = late_aircraft_roots(_flights(spark, rows + rows[:2])).collect()
    assert bag(found) == bag([
        ("b", "a", "from a", 1, 7.0, "LateAircraftDelay"), ("c", "a", "from a", 2, 5.0, "LateAircraftDelay"),
        ("e", "d", "from d", 1, 10.0, "WeatherDelay"),
    ])


def _solved(routes):
    """Scores by solving the linear equations directly."""
    codes = sorted({code for route in routes for code in route})
    place = {code: k for k, code in enumerate(codes)}
    counts = np.zeros((len(codes), len(codes)))
    for start, end in routes:
        counts[place[end], place[start]] += 1
    leaving = counts.sum(axis=0)
    moves = np.where(leaving > 0, counts / np.maximum(leaving, 1), 1 / len(codes))
    scores = np.linalg.solve(np.eye(len(codes)) - 0.85 * moves, np.full(len(codes), 0.15 / len(codes)))
    return dict(zip(codes, scores))


def test_scores_solve_the_equations(spark, sf001):
    # D has no departures, E no arrivals, and one flight returns to where it left.
    routes = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "C"), ("C", "D"), ("E", "A"), ("B", "D")]
    rows = [{"uuid": str(k), "FlightNum": str(k), "Origin": a, "Dest": b} for k, (a, b) in enumerate([*routes, ("A", None), (None, "F")])]
    found = airport_importance(_flights(spark, rows), work_folder(spark, "scores")).collect()
    assert {r.code: r.score for r in found} == pytest.approx(_solved(routes), rel=1e-4)
    assert {r.code: (r.departures, r.arrivals) for r in found}["C"] == (2, 2)
    assert airport_importance(_flights(spark, []), work_folder(spark, "scores")).count() == 0

    flights = history.dedupe_flight_records(history.load_flights(spark, sf001)).select("Origin", "Dest").dropna().collect()
    found = {r.code: r.score for r in history.airport_importance(spark, sf001).collect()}
    assert found == pytest.approx(_solved([tuple(r) for r in flights]), rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)


def test_late_messages_join_bursts_across_restarts(spark, scratch):
    start = dt.datetime(2020, 1, 1)
    # Minutes of message time, batch by batch; exactly ten minutes are no gap yet.
    batches = [[0, 10, 40, 40], [21, 70], [30.5, 80.001], [20]]
    source = TopicSource(folder=f"{scratch}/topic")
    for batch in batches:
        rows = [("t", start + dt.timedelta(minutes=m)) for m in batch]
        sent = spark.createDataFrame(rows, "topic string, timestamp timestamp")
        fields = [F.col(f.name) if f.name in sent.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD]
        sent.select(*fields).coalesce(1).write.mode("append").parquet(source.folder)
        run_to_end(stream_bursts(spark, source, f"{scratch}/out", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW))
    found = [
        ((r.burst_start - start).total_seconds() / 60, (r.burst_end - start).total_seconds() / 60, r.messages)
        for r in spark.read.parquet(f"{scratch}/out").orderBy("burst_start").collect()
    ]
    assert found == [(0, 40, 7), (70, 70, 1), (pytest.approx(80.001), pytest.approx(80.001), 1)]
