"""Histories, profiles, the flight mart, repaired lines, alerts and predicted delays."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_number
from aerolake.operators.history import airport_history
from aerolake.operators.quality import column_profile, offset_gaps
from aerolake.plans import history, prediction, repairs
from aerolake.plans.reports import load_airports, load_flights
from aerolake.plans.zones import Lake, decompose
from aerolake.schemas import AIRPORT_FIELDS
from aerolake.sources.files import read_avro
from aerolake.streaming import alerts
from tests.conftest import bag


@pytest.mark.parametrize("query, sql", [
    (history.topic_offset_gaps, history.OFFSET_GAPS_SQL),
    (history.airport_history, history.AIRPORT_HISTORY_SQL),
    (history.aircraft_rotations, history.AIRCRAFT_ROTATIONS_SQL),
    (history.build_flight_mart, history.FLIGHT_MART_SQL),
])
def test_queries_equal_their_sql(spark, duck, sf001, query, sql):
    found = query(spark, sf001)
    wanted = duck.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in found.columns)} FROM ({sql})").fetchall()
    assert bag(found.collect()) == bag(wanted)


def test_gaps_within_and_between_slices(spark):
    at = datetime(2024, 1, 1)
    rows = [("a", 0, offset, at) for offset in (1, 2, 2, 5, 9, 10, 31)] + [("b", 0, 7, at), (None, None, None, None)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    gaps = offset_gaps(messages, together=4).select("topic", "first_missing", "last_missing", "missing")
    assert bag(gaps.collect()) == [("a", 11, 30, 20), ("a", 3, 4, 2), ("a", 6, 8, 3)]
    assert offset_gaps(messages.limit(0)).count() == 0


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    table = spark.createDataFrame([("1", None), (" -2.5 ", None), ("NA", None), ("", None), ("1", None)], "a string, b string")
    first, second = column_profile(table).orderBy("column_name").collect()
    assert tuple(first) == ("a", 5, 0, 1, 1, 3, -2.5, 1.0, 4.0)
    assert tuple(second) == ("b", 5, 5, 0, 0, 0, None, None, 0.0)
    empty = column_profile(table.limit(0)).orderBy("column_name").collect()
    assert tuple(empty[0]) == ("a", 0, 0, 0, 0, 0, None, None, 0.0)


def test_an_airport_that_changes_back_has_three_versions(spark):
    def sent(name, time, uuid):
        return ("AAA", name, "City", None, "C", "1", "2", time, uuid)

    rows = [sent("Old", "1", "a"), sent("Old", "2", "b"), sent("New", "3", "c"), sent("Lost", "3", "b"), sent("Old", "4", "d")]
    airports = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in AIRPORT_FIELDS))
    versions = airport_history(airports).select("version", "airport", "valid_from", "valid_to")
    assert bag(versions.collect()) == [(1, "Old", "1", "3"), (2, "New", "3", "4"), (3, "Old", "4", None)]


def test_repairs_are_added_once(spark, scratch):
    # Made-up airports lines, some with commas in an unquoted name.
    texts = [
        "AAA,Field,City,S,C,1.5,-2", "BBB, North, East ,City,S,C,1.5,NA", 'CCC,"A",B,City,S,C,1,2',
        "DDD,A,B,City,S,C,1,far", "EEE,,,,,,1,2", "", None,
    ]
    lines = spark.createDataFrame([(0, k, text) for k, text in enumerate(texts)], "partition int, offset bigint, value string")
    lake = Lake(scratch)
    decompose(spark, lines, "airports", lake)
    for _ in range(2):
        repaired = repairs.repair_airports(spark, lake).select("offset", "iata", "airport", "city", "longt")
        assert bag(repaired.collect()) == [(1, "BBB", "North, East", "City", "NA"), (4, "EEE", ",", None, "2")]
        codes = read_avro(spark, lake.path("decomposed", "airports")).select("iata")
        assert sorted(row.iata for row in codes.collect()) == ["AAA", "BBB", "EEE"]
    left = spark.read.parquet(lake.path("quarantine", "airports_beyond_repair"))
    assert sorted(row.offset for row in left.collect()) == [2, 3, 5, 6]


def test_predictions_beat_the_mean_and_use_nothing_later(spark, sf001, scratch):
    flights = load_flights(spark, sf001)
    past = flights.where(F.col("Year").isin("2015", "2016"))
    later = flights.where((F.col("Year") == "2017") & (F.col("Cancelled") == "0"))
    prediction.train_arrival_delay(past, f"{scratch}/model")
    found = prediction.predict_arrival_delays(later, f"{scratch}/model")
    mean = past.agg(F.avg(to_number("ArrDelay"))).first()[0]
    own, plain = found.agg(
        F.avg(F.abs(F.col("prediction") - F.col("arr_delay"))), F.avg(F.abs(F.lit(mean) - F.col("arr_delay")))
    ).first()
    assert own <= plain / 2
    assert found.where("prediction is null or isnan(prediction)").count() == 0
    assert found.count() == later.select("uuid").distinct().count()
    unknown = later.withColumns({name: F.lit("77") for name in ("ArrTime", "ActualElapsedTime", "AirTime", "ArrDelay", "TaxiIn")})
    changed = prediction.predict_arrival_delays(unknown, f"{scratch}/model")
    assert bag(changed.select("uuid", "prediction").collect()) == bag(found.select("uuid", "prediction").collect())


def test_prediction_without_past_flights(spark, sf001, scratch):
    load_flights(spark, sf001).where("Year = '2017'").write.parquet(f"{scratch}/flights.parquet")
    found = prediction.predict_arrival_delay(spark, scratch)
    assert found.count() > 0 and found.where("prediction <> 0").count() == 0
