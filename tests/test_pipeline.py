"""The end-to-end jobs over a lake the test builds, and the smaller table helpers."""

import os

import pyarrow.parquet as pq

from aerolake.operators.delays import most_delayed_origins
from aerolake.operators.messages import keyed_text
from aerolake.operators.relational import drop_header_rows, split_record
from aerolake.plans import pipeline
from aerolake.sinks.topics import TopicSink, read_published
from aerolake.sources.topics import TopicSource
from aerolake.streaming.runner import AVAILABLE_NOW, run_to_end
from tests.conftest import bag


def test_topic_through_all_zones_to_report(spark, sf001, scratch):
    lake = pipeline.Lake(scratch)
    source = TopicSource(folder=sf001, file_glob="topic_records.parquet")
    for table in ["flights", "airports"]:
        run_to_end(pipeline.land(spark, source, lake, table, os.path.join(scratch, "ck", table), trigger=AVAILABLE_NOW))
        pipeline.decompose(spark, lake, table, insert_time="2024-01-01 00:00:00")
        pipeline.promote(spark, lake, table)
    result = pipeline.explore(spark, lake)
    modelled = spark.read.parquet(lake.path("modelled", "flights"))
    assert bag(result.most_delayed.collect()) == bag(most_delayed_origins(modelled).collect())
    assert result.join_preview.count() == 5
    before = modelled.count()
    assert pipeline.promote(spark, lake, "flights").count() == before


def test_transform_fans_out_with_own_checkpoints(spark, sf001, scratch):
    source = TopicSource(folder=sf001, file_glob="topic_records.parquet")
    sink = TopicSink(folder=os.path.join(scratch, "topics"))
    for q in pipeline.transform(spark, source, sink, os.path.join(scratch, "ck"), trigger=AVAILABLE_NOW):
        run_to_end(q)
    n = sum(1 for r in pq.read_table(f"{sf001}/topic_records.parquet").to_pylist() if r["topic"] == "TextLinesTopic")
    assert read_published(spark, sink, "UppercasedTextLinesTopic").count() == n
    assert read_published(spark, sink, "OriginalAndUppercasedTopic").count() == n
    assert sorted(os.listdir(os.path.join(scratch, "ck"))) == ["rekeyed", "uppercased"]


def test_small_helpers(spark):
    # Made-up raw airport lines.
    df = spark.createDataFrame([("iata,airport",), ("AAA , One ,x",), ("BBB",), (None,)], "v string")
    rec = split_record(df, "v", ["iata", "airport"])
    assert [tuple(r) for r in rec.collect()] == [("iata", "airport"), ("AAA", "One"), ("BBB", None), (None, None)]
    assert [tuple(r) for r in drop_header_rows(rec, "iata").collect()] == [("AAA", "One"), ("BBB", None), (None, None)]
    msgs = spark.createDataFrame([(bytearray(b"k"), bytearray(b"v\xff"))], "key binary, value binary")
    assert [tuple(r) for r in keyed_text(msgs).collect()] == [(bytearray(b"k"), "v�")]


def test_promotion_can_dedupe(spark, sf001, scratch):
    from aerolake.operators.latest import latest_airport_records
    from aerolake.plans.reports import load_airports
    from aerolake.sinks.files import write_avro

    lake = pipeline.Lake(scratch)
    airports = load_airports(spark, sf001)
    write_avro(airports, lake.path("decomposed", "airports"))
    rows = bag(pipeline.promote(spark, lake, "airports", "rows").collect())
    assert rows == bag(airports.distinct().collect())
    latest = bag(pipeline.promote(spark, lake, "airports", "latest").collect())
    assert latest == bag(latest_airport_records(airports).collect())
