"""Streaming jobs over a topics table that is a folder of files, as large tables are."""

import pytest

from aerolake.plans import streams, zones
from aerolake.schemas import AIRPORTS, FLIGHT_FIELDS
from tests.conftest import bag
from tests.test_streams import add_messages


def _line(origin, delay):
    """A made-up flights line."""
    given = {"Origin": origin, "DepDelay": delay, "CarrierDelay": delay, "WeatherDelay": "0", "FlightNum": delay, "Cancelled": "0"}
    return ",".join(given.get(name, "1") for name in FLIGHT_FIELDS[:29])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # Made-up messages, one file for each.
    sent = {"test": ["a b", "a"], "TextLinesTopic": ["x", "y"], "flights": [_line("AAA", "60"), _line("BBB", "90")]}
    for topic, values in sent.items():
        for k, value in enumerate(values):
            add_messages(spark, f"{folder}/topic_records.parquet", topic, [value], start_offset=k)
    spark.createDataFrame([], AIRPORTS).write.parquet(f"{folder}/airports.parquet")
    return folder


#: Columns and rows that each job finds.
FOUND = {
    "topic_to_delay_report": (["rank", "Origin", "delay"], [(1, "BBB", 90.0), (2, "AAA", 60.0)]),
    "count_topic_words": (["word", "count"], [("a", 2), ("b", 1)]),
    "multi_topic_lines": (["value"], [("a b",), ("a",), ("x",), ("y",)]),
    "group_topic_source": (["value"], [("a b",), ("a",)]),
    "publish_delay_alerts": (["Origin", "dep_delay"], [("AAA", 60.0), ("BBB", 90.0)]),
    "rekey_text_topic": (["key", "value"], [("x", "X"), ("y", "Y")]),
    "running_word_count": (["value", "count"], [("a", 2), ("b", 1)]),
    "sorted_running_word_count": (["rank", "value"], [(1, "a"), (2, "b")]),
    "stream_flights_to_parquet": (["Origin", "DepDelay"], [("AAA", "60"), ("BBB", "90")]),
    "stream_preview": (["topic", "offset"], [(t, k) for t in ("test", "TextLinesTopic", "flights") for k in (0, 1)]),
    "streaming_delay_by_origin": (["Origin", "conFlight", "delay"], [("AAA", 1, 60.0), ("BBB", 1, 90.0)]),
    "streaming_delay_cause_totals": (["Weather", "Carrier"], [(0.0, 150.0)]),
    "top_running_words": (["rank", "value"], [(1, "a"), (2, "b")]),
    "topic_bursts": (["topic", "messages"], [("test", 2), ("TextLinesTopic", 2), ("flights", 2)]),
    "uppercase_text_topic": (["value"], [("X",), ("Y",)]),
    "write_word_counts_per_batch": (["line"], [("(a,2)",), ("(b,1)",)]),
}


@pytest.mark.parametrize("name", FOUND)
def test_jobs_read_every_file_of_the_topics(spark, tables, name):
    columns, rows = FOUND[name]
    job = getattr(streams, name, None) or getattr(zones, name)
    assert bag(job(spark, tables).select(*columns).collect()) == bag(rows)
