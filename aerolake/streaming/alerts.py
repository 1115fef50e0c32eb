"""Publish an alert for each flight that left late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.numbers import to_number
from aerolake.operators.latest import latest_airport_records
from aerolake.sinks.topics import TopicSink, publish_stream, read_published
from aerolake.sources.topics import TopicSource, read_topic_stream
from aerolake.streaming.aggregates import flight_lines

ALERT = (
    "partition int, offset bigint, UniqueCarrier string, FlightNum string, Origin string, Dest string, "
    "dep_delay double, airport string, city string"
)


def delay_alerts(messages: DataFrame, airports: DataFrame, minutes: float = 60) -> DataFrame:
    """One alert for each valid flight message with a departure delay of ``minutes`` or more."""
    late = flight_lines(messages).withColumn("dep_delay", to_number("DepDelay")).where(F.col("dep_delay") >= minutes)
    places = latest_airport_records(airports).select("iata", "airport", "city")
    joined = late.join(places, F.col("Origin") == F.col("iata"), "left")
    return joined.select(
        "partition", "offset", "UniqueCarrier", "FlightNum", "Origin", "Dest", "dep_delay", "airport", "city"
    )


def publish_delay_alerts(
    spark: SparkSession,
    source: TopicSource,
    airports: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    topic: str = "delay_alerts",
    minutes: float = 60,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start publishing alerts as JSON, keyed by origin, to a topic of their own."""
    alerts = delay_alerts(read_topic_stream(spark, source, "flights", max_per_trigger=max_per_trigger), airports, minutes)
    records = alerts.select(F.col("Origin").alias("key"), F.to_json(F.struct("*")).alias("value"))
    return publish_stream(records, sink, topic, checkpoint, trigger=trigger)


def read_delay_alerts(spark: SparkSession, sink: TopicSink, topic: str = "delay_alerts") -> DataFrame:
    """Published alerts as columns again."""
    published = read_published(spark, sink, topic)
    return published.select(F.from_json(F.col("value").cast("string"), ALERT).alias("alert")).select("alert.*")
