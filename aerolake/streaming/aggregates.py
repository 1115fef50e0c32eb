"""Flight messages as a stream: parsed records, and running delay aggregates.

Lines of the flights topic are parsed as in decomposition; only valid
29-field lines count. Aggregates keep their state in the checkpoint and
emit the groups a batch updated (see ``updates``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.text import utf8_text
from aerolake.operators.delays import delay_by_origin, delay_cause_totals
from aerolake.operators.records import LAYOUTS, parse_lines
from aerolake.sources.topics import TopicSource, read_topic_stream
from aerolake.streaming.runner import with_trigger
from aerolake.streaming.updates import compact_updates, read_latest_updates, stream_updates


def flight_lines(messages: DataFrame) -> DataFrame:
    """Valid flight lines of a message stream: partition, offset and the 29 fields."""
    layout = LAYOUTS["flights"]
    texts = messages.select("partition", "offset", utf8_text("value").alias("value"))
    parsed = parse_lines(texts, layout).where(F.col("reason").isNull())
    return parsed.select("partition", "offset", *layout.values(F.col("raw_fields")))


def stream_flights_to_parquet(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    checkpoint: str,
    topic: str = "flights",
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the valid flight records of the topic to a Parquet folder."""
    rows = flight_lines(read_topic_stream(spark, source, topic, max_per_trigger=max_per_trigger))
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(path)


def streaming_delay_by_origin(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    topic: str = "flights",
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running flight count and mean departure delay per origin."""
    lines = flight_lines(read_topic_stream(spark, source, topic, max_per_trigger=max_per_trigger))
    return stream_updates(delay_by_origin(lines), out, checkpoint, trigger)


def streaming_delay_cause_totals(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    topic: str = "flights",
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running totals of the five delay causes."""
    lines = flight_lines(read_topic_stream(spark, source, topic, max_per_trigger=max_per_trigger))
    return stream_updates(delay_cause_totals(lines), out, checkpoint, trigger)


__all__ = [
    "compact_updates", "flight_lines", "read_latest_updates", "stream_flights_to_parquet",
    "streaming_delay_by_origin", "streaming_delay_cause_totals",
]
