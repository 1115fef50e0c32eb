"""Topic-to-topic transforms: upper-cased values, and values re-keyed by their text.

Each transform is its own streaming query with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.messages import constant_values, message_fields, rekey_uppercase, uppercase_values
from aerolake.sinks.topics import TopicSink, publish_stream
from aerolake.sources.topics import TopicSource, read_topic_stream
from aerolake.streaming.runner import with_trigger


def publish_uppercased(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSink,
    checkpoint: str,
    topic: str = "TextLinesTopic",
    target: str = "UppercasedTextLinesTopic",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each message with its key unchanged and its text upper-cased."""
    return publish_stream(uppercase_values(read_topic_stream(spark, source, topic)), sink, target, checkpoint, trigger)


def publish_rekeyed(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSink,
    checkpoint: str,
    topic: str = "TextLinesTopic",
    target: str = "OriginalAndUppercasedTopic",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each message keyed by its original text, valued by the upper-cased text."""
    return publish_stream(rekey_uppercase(read_topic_stream(spark, source, topic)), sink, target, checkpoint, trigger)


def publish_constant(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSink,
    checkpoint: str,
    target: str,
    topic: str = "TextLinesTopic",
    constant: str = "asd",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each message with its key unchanged and a constant value."""
    return publish_stream(constant_values(read_topic_stream(spark, source, topic), constant), sink, target, checkpoint, trigger)


def stream_message_fields(
    spark: SparkSession,
    source: TopicSource,
    topics: str | list[str],
    path: str,
    checkpoint: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the messages of a comma-separated topic list, as text, to Parquet files.

    Each topic named more than once is subscribed once.
    """
    messages = read_topic_stream(spark, source, topics, starting_offsets, group_id=group_id)
    rows: DataFrame = message_fields(messages).select("topic", "partition", "offset", "key", "value")
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(path)


def transform_topic(
    spark: SparkSession,
    source: TopicSource,
    sink: TopicSink,
    checkpoint_root: str,
    topic: str = "TextLinesTopic",
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Fan one topic out to its upper-cased and re-keyed topics, as two queries with own checkpoints."""
    root = checkpoint_root.rstrip("/")
    upper = publish_uppercased(spark, source, sink, f"{root}/uppercased", topic, trigger=trigger)
    rekeyed = publish_rekeyed(spark, source, sink, f"{root}/rekeyed", topic, trigger=trigger)
    return upper, rekeyed
