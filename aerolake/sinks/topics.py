"""Publishing records to message topics.

Kafka through Spark's Kafka sink (at-least-once), or the file transport: a
Parquet folder per topic holding key, value and topic columns, written by
Spark's file sink (exactly-once through its commit log).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class TopicSink:
    """Where records are published: Kafka brokers, or a folder of topic folders."""

    brokers: str | None = None
    folder: str | None = None

    def __post_init__(self):
        if (self.brokers is None) == (self.folder is None):
            raise ValueError("give exactly one of brokers or folder")

    def topic_path(self, topic: str) -> str:
        """Folder of one topic under the file transport."""
        return f"{self.folder.rstrip('/')}/{topic}"


def as_topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Key and value as bytes, with the topic name, as a topic sink takes them."""
    return records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_stream(
    records: DataFrame,
    sink: TopicSink,
    topic: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes ``records`` (key, value) to ``topic``."""
    out = as_topic_records(records, topic)
    writer = out.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if sink.brokers is not None:
        return writer.format("kafka").option("kafka.bootstrap.servers", sink.brokers).option("topic", topic).start()
    return writer.format("parquet").start(sink.topic_path(topic))


def read_published(spark, sink: TopicSink, topic: str) -> DataFrame:
    """Records published to ``topic`` under the file transport."""
    return spark.read.parquet(sink.topic_path(topic))
