"""Bursts of messages with quiet gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.sources.topics import TopicSource, read_topic_stream
from aerolake.streaming.runner import with_trigger


def bursts(messages: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """``topic``, ``burst_start``, ``burst_end`` and ``messages`` of each burst.

    A message belongs to the burst before it unless more than ``gap`` has passed.
    """
    found = messages.groupBy("topic", F.session_window("timestamp", gap)).agg(
        F.min("timestamp").alias("burst_start"), F.max("timestamp").alias("burst_end"), F.count("*").alias("messages")
    )
    return found.drop("session_window")


def stream_bursts(
    spark: SparkSession,
    source: TopicSource,
    out: str,
    checkpoint: str,
    gap: str = "10 minutes",
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the bursts of all topics at ``out``, replaced after each batch.

    A message counts at its own time however late it comes, and may join two bursts
    into one. So every burst stays in the state, as one row, but no message does.
    """

    def write_batch(table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(out)

    found = bursts(read_topic_stream(spark, source, None, max_per_trigger=max_per_trigger), gap)
    writer = found.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
