"""Landing topic messages as files, resumable from a checkpoint.

The file sink records each committed batch in its own log, and the
checkpoint records the source position, so a restart neither loses nor
repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.text import utf8_text
from aerolake.sinks.files import RAW_WRITE_OPTIONS
from aerolake.sources.topics import TopicSource, read_topic_stream
from aerolake.streaming.runner import with_trigger


def raw_lines(messages: DataFrame) -> DataFrame:
    """Message values as text, NULL values left out."""
    return messages.where(F.col("value").isNotNull()).select(utf8_text("value").alias("value"))


def land_topic(
    spark: SparkSession,
    source: TopicSource,
    topic: str,
    raw_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    exact: bool = True,
) -> StreamingQuery:
    """Append every message of ``topic`` to raw CSV files, one quoted field per message.

    Reads from the earliest offset and tolerates lost offsets. Values land
    exactly as sent (quotes, commas, spaces, empty text); NULL values land
    nothing. With ``exact=False`` Spark's CSV defaults apply instead, which
    trim surrounding spaces and quote only where needed. ``files_per_batch``
    funnels each batch into that many files, which bounds file counts but
    not throughput; by default every task writes its own file.
    """
    lines = raw_lines(read_topic_stream(spark, source, topic, "earliest", False, max_per_trigger=max_per_trigger))
    if files_per_batch:
        lines = lines.repartition(files_per_batch)
    writer = (
        lines.writeStream.format("csv").outputMode("append")
        .options(**(RAW_WRITE_OPTIONS if exact else {}))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start(raw_path)


def message_rows(messages: DataFrame) -> DataFrame:
    """Each message's position and its value as text (NULL stays NULL)."""
    return messages.select("topic", "partition", "offset", utf8_text("value").alias("value"))


def land_messages(
    spark: SparkSession,
    source: TopicSource,
    topics: str | list[str] | None,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append topic, partition, offset and text value of every message to Parquet files."""
    rows = message_rows(read_topic_stream(spark, source, topics, max_per_trigger=max_per_trigger))
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(path)
