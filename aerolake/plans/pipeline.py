"""The lake's end-to-end jobs in one place.

1. ``land``: a topic into the raw zone, resumable from its checkpoint.
2. ``decompose``: raw lines into decomposed Avro records, malformed lines quarantined.
3. ``promote``: decomposed records into modelled Parquet, replacing the old contents.
4. ``explore``: the three delay questions over the modelled tables.
5. ``count_words``: a topic's words per two-second interval.
6. ``transform``: a text topic fanned out upper-cased and re-keyed.

Streaming jobs return their queries; batch jobs return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolake.plans import zones
from aerolake.sinks.topics import TopicSink
from aerolake.sources.topics import TopicSource
from aerolake.streaming import landing, transforms, wordcount

Lake = zones.Lake


def land(spark: SparkSession, source: TopicSource, lake: Lake, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land every message of ``topic`` under ``{lake}/raw/{topic}``."""
    return landing.land_topic(spark, source, topic, lake.path("raw", topic), checkpoint, trigger=trigger)


def decompose(spark: SparkSession, lake: Lake, table: str, insert_time: str | None = None, uuid: Column | None = None) -> DataFrame:
    """Decompose the landed raw lines of ``table``; returns the decomposed records."""
    return zones.decompose_raw(spark, lake, table, insert_time, uuid)


def promote(spark: SparkSession, lake: Lake, table: str, dedupe: str | None = None) -> DataFrame:
    """Promote the decomposed records of ``table``; returns the modelled table."""
    return zones.promote_zone(spark, lake, table, dedupe)


def explore(spark: SparkSession, lake: Lake) -> zones.DelayExploration:
    """The delay questions over the modelled flights and airports."""
    return zones.explore(spark, lake.path("modelled", "flights"), lake.path("modelled", "airports"))


def count_words(spark: SparkSession, source: TopicSource, out: str, checkpoint: str, topic: str = "test", trigger: dict | None = None) -> StreamingQuery:
    """Count a topic's words per two-second interval, one text folder per interval."""
    return wordcount.count_words_per_interval(spark, source, out, checkpoint, topic, write_lines=True, trigger=trigger)


def transform(spark: SparkSession, source: TopicSource, sink: TopicSink, checkpoint_root: str, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish TextLinesTopic upper-cased and re-keyed by its text."""
    return transforms.transform_topic(spark, source, sink, checkpoint_root, trigger=trigger)
