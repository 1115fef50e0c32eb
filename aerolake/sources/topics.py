"""Message topics as Spark DataFrames.

Two transports deliver the same columns (key, value, topic, partition,
offset, timestamp, timestampType):

* a Kafka cluster, through Spark's Kafka source, for deployments;
* a folder of Parquet files holding those columns, through Spark's file
  stream source, for replays, backfills and tests. New files are new
  messages; the checkpoint records which files were read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import TOPIC_RECORD


def topic_list(topics: str | list[str]) -> list[str]:
    """Topic names from a comma-separated list, each once, in first-seen order."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: list[str] = []
    for name in (n.strip() for n in names):
        if name and name not in seen:
            seen.append(name)
    return seen


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from: Kafka brokers, or a folder of Parquet message files."""

    brokers: str | None = None
    folder: str | None = None
    file_glob: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.brokers is None) == (self.folder is None):
            raise ValueError("give exactly one of brokers or folder")


def kafka_options(
    brokers: str,
    topics: list[str] | None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription; no topics means all of them.

    Spark's Kafka source keeps offsets in the query checkpoint and never
    commits them to the consumer group, so a group id only names the
    consumer; offsets are not auto-committed.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        **({"subscribePattern": ".*"} if topics is None else {"subscribe": ",".join(topics)}),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic_stream(
    spark: SparkSession,
    source: TopicSource,
    topics: str | list[str] | None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    group_id: str | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the messages of ``topics``, or of all topics if None.

    ``max_per_trigger`` caps a micro-batch: offsets for Kafka, files for the
    file transport. The file transport has no offsets to start from, so it
    always begins with the first file.
    """
    names = None if topics is None else topic_list(topics)
    if source.brokers is not None:
        opts = kafka_options(source.brokers, names, starting_offsets, fail_on_data_loss, group_id, max_per_trigger)
        return spark.readStream.format("kafka").options(**opts, **source.options).load()
    reader = spark.readStream.schema(TOPIC_RECORD).options(**source.options)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    messages = reader.parquet(source.folder)
    return messages if names is None else messages.where(F.col("topic").isin(names))


def read_topic_batch(
    spark: SparkSession,
    source: TopicSource,
    topics: str | list[str],
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """The messages of ``topics`` between two offsets (all currently held by default), as a batch.

    Offsets apply to Kafka; the file transport returns every message it holds.
    """
    names = topic_list(topics)
    if source.brokers is not None:
        opts = kafka_options(source.brokers, names, starting_offsets)
        opts["endingOffsets"] = ending_offsets
        return spark.read.format("kafka").options(**opts, **source.options).load()
    reader = spark.read.schema(TOPIC_RECORD).options(**source.options)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    return reader.parquet(source.folder).where(F.col("topic").isin(names))
