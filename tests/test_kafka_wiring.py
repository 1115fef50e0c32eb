"""The Kafka transport's wiring, checked with stand-ins that record the reader and writer calls.

No broker or Kafka connector is available to tests, so these check only
which format and options reach Spark.
"""

from types import SimpleNamespace

from aerolake.sinks.topics import TopicSink, publish_stream
from aerolake.sources.topics import TopicSource, read_topic_batch, read_topic_stream


class Recorder:
    """Records chained reader or writer calls and returns itself."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls.append((name, args, kwargs))
            return self
        return call

    def options_seen(self):
        seen = {}
        for name, args, kwargs in self.calls:
            if name == "options":
                seen.update(kwargs)
            elif name == "option":
                seen[args[0]] = args[1]
        return seen


def test_stream_subscribes_each_topic_once_from_earliest():
    reader = Recorder()
    spark = SimpleNamespace(readStream=reader)
    read_topic_stream(spark, TopicSource(brokers="b1:9092,b2:9092"), "test,TextLinesTopic,test")
    assert ("format", ("kafka",), {}) in reader.calls
    assert reader.options_seen() == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "test,TextLinesTopic",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_group_source_from_latest_with_rate_limit():
    reader = Recorder()
    spark = SimpleNamespace(readStream=reader)
    read_topic_stream(spark, TopicSource(brokers="b:9092", options={"minPartitions": "64"}), "test",
                      starting_offsets="latest", group_id="words", max_per_trigger=1000)
    opts = reader.options_seen()
    assert opts["startingOffsets"] == "latest" and opts["kafka.group.id"] == "words"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "64"
    assert "enable.auto.commit" not in str(opts)


def test_batch_read_between_offsets():
    reader = Recorder()
    spark = SimpleNamespace(read=reader)
    read_topic_batch(spark, TopicSource(brokers="b:9092"), "carriers", ending_offsets="latest")
    opts = reader.options_seen()
    assert opts["subscribe"] == "carriers" and opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"


def test_publish_names_the_topic_and_checkpoint(spark):
    records = spark.createDataFrame([(bytearray(b"k"), "v")], "key binary, value string")
    writer = Recorder()

    class WithWriter:
        def __init__(self, df):
            self.df = df

        def select(self, *cols):
            return SimpleNamespace(writeStream=writer, columns=self.df.select(*cols).columns)

    publish_stream(WithWriter(records), TopicSink(brokers="b:9092"), "UppercasedTextLinesTopic", "/ck/upper")
    opts = writer.options_seen()
    assert ("format", ("kafka",), {}) in writer.calls
    assert opts["topic"] == "UppercasedTextLinesTopic" and opts["checkpointLocation"] == "/ck/upper"
    assert opts["kafka.bootstrap.servers"] == "b:9092"
    assert ("outputMode", ("append",), {}) in writer.calls
