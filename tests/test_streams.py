"""Streaming jobs over file-transport topics that the tests write, batch by batch."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aerolake.operators.delays import delay_by_origin, delay_cause_totals
from aerolake.operators.records import LAYOUTS, parse_lines
from aerolake.plans import streams
from aerolake.schemas import TOPIC_RECORD
from aerolake.sinks.files import read_raw_lines
from aerolake.sinks.topics import TopicSink, read_published
from aerolake.sources.topics import TopicSource, kafka_options, topic_list
from aerolake.streaming import aggregates, landing, transforms
from aerolake.streaming.runner import AVAILABLE_NOW, run_to_end
from tests.conftest import bag

EPOCH = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def add_messages(spark, folder, topic, values, start_offset=0, second=0, keys=None):
    """Append one file of messages of ``topic`` to a file-transport folder."""
    rows = []
    for i, v in enumerate(values):
        key = keys[i] if keys else None
        rows.append((
            bytearray(key) if key is not None else None,
            bytearray(v.encode() if isinstance(v, str) else v) if v is not None else None,
            topic, 0, start_offset + i, EPOCH + dt.timedelta(seconds=second + i * 0.1), 0,
        ))
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def test_batch_read_of_file_topic(spark, scratch):
    from aerolake.sources.topics import read_topic_batch

    topic = os.path.join(scratch, "topic")
    add_messages(spark, topic, "test", ["a", "b"])
    add_messages(spark, topic, "other", ["c"])
    got = read_topic_batch(spark, TopicSource(folder=topic), "test,test")
    assert sorted(r["value"].decode() for r in got.collect()) == ["a", "b"]


def test_topic_list_and_kafka_options():
    assert topic_list("test,TextLinesTopic,test") == ["test", "TextLinesTopic"]
    opts = kafka_options("b:9092", ["carriers"], group_id="g")
    assert opts == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "carriers", "startingOffsets": "earliest",
        "failOnDataLoss": "false", "kafka.group.id": "g",
    }


def test_landing_keeps_values_and_resumes(spark, scratch):
    topic = os.path.join(scratch, "topic")
    first = ["ZZ,Zed Air", '"Q","Q, Inc"', " pad ", "", None, "two\nlines"]
    add_messages(spark, topic, "carriers", first)
    add_messages(spark, topic, "other", ["not landed"])
    source = TopicSource(folder=topic)
    raw, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    run_to_end(landing.land_topic(spark, source, "carriers", raw, ckpt, trigger=AVAILABLE_NOW))
    add_messages(spark, topic, "carriers", ["ZZ,Zed Air"], start_offset=10)
    run_to_end(landing.land_topic(spark, source, "carriers", raw, ckpt, trigger=AVAILABLE_NOW))
    got = sorted(r["value"] for r in read_raw_lines(spark, raw).collect())
    assert got == sorted([v for v in first if v is not None] + ["ZZ,Zed Air"])


def test_transforms_publish_upper_and_rekeyed(spark, scratch):
    topic = os.path.join(scratch, "topic")
    # Made-up lines, one with a byte that is not valid UTF-8.
    values = ["straße ﬁ", b"bad \xff byte", None, "line\nbreak"]
    keys = [b"line-1", None, b"line-3", b"line-4"]
    add_messages(spark, topic, "TextLinesTopic", values, keys=keys)
    source, sink = TopicSource(folder=topic), TopicSink(folder=os.path.join(scratch, "out"))
    run_to_end(transforms.publish_uppercased(spark, source, sink, os.path.join(scratch, "c1"), trigger=AVAILABLE_NOW))
    run_to_end(transforms.publish_rekeyed(spark, source, sink, os.path.join(scratch, "c2"), trigger=AVAILABLE_NOW))
    texts = [v.decode("utf-8", "replace") if isinstance(v, bytes) else v for v in values]
    upper = read_published(spark, sink, "UppercasedTextLinesTopic").collect()
    assert bag((r["key"], r["value"].decode() if r["value"] is not None else None) for r in upper) == bag(
        (k, t.upper() if t is not None else None) for k, t in zip(keys, texts)
    )
    rekeyed = read_published(spark, sink, "OriginalAndUppercasedTopic").collect()
    assert bag((r["key"], r["value"]) for r in rekeyed) == bag(
        (t.encode() if t is not None else None, t.upper().encode() if t is not None else None) for t in texts
    )


def test_streaming_aggregates_equal_batch_over_staged_files(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    records.repartitionByRange(3, "timestamp").write.parquet(topic)
    source = TopicSource(folder=topic)
    out, ck = os.path.join(scratch, "o"), os.path.join(scratch, "ck")
    run_to_end(aggregates.streaming_delay_by_origin(spark, source, out, ck, trigger=AVAILABLE_NOW, max_per_trigger=1))
    got = aggregates.read_latest_updates(spark, out, ["Origin"], ["Origin", "conFlight", "delay"])
    lines = aggregates.flight_lines(records.where(F.col("topic") == "flights"))
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 3
    assert bag(got.collect()) == bag(delay_by_origin(lines).collect())
    out2, ck2 = os.path.join(scratch, "o2"), os.path.join(scratch, "ck2")
    run_to_end(aggregates.streaming_delay_cause_totals(spark, source, out2, ck2, trigger=AVAILABLE_NOW, max_per_trigger=1))
    totals = aggregates.read_latest_updates(spark, out2, [], ["Weather", "NAS", "Security", "lateAircraft", "Carrier"])
    assert bag(totals.collect()) == bag(delay_cause_totals(lines).collect())


def test_flight_lines_are_the_valid_parsed_lines(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet").where(F.col("topic") == "flights")
    texts = records.select("partition", "offset", F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
    valid = parse_lines(texts, LAYOUTS["flights"]).where(F.col("reason").isNull()).count()
    assert aggregates.flight_lines(records).count() == valid > 0


def python_words(folder):
    rows = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
    out = []
    for r in rows:
        if r["topic"] != "test" or r["value"] is None:
            continue
        text = r["value"].decode("utf-8", "replace")
        toks = [""] if text == "" else text.split(" ")
        while text != "" and toks and toks[-1] == "":
            toks.pop()
        out.extend((r["timestamp"], t) for t in toks)
    return out


def test_running_and_ranked_word_counts_match_python(spark, sf001):
    from collections import Counter

    counts = Counter(w for _, w in python_words(sf001))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert bag(streams.running_word_count(spark, sf001).collect()) == bag(counts.items())
    got = [tuple(r) for r in streams.sorted_running_word_count(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]
    top = [tuple(r) for r in streams.top_running_words(spark, sf001).orderBy("rank").collect()]
    assert top == [(i + 1, w, c) for i, (w, c) in enumerate(ranked[:20])]


def test_interval_counts_match_python(spark, sf001):
    from collections import Counter

    def start(ts):
        s = int(ts.timestamp())
        return dt.datetime.fromtimestamp(s - s % 2, dt.timezone.utc).replace(tzinfo=None)

    want = Counter((start(ts), w) for ts, w in python_words(sf001))
    got = streams.count_topic_words(spark, sf001).collect()
    assert bag(got) == bag((k[0], k[1], n) for k, n in want.items())


def test_message_streams_keep_each_message_once(spark, sf001):
    multi = streams.multi_topic_lines(spark, sf001)
    rows = pq.read_table(f"{sf001}/topic_records.parquet").to_pylist()
    want = [r for r in rows if r["topic"] in ("test", "TextLinesTopic")]
    assert multi.count() == len(want) == multi.select("topic", "partition", "offset").distinct().count()
    resumed = streams.land_carrier_topic(spark, sf001)
    carriers = [r for r in rows if r["topic"] == "carriers" and r["value"] is not None]
    assert bag((r["value"],) for r in resumed.collect()) == bag((r["value"].decode(),) for r in carriers)


def forget_last_commit(checkpoint):
    """Remove the last commit entry this test's query wrote, so a restart replays that batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_compacted_updates_read_the_same(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    early = F.col("timestamp") < F.lit("2018-01-16").cast("timestamp")
    records.where(early).repartition(2).write.parquet(topic)
    source = TopicSource(folder=topic)
    out, ck = os.path.join(scratch, "o"), os.path.join(scratch, "ck")
    cols = ["Origin", "conFlight", "delay"]
    run = lambda: run_to_end(aggregates.streaming_delay_by_origin(spark, source, out, ck, trigger=AVAILABLE_NOW, max_per_trigger=1))
    run()
    snap = os.path.join(scratch, "snap1")
    aggregates.compact_updates(spark, out, ["Origin"], snap)
    records.where(~early).repartition(2).write.mode("append").parquet(topic)
    run()
    full = bag(aggregates.read_latest_updates(spark, out, ["Origin"], cols).collect())
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 4
    assert bag(aggregates.read_latest_updates(spark, out, ["Origin"], cols, snap).collect()) == full
    lines = aggregates.flight_lines(records.where(F.col("topic") == "flights"))
    assert full == bag(delay_by_origin(lines).collect())
    snap2 = os.path.join(scratch, "snap2")
    aggregates.compact_updates(spark, out, ["Origin"], snap2, previous=snap)
    assert bag(aggregates.read_latest_updates(spark, out, ["Origin"], cols, snap2).collect()) == full


def test_constant_values_published_and_message_text(spark, scratch):
    from aerolake.operators.messages import message_text

    topic = os.path.join(scratch, "topic")
    # Made-up messages; the third holds a byte that is not valid UTF-8 on purpose.
    add_messages(spark, topic, "TextLinesTopic", ["one", None, b"t\xffo"], keys=[b"k1", None, b"k3"])
    source, sink = TopicSource(folder=topic), TopicSink(folder=os.path.join(scratch, "out"))
    run_to_end(transforms.publish_constant(spark, source, sink, os.path.join(scratch, "ck"), "ConstantTopic", trigger=AVAILABLE_NOW))
    got = read_published(spark, sink, "ConstantTopic").collect()
    assert bag((r["key"], r["value"]) for r in got) == bag([(b"k1", b"asd"), (None, b"asd"), (b"k3", b"asd")])
    texts = message_text(spark.read.parquet(topic)).collect()
    assert sorted((r["value"] for r in texts), key=repr) == sorted(["one", None, "t\ufffdo"], key=repr)


def test_landing_with_spark_csv_defaults_trims_spaces(spark, scratch):
    topic = os.path.join(scratch, "topic")
    add_messages(spark, topic, "carriers", [" pad ", "ZZ,Zed Air"])
    raw, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    run_to_end(landing.land_topic(spark, TopicSource(folder=topic), "carriers", raw, ckpt, trigger=AVAILABLE_NOW, exact=False))
    assert sorted(r["value"] for r in read_raw_lines(spark, raw).collect()) == ["ZZ,Zed Air", "pad"]


def test_streamed_flights_hold_each_valid_line_once_after_a_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    source = TopicSource(folder=topic)
    line = lambda k: ",".join(f"v{k}.{i}" for i in range(29))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for start in (0, 10):  # the second run resumes from the checkpoint
        values = [line(start), "Year" + ",x" * 28, None, "too,short", line(start + 4)]
        add_messages(spark, topic, "flights", values, start_offset=start)
        run_to_end(aggregates.stream_flights_to_parquet(spark, source, out, ck, trigger=AVAILABLE_NOW))
    got = spark.read.parquet(out)
    want = [(0, k, *line(k).split(",")) for k in (0, 4, 10, 14)]
    assert bag(got.collect()) == bag(want)
