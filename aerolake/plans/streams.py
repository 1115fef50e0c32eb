"""Streaming jobs run over the message topics table.

The table is read through the file transport: ``topic_records.parquet``,
one file or a folder of them, stands for the broker. Each job runs with an
available-now trigger until the input is consumed, then its sink is read
back. Checkpoints and sinks live in a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.text import utf8_text
from aerolake.operators.history import operated_flights
from aerolake.operators.latest import FLIGHT_KEY
from aerolake.plans.history import AIRCRAFT_ROTATIONS_SQL
from aerolake.plans.reports import load_airports, load_flights
from aerolake.plans.sql import number
from aerolake.plans.tables import DEDUPE_FLIGHT_RECORDS_SQL
from aerolake.sinks.files import read_raw_lines
from aerolake.sinks.topics import TopicSink, read_published
from aerolake.sources.topics import TopicSource
from aerolake.session import stream_path, work_folder
from aerolake.streaming import aggregates, alerts, bursts, flights, landing, transforms, wordcount
from aerolake.streaming.runner import AVAILABLE_NOW, run_to_end


def topic_source(folder: str) -> TopicSource:
    """The message topics table of a folder of tables, as a topic source."""
    return TopicSource(folder=stream_path(folder, "topic_records"))


def land_carrier_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every carriers message landed in the raw zone, read back."""
    work = work_folder(spark, "land_carriers")
    raw = f"{work}/raw/carriers"
    run_to_end(landing.land_topic(spark, topic_source(folder), "carriers", raw, f"{work}/checkpoints/land", trigger=AVAILABLE_NOW))
    return read_raw_lines(spark, raw)


def count_topic_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the test topic within each two-second interval."""
    work = work_folder(spark, "interval_words")
    run_to_end(wordcount.count_words_per_interval(
        spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW
    ))
    return wordcount.read_interval_counts(spark, f"{work}/out")


def write_word_counts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The '(word,count)' lines written per two-second interval of the test topic."""
    work = work_folder(spark, "interval_lines")
    run_to_end(wordcount.count_words_per_interval(
        spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", write_lines=True, trigger=AVAILABLE_NOW
    ))
    return wordcount.read_interval_lines(spark, f"{work}/out")


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The running count of every word of the test topic after the whole stream."""
    work = work_folder(spark, "running_words")
    run_to_end(wordcount.running_word_count(spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return wordcount.read_running_counts(spark, f"{work}/out")


def sorted_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the test topic ranked by its running count."""
    work = work_folder(spark, "ranked_words")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run_to_end(wordcount.ranked_running_word_count(
        spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", partitions=partitions, trigger=AVAILABLE_NOW
    ))
    return spark.read.parquet(f"{work}/out")


def top_running_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent words of the test topic over the whole stream."""
    work = work_folder(spark, "top_words")
    run_to_end(wordcount.ranked_running_word_count(
        spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", k=20, trigger=AVAILABLE_NOW
    ))
    return spark.read.parquet(f"{work}/out")


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first rows of each micro-batch of all topics."""
    work = work_folder(spark, "preview")
    run_to_end(wordcount.preview_batches(spark, topic_source(folder), None, f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out").select("batch_id", "topic", "partition", "offset", "value")


def multi_topic_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the topic list 'test,TextLinesTopic,test', each topic once, as text."""
    work = work_folder(spark, "multi_topic")
    run_to_end(transforms.stream_message_fields(
        spark, topic_source(folder), "test,TextLinesTopic,test", f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW
    ))
    return spark.read.parquet(f"{work}/out")


def group_topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """The test topic read under a consumer group from the latest offsets, as text.

    Over the file transport there are no offsets to start from, so every
    file counts as new.
    """
    work = work_folder(spark, "group_source")
    run_to_end(transforms.stream_message_fields(
        spark, topic_source(folder), "test", f"{work}/out", f"{work}/checkpoint",
        starting_offsets="latest", group_id="aerolake-words", trigger=AVAILABLE_NOW,
    ))
    return spark.read.parquet(f"{work}/out")


def uppercase_text_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Records published to UppercasedTextLinesTopic: keys unchanged, text upper-cased."""
    work = work_folder(spark, "uppercase_topic")
    sink = TopicSink(folder=f"{work}/topics")
    run_to_end(transforms.publish_uppercased(spark, topic_source(folder), sink, f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    published = read_published(spark, sink, "UppercasedTextLinesTopic")
    return published.select("key", utf8_text("value").alias("value"))


def rekey_text_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Records published to OriginalAndUppercasedTopic: keyed by text, valued by upper case."""
    work = work_folder(spark, "rekey_topic")
    sink = TopicSink(folder=f"{work}/topics")
    run_to_end(transforms.publish_rekeyed(spark, topic_source(folder), sink, f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    published = read_published(spark, sink, "OriginalAndUppercasedTopic")
    return published.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def stream_flights_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Valid flight records of the flights topic appended to Parquet, read back."""
    work = work_folder(spark, "flights_stream")
    run_to_end(aggregates.stream_flights_to_parquet(spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out")


def streaming_delay_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Running flight count and mean departure delay per origin over the flights topic."""
    work = work_folder(spark, "origin_stream")
    run_to_end(aggregates.streaming_delay_by_origin(spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return aggregates.read_latest_updates(spark, f"{work}/out", ["Origin"], ["Origin", "conFlight", "delay"])


def streaming_delay_cause_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of the five delay causes over the flights topic."""
    work = work_folder(spark, "causes_stream")
    run_to_end(aggregates.streaming_delay_cause_totals(spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    cols = ["Weather", "NAS", "Security", "lateAircraft", "Carrier"]
    return aggregates.read_latest_updates(spark, f"{work}/out", [], cols)


def publish_delay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for flights that left an hour or more late, published to their topic and read back."""
    work = work_folder(spark, "delay_alerts")
    sink = TopicSink(folder=f"{work}/topics")
    run_to_end(alerts.publish_delay_alerts(
        spark, topic_source(folder), load_airports(spark, folder), sink, f"{work}/checkpoint", trigger=AVAILABLE_NOW
    ))
    return alerts.read_delay_alerts(spark, sink)


PAIR_FLIGHT_CORRECTIONS_SQL = (
    "WITH sent AS (SELECT DISTINCT ON (uuid) *, CAST(insert_time AS TIMESTAMP) AS at FROM flights) "
    "SELECT a.uuid, b.uuid AS resent_uuid, "
    + ", ".join(
        f"{number(f'{side}.{column}')} AS {prefix}{name}"
        for column, name in (("DepDelay", "dep_delay"), ("ArrDelay", "arr_delay")) for side, prefix in (("a", ""), ("b", "resent_"))
    )
    + " FROM sent a JOIN sent b ON b.at > a.at AND b.at <= a.at + INTERVAL 720 HOURS AND "
    + " AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in FLIGHT_KEY)
)


def pair_flight_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Flight records read as a stream, each with its versions sent again within 30 days."""
    work = work_folder(spark, "flight_corrections")
    records = spark.readStream.schema(load_flights(spark, folder).schema).parquet(stream_path(folder, "flights"))
    run_to_end(flights.write_corrections(records, f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out").drop("batch")


AIRCRAFT_ALERTS_SQL = (
    "WITH legs AS (SELECT r.*, f.Dest, lead(r.flight_date) OVER (PARTITION BY r.TailNum "
    "ORDER BY r.flight_date, CAST(f.CRSDepTime AS INTEGER), r.uuid) AS next_date "
    f"FROM ({AIRCRAFT_ROTATIONS_SQL}) r JOIN ({DEDUPE_FLIGHT_RECORDS_SQL}) f USING (uuid)) "
    "SELECT uuid, 'broken' AS alert, TailNum, previous_dest AS airport, flight_date AS alert_date "
    "FROM legs WHERE previous_dest <> Origin UNION ALL "
    "SELECT uuid, 'overdue', TailNum, Dest, flight_date + 31 FROM legs "
    "WHERE coalesce(next_date - flight_date > 30, true) AND flight_date + 31 <= (SELECT max(flight_date) FROM legs)"
)


def aircraft_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for broken chains and overdue flights, following each aircraft through a stream of its flights."""
    work = work_folder(spark, "aircraft_alerts")
    flown = operated_flights(load_flights(spark, folder))
    flown.write.parquet(f"{work}/flown")
    stream = spark.readStream.schema(flown.schema).parquet(f"{work}/flown")
    found = flights.aircraft_alerts(stream)
    run_to_end(flights.append_rows(found, f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.schema(found.schema).parquet(f"{work}/out")


TOPIC_BURSTS_SQL = (
    "WITH marked AS (SELECT topic, timestamp, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 10 MINUTES, true) AS opens "
    "FROM topic_records WINDOW w AS (PARTITION BY topic ORDER BY timestamp)), "
    "numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY topic ORDER BY timestamp) AS burst FROM marked) "
    "SELECT topic, timezone('UTC', min(timestamp)) AS burst_start, timezone('UTC', max(timestamp)) AS burst_end, "
    "count(*) AS messages FROM numbered GROUP BY topic, burst"
)


def topic_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of messages of every topic, parted by more than ten quiet minutes."""
    work = work_folder(spark, "topic_bursts")
    run_to_end(bursts.stream_bursts(spark, topic_source(folder), f"{work}/out", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out")


def land_all_topics(spark: SparkSession, source: TopicSource, work: str, max_files: int | None = None, trigger: dict | None = None):
    """Start landing every message of every topic as Parquet rows under ``work``."""
    return landing.land_messages(spark, source, None, f"{work}/out", f"{work}/checkpoint", trigger=trigger, max_per_trigger=max_files)

