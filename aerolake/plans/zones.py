"""The lake's zones and the jobs that move records through them.

Layout: ``{root}/{zone}/{table}`` with zones ``raw`` (landed CSV, one quoted
field per message), ``decomposed`` (Avro records with audit fields),
``quarantine`` (lines that cannot become records, with the reason) and
``modelled`` (Parquet tables that reports read).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.csvline import quote_aware_split
from aerolake.functions.text import utf8_text
from aerolake.operators.delays import delay_cause_totals, flights_with_origin_airports, most_delayed_origins
from aerolake.operators.latest import dedupe_flight_records, latest_per_key, upsert_latest
from aerolake.operators.records import (
    LAYOUTS,
    first_field_reason,
    malformed_from_lines,
    parse_lines,
    records_from_lines,
    run_start_text,
)
from aerolake.plans.messages import topic_messages
from aerolake.plans.reports import MOST_DELAYED_ORIGINS_SQL, load_airports, load_flights
from aerolake.schemas import AIRPORTS, TABLE_SCHEMAS, bind_schema
from aerolake.sinks.files import create_parquet, overwrite_parquet, read_raw_lines, write_avro
from aerolake.sinks.files import insert_overwrite_table as insert_overwrite_table_from_view
from aerolake.sources.files import read_avro, read_parquet
from aerolake.sources.topics import TopicSource
from aerolake.session import read_table, stream_path, table_path, work_folder
from aerolake.streaming.landing import land_topic
from aerolake.streaming.runner import AVAILABLE_NOW, run_to_end


@dataclass(frozen=True)
class Lake:
    """A lake rooted at one folder."""

    root: str

    def path(self, zone: str, table: str) -> str:
        """Folder of ``table`` in ``zone``."""
        return f"{self.root.rstrip('/')}/{zone}/{table}"


def decompose(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    lake: Lake,
    insert_time: str | None = None,
    uuid: Column | None = None,
) -> DataFrame:
    """Turn text lines (column ``value``) into records of ``table``.

    Valid records go to the decomposed zone as Avro, replacing its contents;
    the other lines go to the quarantine zone with their reason. Lines are
    parsed once, and the parsed rows wait on the executors' disks for both writes.
    Returns the decomposed records read back. ``insert_time`` (one value for the run)
    and ``uuid`` (an expression per row) default to the run's start and a
    random UUID.
    """
    layout = LAYOUTS[table]
    parsed = parse_lines(lines, layout).persist(StorageLevel.DISK_ONLY)
    target = lake.path("decomposed", table)
    try:
        write_avro(records_from_lines(parsed, layout, insert_time or run_start_text(), uuid), target)
        malformed = malformed_from_lines(parsed, list(lines.columns))
        malformed.write.mode("overwrite").parquet(lake.path("quarantine", table))
    finally:
        parsed.unpersist()
    return read_avro(spark, target)


def decompose_raw(
    spark: SparkSession, lake: Lake, table: str, insert_time: str | None = None, uuid: Column | None = None
) -> DataFrame:
    """Decompose the raw zone's landed lines of ``table``."""
    return decompose(spark, read_raw_lines(spark, lake.path("raw", table)), table, lake, insert_time, uuid)


def promote(spark: SparkSession, records: DataFrame, table: str, target: str) -> DataFrame:
    """Check records against ``table``'s declared schema and replace ``target`` with them.

    A missing field fails before anything is written; a target holding the
    records' own input files is refused. Returns the target read back.
    """
    bound = bind_schema(records, TABLE_SCHEMAS[table])
    overwrite_parquet(bound, target)
    return spark.read.parquet(target)


# Keys whose latest record a de-duplicating promotion keeps.
LATEST_KEYS = {"airports": ["iata"], "carriers": ["code"]}


def promote_zone(spark: SparkSession, lake: Lake, table: str, dedupe: str | None = None) -> DataFrame:
    """Promote the decomposed Avro records of ``table`` to the modelled zone.

    ``dedupe`` is None (copy every row), "rows" (drop exact copies) or
    "latest" (keep the latest record of each code, or of each flight).
    """
    records = read_avro(spark, lake.path("decomposed", table))
    if dedupe == "rows":
        records = records.distinct()
    elif dedupe == "latest":
        bound = bind_schema(records, TABLE_SCHEMAS[table])
        records = dedupe_flight_records(bound) if table == "flights" else latest_per_key(bound, LATEST_KEYS[table])
    elif dedupe is not None:
        raise ValueError(f"unknown dedupe mode {dedupe!r}")
    return promote(spark, records, table, lake.path("modelled", table))


@dataclass
class DelayExploration:
    """The three delay questions: cause totals, most delayed origins, a join preview."""

    cause_totals: DataFrame
    most_delayed: DataFrame
    join_preview: DataFrame

    def write(self, folder: str) -> None:
        """Write the three reports as Parquet under ``folder``, which must not exist yet."""
        for name in ("cause_totals", "most_delayed", "join_preview"):
            getattr(self, name).write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}")


def explore(spark: SparkSession, flights_path: str, airports_path: str, k: int = 20, preview: int = 5) -> DelayExploration:
    """Answer the delay questions over modelled Parquet tables, writing nothing."""
    flights = read_parquet(spark, flights_path, TABLE_SCHEMAS["flights"])
    airports = read_parquet(spark, airports_path, AIRPORTS)
    return DelayExploration(
        cause_totals=delay_cause_totals(flights),
        most_delayed=most_delayed_origins(flights, k),
        join_preview=flights_with_origin_airports(flights, airports).limit(preview),
    )


def _message_lines(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return topic_messages(spark, folder, topic).select(
        "topic", "partition", "offset", utf8_text("value").alias("value")
    )


def decompose_carrier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier messages decomposed into carrier records in a fresh lake."""
    lake = Lake(work_folder(spark, "decompose_carriers"))
    return decompose(spark, _message_lines(spark, folder, "carriers"), "carriers", lake)


def decompose_airport_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Airport messages decomposed into airport records in a fresh lake."""
    lake = Lake(work_folder(spark, "decompose_airports"))
    return decompose(spark, _message_lines(spark, folder, "airports"), "airports", lake)


def decompose_flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flight messages decomposed into flight records in a fresh lake."""
    lake = Lake(work_folder(spark, "decompose_flights"))
    return decompose(spark, _message_lines(spark, folder, "flights"), "flights", lake)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines of the tables' topics that cannot become records, with the reason.

    A line is a header here as soon as its first field is the first field's name.
    """
    parsed = lines.withColumn("raw_fields", quote_aware_split("value"))
    reason = first_field_reason(F.col("topic"), F.col("raw_fields"), F.col("value"))
    return malformed_from_lines(parsed.withColumn("reason", reason), ["topic", "partition", "offset", "value"])


def malformed_topic_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined flights, airports and carriers messages, written to their own folder."""
    lines = topic_messages(spark, folder, *LAYOUTS).select(
        "topic", "partition", "offset", utf8_text("value").alias("value")
    )
    target = f"{work_folder(spark, 'quarantine')}/quarantine/topics"
    quarantine_lines(lines).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Promotion, create-only writes and catalog replacement all keep the input rows as they are.
PROMOTE_AIRPORTS_SQL = "SELECT * FROM airports"
PROMOTE_FLIGHTS_SQL = "SELECT * FROM flights"
WRITE_PARQUET_CREATE_SQL = "SELECT * FROM flights"
INSERT_OVERWRITE_TABLE_SQL = "SELECT * FROM airports"


def promote_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airports table promoted to a modelled zone and read back."""
    target = Lake(work_folder(spark, "promote_airports")).path("modelled", "airports")
    return promote(spark, read_table(spark, folder, "airports"), "airports", target)


def promote_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The flights table promoted to a modelled zone and read back."""
    target = Lake(work_folder(spark, "promote_flights")).path("modelled", "flights")
    return promote(spark, read_table(spark, folder, "flights"), "flights", target)


EXPLORE_DELAYS_SQL = MOST_DELAYED_ORIGINS_SQL


def explore_delays(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration over modelled flights and airports; returns its most delayed origins.

    All three reports are written to a fresh report folder, never into the
    folders the exploration reads.
    """
    reports_dir = f"{work_folder(spark, 'explore_delays')}/reports"
    explore(spark, table_path(folder, "flights"), table_path(folder, "airports")).write(reports_dir)
    return spark.read.parquet(f"{reports_dir}/most_delayed")


def topic_to_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flights messages carried through raw, decomposed and modelled zones into the delay ranking."""
    work = work_folder(spark, "topic_to_delay_report")
    lake = Lake(work)
    source = TopicSource(folder=stream_path(folder, "topic_records"))
    run_to_end(land_topic(
        spark, source, "flights", lake.path("raw", "flights"), f"{work}/checkpoints/land_flights",
        trigger=AVAILABLE_NOW,
    ))
    decompose_raw(spark, lake, "flights")
    modelled = promote_zone(spark, lake, "flights")
    return most_delayed_origins(modelled, 20)


class TargetExists(RuntimeError):
    """A create-only write found its target already present."""


def create_table_files(df: DataFrame, target: str) -> None:
    """Write ``df`` to a new Parquet folder; raise TargetExists, changing nothing, if present."""
    try:
        create_parquet(df, target)
    except AnalysisException as e:
        if "PATH_ALREADY_EXISTS" in str(e) or "already exists" in str(e):
            raise TargetExists(target) from e
        raise


def write_parquet_create(spark: SparkSession, folder: str) -> DataFrame:
    """Flights written once to a new folder; a second write is refused."""
    target = f"{work_folder(spark, 'create_flights')}/flights"
    flights = load_flights(spark, folder)
    create_table_files(flights, target)
    try:
        create_table_files(flights, target)
    except TargetExists:
        return spark.read.parquet(target)
    raise RuntimeError(f"second write to {target} was not refused")


AIRPORT_COLUMNS_DDL = ", ".join(f"{f.name} STRING" for f in AIRPORTS.fields)


def insert_overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """A catalog table of airports replaced twice from a view; holds the view's rows once."""
    work = work_folder(spark, "catalog_airports")
    name = "modelled_airports_" + work.rsplit("-", 1)[-1]
    load_airports(spark, folder).createOrReplaceTempView(f"{name}_view")
    for _ in range(2):
        table = insert_overwrite_table_from_view(spark, f"{name}_view", name, AIRPORT_COLUMNS_DDL, f"{work}/{name}")
    return table


def merge_latest(spark: SparkSession, current: DataFrame, changes: DataFrame, keys: list[str], target: str) -> DataFrame:
    """Write to ``target`` the merge of ``changes`` into a latest-per-key table; read it back.

    The merged table goes to a new folder, so the current version stays
    readable while it is written.
    """
    overwrite_parquet(upsert_latest(current, changes, keys), target)
    return spark.read.parquet(target)
