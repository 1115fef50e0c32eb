"""Recover airports lines whose unquoted names hold commas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.text import strip_control, utf8_text
from aerolake.operators.records import run_start_text
from aerolake.plans.messages import topic_messages
from aerolake.plans.zones import Lake, decompose
from aerolake.schemas import AIRPORTS
from aerolake.session import work_folder
from aerolake.sinks.files import overwrite_parquet, write_avro
from aerolake.sources.files import read_avro

_LAST_FIELDS = ["city", "state", "country", "lat", "longt"]
_COORDINATE = r"^(NA|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\z"


def repairable(line: Column) -> Column:
    """True for a line without quotes that has more than seven fields and ends in two coordinates."""
    fields = F.split(line, ",", -1)
    ends = [strip_control(F.try_element_at(fields, F.lit(k))).rlike(_COORDINATE) for k in (-1, -2)]
    return F.coalesce(~line.contains('"') & (F.size(fields) > 7) & ends[0] & ends[1], F.lit(False))


def repaired_airports(lines: DataFrame) -> DataFrame:
    """``partition``, ``offset`` and the seven fields of each repairable line in ``value``.

    The name is all text between the code and the last five fields.
    """
    fields = F.split("value", ",", -1)
    name = F.array_join(F.slice(fields, F.lit(2), F.size(fields) - 6), ",")
    values = {"iata": fields[0], "airport": name}
    values |= {field: F.element_at(fields, k - 5) for k, field in enumerate(_LAST_FIELDS)}
    return lines.where(repairable(F.col("value"))).select(
        "partition", "offset", *[F.nullif(strip_control(c), F.lit("")).alias(field) for field, c in values.items()]
    )


def repair_airports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Add what can be repaired in the airports quarantine to the decomposed airports.

    A record's uuid is derived from its message, so a record that an earlier run has added
    is not added again. Lines beyond repair are kept in their own quarantine folder. Returns
    the repaired records.
    """
    lines = spark.read.parquet(lake.path("quarantine", "airports"))
    repaired = repaired_airports(lines)
    digest = F.md5(F.concat_ws("/", F.lit("airports"), "partition", "offset"))
    uuid = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    records = repaired.withColumns({"insert_time": F.lit(run_start_text()), "uuid": uuid})
    target = lake.path("decomposed", "airports")
    known = read_avro(spark, target).select("uuid")
    write_avro(records.join(known, "uuid", "left_anti").select(*AIRPORTS.fieldNames()), target, mode="append")
    overwrite_parquet(lines.where(~repairable(F.col("value"))), lake.path("quarantine", "airports_beyond_repair"))
    return repaired


def repair_airport_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the airports topic, then recover the lines set aside for commas in names."""
    lake = Lake(work_folder(spark, "repaired_airports"))
    lines = topic_messages(spark, folder, "airports").select("partition", "offset", utf8_text("value").alias("value"))
    decompose(spark, lines, "airports", lake)
    return repair_airports(spark, lake)
