"""Physical plans: pushdown, pruning, broadcast of dimensions, map-side combining, no Python."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from aerolake.functions.text import utf8_text
from aerolake.operators.records import decompose_lines
from aerolake.plans import reports, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schema(text):
    return [line for line in text.splitlines() if line.startswith("ReadSchema")]


def test_filter_reaches_the_scan(spark, sf001):
    text = plan(tables.filter_missing_carrier_delay(spark, sf001))
    assert "PushedFilters: [IsNotNull(CarrierDelay), Not(EqualTo(CarrierDelay,NA))]" in text


def test_reports_read_only_their_columns(spark, sf001):
    assert read_schema(plan(reports.delay_by_origin(spark, sf001))) == ["ReadSchema: struct<DepDelay:string,Origin:string>"]
    totals = read_schema(plan(reports.delay_cause_totals(spark, sf001)))
    assert totals == [
        "ReadSchema: struct<CarrierDelay:string,WeatherDelay:string,NASDelay:string,SecurityDelay:string,LateAircraftDelay:string>"
    ]


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    assert "partial_count" in plan(reports.delay_by_origin(spark, sf001))
    assert "WindowGroupLimit" in plan(tables.latest_airport_records(spark, sf001)).split("Exchange")[-1]
    assert "TakeOrderedAndProject" in plan(reports.most_delayed_origins(spark, sf001))


def test_dimension_side_is_broadcast(spark, sf001):
    text = plan(reports.flights_with_origin_airports(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_full_outer_join_never_shuffles_flights_by_code(spark, sf001):
    text = plan(tables.full_outer_join_airports(spark, sf001))
    assert "FullOuter" not in text
    assert "BroadcastHashJoin" in text


def test_reports_join_after_aggregating(spark, sf001):
    text = plan(reports.flights_per_origin_state(spark, sf001))
    lines = text.splitlines()
    agg_at = min(i for i, l in enumerate(lines) if "HashAggregate" in l)
    join_at = min(i for i, l in enumerate(lines) if "Join" in l)
    assert agg_at < join_at


def test_line_parsing_runs_in_the_jvm(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet").where(F.col("topic") == "flights")
    lines = records.select(utf8_text("value").alias("value"))
    text = plan(decompose_lines(lines, "flights", insert_time="2024-01-01 00:00:00"))
    assert not any(node in text for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,flights)]" in text
    # Lines without quotes take the plain split; only quoted lines unquote their fields.
    assert ", ,, -1) ELSE transform(regexp_extract_all(" in text


def test_route_reports_reduce_flights_first(spark, sf001):
    text = plan(reports.distance_check(spark, sf001))
    lines = text.splitlines()
    first_agg = min(i for i, l in enumerate(lines) if "HashAggregate" in l or "SortAggregate" in l)
    first_join = min(i for i, l in enumerate(lines) if "Join" in l)
    assert first_agg < first_join
    assert "SortMergeJoin" not in text
    # Distinct routes: (tail, route) pairs are de-duplicated in each task and
    # shuffled by pair, so a placeholder tail shared by many rows is spread out.
    tails = plan(reports.tail_utilisation(spark, sf001))
    assert "partial_count(distinct" in tails
    assert tails.count("Exchange") >= 2
