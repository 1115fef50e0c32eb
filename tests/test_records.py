"""Decomposing topic lines into records, and quarantining the rest, against a Python brute force."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolake.operators.records import LAYOUTS, decompose_lines, parse_lines
from aerolake.plans import zones
from aerolake.schemas import LINE_FIELDS
from tests.conftest import bag
from tests.test_functions import csv_expected

CONTROL = "".join(chr(c) for c in range(0x21))
FIRST_NAME = {"flights": "year", "airports": "iata", "carriers": "code"}


def brute_force(text, table, names=None):
    """(reason, fields) of one line, by the field rule written in plain Python."""
    if text is None:
        return "null", None
    if text.strip(" ") == "":
        return "blank", None
    fields = csv_expected(text)
    names = names or [n.lower() for n in LAYOUTS[table].header_names]
    if all(i < len(fields) and (fields[i] or "").lower() == n for i, n in enumerate(names)):
        return "header", fields
    if len(fields) != len(LINE_FIELDS[table]):
        return "field_count", fields
    return None, fields


def topic_lines(folder, table):
    t = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
    out = []
    for r in t:
        if r["topic"] == table:
            v = r["value"]
            out.append((r["partition"], r["offset"], v.decode("utf-8", "replace") if v is not None else None))
    return out


@pytest.mark.parametrize("table", ["flights", "airports", "carriers"])
def test_decomposed_records_match_brute_force(spark, sf001, table):
    lines = topic_lines(sf001, table)
    want = []
    for _, _, text in lines:
        reason, fields = brute_force(text, table)
        if reason is None:
            want.append(tuple(fields) + ("2024-01-01 00:00:00",))
    df = spark.createDataFrame(lines, "partition int, offset bigint, value string")
    got = decompose_lines(df, table, insert_time="2024-01-01 00:00:00", uuid=F.md5(F.col("value")))
    assert got.columns == LINE_FIELDS[table] + ["insert_time", "uuid"]
    assert bag(r[:-1] for r in got.collect()) == bag(want)


def test_quarantine_reasons_match_brute_force(spark, sf001):
    want = []
    for table in ["flights", "airports", "carriers"]:
        for p, o, text in topic_lines(sf001, table):
            reason, _ = brute_force(text, table, [FIRST_NAME[table]])
            if reason is not None:
                want.append((table, p, o, text, reason))
    got = zones.malformed_topic_lines(spark, sf001)
    assert got.columns == ["topic", "partition", "offset", "value", "reason"]
    assert bag(got.collect()) == bag(want)
    assert {r[-1] for r in want} >= {"header", "field_count", "blank"}


def test_reason_order_on_odd_lines(spark):
    # Made-up lines covering every reason.
    rows = [(None,), ("",), ("   ",), ("Code,Description",), ('"code","DESCRIPTION"',), ("a,b,c",), ("code,Foo",), ("ZZ,Zed Air",)]
    df = spark.createDataFrame(rows, "value string")
    got = [r["reason"] for r in parse_lines(df, LAYOUTS["carriers"]).collect()]
    assert got == ["null", "blank", "blank", "header", "header", "field_count", "header", None]


def test_audit_fields_default_to_run_start_and_fresh_uuids(spark):
    df = spark.createDataFrame([("ZZ,Zed Air",), ("ZZ,Zed Air",), ("YY,Why",)], "value string")
    rows = decompose_lines(df, "carriers").collect()
    assert len({r["insert_time"] for r in rows}) == 1
    assert len(rows[0]["insert_time"]) == 19
    assert len({r["uuid"] for r in rows}) == 3 and all(len(r["uuid"]) == 36 for r in rows)


def test_decompose_job_writes_avro_and_quarantine(spark, sf001, scratch):
    lake = zones.Lake(scratch)
    lines = spark.createDataFrame(topic_lines(sf001, "carriers"), "partition int, offset bigint, value string")
    records = zones.decompose(spark, lines, "carriers", lake, insert_time="2024-01-01 00:00:00")
    assert records.count() > 0
    quarantined = spark.read.parquet(lake.path("quarantine", "carriers"))
    assert quarantined.count() + records.count() == lines.count()


def test_topic_to_delay_report_matches_python(spark, sf001):
    import re
    from collections import defaultdict

    number = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    groups = defaultdict(lambda: [0, 0.0, 0])
    for _, _, text in topic_lines(sf001, "flights"):
        reason, fields = brute_force(text, "flights")
        if reason is not None:
            continue
        origin, dep = fields[16], fields[15]
        g = groups[origin]
        g[0] += 1
        if dep is not None and number.match(dep.strip(" ")):
            g[1] += float(dep.strip(" "))
            g[2] += 1
    rows = [(o, n, s / c if c else None) for o, (n, s, c) in groups.items()]
    rows.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0] is None, (r[0] or "").encode()))
    want = [(i + 1, o, n, d) for i, (o, n, d) in enumerate(rows[:20])]
    got = sorted(tuple(r) for r in zones.topic_to_delay_report(spark, sf001).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and (g[3] is None) == (w[3] is None) and (g[3] is None or abs(g[3] - w[3]) < 1e-9)


def test_decompose_twice_replaces_both_zones(spark, sf001, scratch):
    lake = zones.Lake(scratch)
    lines = spark.createDataFrame(topic_lines(sf001, "airports"), "partition int, offset bigint, value string")
    first = zones.decompose(spark, lines, "airports", lake, insert_time="2024-01-01 00:00:00").count()
    quarantined = spark.read.parquet(lake.path("quarantine", "airports")).count()
    second = zones.decompose(spark, lines, "airports", lake, insert_time="2024-01-02 00:00:00")
    assert second.count() == first
    assert {r["insert_time"] for r in second.collect()} == {"2024-01-02 00:00:00"}
    assert spark.read.parquet(lake.path("quarantine", "airports")).count() == quarantined


def test_quarantine_takes_any_line_with_the_first_name_for_a_header(spark):
    rows = [("carriers", 0, k, text) for k, text in enumerate(["code,Foo", " CODE ", "ZZ", "ZZ,Zed", None, " "])]
    lines = spark.createDataFrame([*rows, ("airports", 0, 9, "code,Foo")], "topic string, partition int, offset bigint, value string")
    got = zones.quarantine_lines(lines)
    assert {r.offset: r.reason for r in got.collect()} == {0: "header", 1: "header", 2: "field_count", 4: "null", 5: "blank", 9: "field_count"}
