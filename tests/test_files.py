"""Readers and writers of the lake's zones, on files the tests write."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from aerolake.plans import reports, zones
from aerolake.schemas import AIRPORTS, SchemaMismatch, bind_schema
from aerolake.sinks.files import UnsafeOverwrite, overwrite_parquet, read_raw_lines, reads_from
from aerolake.sources import files
from tests.conftest import bag

# Made-up CSV: a good row, a short row, a long row and a day-first date.
CSV_TEXT = "a,b,d\n1,x,03/04/2008\n2,y\n3,z,01/01/2008,extra\n4,w,25/12/2008\n"


@pytest.fixture()
def csv_path(scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as f:
        f.write(CSV_TEXT)
    return path


def test_csv_all_text(spark, csv_path):
    rows = files.read_csv_day_first(spark, csv_path).collect()
    assert [tuple(r) for r in rows] == [("1", "x", "03/04/2008"), ("4", "w", "25/12/2008")]


def test_csv_day_and_month_first_dates(spark, csv_path):
    import datetime as dt

    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("d", T.DateType())])
    day_first = files.read_csv_day_first(spark, csv_path, schema)
    assert [r["d"] for r in day_first.collect()] == [dt.date(2008, 4, 3), dt.date(2008, 12, 25)]
    month_first = files.read_csv_month_first(spark, csv_path, schema)
    assert [r["d"] for r in month_first.collect()] == [dt.date(2008, 3, 4)]
    assert month_first.count() == 1 and month_first.select("a").count() == 1


def test_drop_malformed_count_matches_rows(spark, csv_path):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in "abd"])
    df = files.read_csv_drop_malformed(spark, csv_path, schema)
    assert df.count() == 2 and df.select("a").count() == 2 and len(df.collect()) == 2


def test_csv_directory_matches_by_header(spark, scratch):
    folder = os.path.join(scratch, "dir")
    spark.createDataFrame([("A", "B", "1")], "Origin string, Dest string, DepDelay string").write.option("header", True).csv(folder)
    spark.createDataFrame([("C", "2"), ("C", "2")], "Origin string, DepDelay string").write.mode("append").option("header", True).csv(folder)
    got = files.read_csv_directory(spark, folder, ["Origin", "Dest", "DepDelay"])
    assert bag(got.collect()) == bag([("A", "B", "1"), ("C", None, "2"), ("C", None, "2")])


def test_avro_round_trip_with_and_without_suffix(spark, sf001, scratch):
    airports = reports.load_airports(spark, sf001)
    target = os.path.join(scratch, "avro")
    airports.repartition(3).write.format(files.AVRO).save(target)
    names = sorted(n for n in os.listdir(target) if n.endswith(".avro"))
    os.rename(os.path.join(target, names[0]), os.path.join(target, names[0][:-5]))
    back = files.read_avro(spark, target)
    assert bag(back.collect()) == bag(airports.collect())


def test_default_format_and_sql_on_path(spark, sf001, scratch):
    airports = reports.load_airports(spark, sf001)
    target = os.path.join(scratch, "default")
    airports.write.save(target)
    assert bag(files.read_default_format(spark, target).collect()) == bag(airports.collect())
    views = {t.name for t in spark.catalog.listTables()}
    assert bag(files.query_parquet_path(spark, target).collect()) == bag(airports.collect())
    assert {t.name for t in spark.catalog.listTables()} == views


def test_headerless_csv_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "h.csv")
    with open(path, "w") as f:
        f.write('AAA,"x, y",\n,,z\n')
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ["iata", "airport", "city"]])
    got = files.read_headerless_csv(spark, path, schema)
    assert [tuple(r) for r in got.collect()] == [("AAA", "x, y", None), (None, None, "z")]


def test_bind_schema_matches_names_ignoring_case(spark):
    df = spark.createDataFrame([("a", "b", "extra")], "IATA string, Airport string, note string")
    small = T.StructType([T.StructField("iata", T.StringType()), T.StructField("airport", T.StringType())])
    out = bind_schema(df, small)
    assert out.columns == ["iata", "airport", "note"]
    with pytest.raises(SchemaMismatch):
        bind_schema(df, AIRPORTS)


def test_promote_replaces_and_refuses_own_input(spark, sf001, scratch):
    airports = reports.load_airports(spark, sf001)
    target = os.path.join(scratch, "modelled", "airports")
    once = bag(zones.promote(spark, airports, "airports", target).collect())
    twice = bag(zones.promote(spark, airports, "airports", target).collect())
    assert twice == once == bag(airports.collect())
    with pytest.raises(UnsafeOverwrite):
        overwrite_parquet(spark.read.parquet(target), target)
    assert spark.read.parquet(target).count() == airports.count()


def test_promote_missing_field_leaves_target(spark, sf001, scratch):
    airports = reports.load_airports(spark, sf001)
    target = os.path.join(scratch, "modelled", "airports")
    zones.promote(spark, airports, "airports", target)
    with pytest.raises(SchemaMismatch):
        zones.promote(spark, airports.drop("longt"), "airports", target)
    assert spark.read.parquet(target).count() == airports.count()


def test_overwrite_refuses_input_in_a_folder_with_a_space(spark, scratch):
    target = os.path.join(scratch, "my airports")
    spark.range(5).write.parquet(f"{target}/a b")
    df = spark.read.parquet(f"{target}/a b")
    for folder in (target, f"file:{target}", f"{target}/a b/", f"{target}/x/../a b"):
        with pytest.raises(UnsafeOverwrite):
            overwrite_parquet(df.where("id > 1"), folder)
    assert df.count() == 5
    overwrite_parquet(df, f"{target}/a")  # a sibling whose name begins alike
    assert spark.read.parquet(f"{target}/a").count() == 5


def test_overwrite_compares_paths_on_the_default_file_system(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.lake.link./data", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://lake/")
    try:
        spark.range(5).write.parquet("viewfs://lake/data/x")
        df = spark.read.parquet("viewfs://lake/data/x")
        assert reads_from(df, "/data/x") and reads_from(df, "/data") and not reads_from(df, "/data/y")
        with pytest.raises(UnsafeOverwrite):
            overwrite_parquet(df, "/data/x")
        assert df.count() == 5
    finally:
        conf.set("fs.defaultFS", before)


def test_create_refuses_existing_target(spark, sf001, scratch):
    flights = reports.load_flights(spark, sf001).limit(50)
    target = os.path.join(scratch, "created")
    zones.create_table_files(flights, target)
    before = bag(spark.read.parquet(target).collect())
    with pytest.raises(zones.TargetExists):
        zones.create_table_files(flights, target)
    assert bag(spark.read.parquet(target).collect()) == before


def test_write_parquet_create_job(spark, sf001):
    got = zones.write_parquet_create(spark, sf001)
    assert bag(got.collect()) == bag(reports.load_flights(spark, sf001).collect())


def test_insert_overwrite_twice_holds_rows_once(spark, sf001):
    got = zones.insert_overwrite_table(spark, sf001)
    assert bag(got.collect()) == bag(reports.load_airports(spark, sf001).collect())


def test_raw_lines_round_trip(spark, scratch):
    from aerolake.sinks.files import RAW_WRITE_OPTIONS

    values = ["ZZ,Zed Air", '"Q","Q, Inc"', " pad ", "", "two\nlines", "back\\slash"]
    target = os.path.join(scratch, "raw")
    spark.createDataFrame([(v,) for v in values], "value string").write.options(**RAW_WRITE_OPTIONS).csv(target)
    assert sorted(r["value"] for r in read_raw_lines(spark, target).collect()) == sorted(values)


def test_exploration_writes_nothing(spark, sf001, scratch):
    flights_path = os.path.join(scratch, "modelled", "flights")
    airports_path = os.path.join(scratch, "modelled", "airports")
    reports.load_flights(spark, sf001).write.parquet(flights_path)
    reports.load_airports(spark, sf001).write.parquet(airports_path)
    before = sorted(os.listdir(flights_path)) + sorted(os.listdir(airports_path))
    result = zones.explore(spark, flights_path, airports_path)
    assert result.cause_totals.count() == 1
    assert result.join_preview.count() == 5
    assert result.most_delayed.count() == 20
    result.write(os.path.join(scratch, "reports"))
    assert spark.read.parquet(os.path.join(scratch, "reports", "join_preview")).count() == 5
    assert sorted(os.listdir(os.path.join(scratch, "reports"))) == ["cause_totals", "join_preview", "most_delayed"]
    assert sorted(os.listdir(flights_path)) + sorted(os.listdir(airports_path)) == before
    with pytest.raises(AnalysisException):
        spark.read.parquet(os.path.join(scratch, "missing")).count()
