"""Delay reports and table operations: hand-sized cases and SQL restatements over sf0.01."""

import pytest
from pyspark.sql import functions as F

from aerolake.operators import delays, latest, relational
from aerolake.plans import reports, tables, zones
from aerolake.schemas import AIRPORT_FIELDS, FLIGHT_FIELDS
from tests.conftest import bag


def flight_rows(spark, rows):
    """Flights with only the given fields set (Origin, DepDelay and the five causes)."""
    fields = ["Origin", "DepDelay", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]
    full = []
    for i, r in enumerate(rows):
        rec = {f: None for f in FLIGHT_FIELDS}
        rec.update(dict(zip(fields, r)))
        rec["insert_time"] = "2024-01-01 00:00:00"
        rec["uuid"] = f"u{i}"
        full.append(tuple(rec[f] for f in FLIGHT_FIELDS))
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in FLIGHT_FIELDS))


def airport_rows(spark, codes):
    rows = [(c, f"{c} Field", "City", "S", "C", "1", "2", "2024-01-01 00:00:00", f"a{i}") for i, c in enumerate(codes)]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in AIRPORT_FIELDS))


@pytest.fixture()
def small(spark):
    # Made-up flights: NA and NULL causes, a negative delay and a NULL origin.
    flights = flight_rows(spark, [
        ("AAA", "10", "5", "0", "3", "0", "2"),
        ("AAA", "-4", "NA", "NA", "NA", "NA", "NA"),
        ("AAA", "NA", "NA", "NA", "NA", "NA", "NA"),
        ("BBB", "60", "20", "30", "0", "1", "9"),
        ("CCC", "NA", None, None, None, None, None),
        (None, "7", "0", "0", "7", "0", "0"),
    ])
    return flights, airport_rows(spark, ["AAA", "BBB", "DDD"])


def test_cause_totals_small(small):
    flights, _ = small
    row = delays.delay_cause_totals(flights).first().asDict()
    assert row == {"Weather": 30.0, "NAS": 10.0, "Security": 1.0, "lateAircraft": 11.0, "Carrier": 25.0}


def test_cause_totals_empty_input_is_one_null_row(small):
    flights, _ = small
    rows = delays.delay_cause_totals(flights.limit(0)).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_most_delayed_small(small):
    flights, _ = small
    got = [tuple(r) for r in delays.most_delayed_origins(flights, 20).collect()]
    assert got == [(1, "BBB", 1, 60.0), (2, None, 1, 7.0), (3, "AAA", 3, 3.0), (4, "CCC", 1, None)]


def test_filter_and_joins_small(small):
    flights, airports = small
    assert relational.filter_missing(flights, "CarrierDelay").count() == 3
    assert delays.flights_with_origin_airports(flights, airports).count() == 4
    full = relational.full_outer_join_airports(flights, airports)
    assert full.count() == 7
    assert sorted(r["iata"] or "" for r in full.collect()) == ["", "AAA", "AAA", "AAA", "BBB", "CCC", "DDD"]


def test_unmatched_small(small):
    flights, airports = small
    got = sorted(tuple(r) for r in delays.unmatched_flight_origins(flights, airports).collect())
    assert got == [("airport_code", "DDD", 1), ("flight_origin", "CCC", 1)]


SQL_CASES = [
    (reports.delay_cause_totals, reports.DELAY_CAUSE_TOTALS_SQL),
    (reports.delay_by_origin, reports.DELAY_BY_ORIGIN_SQL),
    (reports.most_delayed_origins, reports.MOST_DELAYED_ORIGINS_SQL),
    (reports.flights_with_origin_airports, reports.FLIGHTS_WITH_ORIGIN_AIRPORTS_SQL),
    (reports.delay_causes_by_origin, reports.DELAY_CAUSES_BY_ORIGIN_SQL),
    (reports.ranked_origins_with_airports, reports.RANKED_ORIGINS_WITH_AIRPORTS_SQL),
    (reports.delay_by_carrier, reports.DELAY_BY_CARRIER_SQL),
    (reports.flights_per_origin_state, reports.FLIGHTS_PER_ORIGIN_STATE_SQL),
    (reports.unmatched_flight_origins, reports.UNMATCHED_FLIGHT_ORIGINS_SQL),
    (reports.text_to_number, reports.TEXT_TO_NUMBER_SQL),
    (reports.cancellations_by_carrier, reports.CANCELLATIONS_BY_CARRIER_SQL),
    (reports.delay_by_departure_hour, reports.DELAY_BY_DEPARTURE_HOUR_SQL),
    (reports.busiest_routes, reports.BUSIEST_ROUTES_SQL),
    (reports.tail_utilisation, reports.TAIL_UTILISATION_SQL),
    (reports.most_delayed_routes, reports.MOST_DELAYED_ROUTES_SQL),
    (reports.on_time_rate_by_carrier_month, reports.ON_TIME_RATE_BY_CARRIER_MONTH_SQL),
    (reports.distance_check, reports.DISTANCE_CHECK_SQL),
    (reports.late_arriving_records, reports.LATE_ARRIVING_RECORDS_SQL),
    (zones.promote_airports, zones.PROMOTE_AIRPORTS_SQL),
    (zones.promote_flights, zones.PROMOTE_FLIGHTS_SQL),
    (zones.write_parquet_create, zones.WRITE_PARQUET_CREATE_SQL),
    (zones.insert_overwrite_table, zones.INSERT_OVERWRITE_TABLE_SQL),
    (zones.explore_delays, zones.EXPLORE_DELAYS_SQL),
    (tables.filter_missing_carrier_delay, tables.FILTER_MISSING_CARRIER_DELAY_SQL),
    (tables.project_columns, tables.PROJECT_COLUMNS_SQL),
    (tables.sql_over_view, tables.SQL_OVER_VIEW_SQL),
    (tables.join_origin_country, tables.JOIN_ORIGIN_COUNTRY_SQL),
    (tables.full_outer_join_airports, tables.FULL_OUTER_JOIN_AIRPORTS_SQL),
    (tables.distinct_values, tables.DISTINCT_VALUES_SQL),
    (tables.distinct_rows, tables.DISTINCT_ROWS_SQL),
    (tables.latest_airport_records, tables.LATEST_AIRPORT_RECORDS_SQL),
    (tables.latest_carrier_records, tables.LATEST_CARRIER_RECORDS_SQL),
    (tables.dedupe_flight_records, tables.DEDUPE_FLIGHT_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_its_sql_statement(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    want = duck.execute(sql)
    assert df.columns == [d[0] for d in want.description]
    assert bag(df.collect()) == bag(want.fetchall())


def test_odd_tables_run_every_report(spark, data_root):
    odd = f"{data_root}/odd"
    for job, _ in SQL_CASES:
        if job.__module__.endswith("reports") or job.__module__.endswith("tables"):
            job(spark, odd).collect()


def test_dedupe_by_key_keeps_one_own_row_per_group(spark, sf001):
    airports = reports.load_airports(spark, sf001)
    kept = tables.dedupe_by_key(spark, sf001)
    assert kept.count() == airports.select("iata", "state").distinct().count()
    assert kept.exceptAll(airports).count() == 0


def test_preview_is_contained_and_bounded(spark, sf001):
    flights = reports.load_flights(spark, sf001)
    preview = tables.preview_rows(spark, sf001)
    assert preview.count() == 20
    assert preview.exceptAll(flights).count() == 0


def test_tail_estimates_within_five_percent(spark, sf001):
    flights = reports.load_flights(spark, sf001)
    exact = {r[0]: r[1] for r in flights.groupBy("UniqueCarrier").agg(F.countDistinct("TailNum")).collect()}
    got = {r[0]: r[1] for r in reports.tail_numbers_per_carrier(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_latest_per_key_with_hot_key_and_ties(spark):
    rows = [("k", "2020", f"u{i:03d}", str(i)) for i in range(300)] + [
        ("k", "2021", "u000", "newest"), ("j", "2019", "a", "x"), ("j", "2019", "b", "y"), (None, "2030", "z", "null key"),
    ]
    df = spark.createDataFrame(rows, "key string, insert_time string, uuid string, payload string")
    got = sorted(tuple(r) for r in latest.latest_per_key(df, ["key"]).collect())
    assert got == [("j", "2019", "b", "y"), ("k", "2021", "u000", "newest")]


def test_upsert_is_idempotent(spark):
    schema = "key string, insert_time string, uuid string, v string"
    current = spark.createDataFrame([("a", "1", "x", "old"), ("b", "1", "y", "keep")], schema)
    changes = spark.createDataFrame([("a", "2", "z", "new"), ("c", "1", "w", "added"), (None, "9", "n", "dropped")], schema)
    once = latest.upsert_latest(current, changes, ["key"])
    twice = latest.upsert_latest(once, changes, ["key"])
    want = [("a", "2", "z", "new"), ("b", "1", "y", "keep"), ("c", "1", "w", "added")]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_scheduled_hour_on_odd_times(spark):
    from aerolake.operators.delays import scheduled_hour

    times = ["5", "0", "1430", "2359", "2400", "1260", "NA", "", None, " 930", "12345"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string").select(scheduled_hour("t")).collect()]
    assert got == [0, 0, 14, 23, None, None, None, None, None, None, None]


def test_late_arriving_records_match_python(spark, sf001):
    import datetime as dt
    from collections import defaultdict

    import pyarrow.parquet as pq

    acc = defaultdict(lambda: [0, 0, None])
    for r in pq.read_table(f"{sf001}/flights.parquet").to_pylist():
        y, m, d = r["Year"], r["Month"], r["DayofMonth"]
        if not all(v is not None and v.isdigit() and len(v) <= (4 if i == 0 else 2) for i, v in enumerate([y, m, d])):
            continue
        try:
            fd = dt.date(int(y), int(m), int(d))
            ins = dt.date.fromisoformat(r["insert_time"][:10])
        except ValueError:
            continue
        lag = (ins - fd).days
        a = acc[fd.strftime("%Y-%m")]
        a[0] += 1
        a[1] += lag > 30
        a[2] = lag if a[2] is None else max(a[2], lag)
    want = [(k, v[0], v[1], v[2]) for k, v in acc.items()]
    assert bag(reports.late_arriving_records(spark, sf001).collect()) == bag(want)


def test_great_circle_of_known_points(spark):
    from aerolake.operators.delays import great_circle_miles

    # One degree of latitude is about 69.09 miles; antipodes are half the circumference.
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 69.09) < 0.01
    assert abs(got[1] - 3.141592653589793 * 3958.8) < 1e-6


def test_global_rank_numbers_every_row_in_order(spark, scratch):
    import random

    from aerolake.operators.ranking import global_rank

    rng = random.Random(7)
    rows = [(f"w{i:04d}", rng.randint(1, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "value string, count bigint")
    order = [F.desc("count"), F.asc("value")]
    want = [(i + 1, v, c) for i, (v, c) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    for stage in (None, f"{scratch}/stage"):
        got = sorted(tuple(r) for r in global_rank(df, order, 7, stage=stage).collect())
        assert got == want
    assert sorted(tuple(r) for r in global_rank(df.limit(0), order, 7).collect()) == []
