"""Filters, projections, joins and de-duplication over the lake's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.delays import airport_columns, join_flights_airports


def filter_missing(df: DataFrame, column: str, marker: str = "NA") -> DataFrame:
    """Rows whose ``column`` is recorded: not NULL and not exactly ``marker``.

    The predicate is a plain comparison, so it reaches the Parquet scan.
    """
    return df.where(F.col(column) != marker)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only the named columns, in the given order."""
    return df.select(*columns)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` as a session view named ``view`` and run ``query`` over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)


def join_origin_country(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights paired with every airport whose country code equals the flight's origin."""
    return join_flights_airports(flights, airports, "Origin", "country")


def full_outer_join_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Full outer join of flights and airports on the airport code, one merged code column.

    Written as a left join of flights to airports (matched pairs and
    unmatched flights) plus the airports whose code no flight uses. The large
    flights table is never shuffled by code: the dimension side is joined
    map-side when small, and the unused codes come from the distinct origins,
    which tasks reduce before any exchange.
    """
    a = airport_columns(airports)
    flight_rest = [c for c in flights.columns if c != "Origin"]
    airport_rest = [c for c in a.columns if c != "iata"]
    matched = flights.join(a, flights["Origin"] == a["iata"], "left").select(
        flights["Origin"].alias("iata"),
        *[flights[c] for c in flight_rest],
        *[a[c] for c in airport_rest],
    )
    used = flights.where(F.col("Origin").isNotNull()).select(F.col("Origin").alias("_code")).distinct()
    unused = a.join(used, a["iata"] == used["_code"], "left_anti").select(
        "iata",
        *[F.lit(None).cast("string").alias(c) for c in flight_rest],
        *airport_rest,
    )
    return matched.unionByName(unused)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL as one value."""
    return df.select(column).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole rows without exact repeats."""
    return df.distinct()


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """A preview of at most n rows, in no defined order."""
    return df.limit(n)


def drop_header_rows(df: DataFrame, column: str, token: str | None = None) -> DataFrame:
    """Drop every row whose ``column`` equals the header token (the column name by default).

    A distributed read has no stable first row, so the token comes from the
    schema rather than from the data. NULL values are kept.
    """
    return df.where(~F.col(column).eqNullSafe(token if token is not None else column))


def split_record(df: DataFrame, text: str, fields: Sequence[str], separator: str = ",") -> DataFrame:
    """Lines split at a literal separator (quotes not special) into named, trimmed fields.

    Fields a line lacks are NULL; extra ones are ignored.
    """
    from aerolake.functions.text import field_at, java_split, trim_fields

    parts = trim_fields(java_split(F.col(text), separator))
    return df.select(*[field_at(parts, i).alias(name) for i, name in enumerate(fields)])
