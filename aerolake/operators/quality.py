"""Reports on what the data lacks: column profiles and lost messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_number
from aerolake.operators.approx import distinct_count

#: Consecutive offsets compared in one group, so that no task gets a whole topic partition.
OFFSETS_TOGETHER = 1 << 20


def column_profile(table: DataFrame) -> DataFrame:
    """One row per text column: missing values, numbers with their range, distinct values.

    ``row_count``, ``nulls``, ``empties``, ``na_texts`` and ``numbers`` are exact counts over
    all rows; ``distinct_estimate`` comes from a sketch. An empty table has a row per column too.
    """
    names = table.sparkSession.createDataFrame([(name,) for name in table.columns], "column_name string")
    values = table.unpivot([], table.columns, "name", "value").withColumn("number", to_number("value"))
    counts = values.groupBy("name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empties"),
        F.count_if(F.col("value") == "NA").alias("na_texts"),
        F.count("number").alias("numbers"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        distinct_count("value").alias("distinct_estimate"),
    )
    none = {name: 0 for name in ("row_count", "nulls", "empties", "na_texts", "numbers", "distinct_estimate")}
    return names.join(counts, F.col("column_name") == F.col("name"), "left").drop("name").fillna(none)


def offset_gaps(messages: DataFrame, together: int = OFFSETS_TOGETHER) -> DataFrame:
    """One row per run of offsets that a topic partition lacks between two it has.

    ``before_gap`` and ``after_gap`` are the timestamps of the messages around the run.
    """
    rows = messages.where(F.col("offset").isNotNull()).select(
        "topic", "partition", F.struct("offset", "timestamp").alias("at"),
        F.floor(F.col("offset") / together).alias("slice"),
    )
    in_slice = Window.partitionBy("topic", "partition", "slice").orderBy("at")
    within = rows.select("topic", "partition", "at", F.lead("at").over(in_slice).alias("next"))
    # The last message of a slice is followed by the first one of the next slice.
    edges = rows.groupBy("topic", "partition", "slice").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    slices = Window.partitionBy("topic", "partition").orderBy("slice")
    between = edges.select("topic", "partition", "at", F.lead("first").over(slices).alias("next"))
    gaps = within.union(between).where(F.col("next.offset") > F.col("at.offset") + 1)
    return gaps.select(
        "topic", "partition",
        (F.col("at.offset") + 1).alias("first_missing"),
        (F.col("next.offset") - 1).alias("last_missing"),
        (F.col("next.offset") - F.col("at.offset") - 1).alias("missing"),
        F.col("at.timestamp").alias("before_gap"),
        F.col("next.timestamp").alias("after_gap"),
    )
