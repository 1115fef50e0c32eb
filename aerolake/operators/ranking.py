"""Ordering helpers: a bounded top-k with rank numbers, and a distributed rank.

``top_k`` is Spark's ``TakeOrderedAndProject``: each task keeps its k best rows
and only those meet in one task. ``global_rank`` numbers a whole table in
order without gathering it: rows are range-partitioned by the order, each
partition numbers its own rows in order, and partition offsets (one number per
partition) are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a leading 1-based int rank column.

    ``order`` must be total (end with a unique key) for the ranks to be
    repeatable.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns
    )


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    partitions: int,
    rank: str = "rank",
    stage: str | None = None,
) -> DataFrame:
    """Number every row of ``df`` by ``order`` from 1, as a bigint column.

    ``order`` must be total. Within a sorted range partition,
    ``monotonically_increasing_id`` is the partition id shifted left by 33
    bits plus the row's position, so it yields both. The numbered rows are
    materialized, so that partition sizes and the rows they offset come from
    one evaluation: written to ``stage`` (replaced on every call) when given,
    else checkpointed to the session's checkpoint folder.
    """
    cols = df.columns
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = ranged.select(
        *cols,
        mid.alias("_mid"),
    ).withColumn("_pid", F.shiftright("_mid", 33))
    numbered = numbered.select(
        *cols, "_pid", (F.col("_mid") - F.shiftleft(F.col("_pid"), 33) + 1).alias("_local")
    )
    if stage:
        numbered.write.mode("overwrite").parquet(stage)
        numbered = df.sparkSession.read.parquet(stage)
    else:
        numbered = numbered.checkpoint()
    sizes = numbered.groupBy("_pid").agg(F.max("_local").alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition of the range partitioning: small by construction.
    return numbered.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_local")).cast("bigint").alias(rank), *cols
    )


__all__ = ["global_rank", "top_k"]
