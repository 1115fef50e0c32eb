"""Update logs of stateful streaming aggregates.

In update mode a micro-batch emits only the groups it changed. Each batch is
written to its own folder ``{out}/batch={id}`` with a ``batch_id`` column,
replacing that folder when the batch is replayed, so the log is
idempotent. The current value of a group is its row from the latest batch.
A compaction writes the current rows to a snapshot, so readers fold the
snapshot and the batches after it instead of the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.latest import latest_per_key
from aerolake.streaming.runner import with_trigger


def stream_updates(aggregate: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, logging each batch's changed groups."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        updates.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_latest_updates(
    spark: SparkSession, out: str, keys: list[str], columns: list[str], snapshot: str | None = None
) -> DataFrame:
    """Current rows of a running aggregate: per key, the row of the latest batch.

    With a ``snapshot`` written by ``compact_updates``, only the snapshot and
    the batches after it are folded; older batch folders are pruned by their
    batch number.
    """
    updates = spark.read.parquet(out)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        through = base.agg(F.max("batch_id")).first()[0]
        if through is not None:
            newer = updates.where(F.col("batch") > through).select(*base.columns)
            updates = base.unionByName(newer)
    return latest_per_key(updates, keys, order=("batch_id",), drop_null_keys=False).select(*columns)


def compact_updates(spark: SparkSession, out: str, keys: list[str], snapshot: str, previous: str | None = None) -> DataFrame:
    """Write to the new folder ``snapshot`` the current row of every key, with its batch id.

    Folding a previous snapshot and the batches after it keeps the work of a
    compaction bounded by the number of keys plus the recent batches.
    Nothing is removed; readers given the snapshot skip the older batch
    folders.
    """
    updates = spark.read.parquet(out)
    cols = [c for c in updates.columns if c != "batch"]
    current = read_latest_updates(spark, out, keys, cols, previous)
    current.write.mode("errorifexists").parquet(snapshot)
    return spark.read.parquet(snapshot)
