"""Intermediate results kept as tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolake.session import work_folder


def staged(df: DataFrame, name: str, *divided_by: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps neither recompute it nor lose it with an executor, and the
    planner knows its real size when it picks a join. A filter on the columns
    that it is ``divided_by`` reads only the matching folders.
    """
    path = work_folder(df.sparkSession, name)
    df.write.partitionBy(*divided_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
