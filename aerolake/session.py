"""Where jobs keep their working files, and how tables are found.

Jobs never pick a machine-local folder: they work under the shared folder
that the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raise if none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return base.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/aerolake/{name}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file or folder per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path of table ``name`` for reading it as a stream, whether it is one file or a folder of them.

    Streams take a folder or a pattern, but no single file.
    """
    return table_path(folder, f"{{{name}}}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one Parquet file or folder per table."""
    return spark.read.parquet(table_path(folder, name))
