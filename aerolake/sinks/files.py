"""Writers for the lake's zones.

Overwriting a table that a query is still reading deletes its input before
the query has read it, so ``overwrite_parquet`` refuses a target holding any
of the DataFrame's own input files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.files import AVRO

# Raw landing: every message one quoted CSV field, quotes doubled, spaces kept.
RAW_WRITE_OPTIONS = {
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A quoted field may hold line breaks, so one task reads a file whole; this bounds its size.
    "maxRecordsPerFile": "500000",
}
RAW_READ_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class UnsafeOverwrite(RuntimeError):
    """The target of an overwrite holds files that the write reads."""


def _qualified(spark: SparkSession, path) -> tuple[str, str]:
    """File system and plain path, completed by the session's defaults as a write would be."""
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath().rstrip("/") + "/"


def reads_from(df: DataFrame, target: str) -> bool:
    """True when the folder ``target`` holds files that ``df`` is read from.

    Compares the folders and files that were named when reading, not every file
    in them.
    """
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    target_fs, target_path = _qualified(spark, folder)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in (leaves.apply(k) for k in range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        if leaf.relation().getClass().getSimpleName() != "HadoopFsRelation":
            continue
        roots = leaf.relation().location().rootPaths()
        for root in (roots.apply(k) for k in range(roots.size())):
            root_fs, root_path = _qualified(spark, root)
            if root_fs != target_fs:
                continue
            if root_path.startswith(target_path):
                return True
            inside = target_path.startswith(root_path)
            if inside and folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
                return True
    return False


def overwrite_parquet(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet folder ``target`` with ``df``, refusing to destroy its input."""
    if reads_from(df, target):
        raise UnsafeOverwrite(f"{target} holds input files of the data being written")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(target)


def create_parquet(df: DataFrame, target: str) -> None:
    """Write ``df`` to a new Parquet folder; fail, changing nothing, if it exists."""
    df.write.mode("errorifexists").parquet(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; only for folders that the caller made in the same run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_avro(df: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Avro files."""
    if mode == "overwrite" and reads_from(df, target):
        raise UnsafeOverwrite(f"{target} holds input files of the data being written")
    df.write.mode(mode).format(AVRO).save(target)


def insert_overwrite_table(
    spark: SparkSession, view: str, table: str, columns_sql: str, location: str | None = None
) -> DataFrame:
    """Replace the contents of Parquet catalog table ``table`` with the rows of ``view``.

    The table is created if missing, at ``location`` when given (a shared
    folder) rather than under the session's warehouse; columns of the view
    are taken by position.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_sql}) USING parquet{where}")
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT * FROM {view}")
    return spark.table(table)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw messages read back as one text column ``value``.

    Landing never writes NULL, so a field read as NULL is the empty message.
    """
    df = spark.read.options(**RAW_READ_OPTIONS).schema("value string").csv(path)
    return df.select(F.coalesce(F.col("value"), F.lit("")).alias("value"))
