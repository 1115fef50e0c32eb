"""File readers for the lake's zones: CSV presets, Avro, Parquet and SQL on paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.schemas import bind_schema

# Spark's built-in Avro source, named by class: the short name "avro" is only
# registered when the Avro module is on the classpath under that alias.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def csv_reader(
    spark: SparkSession,
    header: bool = True,
    date_format: str | None = None,
    drop_malformed: bool = True,
) -> DataFrameReader:
    """A CSV reader taking names from the header, inferring no types.

    With ``drop_malformed`` lines that do not fit the schema are dropped
    silently; column pruning is switched off for the read so that the rows
    kept do not depend on which columns a query asks for.
    """
    reader = spark.read.option("header", header).option("inferSchema", False)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED").option("columnPruning", False)
    return reader


def parse_every_field(df: DataFrame) -> DataFrame:
    """Make every query of ``df`` parse all fields, so malformed rows drop alike.

    A query that needs no column (a count) or one column would otherwise
    skip converting the rest and keep rows whose other fields are malformed.
    Every int is at least the smallest int, so the filter keeps every parsed
    row, yet it reads all fields.
    """
    return df.where(F.hash(*[F.col(f"`{c}`") for c in df.columns]) >= F.lit(-(2**31)))


def read_csv_day_first(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header, text fields, and any declared date read as dd/MM/yyyy."""
    reader = csv_reader(spark, date_format="dd/MM/yyyy")
    return parse_every_field((reader.schema(schema) if schema else reader).csv(path))


def read_csv_month_first(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header, text fields, and any declared date read as MM/dd/yyyy."""
    reader = csv_reader(spark, date_format="MM/dd/yyyy")
    return parse_every_field((reader.schema(schema) if schema else reader).csv(path))


def read_csv_drop_malformed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header whose lines must have exactly the schema's fields."""
    return parse_every_field(csv_reader(spark).schema(schema).csv(path))


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Delimited text without a header, fields bound to ``schema`` by position."""
    return spark.read.schema(schema).option("header", False).option("sep", sep).csv(path)


def _first_line(spark: SparkSession, path) -> str | None:
    """The first line of a text file; no more than a buffer of it is read."""
    hadoop, java = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jvm.java
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = codec.createInputStream(stream) if codec else stream
        return java.io.BufferedReader(java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()


def csv_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The header line of every CSV file in a folder, grouped: header -> files.

    The driver reads the first line of each file that Spark lists, and nothing
    else. Empty files have no header.
    """
    jvm = spark.sparkContext._jvm
    groups: dict[str, list[str]] = {}
    for uri in sorted(spark.read.text(path).inputFiles()):
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        header = _first_line(spark, file)
        if header is not None:
            groups.setdefault(header, []).append(file.toString())
    return groups


def read_csv_directory(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A folder of CSV files whose headers differ, columns matched by header name.

    Spark's CSV reader aligns all files of one read by position, so the files
    are read in groups of equal header and the groups are unioned by name.
    Columns a group lacks are NULL.
    """
    groups = csv_headers(spark, path)
    if not groups:
        raise FileNotFoundError(path)
    parts = [spark.read.option("header", True).csv(files) for files in groups.values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    if columns:
        out = out.select(
            *[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in columns]
        )
    return out


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """An Avro folder; files without the .avro suffix are read too."""
    return spark.read.format(AVRO).load(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet folder, bound to a declared schema when one is given."""
    df = spark.read.parquet(path)
    return bind_schema(df, schema) if schema is not None else df


def read_default_format(spark: SparkSession, path: str) -> DataFrame:
    """A folder in the session's default format (``spark.sql.sources.default``)."""
    return spark.read.load(path)


def query_parquet_path(spark: SparkSession, path: str, columns: str = "*") -> DataFrame:
    """Query a Parquet folder by path in SQL, registering nothing."""
    quoted = path.replace("`", "``")
    return spark.sql(f"SELECT {columns} FROM parquet.`{quoted}`")
