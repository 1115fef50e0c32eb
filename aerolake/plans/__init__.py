"""Runnable jobs. Each takes a SparkSession and the folder holding the lake's
tables (one Parquet file per table) and returns its result as a DataFrame.
Jobs that write keep their files in a fresh folder under the session's
``spark.checkpoint.dir``."""
