"""aerolake: a flight-operations data lake on Spark.

Raw message topics are landed as text files, decomposed into typed flight,
airport and carrier records, promoted into Parquet tables and reported on.
Every operator is a function from DataFrame to DataFrame, so one transform
serves batch and streaming input alike.
"""

__version__ = "0.1.0"
