"""Per-message transforms of topic records: decoding, constants, upper case, re-keying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.text import upper_text, utf8_bytes, utf8_text


def message_text(records: DataFrame) -> DataFrame:
    """Only the message value, as text."""
    return records.select(utf8_text("value").alias("value"))


def message_fields(records: DataFrame) -> DataFrame:
    """Key and value as text, with topic, partition and offset."""
    return records.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "topic", "partition", "offset",
    )


def decode_message_bytes(records: DataFrame) -> DataFrame:
    """Key and value decoded to text, and the value text encoded back to bytes."""
    decoded = records.select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )
    return decoded.withColumn("value_bytes", utf8_bytes("value_text"))


def constant_values(records: DataFrame, constant: str = "asd") -> DataFrame:
    """Each message's key unchanged and its value replaced by a constant text."""
    return records.select("key", F.lit(constant).alias("value"))


def uppercase_values(records: DataFrame) -> DataFrame:
    """Each message's key unchanged and its text upper-cased."""
    return records.select("key", upper_text(utf8_text("value")).alias("value"))


def rekey_uppercase(records: DataFrame) -> DataFrame:
    """Each message keyed by its original text, valued by that text upper-cased."""
    text = utf8_text("value")
    return records.select(text.alias("key"), upper_text(text).alias("value"))


def upper_messages(records: DataFrame) -> DataFrame:
    """Each message's position and its text upper-cased."""
    return records.select("topic", "partition", "offset", upper_text(utf8_text("value")).alias("upper"))


def keyed_text(records: DataFrame) -> DataFrame:
    """Each message's key as bytes and its value as text."""
    return records.select("key", utf8_text("value").alias("value"))
