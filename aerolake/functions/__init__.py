"""Column functions: text, numbers and CSV fields, all JVM-side expressions."""

from aerolake.functions.csvline import clean_field, csv_field, csv_fields, quote_aware_split, unquote_field
from aerolake.functions.numbers import DECIMAL_PATTERN, is_number, to_number
from aerolake.functions.text import (
    field_at,
    java_split,
    strip_control,
    trim_fields,
    upper_text,
    utf8_bytes,
    utf8_text,
)

__all__ = [
    "DECIMAL_PATTERN", "clean_field", "csv_field", "csv_fields", "is_number", "java_split",
    "quote_aware_split", "strip_control", "to_number",
    "unquote_field", "utf8_bytes", "utf8_text",
]
