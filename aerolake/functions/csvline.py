"""Parsing one line of comma-separated text into its fields.

Fields are read from left to right. A field that opens with a double quote
reaches to its closing quote, if only white space follows up to the next comma;
any other field reaches to the next comma. Each field is stripped of characters U+0000 to U+0020 at both ends; a field then enclosed
in double quotes is quoted: the enclosing quotes go, and a doubled quote
inside stands for one quote. Quoted fields may hold commas. Quotes in any
other place are part of the text, so a name such as '"Raquabel" Airways'
written bare keeps its quotes, and padding around a quoted field (' "N3J" ')
does not hide the quotes. Empty fields become NULL.

Lines without any quote, the common case, take a plain split, and each field
is cleaned by two small scalar expressions inside whole-stage code
generation. Only lines that contain a quote run the quote-aware split and
the unquoting of their fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.functions.text import CONTROL_CHARS

# One field after its comma: a quoted one with the blanks around it, or text up to
# the next comma. Nothing is matched twice, so long fields need no stack.
FIELD = r'(?s),([\x00-\x20]*+"[^"]*+(?:""[^"]*+)*+"[\x00-\x20]*+(?=,|\z)|[^,]*+)'

# A quoted field: enclosed in quotes, inner quotes doubled.
QUOTED_FIELD = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_aware_split(c: Column | str) -> Column:
    """Split a line at the commas that lie outside quoted fields, and unquote the fields."""
    text = _col(c)
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(
        F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)), unquote_field)
    )


def unquote_field(f: Column) -> Column:
    """Strip a field and, when it is enclosed in quotes, remove them and undouble inner quotes."""
    t = F.btrim(f, F.lit(CONTROL_CHARS))
    body = F.replace(F.regexp_extract(t, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    return F.when(t.rlike(QUOTED_FIELD), body).otherwise(t)


def clean_field(field: Column) -> Column:
    """An unquoted field stripped of U+0000..U+0020 at both ends, empty as NULL."""
    return F.nullif(F.btrim(field, F.lit(CONTROL_CHARS)), F.lit(""))


def csv_field(raw_fields: Column, position: int) -> Column:
    """Field ``position`` (zero-based) of a split line, cleaned; NULL when absent."""
    return clean_field(F.get(raw_fields, position))


def csv_fields(c: Column | str) -> Column:
    """Parse a CSV line into an array of cleaned fields. NULL stays NULL."""
    return F.transform(quote_aware_split(c), clean_field)
