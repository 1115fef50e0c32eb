"""Text functions with the semantics the lake's records rely on.

* Bytes become text as UTF-8, each invalid byte replaced by U+FFFD.
* Splitting follows Java's ``String.split``: trailing empty tokens are
  dropped, leading and inner ones kept; an empty text is one empty token and
  a text of only separators has none.
* Trimming strips every character from U+0000 to U+0020 at both ends.
* Upper case is the full, locale-independent Unicode mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by trimming: U+0000 .. U+0020.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """Encode text as UTF-8 bytes."""
    return _col(c).cast("binary")


def java_split(c: Column | str, separator: str) -> Column:
    """Split at a one-character literal separator with Java's rules.

    NULL stays NULL.
    """
    text = _col(c)
    sep = "\\" + separator if separator in r".$|()[{^?*+\\" else separator
    stripped = F.regexp_replace(text, f"(?:{sep})+\\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, sep, -1))
    )


def strip_control(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def trim_fields(c: Column | str) -> Column:
    """Strip control characters and spaces from both ends of every element."""
    return F.transform(_col(c), strip_control)


def field_at(c: Column | str, position: int) -> Column:
    """The element at a zero-based position; NULL when the array is shorter."""
    return F.get(_col(c), position)


def upper_text(c: Column | str) -> Column:
    """Upper-case with the full Unicode default mapping (ß becomes SS).

    Spark maps case with ICU's root locale (``spark.sql.icu.caseMappings.enabled``,
    on by default), so the result does not depend on the JVM's locale.
    """
    return F.upper(_col(c))
