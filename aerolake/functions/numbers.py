"""Reading numbers that are stored as text.

Delay fields hold decimal text, the marker ``NA``, empty strings or NULL.
Only decimal text becomes a number; everything else is missing (NULL), never
zero and never an error, so means and sums skip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True where the text, without surrounding spaces, is a decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def to_number(c: Column | str) -> Column:
    """The double that decimal text denotes; NULL for anything else."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
