"""From raw lines to decomposed records, with malformed lines set aside.

A line is split once into its fields by the rule of ``functions.csvline``
(split outside quotes, strip, unquote enclosed fields, empty as NULL); a
reason column then says why a line cannot become a record ('null', 'blank',
'header', 'field_count', in that order of checking), and valid lines become
records with audit fields.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.csvline import csv_field, quote_aware_split
from aerolake.schemas import LINE_FIELDS


@dataclass(frozen=True)
class LineLayout:
    """How the lines of one topic map to the fields of one table."""

    table: str
    fields: tuple[str, ...]
    header_names: tuple[str, ...]

    def is_header(self, raw_fields: Column) -> Column:
        """True when the leading fields equal the header names, ignoring case."""
        cond = F.lit(True)
        for i, name in enumerate(self.header_names):
            cond = cond & (F.lower(csv_field(raw_fields, i)) == name.lower())
        return F.coalesce(cond, F.lit(False))

    def values(self, raw_fields: Column) -> list[Column]:
        """The layout's fields of a split line, cleaned and named."""
        return [csv_field(raw_fields, i).alias(name) for i, name in enumerate(self.fields)]


# A line is a header when its first field is the name of the table's first field.
LAYOUTS = {
    "flights": LineLayout("flights", tuple(LINE_FIELDS["flights"]), ("Year",)),
    "airports": LineLayout("airports", tuple(LINE_FIELDS["airports"]), ("iata",)),
    "carriers": LineLayout("carriers", tuple(LINE_FIELDS["carriers"]), ("Code",)),
}


def parse_lines(lines: DataFrame, layout: LineLayout, text: str = "value") -> DataFrame:
    """Add ``raw_fields`` (the line split outside quotes, unquoted) and ``reason`` (NULL when valid)."""
    value = F.col(text)
    raw = F.col("raw_fields")
    reason = (
        F.when(value.isNull(), "null")
        .when(F.trim(value) == "", "blank")
        .when(layout.is_header(raw), "header")
        .when(F.size(raw) != len(layout.fields), "field_count")
    )
    return lines.withColumn("raw_fields", quote_aware_split(value)).withColumn("reason", reason)


def run_start_text() -> str:
    """The current UTC time as 'YYYY-MM-DD HH:MM:SS', one value for a whole run."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def records_from_lines(
    parsed: DataFrame,
    layout: LineLayout,
    insert_time: str,
    uuid: Column | None = None,
) -> DataFrame:
    """Valid parsed lines as records: the table's fields, then insert_time and uuid.

    ``uuid`` defaults to a fresh random UUID per row; tests may pass any
    expression, as they may pass a fixed ``insert_time``.
    """
    uuid_col = F.expr("uuid()") if uuid is None else uuid
    valid = parsed.where(F.col("reason").isNull())
    return valid.select(
        *layout.values(F.col("raw_fields")),
        F.lit(insert_time).alias("insert_time"),
        uuid_col.alias("uuid"),
    )


def first_field_reason(topic: Column, raw_fields: Column, value: Column) -> Column:
    """Why a line of any table's topic is no record, judged by its first field and its length."""
    counts = F.create_map(*[F.lit(x) for name, layout in LAYOUTS.items() for x in (name, len(layout.fields))])
    names = F.create_map(*[F.lit(x) for name, layout in LAYOUTS.items() for x in (name, layout.fields[0].lower())])
    return (
        F.when(value.isNull(), "null")
        .when(F.trim(value) == "", "blank")
        .when(F.lower(csv_field(raw_fields, 0)) == names[topic], "header")
        .when(F.size(raw_fields) != counts[topic], "field_count")
    )


def malformed_from_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Parsed lines that cannot become records, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def decompose_lines(
    lines: DataFrame,
    table: str,
    insert_time: str | None = None,
    uuid: Column | None = None,
    text: str = "value",
) -> DataFrame:
    """Records of ``table`` from raw lines in column ``text``; invalid lines dropped."""
    layout = LAYOUTS[table]
    return records_from_lines(
        parse_lines(lines, layout, text), layout, insert_time or run_start_text(), uuid
    )
