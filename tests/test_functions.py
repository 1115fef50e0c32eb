"""Column functions on small hand-built rows, odd rows included."""

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.functions import csv_fields, field_at, java_split, strip_control, to_number, trim_fields, upper_text, utf8_text


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_to_number_reads_decimal_text_only(spark):
    values = ["12", "-4", " 7 ", "+3.5", ".5", "1.", "1e3", "NA", "", None, "1d", "Infinity", "NaN", "1_000", "abc", "- 1"]
    got = [r[0] for r in one_column(spark, values).select(to_number("v")).collect()]
    assert got == [12.0, -4.0, 7.0, 3.5, 0.5, 1.0, 1000.0, None, None, None, None, None, None, None, None, None]


@pytest.mark.parametrize(
    "line,tokens",
    [("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("  ", []), ("a b a", ["a", "b", "a"]), (None, None)],
)
def test_java_split_rules(spark, line, tokens):
    got = one_column(spark, [line]).select(java_split("v", " ")).first()[0]
    assert got == tokens


def java_split_expected(text, sep):
    """Java's String.split with a literal one-character separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab ,\t", max_size=8), min_size=1, max_size=8))
def test_java_split_matches_java_rules(spark, texts):
    got = [r[0] for r in one_column(spark, texts).select(java_split("v", ",")).collect()]
    assert got == [java_split_expected(t, ",") for t in texts]


def test_trim_and_field_at(spark):
    df = spark.createDataFrame([("\t a ,b\x01, c  ,,",), ("x",), (None,)], "v string")
    rows = df.select(trim_fields(java_split("v", ",")).alias("f")).select("f", field_at("f", 2).alias("third")).collect()
    assert rows[0]["f"] == ["a", "b", "c "]
    assert rows[0]["third"] == "c "
    assert rows[1]["third"] is None
    assert rows[2]["f"] is None and rows[2]["third"] is None
    assert one_column(spark, ["\x00\x1f x\ny \x20"]).select(strip_control("v")).first()[0] == "x\ny"


def test_utf8_text_replaces_each_invalid_byte(spark):
    # Made-up byte strings, invalid on purpose.
    raw = [b"ab\xffc\xe2\x82", b"\xc3\x28x", "straße".encode(), b"", None]
    got = [r[0] for r in one_column(spark, [bytearray(b) if b is not None else None for b in raw], "binary").select(utf8_text("v")).collect()]
    assert got == [b.decode("utf-8", "replace") if b is not None else None for b in raw]


def test_upper_is_full_unicode_mapping(spark):
    texts = ["straße ﬁ ǅ ı i İ", "line\nbreak 123 !", "", None]
    got = [r[0] for r in one_column(spark, texts).select(upper_text("v")).collect()]
    assert got == [t.upper() if t is not None else None for t in texts]


CONTROL = "".join(chr(c) for c in range(0x21))


def csv_expected(text):
    """The field rule as a scan over the characters of a line."""
    out, at = [], 0
    while at <= len(text):
        quote = at
        while quote < len(text) and text[quote] in CONTROL:
            quote += 1
        end = None
        if text[quote : quote + 1] == '"':
            close = quote + 1
            while close < len(text) and (text[close] != '"' or text[close : close + 2] == '""'):
                close += 2 if text[close] == '"' else 1
            after = close + 1
            while after < len(text) and text[after] in CONTROL:
                after += 1
            if close < len(text) and (after == len(text) or text[after] == ","):
                end, field = after, text[quote + 1 : close].replace('""', '"')
        if end is None:
            end = text.find(",", at) if "," in text[at:] else len(text)
            field = text[at:end]
        out.append(field.strip(CONTROL) or None)
        at = end + 1
    return out


@pytest.mark.parametrize(
    "line,fields",
    [
        ("ZZ,Zed Air", ["ZZ", "Zed Air"]),
        ('"Q","Q, Inc"', ["Q", "Q, Inc"]),
        (' "N3J","Nevvarmi Airlines" ', ["N3J", "Nevvarmi Airlines"]),
        ('EK,"Raquabel" Airways', ["EK", '"Raquabel" Airways']),
        ('"XZ8","""Tezel"" Air Cargo"', ["XZ8", '"Tezel" Air Cargo']),
        ("a,,b,", ["a", None, "b", None]),
        (" pad , x ", ["pad", "x"]),
        (",", [None, None]),
        ("single", ["single"]),
        ('""', [None]),
        ('" spaced "', ["spaced"]),
        ('N3J,5" Air', ["N3J", '5" Air']),
        ('a,"b,c', ["a", '"b', "c"]),
        ('"a"b,c', ['"a"b', "c"]),
        pytest.param('x,"' + "long, " * 30_000 + '"', ["x", ("long, " * 30_000).strip()], id="long"),
        pytest.param('x,"' + '""' * 20_000 + '"', ["x", '"' * 20_000], id="many doubled quotes"),
    ],
)
def test_csv_fields_rules(spark, line, fields):
    got = one_column(spark, [line]).select(csv_fields("v")).first()[0]
    assert got == fields == csv_expected(line)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"', max_size=5), min_size=1, max_size=4), min_size=1, max_size=6))
def test_csv_fields_read_back_written_records(spark, records):
    import io

    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    got = [r[0] for r in one_column(spark, lines).select(csv_fields("v")).collect()]
    assert got == [[f.strip(CONTROL) or None for f in rec] for rec in records]


def test_number_ends_with_the_text(spark):
    got = [r[0] for r in one_column(spark, ["12\n", "12", " 12 ", "1e3\n"]).select(to_number("v")).collect()]
    assert got == [None, 12.0, 12.0, None]
