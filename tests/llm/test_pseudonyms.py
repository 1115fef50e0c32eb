"""Personal values keep their format and their links; the values are made up for the test."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from aerolake.llm import pseudonyms


def _valid_card(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def _changed(spark, texts, key="k"):
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id bigint, text string")
    return [r.text for r in sorted(pseudonyms.pseudonymize(table, key).collect())]


def test_values_keep_their_format_and_link(spark):
    texts = [
        "card 4111 1111 1111 1111.", "card 4111111111111111, again", "day 1987-02-28", "day 28.02.1987", "day 02/28/1987",
        "host 10.20.30.255", "call +1 (212) 555-0199", "call 212-555-0199", "Ann.b7@mail.example.com",
    ]
    made = _changed(spark, texts)
    assert all(a != b for a, b in zip(texts, made)) and made == _changed(spark, texts) != _changed(spark, texts, "other")
    shape = lambda t: re.sub(r"\d", "9", t)
    assert [shape(t) for k, t in enumerate(made) if k not in (5, 8)] == [shape(t) for k, t in enumerate(texts) if k not in (5, 8)]
    assert _valid_card(made[0]) and re.sub(r"\D", "", made[0]) == re.sub(r"\D", "", made[1])
    day = datetime.date.fromisoformat(made[2][4:])
    assert made[3] == f"day {day:%d.%m.%Y}" and made[4] == f"day {day:%m/%d/%Y}"
    assert all(int(x) < 256 for x in made[5][5:].split("."))
    assert re.sub(r"\D", "", made[6])[1:] == re.sub(r"\D", "", made[7])
    assert re.fullmatch(r"[A-Z][a-z]{2}\.[a-z]\d@mail\.example\.com", made[8])


def test_what_fails_its_check_stays(spark):
    texts = [None, "", "4111 1111 1111 1112", "300.1.1.1", "1987-02-30", "1850-01-01", "v 1.2.3", "x" * 60_000, "1" * 60_000, "a@b"]
    assert _changed(spark, texts) == texts
    assert pseudonyms.pseudonymize(spark.createDataFrame([], "text string"), "k").count() == 0


def test_no_two_dates_share_a_pseudonym(spark):
    days = [(datetime.date(1999, 1, 1) + datetime.timedelta(k)).isoformat() for k in range(3000)]
    assert len(set(_changed(spark, days))) == len(days)
