"""Replace personal numbers and dates by pseudonyms of the same format.

Payment cards, telephone numbers, network addresses, dates and the names in
e-mail addresses are found by pattern and validated. A keyed Feistel network
then permutes each within the values its format allows: a card gets another
card number with a right check digit, a date another date. Equal values get
equal pseudonyms in all documents and layouts, so records stay linked.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4}"
_ADDRESS = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
_PHONE = r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
_CARD = r"[0-9](?:[ -]?[0-9]){12,18}"
_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@[A-Za-z0-9-]{1,63}\.[A-Za-z])"
#: A whole candidate: not within a longer number.
_FOUND = (
    rf"(?=[0-9(+])(?<![0-9]|[0-9][.,-])(?:{_DATE}|{_ADDRESS}|{_PHONE}|{_CARD})(?![0-9]|[.,-][0-9])"
    rf"|{_MAIL}"
)

#: Days from 1900-01-01 that dates are permuted among: 300 * 244, into the year 2100.
_FIRST_DAY, _DAY_PARTS = "1900-01-01", (300, 244)


def _keyed(key: Column, *parts: Column | int | str) -> Column:
    """A number from 0 to 2**60 - 1 that only the key's owner can predict."""
    text = F.concat_ws(":", key, *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def _permuted(key: Column, kind: str, left: Column, lefts, right: Column, rights) -> Column:
    """Permute the pairs (left below ``lefts``, right below ``rights``), as a struct."""

    def step(pair: Column, k: Column) -> Column:
        moved_left = F.pmod(pair["left"] + F.pmod(_keyed(key, kind, k, pair["right"]), lefts), lefts)
        moved_right = F.pmod(pair["right"] + F.pmod(_keyed(key, kind, k, pair["left"]), rights), rights)
        odd = k % 2 == 1
        return F.struct(
            F.when(odd, moved_left).otherwise(pair["left"]).alias("left"),
            F.when(odd, pair["right"]).otherwise(moved_right).alias("right"),
        )

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _laid_out(digits: Column, like: Column) -> Column:
    """Put ``digits`` where ``like`` has its digits."""

    def at(char: Column, place: Column) -> Column:
        before = F.length(_digits(F.substring(like, F.lit(1), place + 1)))
        return F.when(char.between("0", "9"), F.substring(digits, before, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(like, ""), at), "")


def _check_digit(payload: Column) -> Column:
    """The last digit that makes ``payload`` and it a valid card number."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(payload, F.length(payload) - k + 1, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(k % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(key: Column, text: Column) -> Column:
    """Keep the first digit, permute the rest and renew the check digit."""
    digits = _digits(text)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    half = F.floor((F.length(digits) - 2) / 2).cast("int")
    rest = F.length(digits) - 2 - half
    new = _permuted(
        key, "card",
        F.substring(digits, F.lit(2), half), F.pow(F.lit(10), half).cast("bigint"),
        F.substring(digits, half + 2, rest), F.pow(F.lit(10), rest).cast("bigint"),
    )
    # One struct goes in, so that the network is evaluated once.
    made = F.element_at(
        F.transform(
            F.array(new),
            lambda pair: F.concat(
                F.substring(digits, 1, 1),
                F.lpad(pair["left"].cast("string"), half, F.lit("0")),
                F.lpad(pair["right"].cast("string"), rest, F.lit("0")),
            ),
        ),
        1,
    )
    renewed = F.element_at(F.transform(F.array(made), lambda p: F.concat(p, _check_digit(p))), 1)
    valid = _check_digit(payload) == F.substring(digits, -1, 1)
    return F.when(valid, _laid_out(renewed, text)).otherwise(text)


def _phone(key: Column, text: Column) -> Column:
    """Permute the ten digits after the country code."""
    digits = F.substring(_digits(text), -10, 10)
    new = _permuted(
        key, "phone", F.substring(digits, 1, 3), F.lit(10**3), F.substring(digits, 4, 7), F.lit(10**7)
    )
    country = F.substring(_digits(text), F.lit(1), F.length(_digits(text)) - 10)
    made = F.transform(
        F.array(new),
        lambda pair: F.concat(
            country, F.lpad(pair["left"].cast("string"), 3, "0"), F.lpad(pair["right"].cast("string"), 7, "0")
        ),
    )
    return _laid_out(F.element_at(made, 1), text)


def _address(key: Column, text: Column) -> Column:
    octet = [F.split(text, r"\.")[k].cast("int") for k in range(4)]
    new = _permuted(key, "address", octet[0] * 256 + octet[1], F.lit(65536), octet[2] * 256 + octet[3], F.lit(65536))
    made = F.transform(
        F.array(new),
        lambda pair: F.concat_ws(
            ".", *[F.shiftright(pair[side], bits).bitwiseAND(F.lit(255)) for side in ("left", "right") for bits in (8, 0)]
        ),
    )
    return F.when(F.greatest(*octet) < 256, F.element_at(made, 1)).otherwise(text)


def _date(key: Column, text: Column) -> Column:
    """ISO dates, day.month.year and month/day/year; others than real dates stay."""
    part = F.split(text, "[-./]")
    iso, dotted = text.contains("-"), text.contains(".")
    year = F.when(iso, part[0]).otherwise(part[2])
    month = F.when(iso | dotted, part[1]).otherwise(part[0])
    day = F.when(iso, part[2]).when(dotted, part[0]).otherwise(part[1])
    place = F.datediff(F.concat_ws("-", year, month, day).try_cast("date"), F.lit(_FIRST_DAY).cast("date"))
    lefts, rights = _DAY_PARTS
    new = _permuted(key, "date", F.floor(place / rights), F.lit(lefts), F.pmod(place, F.lit(rights)), F.lit(rights))

    def written(pair: Column) -> Column:
        date = F.date_add(F.lit(_FIRST_DAY).cast("date"), (pair["left"] * rights + pair["right"]).cast("int"))
        return (
            F.when(iso, F.date_format(date, "yyyy-MM-dd"))
            .when(dotted, F.date_format(date, "dd.MM.yyyy"))
            .otherwise(F.date_format(date, "MM/dd/yyyy"))
        )

    made = F.element_at(F.transform(F.array(new), written), 1)
    return F.when((place >= 0) & (place < lefts * rights), made).otherwise(text)


def _name(key: Column, text: Column) -> Column:
    """Shift each half's letters and digits within their kind, keyed by the other half."""

    def shifted(half: Column, other: Column, k: Column) -> Column:
        def one(char: Column, place: Column) -> Column:
            step = _keyed(key, "name", k, place, other)
            choice = F.lit(None).cast("string")
            for first, last, size in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26)):
                moved = F.char(F.pmod(F.ascii(char) - ord(first) + F.pmod(step, F.lit(size)), F.lit(size)) + ord(first))
                choice = F.coalesce(choice, F.when(char.between(first, last), moved))
            return F.coalesce(choice, char)

        return F.array_join(F.transform(F.split(half, ""), one), "")

    def step(pair: Column, k: Column) -> Column:
        odd = k % 2 == 1
        return F.struct(
            F.when(odd, shifted(pair["left"], pair["right"], k)).otherwise(pair["left"]).alias("left"),
            F.when(odd, pair["right"]).otherwise(shifted(pair["right"], pair["left"], k)).alias("right"),
        )

    half = F.ceil(F.length(text) / 2).cast("int")
    start = F.struct(
        F.substring(text, F.lit(1), half).alias("left"),
        F.substring(text, half + 1, F.length(text)).alias("right"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda pair: F.concat(pair["left"], pair["right"])
    )


def _pseudonym(key: Column, text: Column) -> Column:
    fits = lambda pattern: F.regexp_like(text, F.lit(f"^(?:{pattern})$"))
    return (
        F.when(fits(_DATE), _date(key, text))
        .when(fits(_ADDRESS), _address(key, text))
        .when(fits(_PHONE), _phone(key, text))
        .when(fits(_CARD), _card(key, text))
        .otherwise(_name(key, text))
    )


def pseudonymized(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced; null stays null.

    Numbers that fail their check (a wrong check digit, an octet above 255, no
    real date, a date outside 1900 to 2100) are left as they are.
    """
    between = F.split(text, _FOUND, -1)
    found = F.regexp_extract_all(text, F.lit(_FOUND), F.lit(0))
    secret = F.lit(key)
    joined = F.zip_with(
        between, found, lambda plain, value: F.concat(plain, F.when(value.isNull(), "").otherwise(_pseudonym(secret, value)))
    )
    return F.array_join(joined, "")


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows and columns with the personal values in ``text`` replaced.

    The key decides the pseudonyms; without it they cannot be undone or linked
    to new text. It is part of the query plan, so keep plans and logs private.
    """
    return docs.withColumn(text, pseudonymized(F.col(text), key))
