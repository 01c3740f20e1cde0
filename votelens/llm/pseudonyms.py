"""Keyed, format-preserving pseudonyms for personal data in texts.

Card numbers, dates, phone numbers, network addresses, mail addresses and access
keys are replaced by values of the same format and length.  A value always gets the
same pseudonym under one key, so records stay linked across documents, and different
values of one format never share a pseudonym.

Each value is read as symbols, every one with its own number of choices (10 for a
digit, 26 for a letter, 1 for punctuation, which stays).  A Feistel network permutes
them: in turn, one half is shifted by a keyed hash of the other, modulo the choices.
All of it is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What is looked for, in order of preference at one place in the text.
# Runs are taken whole and only from their start, so the search takes time in proportion to the text.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
NAMED = r"(?<![A-Za-z])(?i:NAME)(?:=[\"']?|[\"']?\s*+[=:]\s*+[\"'])"  # what stands before a secret
TOKEN = NAMED.replace("NAME", "token") + r"[0-9A-Za-z_-]{16,}+"
PASSWORD = NAMED.replace("NAME", "password") + r"[^\s\"']{6,}+"
SECRET = rf"{TOKEN}|{PASSWORD}|\bAKIA[0-9A-Z]{{16}}\b"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
DATE = (r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
        r"|(?<![\d/])(?:19|20)\d\d/(?:0[1-9]|1[0-2])/(?:0[1-9]|[12]\d|3[01])(?![\d/])"
        r"|(?<![\d/])(?:0[1-9]|[12]\d|3[01])/(?:0[1-9]|[12]\d|3[01])/(?:19|20)\d\d(?![\d/])"
        r"|(?<![\d.])(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:19|20)\d\d(?!\d)")
PHONE = r"(?<![\d+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)"
NATIONAL = r"(?<![\d-])(?:\([2-9]\d\d\) ?|[2-9]\d\d-)[2-9]\d\d-\d{4}(?![\d-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
ANY = "|".join(f"(?:{p})" for p in (EMAIL, SECRET, ADDRESS, DATE, PHONE, NATIONAL, SOCIAL, CARD))

FIRST_DAY = "1900-01-01"
DAY_TURNS = 40  # each ends with a chance of three fifths
DAY_CHOICES = (271, 270)  # their product covers the days of 1900 to 2099 and four months more


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def feistel(symbols: Column, choices: Column, key: str, tweak: Column) -> Column:
    """Permute an array of symbols, each below its number of choices.

    ``tweak`` keeps formats apart.  Every round shifts one half by a hash of the
    other, which can be undone, so the whole is a permutation.
    """
    half = F.ceil(F.size(choices) / 2).cast("int")

    def turn(state: Column, number: Column) -> Column:
        moves = lambda i: (i < half) == (number % 2 == 1)
        other = F.array_join(F.transform(state, lambda x, i: F.when(moves(i), "").otherwise(x.cast("string"))), ",")
        # eight hex digits of a hash for each symbol, eight symbols to a hash
        stream = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(F.size(choices) / 8).cast("int")), lambda block: F.sha2(
            F.concat_ws("/", F.lit(key), tweak, number.cast("string"), block.cast("string"), other), 256)), "")

        def shift(x: Column, i: Column, drawn: Column) -> Column:
            count = F.get(choices, i)
            number = F.conv(F.substr(drawn, i * 8 + 1, F.lit(8)), 16, 10).cast("long")
            return F.when(moves(i) & (count > 1), (x + number) % count).otherwise(x)

        return let(stream, lambda drawn: F.transform(state, lambda x, i: shift(x, i, drawn)))

    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols, turn)


def _characters(value: Column, key: str, kind: str, fixed: Column) -> Column:
    """Permute digits and letters among their own kind; the first ``fixed`` characters stay."""
    hexadecimal = value.rlike("^[0-9a-f]{16,}$")

    def symbol(letter: Column, i: Column) -> Column:
        """The letter, where its kind starts, and how many of its kind it may become."""
        code = F.ascii(letter)
        digit, lower, upper = code.between(48, 57), code.between(97, 122), code.between(65, 90)
        start = F.when(digit, 48).when(lower, 97).when(upper, 65).otherwise(code)
        count = (F.when(i < fixed, 1).when(digit, 10).when(lower & hexadecimal, 6).when(lower | upper, 26).otherwise(1))
        return F.struct(letter.alias("letter"), start.alias("start"), (code - start).cast("long").alias("at"),
                        count.cast("long").alias("count"))

    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A")

    def renamed(symbols: Column) -> Column:
        moved = let(symbols["count"], lambda choices: feistel(symbols["at"], choices, key, F.concat(F.lit(kind), shape)))
        return let(moved, lambda new: F.array_join(F.transform(symbols, lambda x, i: F.when(
            x["count"] > 1, F.char(F.get(new, i) + x["start"])).otherwise(x["letter"])), ""))

    return let(F.transform(F.split(value, ""), symbol), renamed)


def luhn_sum(digits: Column) -> Column:
    """Checksum of a card number given as text of digits; whole cards have a multiple of ten."""
    return F.reduce(F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") / 5).cast("int") + d.cast("int") * 2 % 10)),
        F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted, which then makes the checksum right again."""
    body = _characters(F.substr(value, F.lit(1), F.length(value) - 1), key, "card", F.lit(0))
    last = lambda b: (10 - luhn_sum(F.concat(F.regexp_replace(b, "[^0-9]", ""), F.lit("0"))) % 10) % 10
    return let(body, lambda b: F.concat(b, last(b).cast("string")))


def _date(value: Column, key: str) -> Column:
    """Another day in the same notation; with slashes the month comes first unless it cannot."""
    part = lambda start, length: F.substr(value, F.lit(start), F.lit(length))
    year_first = value.rlike("^[0-9]{4}")
    sign = F.when(year_first, part(5, 1)).otherwise(part(3, 1))
    day_first = ~year_first & ((sign == ".") | (part(1, 2) > "12"))
    text = F.when(year_first, F.concat_ws("-", part(1, 4), part(6, 2), part(9, 2))).when(
        day_first, F.concat_ws("-", part(7, 4), part(4, 2), part(1, 2))).otherwise(F.concat_ws("-", part(7, 4), part(1, 2), part(4, 2)))
    first = F.lit(FIRST_DAY).cast("date")
    high, low = DAY_CHOICES
    choices = F.array(F.lit(high).cast("long"), F.lit(low).cast("long"))
    move = lambda parts: feistel(parts, choices, key, F.lit("date"))
    day = lambda parts: F.date_add(first, (F.get(parts, F.lit(0)) * low + F.get(parts, F.lit(1))).cast("int"))
    parts = let(F.datediff(F.try_to_date(text, "yyyy-MM-dd"), first).cast("long"), lambda n: F.array(F.floor(n / low), n % low))
    # A date such as 25/06 goes on until it gets another that can only be read with the day first.
    open_ = lambda parts: day_first & (sign == "/") & (F.dayofmonth(day(parts)) <= 12)
    moved = F.reduce(F.sequence(F.lit(1), F.lit(DAY_TURNS)), move(parts), lambda p, _: F.when(open_(p), move(p)).otherwise(p))

    def told(new: Column) -> Column:
        year, month, number = (F.date_format(new, part) for part in ("yyyy", "MM", "dd"))
        return (F.when(new.isNull(), value).when(year_first, F.concat(year, sign, month, sign, number))
                .when(day_first, F.concat(number, sign, month, sign, year)).otherwise(F.concat(month, sign, number, sign, year)))
    return let(let(moved, day), told)


def _address(value: Column, key: str) -> Column:
    """Each number keeps its count of digits and stays below 256."""
    parts = F.split(value, r"\.")
    least = lambda p: F.when(F.length(p) == 3, 100).when(F.length(p) == 2, 10).otherwise(0).cast("long")
    count = lambda p: F.when(F.length(p) == 3, 156).when(F.length(p) == 2, 90).otherwise(10).cast("long")
    shape = F.array_join(F.transform(parts, lambda p: F.length(p).cast("string")), ".")
    moved = let(F.transform(parts, count), lambda choices: feistel(
        F.transform(parts, lambda p: p.cast("long") - least(p)), choices, key, F.concat(F.lit("address"), shape)))
    return let(moved, lambda m: F.array_join(F.transform(
        parts, lambda p, i: (F.get(m, i) + least(p)).cast("string")), "."))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; numbers that fail their checksum or calendar stay."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (F.when(value.contains("@") & whole(EMAIL), F.concat(_characters(name, key, "mail", F.lit(0)), F.lit("@"), host))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(value.startswith("+"), _characters(value, key, "phone", F.lit(2)))
            .when(whole(NATIONAL), _characters(value, key, "national", F.length(value) - 7))
            .when(whole(SOCIAL), _characters(value, key, "social", F.lit(0)))
            .when(whole(CARD), F.when(luhn_sum(digits) % 10 == 0, _card(value, key)).otherwise(value))
            .when(value.startswith("AKIA"), _characters(value, key, "key", F.lit(4)))
            .otherwise(let(F.regexp_extract(value, NAMED.replace("NAME", "token|password"), 0), lambda before: F.concat(
                before, _characters(F.substr(value, F.length(before) + 1), key, "secret", F.lit(0))))))


def pseudonymise(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``documents`` with the personal data in their texts replaced; all else is unchanged.

    A null text stays null, and a text without personal data stays as it is.  Texts
    keep their length.  Every row is treated on its own, so repeated rows stay equal,
    and an empty table stays empty.  Without the key pseudonyms cannot be traced back.
    """
    text = F.col(text_column)
    pieces = F.arrays_zip(F.split(text, ANY, -1).alias("gap"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"))
    restored = F.array_join(F.transform(pieces, lambda x: F.concat(
        x["gap"], F.when(x["found"].isNull(), "").otherwise(pseudonym(x["found"], key)))), "")
    return documents.withColumn(text_column, F.when(text.rlike(ANY), restored).otherwise(text))
