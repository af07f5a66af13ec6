"""Replace personal data by keyed pseudonyms of the same format.

A value becomes a list of small numbers: digits, letters, the bytes of an address,
or a date's day in the 400-year calendar. A Feistel network permutes the list: each
round adds to every second number a keyed SHA-256 hash of the others, within the
number's own range. The permutation is one to one and depends on the key and the value
only, so equal values stay equal in all documents and different ones stay different.

Separators are no part of a card or phone number. Its bare digits are permuted and then
put where the old ones stood, so all spellings of one number stay linked.

Card numbers must pass the Luhn check, addresses and dates must exist; anything else
that only looks like them stays as it is.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
SECRET = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])"
#: A phone number's next digit; no blank before an address or a date, which isn't part of the number.
NEXT = rf"(?:(?! (?:{ADDRESS}|{DATE}))[ .-]?\(?\d\)?)"
#: 7 to 15 digits in any groups; +1 has eleven. Where it can, a number ends before a lone digit, which may count something else.
PHONE = (rf"\+(?:1{NEXT}{{10}}|[1-9](?:[ .-]?\(?\d\)?){{3}}(?:(?=\d|[ .-]\d\d){NEXT}){{3,11}}"
         rf"|[1-9]{NEXT}{{6,14}})(?!\d)")
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: Setting that holds the key.
KEY = "spark.trendline.pseudonyms.key"
#: Days of 400 years, after which the calendar repeats: 189 * 773.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once; an expression named inside a
    function over an array would be worked out again for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted(values: Column, ranges: Column, key: str) -> Column:
    """The list ``values`` permuted; number i stays below ``ranges[i]``."""
    def one_round(state: Column, turn: Column, limits: Column) -> Column:
        others = F.transform(state, lambda x, i: F.when(i % 2 == turn % 2, -1).otherwise(x))
        shifted = lambda seed, x, i: F.pmod(x + F.pmod(F.xxhash64(seed, i), F.get(limits, i)), F.get(limits, i))
        secret = F.sha2(F.concat_ws(",", F.lit(key), turn.cast("string"), others.cast("array<string>")), 256)
        return bound(secret,
                     lambda seed: F.transform(state, lambda x, i: F.when(i % 2 == turn % 2, shifted(seed, x, i)).otherwise(x).cast("int")))
    return bound(ranges, lambda limits: F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, lambda state, turn: one_round(state, turn, limits)))


def _permuted_text(text: Column, key: str, letters: int = 26) -> Column:
    """Digits and letters permuted within their kind, other characters kept."""
    chars = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.ascii(F.substring(text, i, F.lit(1))))
    base = lambda c: F.when(c.between(48, 57), 48).when(c.between(97, 122), 97).when(c.between(65, 90), 65).otherwise(c)
    ranges = F.transform(chars, lambda c: F.when(c.between(48, 57), 10).when(c.between(97, 122) | c.between(65, 90), letters).otherwise(1))
    moved = permuted(F.transform(chars, lambda c: (c - base(c)).cast("int")), ranges, key)
    return F.array_join(F.zip_with(chars, moved, lambda c, x: F.char(base(c) + x)), "")


def _luhn_sum(digits: Column) -> Column:
    """Of digits in order, with the check digit last."""
    weighed = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.transform(F.reverse(digits), weighed), F.lit(0), lambda a, x: a + x)


def _digits(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(r"\d"), F.lit(0)), lambda d: d.cast("int"))


def _respelled(text: Column, digits: Column) -> Column:
    """``text`` with the list ``digits`` in place of its own digits, in order."""
    before = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"\D", ""))
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike(r"\d"), F.get(digits, before(i)).cast("string")).otherwise(c)), "")


def _permuted_digits(digits: Column, key: str) -> Column:
    return permuted(digits, F.array_repeat(F.lit(10), F.size(digits)), key)


def _card(text: Column, key: str) -> Column:
    """All but the last digit permuted; the last makes the Luhn sum right again."""
    def checked(moved: Column) -> Column:
        return F.concat(moved, F.array(F.pmod(-_luhn_sum(F.concat(moved, F.array(F.lit(0)))), F.lit(10))))

    def renamed(digits: Column) -> Column:
        moved = _permuted_digits(F.slice(digits, F.lit(1), F.size(digits) - 1), key)
        return F.when(_luhn_sum(digits) % 10 == 0, bound(bound(moved, checked), lambda new: _respelled(text, new))).otherwise(text)
    return bound(_digits(text), renamed)


def _phone(text: Column, key: str) -> Column:
    """The digits after the country code permuted."""
    def renamed(digits: Column) -> Column:
        country = F.length(F.regexp_extract(F.array_join(digits.cast("array<string>"), ""), COUNTRY, 0))
        moved = _permuted_digits(F.slice(digits, country + 1, F.size(digits)), key)
        return bound(F.concat(F.slice(digits, F.lit(1), country), moved), lambda new: _respelled(text, new))
    return bound(_digits(text), renamed)


def _address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda x: x.cast("int"))
    moved = F.array_join(F.transform(permuted(parts, F.array_repeat(F.lit(256), 4), key), lambda x: x.cast("string")), ".")
    return F.when(F.forall(parts, lambda x: x < 256), moved).otherwise(text)


def _date(text: Column, key: str) -> Column:
    first = F.to_date(F.lit(FIRST_DAY))
    day = F.datediff(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"), first)
    moved = permuted(F.array(F.floor(day / DAYS[1]).cast("int"), (day % DAYS[1]).cast("int")), F.array(*map(F.lit, DAYS)), key)
    back = bound(moved, lambda m: F.date_format(F.date_add(first, F.get(m, F.lit(0)) * DAYS[1] + F.get(m, F.lit(1))), "yyyy-MM-dd"))
    return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), back).otherwise(text)


def _pseudonym(text: Column, key: str) -> Column:
    whole = lambda pattern: text.rlike(f"^(?:{pattern})$")
    at = F.instr(text, "@")
    name, after = F.substring(text, F.lit(1), at - 1), F.substring(text, at, F.length(text))
    return (F.when(at > 0, F.concat(_permuted_text(name, key), after))
            .when(text.startswith("+"), _phone(text, key))
            .when(whole(DATE), _date(text, key)).when(whole(ADDRESS), _address(text, key))
            .when(whole(SECRET) & text.rlike("[A-Fa-f]"), _permuted_text(text, key, letters=6)).when(whole(CARD), _card(text, key)).otherwise(text))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all other columns stay.

    Covers e-mail names, phone numbers with a country code, card numbers, IPv4
    addresses, ISO dates from 1800 to 2199 and hexadecimal secrets. Null and empty
    texts stay as they are, and repeated rows get the same pseudonyms. The key is part
    of the query plan, so keep plans and event logs as safe as the key.
    """
    pattern = "|".join((EMAIL, SECRET, ADDRESS, DATE, PHONE, CARD))
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(0))
    renamed = F.transform(found, lambda value: _pseudonym(value, key))
    joined = F.array_join(F.zip_with(F.split(text, pattern, -1), renamed, lambda before, value: F.concat(before, F.coalesce(value, F.lit("")))), "")
    return docs.withColumn(text_col, F.when(text.rlike(pattern), joined).otherwise(text))


def configured_key(spark: SparkSession) -> str:
    """The key in ``KEY``. Without one, values are linked within this call only, by a key that nobody knows."""
    return spark.conf.get(KEY, None) or secrets.token_hex(32)


def pseudonymised_documents(spark, path: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(spark.read.parquet(f"{path}/documents.parquet"), configured_key(spark)).select("doc_id", "text")
