"""Pseudonyms for personal data in texts, with formats kept and equal values still linked.

Numbers and dates that pass their format's checks go through a keyed Feistel permutation of
all values of that format: equal values get equal pseudonyms in every document, different
values never share one, and whoever has the key can undo it.  Mail addresses and long
hexadecimal secrets are replaced by a keyed hash of the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
DAY, MONTH, YEAR = r"(?:0[1-9]|[12]\d|3[01])", r"(?:0[1-9]|1[0-2])", r"(?:1[89]|2[01])\d\d"
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])"
ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
DATE = rf"(?<!\d)(?:{YEAR}-{MONTH}-{DAY}|{DAY}([./]){MONTH}\1{YEAR})(?!\d)"
#: Country codes of one, two and three digits, and the zero that some write in brackets after them.
COUNTRY = (r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
           r"(?:[ \xA0]?\(0\))?")
#: A digit of a phone number and what may stand before it; a date or address after a space is no part.
NEXT = r"(?:\)?(?:[./-]|[ \xA0](?!\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}|(?:\d{1,3}\.){3}\d))?\(?\d)"
#: Numbers of the codes 1 and 7 have ten digits more, others 8 to 15 in all.
PHONE = rf"(?<![\d+])\+(?:[17]{NEXT}{{10}}|[2-9]{NEXT}{{7,14}})(?!\d)"
ACCOUNT = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
#: Backreferences count from the start of the whole pattern; DATE has the only group.
ANY = "|".join((DATE, MAIL, SECRET, ADDRESS, PHONE, ACCOUNT))

#: Days in 400 years of the calendar, 189 * 773.
CYCLE, CYCLE_PART, FIRST_DAY = 146_097, 773, "1800-01-01"
ROUNDS = 8


def _hash(key: str, *values) -> Column:
    """48 bits of a keyed hash."""
    text = F.concat_ws("|", F.lit(key), *(F.lit(v).cast("string") if not isinstance(v, Column)
                                          else v.cast("string") for v in values), F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("long")


def permuted(left: Column, right: Column, lefts: Column, rights: Column, key: str) -> Column:
    """A keyed permutation of the pairs with ``left < lefts`` and ``right < rights``."""
    pair = lambda a, b: F.struct(a.cast("long").alias("l"), b.cast("long").alias("r"))
    step = lambda s, i: F.when(
        i % 2 == 1, pair(F.pmod(s.l + _hash(key, lefts, rights, i, s.r), lefts), s.r)).otherwise(
        pair(s.l, F.pmod(s.r + _hash(key, lefts, rights, i, s.l), rights)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair(left, right), step)


def _digits(digits: Column, key: str) -> Column:
    """A permutation of the strings of equally many digits (2 to 18)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    p = permuted(digits.substr(F.lit(1), half).cast("long"), digits.substr(half + 1, rest).cast("long"),
                 size(half), size(rest), key)
    return F.transform(F.array(p), lambda p: F.concat(
        F.lpad(p.l.cast("string"), half, "0"), F.lpad(p.r.cast("string"), rest, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """Check sum of a digit string that a check digit is yet to follow."""
    def digit(i):
        d = digits.substr(F.length(digits) - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + digit(i))


def _laid_out(digits: Column, like: Column) -> Column:
    """``digits`` in the places of the digits of ``like``."""
    rank = lambda i: F.length(F.regexp_replace(like.substr(F.lit(1), i), r"\D", ""))
    char = lambda i: like.substr(i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(like)), lambda i: F.when(
        char(i).rlike(r"\d"), digits.substr(rank(i), F.lit(1))).otherwise(char(i))), "")


def _account(found: Column, key: str) -> Column:
    """All digits but the last, the check digit, are permuted, and the new ones get their own.
    Numbers with a wrong check digit, such as most timestamps and order numbers, stay."""
    digits = F.regexp_replace(found, r"\D", "")
    body = F.left(digits, F.length(digits) - 1)
    check = lambda d: F.pmod(-luhn_sum(d), F.lit(10)).cast("string")
    new = F.transform(F.array(_digits(body, f"{key}/account")), lambda d: F.concat(d, check(d)))[0]
    return F.when(check(body) == F.right(digits, F.lit(1)), _laid_out(new, found)).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The digits after the country code are permuted."""
    country = F.regexp_extract(found, COUNTRY, 0)
    rest = found.substr(F.length(country) + 1, F.length(found))
    return F.concat(country, _laid_out(_digits(F.regexp_replace(rest, r"\D", ""), f"{key}/phone"), rest))


def _address(found: Column, key: str) -> Column:
    """IPv4: the two halves of the 32 bits."""
    part = lambda n: F.split_part(found, F.lit("."), F.lit(n)).cast("long")
    p = permuted(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), f"{key}/address")
    return F.transform(F.array(p), lambda p: F.concat_ws(
        ".", *(x.cast("string") for h in (p.l, p.r) for x in (F.shiftright(h, 8), h % 256))))[0]


def _date(found: Column, key: str) -> Column:
    """Days from 1800 to 2199; dates that do not exist, such as 30 February, stay."""
    iso = found.substr(5, 1) == "-"
    parts = F.split(found, "[-./]")
    day = F.try_to_date(F.when(iso, found).otherwise(F.concat_ws("-", parts[2], parts[1], parts[0])), "yyyy-MM-dd")
    n = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    p = permuted(F.floor(n / CYCLE_PART), n % CYCLE_PART, F.lit(CYCLE // CYCLE_PART), F.lit(CYCLE_PART), f"{key}/date")
    new = lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p.l * CYCLE_PART + p.r).cast("int"))
    text = F.transform(F.array(p), lambda p: F.when(iso, F.date_format(new(p), "yyyy-MM-dd")).when(
        found.contains("/"), F.date_format(new(p), "dd/MM/yyyy")).otherwise(F.date_format(new(p), "dd.MM.yyyy")))[0]
    return F.when(day.isNull(), found).otherwise(text)


def _hashed(found: Column, key: str) -> Column:
    """Mail addresses become 16 letters at a reserved domain, secrets other hexadecimal digits."""
    digest = F.sha2(F.concat(F.lit(f"{key}/text|"), F.lower(found)), 512)
    secret = F.left(digest, F.length(found))
    return F.when(found.contains("@"), F.concat(
        F.translate(F.left(digest, F.lit(16)), "0123456789", "ghijklmnop"), F.lit("@mail.invalid"))).when(
        F.upper(found) == found, F.upper(secret)).otherwise(secret)


def pseudonym(found: Column, key: str) -> Column:
    """What stands for one match of ``ANY``."""
    is_ = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(is_(DATE), _date(found, key)).when(is_(MAIL) | is_(SECRET), _hashed(found, key))
            .when(is_(ADDRESS), _address(found, key)).when(is_(PHONE), _phone(found, key))
            .otherwise(_account(found, key)))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced`` added.

    Found are mail and IPv4 addresses, phone numbers with a plus sign and country code,
    card and account numbers of 13 to 19 digits with a right check digit, dates with day, month and year, and
    hexadecimal secrets of 32 characters or more.  All else in a text stays as it is and does
    not count; null stays null with 0 replaced.  A column named ``n_replaced`` is replaced.
    """
    found = F.transform(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)),
                        lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new")))
    # Both results read the pairs from a column, so each pseudonym is computed once.
    pairs = F.col("n_replaced")
    text = F.array_join(F.flatten(F.zip_with(
        F.split("text", ANY, -1), F.concat(pairs["new"], F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    return docs.withColumn("n_replaced", found).withColumns({
        "text": F.when(F.size(pairs) > 0, text).otherwise(F.col("text")),
        "n_replaced": F.coalesce(F.size(F.filter(pairs, lambda p: p["old"] != p["new"])), F.lit(0)).cast("long")})
