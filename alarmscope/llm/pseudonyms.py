"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Each value is permuted within its format by a keyed Feistel network, so equal
values get equal pseudonyms in all documents and different values different
ones, and whoever holds the key can undo it.  Only values that pass their
format's check are touched: card numbers by their check digit, internet
addresses and dates by their range.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.tables import read_corpus_table, spare_name

ROUNDS = 8
KEY_SETTING = "alarmscope.pseudonyms.key"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_NO_WORD_BEFORE, _NO_WORD_AFTER = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
# Starts only where such a run starts, and never goes back in it, so that long unbroken texts take no longer than others.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])"
DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
CARD = r"(?:[0-9]{13,19}|[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{1,7}|[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{1,7})"
# National forms with a fixed first digit: 06 12 34 56 78, 030 12345678, 0171/2345678, (030) 123456, 020 7946 0958, 612 345 678.
NATIONAL = (r"(?:0[0-9](?:[ .-]?[0-9]{2}){4}|0[0-9]{10}|0[0-9]{2,4}[ /-][0-9]{5,8}|\(0[0-9]{1,4}\) ?[0-9]{3,8}(?: [0-9]{2,4}){0,3}"
            r"|0[0-9]{2,4} [0-9]{3,4} [0-9]{3,4}|[6-9][0-9]{2} [0-9]{3} [0-9]{3}|[6-9][0-9]{2}(?: [0-9]{2}){3}|9[0-9] [0-9]{3} [0-9]{2} [0-9]{2})")
# Amounts and order numbers look like those, so such a number counts only after a word that announces it, or written in pairs from 01 on.
ANNOUNCED = r"(?<=(?i:tel|t\u00e9l|tlf|phone|fon|m[o\u00f3]vil|mobil|handy|fax|call|ruf|appel|llam)[^0-9\n]{0,16})"
IN_PAIRS = r"0[1-9](?:[ .][0-9]{2}){4}"
PHONE = (r"(?:\+[0-9]{1,3}[ .-]?(?:\(0\) ?)?(?:(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,4}|[0-9](?:[ .-]?[0-9]{2,4}){3,4})"
         rf"|\([0-9]{{3}}\) ?[0-9]{{3}}-[0-9]{{4}}|[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}|[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}|{IN_PAIRS}|(?=[0-9(]){ANNOUNCED}{NATIONAL})")
PERSONAL = f"{EMAIL}|{ADDRESS}|" + "|".join(f"{_NO_WORD_BEFORE}{x}{_NO_WORD_AFTER}" for x in (CARD, DATE)) + \
    f"|(?<![0-9A-Za-z+]){PHONE}{_NO_WORD_AFTER}"

DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
# Dates are permuted among the 271 * 271 days from here on, up to January 2101.
FIRST_DAY, DAYS_SIDE = "1900-01-01", 271
# Slashed dates with a day over 12 first are permuted among the 211 * 211 such days, up to March 2101.
LATE_DAYS_SIDE = 211


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it, also inside lambdas."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def permuted(values: Column, sizes: Column, kind: str, key: str) -> Column:
    """An array of numbers permuted among all arrays of its shape; ``values[i]`` stays below ``sizes[i]``.

    Rounds take turns: each shifts one half of the array by amounts that a keyed
    hash derives from the other half, which the next round leaves alone.
    """
    def one_round(now: Column, number: Column, size: Column) -> Column:
        half, left = F.floor(F.size(now) / 2).cast("int"), number % 2 == 0
        other = F.array_join(F.when(left, F.slice(now, half + 1, F.size(now))).otherwise(F.slice(now, 1, half)), ",")
        shift = lambda i, o: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, i, o), 256), 1, 12), 16, 10)
        return _let(other, lambda o: F.transform(now, lambda x, i: F.when(
            (i < half) == left, F.pmod(x + shift(i, o).cast("long"), F.get(size, i))).otherwise(x)))

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return _let(sizes, lambda size: F.aggregate(rounds, values.cast("array<bigint>"), lambda now, number: one_round(now, number, size)))


def _symbols(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c.rlike("[0-9A-Za-z]"))


def _base(c: Column) -> Column:
    """The first letter or digit of the kind that ``c`` is."""
    return F.when(c <= "9", F.ascii(F.lit("0"))).when(c <= "Z", F.ascii(F.lit("A"))).otherwise(F.ascii(F.lit("a")))


def _refilled(form: Column, symbols: Column) -> Column:
    """``form`` with its letters and digits replaced in turn by ``symbols``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def put(done: Column, c: Column, new: Column) -> Column:
        own = c.rlike("[0-9A-Za-z]")
        return F.struct(F.concat(done["text"], F.when(own, F.get(new, done["used"])).otherwise(c)).alias("text"),
                        (done["used"] + own.cast("int")).alias("used"))

    return _let(symbols, lambda new: F.aggregate(F.split(form, ""), start, lambda done, c: put(done, c, new), lambda done: done["text"]))


def _in_kind(text: Column, kind: str, key: str) -> Column:
    """Digits become digits and letters letters of the same case; all else stays in its place."""
    def new(symbols: Column) -> Column:
        numbers = F.transform(symbols, lambda c: F.ascii(c) - _base(c))
        sizes = F.transform(symbols, lambda c: F.when(c <= "9", 10).otherwise(26))
        return F.zip_with(permuted(numbers, sizes, kind, key), symbols, lambda n, c: F.char(n + _base(c)))

    return _refilled(text, _let(_symbols(text), new))


def check_sum(digits: Column, last_doubled: bool) -> Column:
    """Sum of an array of digits, every second one doubled and its digits added."""
    def values(all_digits: Column) -> Column:
        doubled = lambda i: (F.size(all_digits) - i) % 2 == (1 if last_doubled else 0)
        return F.transform(all_digits, lambda d, i: F.when(doubled(i), d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))

    return F.aggregate(_let(digits, values), F.lit(0).cast("bigint"), lambda a, d: a + d)


def _card(text: Column, key: str) -> Column:
    def new(digits: Column) -> Column:
        front = F.slice(digits, 1, F.size(digits) - 1)
        whole = lambda n: F.concat(n, F.array(F.pmod(-check_sum(n, last_doubled=True), F.lit(10)))).cast("array<string>")
        changed = _let(permuted(front, F.transform(front, lambda d: F.lit(10)), "card", key), whole)
        return F.when(check_sum(digits, last_doubled=False) % 10 == 0, _refilled(text, changed)).otherwise(text)

    return _let(F.transform(_symbols(text), lambda c: c.cast("bigint")), new)


def _address(text: Column, key: str) -> Column:
    octets = F.split(text, r"\.").cast("array<bigint>")
    return F.array_join(permuted(octets, F.array(*[F.lit(256)] * 4), "address", key).cast("array<string>"), ".")


def _late_day(number: Column) -> Column:
    """The day with this number (from 0) among those after the 12th of their month."""
    months = lambda day: (F.year(day) - int(FIRST_DAY[:4])) * 12 + F.month(day) - 1
    day = lambda month: F.date_add(F.lit(FIRST_DAY).cast("date"), (number + 12 * (month + 1)).cast("int"))
    guess = F.floor(number / 18.437).cast("int")  # such days in a month, on average
    fits = lambda month: (months(day(month)) == month) & (F.dayofmonth(day(month)) > 12)
    return day(F.get(F.filter(F.sequence(guess - 1, guess + 1), fits), F.lit(0)))


def _day_first(text: Column, key: str) -> Column:
    """A slashed date that can only be read day first, as another such date."""
    day = F.try_to_timestamp(text, F.lit("dd/MM/yyyy")).cast("date")
    months = (F.year(day) - int(FIRST_DAY[:4])) * 12 + F.month(day)
    number = F.date_diff(day, F.lit(FIRST_DAY).cast("date")).cast("bigint") - 12 * months
    side = F.lit(LATE_DAYS_SIDE)
    new = permuted(F.array(F.floor(number / side), number % side), F.array(side, side), "day first", key)
    moved = _let(new, lambda n: _let(n[0] * side + n[1], _late_day))
    return F.when((F.dayofmonth(day) > 12) & (number >= 0) & (number < LATE_DAYS_SIDE ** 2), F.date_format(moved, "dd/MM/yyyy")).otherwise(text)


def _date(text: Column, key: str) -> Column:
    out = F.when(text.rlike("^(?:1[3-9]|[23][0-9])/"), _day_first(text, key)).otherwise(text)
    for sign, form in DATE_FORMATS.items():
        day = F.date_diff(F.try_to_timestamp(text, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("bigint")
        new = permuted(F.array(F.floor(day / DAYS_SIDE), day % DAYS_SIDE), F.array(F.lit(DAYS_SIDE), F.lit(DAYS_SIDE)), "date", key)
        moved = _let(new, lambda n: F.date_add(F.lit(FIRST_DAY).cast("date"), (n[0] * DAYS_SIDE + n[1]).cast("int")))
        out = F.when(text.contains(sign) & (day >= 0) & (day < DAYS_SIDE ** 2), F.date_format(moved, form)).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``PERSONAL``; unchanged if its check fails."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    local = F.substring_index(value, "@", 1)
    country = F.when(value.rlike(rf"^{NATIONAL}$"), F.regexp_extract(value, r"^\(?[0-9]", 0)) \
        .otherwise(F.regexp_extract(value, r"^\+[0-9]{1,3}(?:[ .-]?\(0\)|(?=[ .(-]))", 0))
    number = F.substr(value, F.length(country) + 1)  # what stands before it stays
    return (
        F.when(value.contains("@"), F.concat(_in_kind(local, "email", key), F.substr(value, F.length(local) + 1)))
        .when(value.rlike(rf"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(rf"^{DATE}$"), _date(value, key))
        .when(value.startswith("+") | value.startswith("(") | (digits < 13), F.concat(country, _in_kind(number, "phone", key)))
        .otherwise(_card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col`` and their number as ``n_pseudonyms``.

    Texts without a personal value, empty and null ones come back as they are,
    and so do dates outside the years 1900 to 2100.  A column ``n_pseudonyms`` of
    ``docs`` gives way; all others stay, whatever their names.
    """
    text = F.col(text_col)
    piece = lambda group: F.regexp_extract_all(text, F.lit(rf"(?s)(.*?)({PERSONAL}|\z)"), F.lit(group))
    new = F.zip_with(piece(1), piece(2), lambda before, value: F.struct(
        before.alias("before"), value.alias("value"), F.when(value != "", pseudonym(value, key)).otherwise("").alias("pseudonym")))
    # Most texts hold neither digits nor an at sign, and are not searched further.
    name = spare_name(docs, "new")
    found = docs.withColumn(name, F.when(text.rlike("[0-9@]") & text.rlike(PERSONAL), new))
    joined = F.array_join(F.transform(name, lambda p: F.concat(p["before"], p["pseudonym"])), "")
    changed = F.size(F.filter(name, lambda p: p["value"] != p["pseudonym"]))
    return found.select(*(F.coalesce(joined, text).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_pseudonyms"),
                        F.when(F.col(name).isNull(), 0).otherwise(changed).alias("n_pseudonyms"))


def pseudonym_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal values replaced.

    The key comes from the session setting ``alarmscope.pseudonyms.key``; without
    it each run draws one, which links values within the run only.
    """
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymised(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16))
