"""Pseudonyms for personal data that keep its format, so that equal values stay linked across documents.

A keyed Feistel network permutes the values of each format among themselves: a valid card number
becomes another valid card number, a date another date. A value has the same pseudonym in every
document, two values never share one, and whoever holds the key can undo it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.session import read_table

EDGE, END = r"(?<![\w.+@-])", r"(?![\w@]|[.-]\d)"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{2}[./-]\d{2}[./-]\d{4})" + END
#: What is looked for, in the order in which a match is taken. Numbers and dates must also be valid, see ``_replaced``.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "date": EDGE + DATE,
    "ip": EDGE + r"\d{1,3}(?:\.\d{1,3}){3}" + END,
    # A run of numbers, up to a date; cards are looked for within it, see ``_cards``.
    "card": EDGE + rf"\d(?:(?: (?!{DATE})|-)?\d){{12,499}}" + END,
    "phone": r"(?<![\w.@-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}" + END,
}
ANY = "|".join(f"(?:{pattern})" for pattern in FORMATS.values())
#: How card numbers start and are usually grouped, by the number of groups.
ISSUERS = r"(?:2[2-7]|3[0-689]|4|5[1-5]|6)"
CARD_GROUPS = {1: r"\d{13,19}", 4: r"\d{4}(?:[ -]\d{4}){3}", 3: r"\d{4}[ -]\d{6}[ -]\d{5}"}
ROUNDS = 8

#: Dates from 1900-01-01 to 2100-01-01 are permuted; their number is 150 * 487.
FIRST_DAY, DAY_RADIXES = "1900-01-01", (150, 487)


def _once(value: Column, then) -> Column:
    """``then(value)`` with the value computed a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def feistel(value: Column, high: Column, low: Column, key: str, tweak: str) -> Column:
    """Permute the integers from 0 to ``high * low - 1`` (``high`` and ``low`` up to 10^9) under a key.

    The value is split into two digits of radixes ``high`` and ``low``; in turns, each is shifted by
    a keyed hash of the other. ``tweak`` gives each format a permutation of its own.
    """
    def shift(turn: Column, other: Column, radix: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), turn, other, high, low), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % radix

    def turn(halves: Column, i: Column) -> Column:
        left, right = halves["left"], halves["right"]
        even = i % 2 == 0
        return F.struct(F.when(even, (left + shift(i, right, high)) % high).otherwise(left).alias("left"),
                        F.when(even, right).otherwise((right + shift(i, left, low)) % low).alias("right"))

    start = F.struct(F.round((value - value % low) / low).cast("long").alias("left"), (value % low).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: h["left"] * low + h["right"])


def _power(n: Column) -> Column:
    return F.pow(F.lit(10.0), n).cast("long")


def permuted_digits(digits: Column, key: str, tweak: str) -> Column:
    """Another string of as many digits (2 to 18), one to one."""
    n = F.char_length(digits)
    half = F.floor(n / 2).cast("int")
    return F.lpad(feistel(digits.cast("long"), _power(half), _power(n - half), key, tweak).cast("string"), n, "0")


def check_digit(body: Column) -> Column:
    """The last digit that makes a card number valid (Luhn), for the digits before it."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digits = F.transform(F.reverse(F.split(body, "")), lambda d, i: F.when(i % 2 == 0, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return ((10 - F.aggregate(digits, F.lit(0), lambda s, d: s + d) % 10) % 10).cast("string")


def _in_format(original: Column, digits: Column) -> Column:
    """The original with its digits replaced by others, and everything between them kept."""
    return F.array_join(F.zip_with(F.split(original, "[0-9]", -1), F.split(digits, ""),
                                   lambda between, digit: F.concat(between, F.coalesce(digit, F.lit("")))), "")


def _email(match: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(match)), 256)
    return F.concat(F.lit("user-"), F.substring(digest, 1, 24), F.lit("@mail.invalid"))


def _ip(match: Column, key: str) -> Column:
    octets = F.split(match, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long"))
    permuted = feistel(number, F.lit(65536).cast("long"), F.lit(65536).cast("long"), key, "ip")
    address = lambda n: F.concat_ws(".", *[F.shiftright(n, 8 * i).bitwiseAND(255) for i in (3, 2, 1, 0)])
    return F.when(~F.exists(octets, lambda o: o.cast("int") > 255), _once(permuted, address))


def _date(match: Column, key: str) -> Column:
    high, low = (F.lit(radix).cast("long") for radix in DAY_RADIXES)
    separator = F.regexp_extract(match, "[./-]", 0)
    plain = F.regexp_replace(match, "[./]", "-")

    def moved(fmt: str) -> Column:
        day = F.datediff(F.try_to_date(plain, fmt), F.lit(FIRST_DAY).cast("date")).cast("long")
        other = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(day, high, low, key, "date").cast("int")), fmt)
        return F.when((day >= 0) & (day < DAY_RADIXES[0] * DAY_RADIXES[1]), F.replace(other, F.lit("-"), separator))

    return F.coalesce(*[F.when(plain.rlike(shape), moved(fmt)) for shape, fmt in (
        (r"^\d{4}", "yyyy-MM-dd"), (r"^\d\d-", "dd-MM-yyyy"), (r"^\d\d-", "MM-dd-yyyy"))])


def _is_card(digits: Column) -> Column:
    """Whether digits have the length and the check digit of a card number."""
    return F.char_length(digits).between(13, 19) & (F.substring(digits, -1, 1) == check_digit(F.substring(digits, F.lit(1), F.char_length(digits) - 1)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _card(number: Column, key: str) -> Column:
    """The pseudonym of a card number, null if it has a wrong length or check digit."""
    def other(digits: Column) -> Column:
        body = permuted_digits(F.substring(digits, F.lit(1), F.char_length(digits) - 1), key, "card")
        return F.when(_is_card(digits), _in_format(number, _once(body, lambda b: F.concat(b, check_digit(b)))))

    return _once(_digits(number), other)


def _usual_cards(numbers: Column) -> Column:
    """(first, end) of all valid cards in the usual groups; they may overlap."""
    def at(i: Column) -> Column:
        def fits(n: int, groups: str) -> Column:
            text = F.array_join(F.slice(numbers, i + 1, n), "")
            return F.when(text.rlike(f"^[ -]?(?={ISSUERS}){groups}$"), F.when(_is_card(_digits(text)), F.struct(i.alias("first"), (i + n).alias("end"))))
        return F.coalesce(*[fits(n, groups) for n, groups in CARD_GROUPS.items()])

    return F.filter(F.transform(F.sequence(F.lit(0), F.size(numbers) - 1), at), lambda card: card.isNotNull())


def _cards(match: Column, key: str) -> Column:
    """(kinds, text) of a run of numbers with all its cards replaced, null if it has none.

    Expiry dates, security codes and other numbers may stand beside a card. So cards in the usual groups come first. Between them, the
    longest valid card from each number on is taken, and the search goes on behind it. Where two usual cards overlap, only one can be
    right; the first is taken, and the other's remaining numbers are permuted too, so that no part of a card stays readable.
    """
    def replaced(run: Column) -> Column:
        numbers, usual = run["numbers"], run["usual"]

        def longest(i: Column) -> Column:
            own = F.try_element_at(F.filter(usual, lambda card: card["first"] == i), F.lit(1))["end"] - i
            room = F.coalesce(F.try_element_at(F.filter(usual, lambda card: card["first"] > i), F.lit(1))["first"], F.size(numbers)) - i
            ends = F.when(own.isNotNull(), F.array(own)).otherwise(F.sequence(F.lit(1), F.least(F.lit(19), room)))
            cards = F.transform(ends, lambda n: F.struct(n.alias("n"), _card(F.array_join(F.slice(numbers, i + 1, n), ""), key).alias("text")))
            return F.try_element_at(F.filter(cards, lambda c: c["text"].isNotNull()), F.lit(-1))

        def step(done: Column, i: Column) -> Column:
            number = F.get(numbers, i)
            in_other = F.exists(usual, lambda card: (card["first"] < i) & (i < card["end"]))
            rest = F.when(in_other, _in_format(number, permuted_digits(_digits(number), key, "number"))).otherwise(number)

            def extended(card: Column) -> Column:
                return F.struct(F.when(card.isNull(), done["kinds"]).otherwise(F.array_append(done["kinds"], F.lit("card"))).alias("kinds"),
                                F.concat(done["text"], F.coalesce(card["text"], rest)).alias("text"),
                                (i + F.coalesce(card["n"], F.lit(1))).alias("next"))
            return F.when(i < done["next"], done).otherwise(_once(longest(i), extended))

        start = F.struct(F.array().cast("array<string>").alias("kinds"), F.lit("").alias("text"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(numbers) - 1), start, step,
                           lambda done: F.when(F.size(done["kinds"]) > 0, F.struct(done["kinds"], done["text"])))

    numbers = F.regexp_extract_all(match, F.lit("[ -]?[0-9]+"), F.lit(0))
    return _once(_once(numbers, lambda n: F.struct(n.alias("numbers"), _usual_cards(n).alias("usual"))), replaced)


def _phone(match: Column, key: str) -> Column:
    """The country code stays; the number behind it is permuted. Plain digits without any sign of a phone number stay too."""
    country = F.regexp_extract(match, r"^\+\d{1,3}(?=[ .(-])", 0)
    number = F.substring(match, F.char_length(country) + 1, F.char_length(match))
    digits = F.regexp_replace(number, "[^0-9]", "")
    return F.when(match.rlike(r"[+( .-]") & F.char_length(digits).between(8, 15),
                  F.concat(country, _in_format(number, permuted_digits(digits, key, "phone"))))


def _replaced(match: Column, key: str) -> Column:
    """(kinds, text) of a match: what was replaced in it, and the result; null where no number or date is valid."""
    named = lambda kind, make: lambda match, key: _once(make(match, key), lambda new: F.when(
        new.isNotNull(), F.struct(F.array(F.lit(kind)).alias("kinds"), new.alias("text"))))
    makers = {"email": named("email", _email), "date": named("date", _date), "ip": named("ip", _ip), "card": _cards, "phone": named("phone", _phone)}
    return F.coalesce(*[F.when(match.rlike(f"^(?:{FORMATS[kind]})$"), make(match, key)) for kind, make in makers.items()])


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace emails, dates, IPv4 addresses, payment card and phone numbers in ``text`` by pseudonyms.

    Adds n_private, the number of values replaced, and private_kinds, their kinds in the order of
    the text. Numbers count only if valid: card numbers by their check digit, addresses by their
    range, dates by the calendar (day first where both readings are possible, and within 1900 to 2099).
    What isn't valid stays as it is. Every other column is kept; columns with the names of the two
    new ones are replaced. A null text stays null with a count of 0. Rows are handled one by one, so
    repeated rows give equal results.
    """
    text = F.col("text")
    matches = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    # Most texts hold no candidate; a look for two digits or an @ saves them the full pattern.
    found = F.when(text.rlike(r"\d\D{0,2}\d|@"), F.transform(matches, lambda m: F.struct(m.alias("old"), _replaced(m, key).alias("new"))))
    marked = docs.withColumn("_found", found)
    pieces = F.zip_with(F.split(text, ANY, -1), F.col("_found"), lambda between, m: F.concat(
        between, F.coalesce(m["new"]["text"], m["old"], F.lit(""))))
    kinds = F.coalesce(F.flatten(F.filter(F.transform("_found", lambda m: m["new"]["kinds"]), lambda k: k.isNotNull())),
                       F.array().cast("array<string>"))
    return (marked.withColumn("private_kinds", kinds)
            .withColumn("n_private", F.size("private_kinds").cast("long"))
            .withColumn("text", F.when(F.col("n_private") > 0, F.array_join(pieces, "")).otherwise(text))
            .drop("_found"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with their personal data replaced, under the key in PSEUDONYM_KEY unless one is given."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key or os.environ.get("PSEUDONYM_KEY", "feedforge"))
