"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, telephone and social security numbers, IP addresses, calendar
dates, e-mail addresses and access keys found in a text are permuted within
their own format by a Feistel network.  The permutation depends on the secret
key and the value alone: one value has one pseudonym in every document, two
values never share one, and the text stays as readable as before.  Card
numbers keep a right check digit, addresses stay within range and dates stay
dates of the calendar.

A candidate that fails validation (check digit, number range, calendar) is
ordinary text and stays.  Everything is made of Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w./-])\d{4}-\d{2}-\d{2}(?![\w/-])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = r"(?:(?<![\w(])\+?1[ .-]?)?(?:(?<!\w)\(\d{3}\) ?|(?<![\w.-])\d{3}[.-])\d{3}[ .-]\d{4}(?![\w-])"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
#: A name and its sign, as in ``token=``, ``PASSWORD = "`` and ``"secret"='``.
ASSIGNMENT = r"""(?i:password|passwd|secret|token)["']?[ \t]*+=++[ \t]*+["']?"""
#: A quoted value goes on to the closing quote, another one to the next space or sign.
ASSIGNED = (ASSIGNMENT + rf"""(?:{EMAIL}|(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')"""
            r"""|[^\s"'&;,]++)""")
LONG_HEX = r"(?<!\w)[0-9A-Fa-f]{32,64}(?!\w)"

GROUP = r"\d++(?!\w|-(?!\d))"
#: A run of numbers, 13 digits or more, that may hold cards; other kinds of data end it.
NUMBERS = (rf"(?<![\w-])(?=\d(?:[ -]?\d){{12}}){GROUP}"
           rf"(?:[ -](?!{'|'.join([EMAIL, LONG_HEX, DATE, IPV4, SOCIAL, PHONE])}){GROUP})*+")
#: Digits in each group of the usual card layouts.
CARD_LAYOUT = "^(?:1[3-9]|4,4,4,4|4,6,[45])$"

#: Tried in this order at every place of a text.
CANDIDATE = "|".join([EMAIL, ASSIGNED, ACCESS_KEY, LONG_HEX, DATE, IPV4, SOCIAL, PHONE, NUMBERS])

#: The Gregorian calendar repeats after 400 years = 146097 = 189 * 773 days.
CALENDAR_START, CALENDAR_SIDES = "1800-01-01", (189, 773)


def _digest(key: str, kind: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|{kind}|"), turn.cast("string"), F.lit("|"), value), 256)


def _number(digest: Column, at: Column | int, digits: int) -> Column:
    return F.conv(F.substring(digest, at, digits) if isinstance(at, int)
                  else digest.substr(at, F.lit(digits)), 16, 10).cast("long")


def _shift(text: Column, digest: Column) -> Column:
    """Move every letter and digit of ``text`` within its class by the digest."""

    def moved(char: Column, at: Column) -> Column:
        by = _number(digest, F.pmod(at * 3, F.lit(60)) + 1, 4)
        def within(first: str, size: int) -> Column:
            return F.char(F.pmod(F.ascii(char) - ord(first) + by, F.lit(size)) + ord(first))
        return (F.when(char.between("0", "9"), within("0", 10))
                .when(char.between("a", "z"), within("a", 26))
                .when(char.between("A", "Z"), within("A", 26)).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute_text(text: Column, key: str, kind: str) -> Column:
    """Permute the strings that have the same letters, digits and signs at each place."""
    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(text.substr(F.lit(1), middle).alias("a"),
                      text.substr(middle + 1, F.length(text)).alias("b"))

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, _shift(s["a"], _digest(key, kind, i, s["b"]))).otherwise(s["a"]).alias("a"),
            F.when(even, s["b"]).otherwise(_shift(s["b"], _digest(key, kind, i, s["a"]))).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn,
                       lambda s: F.concat(s["a"], s["b"]))


def permute_number(number: Column, sides: tuple[int, int], key: str, kind: str) -> Column:
    """Permute the numbers from 0 to ``sides[0] * sides[1] - 1``."""
    halves = F.struct(F.floor(number / sides[1]).cast("long").alias("a"),
                      F.pmod(number, F.lit(sides[1])).cast("long").alias("b"))

    def moved(value: Column, side: int, i: Column, other: Column) -> Column:
        return F.pmod(value + _number(_digest(key, kind, i, other.cast("string")), 1, 12),
                      F.lit(side)).cast("long")

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, moved(s["a"], sides[0], i, s["b"])).otherwise(s["a"]).alias("a"),
                        F.when(even, s["b"]).otherwise(moved(s["b"], sides[1], i, s["a"])).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn,
                       lambda s: s["a"] * sides[1] + s["b"])


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled (9 less from 10 on)."""
    def add(total: Column, pair: Column) -> Column:
        return total + pair
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(F.pmod(c.cast("int") * 2, F.lit(10))
                                             + F.when(c.cast("int") > 4, 1).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), add)


def _refill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits`` in order."""
    return F.aggregate(
        F.split(template, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda s, c: F.struct(
            F.concat(s["out"], F.when(c.between("0", "9"), digits.substr(s["at"], F.lit(1)))
                     .otherwise(c)).alias("out"),
            (s["at"] + F.when(c.between("0", "9"), 1).otherwise(0)).alias("at")),
        lambda s: s["out"])


def _card(digits: Column, key: str) -> Column:
    """Permute all but the first and the last digit, then set the check digit."""
    inner = digits.substr(F.lit(2), F.length(digits) - 2)
    body = F.concat(digits.substr(1, 1), permute_text(inner, key, "card"))
    return F.concat(body, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _cards(found: Column, key: str) -> Column:
    """Replace the cards in a run of numbers; null if there are none.

    A card is made of whole groups and has a right check digit.  Usual layouts
    come first, then the whole run, then shorter runs of groups of three digits
    or more: shorter groups are rather dates, security codes or counts.
    """
    sizes = F.transform(F.split(found, "[ -]"), lambda g: F.length(g))
    edges = F.aggregate(sizes, F.array(F.lit(0)), lambda e, n: F.concat(e, F.array(F.element_at(e, -1) + n)))
    run = F.struct(F.regexp_replace(found, "[ -]", "").alias("digits"), sizes.alias("sizes"), edges.alias("edges"))

    def window(r: Column, first: Column, end: Column) -> Column:
        groups = F.slice(r["sizes"], first + 1, end - first)
        rank = (F.when(F.array_join(groups.cast("array<string>"), ",").rlike(CARD_LAYOUT), 0)
                .when((first == 0) & (end == F.size(r["sizes"])), 1)
                .when(F.forall(groups, lambda n: n >= 3), 2))
        length = F.get(r["edges"], end) - F.get(r["edges"], first)
        return F.struct(rank.alias("rank"), (-length).alias("order"),
                        (F.get(r["edges"], first) + 1).alias("at"), length.alias("length"))

    def windows(r: Column) -> Column:
        count = F.size(r["sizes"])
        every = F.flatten(F.transform(F.sequence(F.lit(0), count - 1), lambda first: F.transform(
            F.sequence(first + 1, F.least(first + 19, count)), lambda end: window(r, first, end))))
        return F.sort_array(F.filter(every, lambda w: w["rank"].isNotNull() & w["length"].between(13, 19) & (
            F.pmod(_luhn_sum(r["digits"].substr(w["at"], w["length"])), F.lit(10)) == 0)))

    def replaced(s: Column, w: Column) -> Column:
        part = lambda text: text.substr(w["at"], w["length"])
        free = ~part(s["taken"]).contains("1")
        return F.struct(
            F.when(free, F.overlay(s["digits"], _card(part(s["digits"]), key), w["at"])).otherwise(s["digits"])
            .alias("digits"),
            F.when(free, F.overlay(s["taken"], F.repeat(F.lit("1"), w["length"]), w["at"])).otherwise(s["taken"])
            .alias("taken"))

    def digits(r: Column) -> Column:
        start = F.struct(r["digits"].alias("digits"), F.repeat(F.lit("0"), F.length(r["digits"])).alias("taken"))
        return _let(windows(r), lambda w: F.when(F.size(w) > 0, F.aggregate(w, start, replaced, lambda s: s["digits"])))

    return _let(_let(run, digits), lambda d: F.when(d.isNotNull(), _refill(found, d)))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    moved = permute_number(number, (65536, 65536), key, "ip")
    dotted = F.array_join(F.transform(
        F.array(*[F.lit(x).cast("long") for x in (24, 16, 8, 0)]),
        lambda by: F.pmod(F.floor(moved / F.pow(F.lit(2), by)), F.lit(256)).cast("long").cast("string")), ".")
    return F.when(F.forall(parts, lambda p: p < 256), dotted)


def _date(found: Column, key: str) -> Column:
    date = F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date")
    day = F.datediff(date, F.lit(CALENDAR_START).cast("date")).cast("long")
    days = CALENDAR_SIDES[0] * CALENDAR_SIDES[1]
    moved = F.date_add(F.lit(CALENDAR_START).cast("date"),
                       permute_number(day, CALENDAR_SIDES, key, "date").cast("int"))
    return F.when(day.between(0, days - 1), F.date_format(moved, "yyyy-MM-dd"))


def _email(found: Column, key: str) -> Column:
    """Permute the name before the sign and the domain without its last part."""
    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    top = F.substring_index(domain, ".", -1)
    host = domain.substr(F.lit(1), F.length(domain) - F.length(top) - 1)
    return F.concat(permute_text(name, key, "name"), F.lit("@"),
                    permute_text(host, key, "host"), F.lit("."), top)


def pseudonym(found: Column, key: str, assigned: Column) -> Column:
    """The pseudonym of one candidate; the candidate itself if it isn't valid.

    Where ``assigned`` holds, the candidate is a secret whatever it looks like.
    """
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    date, address, numbers = r"\d{4}-\d{2}-\d{2}", r"\d{1,3}(?:\.\d{1,3}){3}", r"\d++(?:[ -]\d++)*+"
    # These are made of digits too, but have no check digit.
    other = whole("|".join([SOCIAL, PHONE, LONG_HEX]))
    valid = (F.when(whole(r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), _email(found, key))
             .when(whole(date), _date(found, key))
             .when(whole(address), _address(found, key))
             .when(whole(numbers) & ~other, _cards(found, key))
             .when(found.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_text(
                 found.substr(F.lit(5), F.length(found)), key, "access"))))
    secret = assigned | other | ~whole(f"{date}|{address}|{numbers}")
    return F.coalesce(valid, F.when(secret, permute_text(found, key, "text")), found)


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced.

    All columns and rows stay, in their order; a null text stays null and a
    text without personal data stays as it is.
    """
    text = F.col(column)
    name = lambda m: F.regexp_extract(m, f"^{ASSIGNMENT}", 0)
    # The name and the sign of an assignment stay.
    parts = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda m: F.struct(
        name(m).alias("name"), m.substr(F.length(name(m)) + 1, F.length(m)).alias("value")))
    found = F.transform(parts, lambda p: F.concat(p["name"], pseudonym(p["value"], key, p["name"] != "")))
    between = F.split(text, CANDIDATE, -1)
    replaced = F.array_join(F.zip_with(
        between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(column, F.when(text.rlike(CANDIDATE), replaced).otherwise(text))
