"""Replace personal numbers and dates by keyed pseudonyms of the same format.

A Feistel network permutes all values of a format: a card number becomes
another valid card number, a date another date.  Equal values get equal
pseudonyms in every document, so records stay linked, and different values
never get the same one.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "0123456789abcdefghijklmnopqrstuvwxyz"

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)"
ADDRESS = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)"
ISO_DATE = r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})(?!(?!T\d)[\w/-])"
DAY_FIRST = r"(?<![\w./-])\d{1,2}([./-])\d{1,2}\1\d{4}(?![\w/-])"
CARD = r"(?<!\w)(?:\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{5})(?!\w)"
# Names of the months: English, its short forms in two spellings, German, French, Spanish, Italian, Portuguese, Dutch.
MONTHS = [x.split() for x in (
    "january february march april may june july august september october november december",
    "jan feb mar apr may jun jul aug sep oct nov dec",
    "jan feb mar apr may june july aug sept oct nov dec",
    "januar februar märz april mai juni juli august september oktober november dezember",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    "gennaio febbraio marzo aprile maggio giugno luglio agosto settembre ottobre novembre dicembre",
    "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro",
    "januari februari maart april mei juni juli augustus september oktober november december")]
GERMAN = "januar"
MONTH = f"(?iu:{'|'.join(sorted({m for names in MONTHS for m in names}, key=lambda m: (-len(m), m)))})"
NAMED_DATE = (rf"(?<![\p{{L}}\w])(?:\d{{1,2}}(?:st|nd|rd|th|er|\.)?(?: of | de |[ -]){MONTH}\.?,?(?: de | of |[ -])\d{{4}}"
              rf"|{MONTH}\.? \d{{1,2}}(?:st|nd|rd|th)?,? \d{{4}})(?!\w)")
# Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "(?<!\\w)(?:" + "|".join(
    rf"(?:{x.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, x in IBAN_LENGTHS.items()) + ")(?!\\w)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
# National numbers: ten digits in three groups, or with a leading zero.
NATIONAL = (r"(?<![\w.,/+-])(?!\d{3}-\d\d-\d{4}(?!\d))(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|(?:\(0[1-9]\d{0,3}\)|00?[1-9]\d{0,3})[ ./-]?\d{2,10}(?:[ .-]\d{2,8}){0,4})(?![\w/]|[.,-]\d)")
PATTERN = "|".join((EMAIL, PHONE, ADDRESS, ISO_DATE, DAY_FIRST, CARD, NAMED_DATE, IBAN, SOCIAL, NATIONAL))
# Dates of 100,000 days, five digits, from this day on (until 2123) are permuted among themselves.
FIRST_DAY = "1850-01-01"


def _shifted(part: Column, other: Column, alphabet: str, key: Column) -> Column:
    """``part`` with each character of ``alphabet`` moved along it by a keyed hash of ``other``."""
    digest = F.sha2(F.concat_ws("|", key, other), 512)

    def move(i: Column) -> Column:
        c = F.substr(part, i, F.lit(1))
        at = F.instr(F.lit(alphabet), c)
        by = F.conv(F.substr(digest, 4 * F.pmod(i - 1, F.lit(32)) + 1, F.lit(4)), 16, 10).cast("int")
        return F.when(at > 0, F.substr(F.lit(alphabet), F.pmod(at - 1 + by, F.lit(len(alphabet))) + 1, F.lit(1))).otherwise(c)

    return F.when(F.length(part) == 0, part).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(part), F.lit(1))), move), ""))


def permuted(value: Column, alphabet: str, key: str, kind: str) -> Column:
    """A keyed permutation of all strings that have ``alphabet`` characters at the same places as ``value``.

    Each round shifts the left half by a hash of the right one, then the right
    half by a hash of the new left one.
    """
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b"))

    def turn(state: Column, k: Column) -> Column:
        own = F.concat_ws("|", F.lit(key), F.lit(kind), F.length(value), k)
        # a one-element transform names the new left half, which is used twice
        return F.transform(F.array(_shifted(state["a"], state["b"], alphabet, F.concat(own, F.lit("a")))), lambda a: F.struct(
            a.alias("a"), _shifted(state["b"], a, alphabet, F.concat(own, F.lit("b"))).alias("b")))[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, one after the other, by ``digits``."""
    def place(i: Column) -> Column:
        c = F.substr(text, i, F.lit(1))
        return F.when(c.between("0", "9"), F.substr(digits, F.length(_digits(F.substr(text, F.lit(1), i))), F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), place), "")


def _valid(digits: Column) -> Column:
    """Whether the last digit is the right check digit of a card number."""
    return F.call_function("luhn_check", digits)


def _card(found: Column, key: str) -> Column:
    """A card number with a right check digit becomes another; others may be phone numbers, or stay."""
    def other(digits: Column) -> Column:
        body = permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), DIGITS, key, "card")
        return _named(body, lambda b: F.filter(F.transform(
            F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), _valid)[0])

    return _named(_digits(found), lambda d: F.when(_valid(d), _refilled(found, other(d))).when(
        found.rlike(f"^(?:{NATIONAL})$"), _phone(found, key)).otherwise(found))


def _iban(found: Column, key: str) -> Column:
    """An account number with right check digits becomes another of its country; its letters stay."""
    def rest(code: Column) -> Column:  # by 97, with the first four characters last and letters as 10 to 35
        turned = F.split(F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4))), "")
        return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), lambda n, c: F.when(
            c.between("0", "9"), n * 10 + F.ascii(c) - 48).otherwise(n * 100 + F.ascii(c) - 55) % 97)

    def other(code: Column) -> Column:
        country = F.substr(code, F.lit(1), F.lit(2))
        return _named(permuted(F.substr(code, F.lit(5)), DIGITS, key, "iban"), lambda b: F.concat(
            F.lpad((98 - rest(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0"), _digits(b)))

    return _named(F.replace(found, F.lit(" "), F.lit("")), lambda c: F.when(rest(c) == 1, _refilled(found, other(c))).otherwise(found))


def _social(found: Column, key: str) -> Column:
    """A US social security number becomes another valid one."""
    def turn(digits: Column, k: Column) -> Column:  # permuted until valid: once in nine times again
        valid = digits.rlike(r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}$")
        return F.when((k > 1) & valid, digits).otherwise(permuted(digits, DIGITS, key, "social"))

    return _refilled(found, F.aggregate(F.sequence(F.lit(1), F.lit(40)), _digits(found), turn))


def _phone(found: Column, key: str) -> Column:
    """The last nine digits are permuted: of international numbers of 8 to 15 digits, of national ones from 9."""
    def other(digits: Column) -> Column:
        keep = F.greatest(F.length(digits) - 9, F.lit(1))
        return F.concat(F.substr(digits, F.lit(1), keep), permuted(F.substr(digits, keep + 1), DIGITS, key, "phone"))

    return _named(_digits(found), lambda d: F.when(
        F.length(d).between(F.when(found.startswith("+"), 8).otherwise(9), 15), _refilled(found, other(d))).otherwise(found))


def _address(found: Column, key: str) -> Column:
    """An IPv4 address becomes another."""
    code = F.array_join(F.transform(F.split(found, r"\."), lambda x: F.lpad(F.lower(F.hex(x.cast("int"))), 2, "0")), "")
    return _named(permuted(code, HEX, key, "address"), lambda h: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substr(h, 2 * i + 1, F.lit(2)), 16, 10)), "."))


def _date(found: Column, key: str) -> Column:
    """A calendar date becomes another in the same notation; impossible dates stay.

    A slashed date is read day first, or month first where that is impossible.
    Pseudonyms follow the same rule, so that no two dates get the same one.
    """
    first_day = F.lit(FIRST_DAY).cast("date")
    iso, word = found.rlike(r"^\d{4}[-/]"), F.regexp_extract(found, r"(\p{L}{3,})", 1)
    parts = F.split(found, "[-./]")
    swapped = ~iso & found.contains("/") & (parts[1].cast("int") > 12)
    known = F.filter(F.array(*(F.array(*map(F.lit, x)) for x in MONTHS)), lambda x: F.array_contains(x, F.lower(word)))
    # German alone puts a point after the day, which tells "5. Mai" from the French "5 mai"
    point = found.rlike(r"^\d{1,2}\.")
    names = F.coalesce(F.get(F.filter(known, lambda x: (x[0] == GERMAN) == point), F.lit(0)), F.get(known, F.lit(0)))
    read = (F.when(word != "", F.concat_ws("-", F.regexp_extract(found, r"(\d{4})", 1), F.array_position(names, F.lower(word)).cast("string"),
                                          F.regexp_extract(found, r"(?<!\d)(\d{1,2})(?!\d)", 1)))
            .when(iso, F.translate(found, "/", "-")).when(swapped, F.concat_ws("-", parts[2], parts[0], parts[1]))
            .otherwise(F.concat_ws("-", parts[2], parts[1], parts[0])))

    def written(new: Column) -> Column:
        year, month, day = (F.date_format(new, x) for x in ("yyyy", "MM", "dd"))
        mark = F.substr(F.regexp_replace(found, r"\d", ""), F.lit(1), F.lit(1))
        name = F.element_at(names, F.month(new))
        name = F.when(word == F.upper(word), F.upper(name)).when(word == F.lower(word), name).otherwise(F.initcap(name))
        n = F.dayofmonth(new)
        ending = (F.when(found.rlike(r"\der "), F.when(n == 1, "er").otherwise("")).when(~found.rlike(r"\d(?:st|nd|rd|th)"), "")
                  .when(n.isin(1, 21, 31), "st").when(n.isin(2, 22), "nd").when(n.isin(3, 23), "rd").otherwise("th"))
        in_words = F.regexp_replace(F.regexp_replace(F.regexp_replace(
            found, F.lit(r"\p{L}{3,}"), name), F.lit(r"(?<!\d)\d{1,2}(?:st|nd|rd|th|er)?(?!\d)"), F.concat(n.cast("string"), ending)),
            F.lit(r"\d{4}"), year)
        return (F.when(word != "", in_words).when(iso, F.concat(year, mark, month, mark, day))
                .when(swapped & (n > 12), F.concat_ws("/", month, day, year)).otherwise(F.concat(day, mark, month, mark, year)))

    def moved(number: Column) -> Column:
        code = permuted(F.lpad(number.cast("string"), 5, "0"), DIGITS, key, "date")
        return F.when(number.between(0, 99_999), _named(F.date_add(first_day, code.cast("int")), written)).otherwise(found)

    return _named(F.datediff(read.try_cast("date"), first_day), moved)


def _email(found: Column, key: str) -> Column:
    """The letters and digits before the @ are permuted; the domain stays."""
    name = F.lower(F.substring_index(found, "@", 1))
    return F.concat(permuted(name, LETTERS, key, "email"), F.lit("@"), F.substring_index(found, "@", -1))


KINDS = ((rf"^(?:{EMAIL})$", _email), (r"^\+", _phone), (rf"^(?:{ADDRESS})$", _address),
         (rf"^(?:{ISO_DATE}|{DAY_FIRST}|{NAMED_DATE})$", _date), (r"^[A-Z]{2}\d\d", _iban), (rf"^(?:{SOCIAL})$", _social),
         (r"^[\d(]", _card))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of PATTERN, or the match itself if it is not valid."""
    return reduce(lambda rest, kind: F.when(found.rlike(kind[0]), kind[1](found, key)).otherwise(rest), reversed(KINDS), found)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """(row, n_replaced): ``docs`` as a struct with pseudonyms in ``text``, and how many each text has.

    Replaced are card and account numbers (IBAN) with right check digits, US
    social security numbers, phone numbers, IPv4 addresses, calendar dates and
    the names in e-mail addresses.

    - Whoever holds ``key`` can undo the permutation; another key gives other pseudonyms.
      Spark shows it in query plans: keep plans, and event logs with them, as secret as the key.
    - Dates with two digits for the year, IPv6 addresses and account numbers in small letters stay.
    - Numbers that fail their check (a wrong check digit, 31 February) stay as they are.
    - A null text stays null, with 0 replaced; texts without such values are unchanged.
    - Other columns, repeated rows and null ids pass through.
    """
    text = F.col("row.text")
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))).otherwise(F.array())
    packed = docs.select(F.struct("*").alias("row")).withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    packed = packed.withColumn("new", F.transform("found", lambda x: pseudonym(x, key)))
    between = F.split(text, PATTERN, -1)
    joined = F.array_join(F.concat(F.flatten(F.transform(
        "new", lambda x, i: F.array(F.element_at(F.col("between"), i + 1), x))), F.array(F.element_at("between", -1))), "")
    changed = packed.withColumn("between", F.when(F.size("found") > 0, between))
    return changed.select(
        F.col("row").withField("text", F.when(F.size("found") > 0, joined).otherwise(text)).alias("row"),
        F.size(F.filter(F.arrays_zip("found", "new"), lambda x: x["found"] != x["new"])).cast("bigint").alias("n_replaced"))
