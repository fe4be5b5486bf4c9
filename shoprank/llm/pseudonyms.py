"""Format-preserving pseudonyms for personal data in texts.

Card numbers, bank accounts (IBAN), phone numbers, identity numbers, IPv4 and IPv6
addresses, dates, e-mail addresses and secrets are found by patterns and validated
(check digits, octets, real calendar dates). National phone numbers are found if
they are written in groups, like 555-123-4567 or 030 12345678; without any
separator they look like other numbers and stay. Each value is then replaced by another one of the same
format: a card number stays a valid card number, a date stays a date. The
replacement is a keyed permutation, so equal values get equal pseudonyms in
all documents, different values get different ones, and who has the key can
undo it.

The permutation is a Feistel network. A value is a list of digits, each with its
own base: 10 for a digit, 26 for a letter, 256 for an octet, 65536 for a group of IPv6. In each round,
every other place is shifted by a keyed hash of the places between, which
themselves change in the next round.

Everything is built-in Spark functions over single rows: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprank.llm.text import boxed, unboxed

ROUNDS = 8

# Dates from 1900 to 2099 are 73,049 days, which is 17 * 4297.
FIRST_DAY = "1900-01-01"
DAY_BASES = (17, 4297)

# Length of an IBAN by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{length - 4}}}"
                 for length, countries in IBAN_COUNTRIES.items())

_GROUP = "[0-9A-Fa-f]{1,4}"
_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
# With groups left out, only what has a digit or is in the private range: names in code also contain "::".
_IPV6 = f"(?:{_GROUP}:){{7}}{_GROUP}|(?=[A-Fa-f:]*[0-9]|[Ff][CcDd]{_GROUP}:){_GROUPS}::{_GROUPS}"

_NEXT = r"(?:[ ./-]|[ ./-]?\(|\)[ ./-]?)?[0-9]"  # one more digit of a phone number
_PHONE = "|".join([
    # +1 and ten digits; + or 00 and another country, where a single digit at the end is another number
    r"(?<![0-9+])\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    rf"(?<![0-9+])\+[1-9](?:{_NEXT}){{6,14}}(?<=[0-9]{{2}})",
    rf"(?<![0-9+]|[0-9][.,/-])00[ .-]?[1-9](?:{_NEXT}){{9,14}}(?<=[0-9]{{2}})",
    # 555-123-4567, with or without 1 before
    r"(?<![0-9]|[0-9][.-])(?:1[ .-]?(?=\()|1[ .-])?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    # an area code with 0 and a number in one to four groups, nine digits or more
    rf"(?<![0-9]|[0-9][.,/-])(?=\(?0(?:{_NEXT}){{8}})(?:\(0[1-9][0-9]{{0,4}}\)[ ./-]?|0[1-9][0-9]{{0,4}}[ ./-])"
    r"(?:[0-9]{5,8}|[0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{2,3}(?:[ .-][0-9]{2}){2,3})",
])

# Country calling codes; none is the beginning of another.
_CALLING_CODE = "(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
# What stands before the national number: the country, if it is given, and zeros.
_BEFORE_NATIONAL = (rf"(?:(?:\+|00(?=(?:[^0-9]*[0-9]){{10}})[ .-]?){_CALLING_CODE}|1(?=(?:[^0-9]*[0-9]){{10}}$))?"
                    "[^1-9]*")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# What each kind of value looks like. Where several fit, the first counts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?i:\b(?:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?(?=[a-z_+/-]*[0-9])[a-z0-9_+/-]{8,}+)",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Za-z]{{2}}[0-9]{{2}})(?i:{_IBAN})(?![A-Za-z0-9])",
    "ipv6": rf"(?<![0-9A-Za-z:.])(?=[0-9A-Fa-f]{{0,4}}:)(?:{_IPV6})(?![0-9A-Za-z:]|\.[0-9])",
    "ip": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./](?:19|20)[0-9]{2})(?![0-9]|[./-][0-9])",
    "identity": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "phone": rf"(?:{_PHONE})(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
}
ANY = "|".join(PATTERNS.values())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def permute(digits: Column, bases: Column, key: Column | str, kind: str) -> Column:
    """The Feistel network: `digits` (array of numbers, each below its entry in `bases`)
    under the permutation that `key` and `kind` choose."""
    def keyed_round(now: Column, number: Column) -> Column:
        fixed = F.array_join(F.filter(now, lambda _, i: i % 2 != number % 2).cast("array<string>"), ",")

        def shifted(rest: Column) -> Column:
            def place(digit: Column, i: Column) -> Column:
                seed = F.concat_ws("|", F.lit(key), F.lit(kind), F.size(now), number, i, rest)
                noise = F.conv(F.substring(F.sha2(seed, 256), 1, 12), 16, 10).cast("long")
                return F.when(i % 2 == number % 2, ((digit + noise) % F.get(bases, i)).cast("int")).otherwise(digit)
            return F.transform(now, place)
        return _let(fixed, shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits.cast("array<int>"), keyed_round)


def _permute_characters(value: Column, key: Column, kind: str, least: int = 0) -> Column:
    """Letters become letters of the same case and digits become digits; other
    characters stay. The pseudonym does not depend on case or on separators.
    With `least` 1, the first character is a digit from 1 to 9 and becomes another such."""
    plain = F.regexp_replace(F.lower(value), "[^a-z0-9]", "")
    codes = F.transform(F.split(plain, ""), lambda c: F.ascii(c))
    first = lambda i: F.when(i == 0, least).otherwise(0) if least else F.lit(0)
    bases = F.transform(codes, lambda c, i: F.when(c >= 97, 26).otherwise(10 - first(i)))
    digits = F.transform(codes, lambda c, i: F.when(c >= 97, c - 97).otherwise(c - 48 - first(i)))

    def rendered(new: Column) -> Column:
        def character(c: Column, i: Column) -> Column:
            code = F.get(new, F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^A-Za-z0-9]", "")) - 1)
            return (F.when(c.rlike("[a-z]"), F.char(code + 97)).when(c.rlike("[A-Z]"), F.char(code + 65))
                    .when(c.rlike("[0-9]"), code.cast("string")).otherwise(c))
        return F.array_join(F.transform(F.split(value, ""), character), "")
    moved = permute(digits, bases, key, kind)
    if least:
        moved = F.transform(moved, lambda digit, i: digit + first(i))
    return F.when(plain == "", value).otherwise(_let(moved, rendered))


def _between(value: Column, head: str, tail: str, key: Column, kind: str) -> Column:
    """As above, but what `head` and `tail` match at the ends stays."""
    first, last = F.regexp_extract(value, f"^(?:{head})", 0), F.regexp_extract(value, f"(?:{tail})$", 0)
    middle = F.substr(value, F.length(first) + 1, F.length(value) - F.length(first) - F.length(last))
    return F.concat(first, _permute_characters(middle, key, kind), last)


def _phone(value: Column, key: Column) -> Column:
    """Keeps the country and leading zeros. The national number alone is replaced, so all spellings of
    one number agree, with or without the country."""
    before = F.regexp_extract(value, f"^{_BEFORE_NATIONAL}", 0)
    national = F.substr(value, F.length(before) + 1)
    return F.concat(before, _permute_characters(national, key, "phone", least=1))


def _card(value: Column, key: Column) -> Column:
    """Keeps the first digit, which names the industry, and renews the check digit."""
    payload = _between(F.substr(value, F.lit(1), F.length(value) - 1), "[0-9]", "", key, "card")

    def checked(start: Column) -> Column:
        digits = F.regexp_replace(start, "[^0-9]", "")
        return F.concat(start, F.filter(F.array(*[F.lit(str(d)) for d in range(10)]),
                                        lambda d: F.call_function("luhn_check", F.concat(digits, d)))[0])
    return F.when(F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")),
                  _let(payload, checked)).otherwise(value)


def _account(value: Column, key: Column) -> Column:
    """Keeps the country of an IBAN and renews the check digits."""
    country, rest = F.substring(value, 1, 2), F.substr(value, F.lit(5))

    def check_digits(account: Column) -> Column:
        plain = F.concat(F.regexp_replace(F.upper(account), "[^A-Z0-9]", ""), F.upper(country), F.lit("00"))
        codes = F.transform(F.split(plain, ""), lambda c: F.ascii(c))
        left = F.aggregate(codes, F.lit(0), lambda now, c: (
            F.when(c >= 65, now * 100 + c - 55).otherwise(now * 10 + c - 48) % 97).cast("int"))
        return F.lpad((98 - left).cast("string"), 2, "0")
    return F.when(F.substring(value, 3, 2) == check_digits(rest), _let(
        _permute_characters(rest, key, "iban"), lambda new: F.concat(country, check_digits(new), new))).otherwise(value)


def _long_address(value: Column, key: Column) -> Column:
    """An IPv6 address as all of its eight groups, so that its spellings agree."""
    ends = F.transform(F.split(value, "::"), lambda end: F.filter(F.split(end, ":"), lambda group: group != ""))
    left, right = F.get(ends, F.lit(0)), F.coalesce(F.get(ends, F.lit(1)), F.array().cast("array<string>"))
    missing = 8 - F.size(left) - F.size(right)
    groups = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), right)
    moved = permute(F.transform(groups, lambda group: F.conv(group, 16, 10).cast("int")),
                    F.array(*[F.lit(1 << 16)] * 8), key, "ipv6")
    shown = F.array_join(F.transform(moved, lambda group: F.lower(F.conv(group.cast("string"), 10, 16))), ":")
    return F.when((missing > 0) | (missing == 0) & ~value.contains("::"), shown).otherwise(value)


def _address(value: Column, key: Column) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permute(octets, F.array(*[F.lit(256)] * 4), key, "ip").cast("array<string>"), ".")


def _date(value: Column, key: Column) -> Column:
    """Year first, or day first; with two numbers that only fit month first, month first."""
    new = value
    for pattern, shape in (("MM/dd/yyyy", r"^[0-9]{2}/"), ("dd/MM/yyyy", r"^[0-9]{2}/"),
                           ("dd.MM.yyyy", r"^[0-9]{2}\."), ("yyyy-MM-dd", r"^[0-9]{4}-")):
        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(pattern))), F.lit(FIRST_DAY).cast("date"))
        digits = F.array(day % DAY_BASES[0], F.floor(day / DAY_BASES[0]).cast("int"))
        moved = permute(digits, F.array(*map(F.lit, DAY_BASES)), key, "date")
        shown = _let(moved, lambda d: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), d[0] + DAY_BASES[0] * d[1]), pattern))
        new = F.when(value.rlike(shape) & day.isNotNull(), shown).otherwise(new)
    return new


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; a value that fails its validation stays."""
    by_kind = {
        "email": _between(value, "", r"\.[A-Za-z0-9-]+", key, "email"),
        "secret": _between(value, r"\w[\w-]*\s*[=:]\s*[\"']?", "", key, "secret"),
        "iban": _account(value, key),
        "ipv6": _long_address(value, key),
        "ip": _address(value, key),
        "date": _date(value, key),
        "identity": _between(value, "", "", key, "identity"),
        "phone": _phone(value, key),
        "card": _card(value, key),
    }
    new = None
    for kind, replaced in by_kind.items():
        fits = value.rlike(rf"^(?:{PATTERNS[kind]})$")
        new = F.when(fits, replaced) if new is None else new.when(fits, replaced)
    return new.otherwise(value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with personal data in `text` replaced by pseudonyms under `key`.

    Everything else in the text stays, and only addresses may change in length. Null stays null, and
    texts without such data stay as they are.

    Who has the key can undo the pseudonyms. It is read from a table of one row, so that it does not
    stand in query plans, which Spark prints and logs.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    whole = F.col("text")
    pieces = F.split(whole, ANY)
    values = F.transform(F.regexp_extract_all(whole, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, F.col("key")))
    rebuilt = F.array_join(F.zip_with(pieces, values, lambda piece, value: F.concat(piece, F.coalesce(value, F.lit("")))), "")
    replaced = F.when(whole.rlike("[0-9@]|::") & whole.rlike(ANY), rebuilt).otherwise(whole)
    return unboxed(boxed(docs, text).withColumn("key", secret).withColumn("text", replaced), docs, text=text)
