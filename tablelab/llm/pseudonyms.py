"""Replace personal data in texts by format-preserving pseudonyms.

A keyed Feistel network permutes each value within its own format: a card number becomes
another number with a right check digit, a date another date, an address another address of
the same length. Equal values get equal pseudonyms everywhere, so records stay linked across
documents, and nobody without the key can undo it. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 6

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
HEX = DIGITS + "abcdef"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# What counts as personal data or a secret. Possessive runs and look-behinds keep the search
# linear in long texts.
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = r"(?<![0-9+])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
# Without a country code: ten digits as 3-3-4, five pairs from 0 on, or an area code that begins with 0.
TEN_DIGITS = r"(?<![0-9+-])(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ -]?[0-9])"
LOCAL_PHONE = TEN_DIGITS + r"|(?<![0-9+.-])(?:0[1-9](?:[ .-][0-9]{2}){4}|\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4})(?![ -]?[0-9])"
ADDRESS = rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])"
_MONTH = r"(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
_YEAR = "(?:19|20)[0-9]{2}"
DATE = (
    rf"(?<![0-9-])(?:{_YEAR}([-/.])[01][0-9]\1[0-3][0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2{_YEAR}|[0-3]?[0-9] {_MONTH} {_YEAR})(?![0-9-])"
    rf"|(?<![A-Za-z]){_MONTH} [0-3]?[0-9], {_YEAR}(?![0-9-])"
)
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
# A run of numbers that may hold a card number; it ends where a date or phone number begins.
CARD = rf"(?<![0-9])[0-9](?:[ -]?(?!{_YEAR}-[01][0-9]-[0-3][0-9](?![0-9-])|(?:{TEN_DIGITS}))[0-9]){{12,60}}(?![0-9])"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
PASSWORD = r"""(?i:password|passwd|secret|api_?key|token)[=:][^\s"']++"""
HEX_TOKEN = r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])"
ANY = "|".join([EMAIL, PASSWORD, ACCESS_KEY, HEX_TOKEN, PHONE, ADDRESS, DATE, SOCIAL, LOCAL_PHONE, CARD])

# Dates from 1900-01-01 to 2099-12-31: 73,049 days, which is 17 times 4,297.
FIRST_DAY, DAY_RADIX = "1900-01-01", (17, 4297)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digest(key: str, step: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other.cast("string")), 256)


def permute_text(value: Column, key: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> Column:
    """Permute a string among those of the same length in which every character stays in its
    alphabet. Characters of no alphabet stay. One half is shifted by a digest of the other, in
    turn."""

    def shifted(half: Column, digest: Column) -> Column:
        def one(char: Column, i: Column) -> Column:
            step = F.conv(F.substring(digest, i % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            out = char
            for letters in alphabets:
                at = F.instr(F.lit(letters), char)
                out = F.when((at > 0) & (char != ""), F.substring(F.lit(letters), (at - 1 + step) % len(letters) + 1, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = (F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda acc, r: F.struct(acc["b"].alias("a"), shifted(acc["a"], _digest(key, r, acc["b"])).alias("b")),
        lambda acc: F.concat(acc["a"], acc["b"]),
    )


def permute_number(value: Column, key: str, radix: tuple[int, int]) -> Column:
    """Permute the whole numbers below the product of ``radix``."""
    high, low = radix

    def turn(acc: Column, r: Column) -> Column:
        def moved(half: str, other: str, size: int) -> Column:
            return (acc[half] + F.conv(F.substring(_digest(key, r, acc[other]), 1, 12), 16, 10).cast("long")) % size

        odd = r % 2 == 1
        return F.struct(F.when(odd, moved("a", "b", high)).otherwise(acc["a"]).alias("a"), F.when(odd, acc["b"]).otherwise(moved("b", "a", low)).alias("b"))

    value = value.cast("long")
    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda acc: acc["a"] * low + acc["b"])


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; a valid number has 0."""
    size = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, size - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, (DIGITS,))

    def regrouped(whole: Column) -> Column:
        def placed(char: Column, i: Column) -> Column:
            before = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))
            return F.when(char.rlike("[0-9]"), F.substring(whole, before, F.lit(1))).otherwise(char)

        return F.when(digits == value, whole).otherwise(F.array_join(F.transform(F.split(value, ""), placed), ""))

    return _once(_once(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0")))) % 10).cast("string"))), regrouped)


def _cards(value: Column, key: str) -> Column:
    """Replace a valid card number, or else those among the neighbouring numbers of a run."""

    def valid(text: Column) -> Column:
        return _once(F.regexp_replace(text, "[^0-9]", ""), lambda digits: F.when(F.length(digits).between(13, 19), luhn_sum(digits) == 0).otherwise(False))

    def inside(groups: Column) -> Column:
        def joined(i: Column, n: Column) -> Column:
            return F.regexp_replace(F.array_join(F.slice(groups, i, n), ""), "[ -]$", "")

        def usual(i: Column) -> Column:
            return _once(joined(i, F.lit(4)), lambda text: text.rlike("^[0-9]{4}(?:[ -][0-9]{4}){3}$") & valid(text))

        def step(acc: Column, i: Column) -> Column:
            # Up to five groups make a card number. Four groups of four digits are the most usual and
            # go before other numbers whose check digit is right by chance.
            sizes = F.filter(F.array(*[F.lit(n) for n in (4, 3, 5, 2, 1)]), lambda n: (i + n - 1 <= F.size(groups)) & valid(joined(i, n)) & (usual(i) | ~F.exists(F.sequence(i, i + n - 1), usual)))

            def taken(n: Column) -> Column:
                card = F.concat(_once(joined(i, n), lambda text: _card(text, key)), F.regexp_extract(F.element_at(groups, i + n - 1), "[ -]?$", 0))
                text = F.when(n.isNotNull(), card).otherwise(F.element_at(groups, i))
                return F.struct(F.concat(acc["text"], text).alias("text"), (i + F.coalesce(n, F.lit(1))).alias("next"))

            return F.when(i < acc["next"], acc).otherwise(_once(F.get(sizes, F.lit(0)), taken))

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step, lambda acc: acc["text"])

    return F.when(valid(value), _card(value, key)).otherwise(_once(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), inside))


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o.cast("long"))
    moved = permute_number(number, key, (65536, 65536))
    return F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: (F.floor(moved / F.pow(F.lit(2), s)).cast("long") % 256).cast("string")), ".")


def _date(value: Column, key: str) -> Column:
    """Another date, written the same way. Where both are possible, the day comes before the month."""
    mark = F.regexp_extract(value, "[-/.]", 0)
    day, month = "(?:0[1-9]|[12][0-9]|3[01])", "(?:0[1-9]|1[0-2])"
    name = F.when(value.rlike("[A-Za-z]{4}"), "MMMM").otherwise("MMM")
    form = (
        F.when(value.rlike("^[0-9]{4}"), F.concat(F.lit("yyyy"), mark, F.lit("MM"), mark, F.lit("dd")))
        .when(value.rlike("^[A-Za-z]"), F.concat(name, F.lit(" d, yyyy")))
        .when(value.rlike("[A-Za-z]"), F.concat(F.lit("d "), name, F.lit(" yyyy")))
        .when(value.rlike(f"^{day}[-/.]{month}[-/.]"), F.concat(F.lit("dd"), mark, F.lit("MM"), mark, F.lit("yyyy")))
        .when(value.rlike(f"^{month}[-/.]{day}[-/.]"), F.concat(F.lit("MM"), mark, F.lit("dd"), mark, F.lit("yyyy")))
        .when(value.rlike("^[0-9]+[-/.](?:0?[1-9]|1[0-2])[-/.]"), F.concat(F.lit("d"), mark, F.lit("M"), mark, F.lit("yyyy")))
        .otherwise(F.concat(F.lit("M"), mark, F.lit("d"), mark, F.lit("yyyy")))
    )

    def moved(form: Column) -> Column:
        found = F.try_to_timestamp(value, form).cast("date")
        days = permute_number(F.datediff(found, F.lit(FIRST_DAY).cast("date")), key, DAY_RADIX)
        return F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), days.cast("int")), form)

    return F.coalesce(_once(form, moved), value)


def _tail(value: Column, key: str, kept: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> Column:
    """Keep the part that ``kept`` matches at the start and permute the rest."""
    head = F.regexp_extract(value, f"^{kept}", 0)
    return F.concat(head, permute_text(F.substring(value, F.length(head) + 1, F.length(value)), key, alphabets))


def _email(value: Column, key: str) -> Column:
    ending = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)
    return F.concat(permute_text(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), key), ending)


KINDS: list[tuple[str, Callable[[Column, str], Column]]] = [
    ("@", _email),
    ("[=:]", lambda v, k: _tail(v, k, "[^=:]*[=:]")),
    (f"^(?:{DATE})$", _date),
    (f"^(?:{LOCAL_PHONE})$", lambda v, k: permute_text(v, k, (DIGITS,))),
    ("^AKIA", lambda v, k: _tail(v, k, "AKIA", (DIGITS + UPPER,))),
    ("^[0-9a-f]*[a-f]|^[0-9]{32}", lambda v, k: permute_text(v, k, (HEX,))),
    (r"^\+", lambda v, k: _tail(v, k, r"\+[0-9]{1,3}", (DIGITS,))),
    (r"\.", _address),
    ("^[0-9]{3}-[0-9]{2}-[0-9]{4}$", lambda v, k: permute_text(v, k, (DIGITS,))),
]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a number that is no valid card number, and a date that
    does not exist, stay."""
    out = F.when(F.lit(False), value)
    for pattern, permute in KINDS:
        out = out.when(value.rlike(pattern), permute(value, key))
    return out.otherwise(_cards(value, key))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with e-mail and IP addresses, phone, social security and card numbers, dates,
    access keys, passwords and long hexadecimal tokens in ``text`` replaced by pseudonyms.

    All other columns and rows stay, and so does the length of every text except where an IP
    address or a date written without leading zeros or with a month's name changes its length. Null and empty texts stay as they are. The same ``key``
    gives the same pseudonyms in every run.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), 0)
    between = F.split("text", ANY, -1)
    pieces = F.zip_with(between, found, lambda gap, value: F.concat(gap, F.coalesce(pseudonym(value, key), F.lit(""))))
    return docs.withColumn("text", F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(F.col("text")))


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key, from ``tablelab.pseudonym.key``. Set a secret one: the default only
    keeps trial runs comparable."""
    return spark.conf.get("tablelab.pseudonym.key", "tablelab-trial-key")
