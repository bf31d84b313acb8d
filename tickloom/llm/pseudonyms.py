"""Pseudonymise PII with keyed, format-preserving replacements, using only built-in functions and no shuffle.

Each value is validated, parsed as a mixed-radix number, permuted by a Feistel network and rendered in its original
format, so card numbers and dates stay valid. Equal values get equal pseudonyms across documents and formats, distinct
values never collide, and anyone with the secret can restore the originals.
"""

import string
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import bind
from tickloom.llm.feistel import permute

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")

# There are exactly 17 * 4297 days in the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# Date formats, keyed by separator.
_DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = r"(?![A-Za-z0-9]|[.-]\d)"


class PiiFormat(NamedTuple):
    """A PII type's regex, with functions to parse a value into numerals, write new numerals back and validate it."""

    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull


def _numeral(digit: Column, radix: Column | int) -> Column:
    return F.struct(digit.cast("int").alias("digit"), F.lit(radix).alias("radix"))


def _case_when(cases: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))


def _characterwise_format(
    pattern: str, parts_pattern: str, alphabets: tuple[str, ...]
) -> PiiFormat:
    """Build a format that substitutes each character within its own alphabet.

    Only the second of the three groups in ``parts_pattern`` changes. Characters outside ``alphabets`` are preserved.
    """
    char_class = f"[{''.join(alphabets)}]"

    def read(value: Column) -> Column:
        def to_numeral(char: Column) -> Column:
            positions = [
                (F.position(char, F.lit(alphabet)), len(alphabet))
                for alphabet in alphabets
            ]
            return _case_when(
                [(pos > 0, _numeral(pos - 1, radix)) for pos, radix in positions]
            )

        return F.transform(
            F.regexp_extract_all(
                F.regexp_extract(value, parts_pattern, 2), F.lit(char_class), 0
            ),
            to_numeral,
        )

    def write(value: Column, numerals: Column) -> Column:
        def replace_char(char: Column, numeral: Column) -> Column:
            alphabet_cols = map(F.lit, alphabets)
            return _case_when(
                [
                    (col.contains(char), F.substring(col, numeral["digit"] + 1, 1))
                    for col in alphabet_cols
                ]
            )

        prefix, body, suffix = (
            F.regexp_extract(value, parts_pattern, group) for group in (1, 2, 3)
        )
        new_chars = F.zip_with(
            F.regexp_extract_all(body, F.lit(char_class), 0), numerals, replace_char
        )
        return F.concat(
            prefix, _interleave(F.split(body, char_class), new_chars), suffix
        )

    return PiiFormat(pattern, read, write)


def _interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(char: Column, pos: Column) -> Column:
        digit = char.cast("int")
        return F.when((pos % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    weighted = F.transform(
        F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), 0)), weight_digit
    )
    return F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit) % 10


def _card_format() -> PiiFormat:
    """Build the format for Luhn-valid card numbers. It keeps the first two digits and recomputes the check digit."""
    grouped = "|".join(
        rf"\d{{4}}{sep}(?:\d{{4}}{sep}\d{{4}}{sep}\d{{4}}|\d{{6}}{sep}\d{{4,5}})"
        for sep in " -"
    )
    # Avoid matching a preceding year as the first group of a card number.
    pattern = rf"{_NUMBER_START}(?:\d{{13,19}}|(?!19|20)(?:{grouped})){_NUMBER_END}"
    base_format = _characterwise_format(pattern, "(..)(.*)(.)", _ALPHABETS[:1])

    def append_check_digit(body: Column) -> Column:
        return F.concat(
            body,
            F.pmod(-_luhn_remainder(F.concat(body, F.lit("0"))), F.lit(10)).cast(
                "string"
            ),
        )

    def write(value: Column, numerals: Column) -> Column:
        return bind(
            F.left(base_format.write(value, numerals), F.length(value) - 1),
            append_check_digit,
        )

    return base_format._replace(
        write=write, is_valid=lambda value: _luhn_remainder(value) == 0
    )


def _phone_format() -> PiiFormat:
    """Build the format for North American phone numbers with separators and international ones with a leading plus.

    The first digit of the country code is preserved.
    """
    national = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
    pattern = rf"{_NUMBER_START}(?:(?:\+?1[ .-]|\+1)?{national}|\+[1-9](?:[ -]?\d){{7,14}}){_NUMBER_END}"
    return _characterwise_format(pattern, r"(\+\d|1[ .-]|)(.*)()", _ALPHABETS[:1])


def _ssn_format() -> PiiFormat:
    """Build the format for valid US SSNs: no part is zero, and the area is neither 666 nor above 899."""

    def read(value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[part].cast("int") for part in range(3)
        )
        return F.array(
            _numeral(area - 1 - (area > 666).cast("int"), 898),
            _numeral(group - 1, 99),
            _numeral(serial - 1, 9999),
        )

    def write(_: Column, numerals: Column) -> Column:
        area, group, serial = (numerals[part]["digit"] + 1 for part in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )

    return PiiFormat(
        rf"{_NUMBER_START}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{_NUMBER_END}",
        read,
        write,
    )


def _ipv4_format() -> PiiFormat:
    """Build the format for IPv4 addresses, preserving the number of digits in each octet."""

    def get_by_width(octet: Column, choices: list[int]) -> Column:
        return F.element_at(F.lit(choices), F.length(octet))

    minimums, radices = [0, 10, 100], [10, 90, 156]

    def read(value: Column) -> Column:
        octets = F.split(value, r"\.")
        return F.transform(
            octets,
            lambda octet: _numeral(
                octet.cast("int") - get_by_width(octet, minimums),
                get_by_width(octet, radices),
            ),
        )

    def write(value: Column, numerals: Column) -> Column:
        octets = F.zip_with(
            F.split(value, r"\."),
            numerals,
            lambda old, new: new["digit"] + get_by_width(old, minimums),
        )
        return F.array_join(octets.cast("array<string>"), ".")

    return PiiFormat(
        rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?![A-Za-z0-9]|\.\d)",
        read,
        write,
    )


def _date_format() -> PiiFormat:
    """Build the format for valid dates from 1900 to 2099, in any of ``_DATE_FORMATS``."""

    def dispatch_on_format(value: Column, convert: Callable[[str], Column]) -> Column:
        return _case_when(
            [(value.contains(sep), convert(fmt)) for sep, fmt in _DATE_FORMATS.items()]
        )

    def parse_date(value: Column) -> Column:
        def to_iso_string(fmt: str) -> Column:
            parts = (
                F.substring(value, fmt.index(part) + 1, len(part))
                for part in ("yyyy", "MM", "dd")
            )
            return F.concat_ws("-", *parts)

        return dispatch_on_format(value, to_iso_string).try_cast("date")

    def read(value: Column) -> Column:
        low_radix, high_radix = _DAY_RADICES
        return bind(
            F.datediff(parse_date(value), F.lit(_FIRST_DAY)),
            lambda days: F.array(
                _numeral(days % low_radix, low_radix),
                _numeral(F.floor(days / low_radix), high_radix),
            ),
        )

    def write(value: Column, numerals: Column) -> Column:
        new_date = F.date_add(
            F.lit(_FIRST_DAY),
            numerals[0]["digit"] + numerals[1]["digit"] * _DAY_RADICES[0],
        )
        return dispatch_on_format(value, lambda fmt: F.date_format(new_date, fmt))

    year = r"(?:19|20)\d\d"
    pattern = rf"{year}-\d\d-\d\d(?:(?=T\d)|{_NUMBER_END})|\d\d(?:/\d\d/|\.\d\d\.){year}{_NUMBER_END}"
    return PiiFormat(
        f"{_NUMBER_START}(?:{pattern})",
        read,
        write,
        lambda value: parse_date(value).isNotNull(),
    )


# If two formats match at the same position, the first one listed takes precedence.
# Emails keep their top-level domain, and keys keep their prefix.
PII_FORMATS = {
    "email": _characterwise_format(
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        r"()(.*)(\..*)",
        _ALPHABETS,
    ),
    "card": _card_format(),
    "social_security": _ssn_format(),
    "ip_address": _ipv4_format(),
    "date": _date_format(),
    "phone": _phone_format(),
    "access_key": _characterwise_format(
        "AKIA[A-Z0-9]{16}(?![A-Za-z0-9])", "(AKIA)(.*)()", _ALPHABETS
    ),
    "password": _characterwise_format(
        "(?i:password|passwd)=[A-Za-z0-9][!-~]*+", "(.*?=)(.*)()", _ALPHABETS
    ),
    "token": _characterwise_format(
        """(?i:token|secret|key) ?[=:] ?["']?[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])""",
        "(.*[=:])(.*)()",
        _HEX_ALPHABETS,
    ),
}


def pseudonymise(
    docs: DataFrame,
    secret: str,
    kinds: Collection[str] = tuple(PII_FORMATS),
    *,
    restore: bool = False,
) -> DataFrame:
    """Replace PII of the given ``kinds`` in ``text``, and add ``n_replaced`` and ``replaced`` (``kind, value``).

    ``replaced`` lists the output values, never the input values. With ``restore``, pseudonyms are mapped back to the
    originals. Text length is preserved, and matches that fail validation are unchanged. Null text stays null with no
    replacements. Rows are processed independently, and other columns pass through unless they clash with an added one.

    The query plan contains a key derived from ``secret``, so plans and event logs are as sensitive as the secret.
    """
    if not secret or not kinds or set(kinds) - set(PII_FORMATS):
        raise ValueError(
            f"A secret and some of these kinds are needed: {', '.join(PII_FORMATS)}"
        )
    formats = {kind: fmt for kind, fmt in PII_FORMATS.items() if kind in kinds}
    pattern = f"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats.values())})"

    def replace_match(value: Column) -> Column:
        def convert(kind: Column) -> Column:
            numerals = _case_when(
                [(kind == name, fmt.read(value)) for name, fmt in formats.items()]
            )
            new_value = bind(
                permute(numerals, kind, secret, restore),
                lambda permuted: _case_when(
                    [
                        (kind == name, fmt.write(value, permuted))
                        for name, fmt in formats.items()
                    ]
                ),
            )
            return F.struct(
                kind.alias("kind"),
                F.when(kind.isNull(), value).otherwise(new_value).alias("value"),
            )

        kind_cases = [
            (value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), name))
            for name, fmt in formats.items()
        ]
        return bind(_case_when(kind_cases), convert)

    def build_result(matches: Column) -> Column:
        replaced = F.filter(matches, lambda match: match["kind"].isNotNull())
        rewritten = _interleave(F.split("text", pattern), matches["value"])
        text = F.when(F.size(replaced) > 0, rewritten).otherwise(F.col("text"))
        return F.struct(
            text.alias("text"),
            F.size(replaced).alias("n_replaced"),
            replaced.alias("replaced"),
        )

    candidates = F.coalesce(F.regexp_extract_all("text", F.lit(pattern), 0), F.array())
    results = F.transform(F.array(F.transform(candidates, replace_match)), build_result)
    output_cols = ("text", "n_replaced", "replaced")
    result_df = docs.select(F.struct("*").alias("row"), F.inline(results))
    return result_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in output_cols
        ),
        *output_cols,
    )
