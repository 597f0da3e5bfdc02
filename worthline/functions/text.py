"""Number parsing and string normalisation for provider data."""

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal.
_DECIMAL_NUMBER = r"\A *[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"

# Latin letters that decompose into a base letter and combining accents.
_ACCENTED = [
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if unicodedata.normalize("NFD", letter) != letter
]


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; null if invalid or not finite."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_NUMBER) & (F.abs(number) <= sys.float_info.max), number
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def is_null_or_empty(text: Column) -> Column:
    """Check whether the string is null or empty."""
    return text.isNull() | (text == "")


def without_accents(text: Column) -> Column:
    """Strip accents from Latin letters, in both composed and decomposed Unicode forms."""
    base_letters = [unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED]
    return F.regexp_replace(
        F.translate(text, "".join(_ACCENTED), "".join(base_letters)),
        "[\u0300-\u036f]",
        "",
    )


def shift_decimal_point(digits: Column, scale: Column) -> Column:
    """Return `digits` / 10^`scale` as a plain decimal string, or null unless `digits` contains only digits.

    On-chain balances reach 78 digits and Spark's decimals hold 38, so the point is shifted with string operations.
    """
    padded = F.concat(F.repeat(F.lit("0"), scale + 1), digits)
    decimal_str = F.concat(
        F.left(padded, F.length(digits) + 1), F.lit("."), F.right(padded, scale)
    )
    left_trimmed = F.regexp_replace(decimal_str, r"\A0+(?=[0-9])", "")
    trimmed = F.rtrim(F.rtrim(left_trimmed, F.lit("0")), F.lit("."))
    return F.when(digits.rlike(r"\A[0-9]+\z"), trimmed)
