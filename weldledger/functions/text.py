"""Text cleaning expressions for register cells, user names and questions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: the Unicode white-space set,
# derived from the rule rather than listed, so it stays complete.
WHITESPACE: str = "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())

# Java regex character class matching one of those characters.
WHITESPACE_CLASS: str = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"

# Cleaned cell values that the sheet sentinels NaN / NaT turn into ''.
BLANKED_SENTINELS: tuple[str, ...] = ("NAN", "NAT")

# Cleaned values that mean "no report" for the report, XR and result tests.
ABSENT_TOKENS: tuple[str, ...] = ("", "NAN", "NONE", "N/A")

# A whole-cell decimal number: optional sign, digits with an optional
# fraction or a fraction alone, then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Weights are exact to six places and must stay below 10^12.
WEIGHT_TYPE = "decimal(18,6)"
WEIGHT_LIMIT = 10**12


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_text(c: Column) -> Column:
    """Trim, upper-case (full case mapping) and blank the NAN / NAT sentinels."""
    u = F.upper(strip_ws(c))
    return F.when(u.isin(*BLANKED_SENTINELS), F.lit("")).otherwise(u)


def is_present(cleaned: Column) -> Column:
    """True when a cleaned report-like cell holds a value; never null."""
    return F.coalesce(~cleaned.isin(*ABSENT_TOKENS), F.lit(False))


def normalize_user(c: Column) -> Column:
    """The identity of a person: name trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def collapse_ws(c: Column) -> Column:
    """Trim and replace every inner run of white space with one space."""
    return F.regexp_replace(strip_ws(c), WHITESPACE_CLASS + "+", " ")


def decimal_value(cleaned: Column) -> Column:
    """The decimal(18,6) value of a whole-cell decimal number, else null."""
    parsed = F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast(WEIGHT_TYPE))
    return F.when(F.abs(parsed) < F.lit(WEIGHT_LIMIT), parsed)


def weight_of(cleaned: Column) -> Column:
    """Diameter weight of a cleaned inch_dia cell; anything unreadable is 0."""
    return F.coalesce(decimal_value(cleaned), F.lit(0).cast(WEIGHT_TYPE))
