"""Column expressions that type the text cells of a permit export.

Every function takes and returns a ``Column`` and stays inside Spark's
built-in expressions, so whole-stage code generation covers them and
Catalyst prunes the ones a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitwise.schema import NA_TOKENS

# Whitespace as a Unicode-aware pattern would see it, including the
# information-separator controls that str.isspace() also treats as space.
WS = r"[\s\x1c-\x1f]"
UWS = "(?U)" + WS

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c) -> Column:
    """Null for cells equal to a missing-value token of the export."""
    c = col_or_name(c)
    return F.when(~c.isin(NA_TOKENS), c)


def strip_ends(c) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col_or_name(c), f"^{UWS}+|{UWS}+$", "")


def is_blank(c) -> Column:
    """True for null, empty or whitespace-only text."""
    c = col_or_name(c)
    return c.isNull() | (strip_ends(c) == "")


def plain_number(c) -> Column:
    """Cast text to double only when it is a plain decimal number; else null.

    ``try_cast`` alone would accept ``nan``, ``inf`` or ``1d``, so a pattern
    guards it first.
    """
    c = col_or_name(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_currency(c) -> Column:
    """Currency text to a number: drop every ``$``, comma and whitespace, then parse.

    ``$1,234.50`` -> 1234.5, ``$ 1 200`` -> 1200, ``-$5`` -> -5, ``(5)`` -> null.
    """
    stripped = F.regexp_replace(na_to_null(c), r"(?U)[\$,\s\x1c-\x1f]", "")
    return plain_number(stripped)


def parse_numeric(c) -> Column:
    """Plain number text to double; commas are not removed, so ``1,200`` is null."""
    return plain_number(na_to_null(c))


MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_mdy_date(c) -> Column:
    """Month/day/year text (one or two digit month and day) to a date; else null.

    One pattern guards the text, whose year is then moved to the front to make it ISO text.
    An impossible date such as 02/30/2020 comes back null instead of raising.
    """
    c = col_or_name(c)
    year_first = F.concat(F.substring(c, -4, 4), F.lit("/"), c.substr(F.lit(1), F.length(c) - 5))
    return F.when(c.rlike(MDY_PATTERN), F.replace(year_first, F.lit("/"), F.lit("-")).try_cast("date"))


def parse_yn_flag(c) -> Column:
    """True only for exactly ``Y`` or ``y``; anything else, null included, is false."""
    return F.coalesce(col_or_name(c).isin("Y", "y"), F.lit(False))


def coerce_money_text(c) -> Column:
    """Application money: drop ``$`` and commas, strip the ends, parse.

    Unlike :func:`parse_currency`, inner spaces stay, so ``7 908`` is null.
    """
    cleaned = strip_ends(F.regexp_replace(col_or_name(c), r"[\$,]", ""))
    return plain_number(cleaned)


REGION_PATTERN = r"(?U)/\s*([^/]+?)\s*\d{5}"


def extract_region(address, location=None) -> Column:
    """Locality between a ``/`` and a five-digit postcode, else ``Unknown``."""
    src = na_to_null(address)
    if location is not None:
        src = F.coalesce(src, na_to_null(location))
    found = F.regexp_extract(src, REGION_PATTERN, 1)
    return F.coalesce(F.when(src.rlike(REGION_PATTERN), found), F.lit("Unknown"))
