"""Text column expressions: blank tests, whitespace stripping, contact and
currency standardization.  All are Spark built-ins, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, in code-point order: tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators U+001C-U+001F, space, next line U+0085, no-break space U+00A0,
# ogham space U+1680, the spaces U+2000-U+200A, line separator U+2028,
# paragraph separator U+2029, narrow no-break space U+202F, medium
# mathematical space U+205F and ideographic space U+3000.  Contact details and
# currency codes are stripped of exactly these at both ends.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DEFAULT_EMAIL = "unknown@domain.com"
BASE_CURRENCY = "USD"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """NULL, or empty once leading and trailing spaces (U+0020 only) go.

    This is SQL ``TRIM`` semantics, used by the audit checks on raw values:
    a tab or a no-break space is *not* removed, so such a value is not blank.
    """
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (see UNICODE_WHITESPACE)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def standardize_phone(c: Column | str) -> Column:
    """Keep the Unicode decimal digits (category Nd, any script) in order.

    Leading zeros and extension digits stay, digits of other scripts are not
    converted, and the result is NULL when no digit remains.
    """
    return F.nullif(F.regexp_replace(_col(c), r"\P{Nd}", ""), F.lit(""))


def standardize_email(c: Column | str, default: str = DEFAULT_EMAIL) -> Column:
    """Strip Unicode whitespace at both ends; NULL or empty becomes ``default``.

    Case and inner characters are kept and nothing is validated.
    """
    return F.coalesce(F.nullif(strip_whitespace(c), F.lit("")), F.lit(default))


def normalize_currency(c: Column | str, base: str = BASE_CURRENCY) -> Column:
    """Strip Unicode whitespace and upper-case; NULL or empty means ``base``."""
    return F.coalesce(F.nullif(F.upper(strip_whitespace(c)), F.lit("")), F.lit(base))


def has_non_ascii_digit_char(c: Column | str) -> Column:
    """True when the text holds any character outside ASCII ``0``-``9``."""
    return _col(c).rlike("[^0-9]")
