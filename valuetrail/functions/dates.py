"""Date and instant expressions over text columns.

Dates arrive as text.  Signup instants are ``yyyy-MM-dd`` (midnight) or
``yyyy-MM-dd HH:mm:ss`` after removing surrounding spaces; anything else that
is not NULL or empty is unreadable.  Casting alone is too lenient (it accepts
``2023-1-5`` or a ``T`` separator), so the layout is checked first and the cast
then rejects impossible calendar values such as ``2023-02-30`` or hour 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted signup layouts, as one pattern: a day, optionally a time.
INSTANT_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DAY_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ, NULL for NULL, empty or unreadable text."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INSTANT_LAYOUT), t.try_cast("timestamp_ntz"))


def is_empty_text(c: Column | str) -> Column:
    """NULL or empty after removing surrounding spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_unreadable_instant(c: Column | str) -> Column:
    """Non-empty text that is neither a valid day nor a valid date-time."""
    return ~is_empty_text(c) & parse_instant(c).isNull()


def parse_instant_strict(c: Column | str, what: str = "signup_date") -> Column:
    """Like :func:`parse_instant`, but unreadable text fails the query.

    The failure is an executor-side ``raise_error``, so it holds whether or not
    the session runs with ANSI mode.
    """
    c = _col(c)
    return F.when(
        is_unreadable_instant(c),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)),
    ).otherwise(parse_instant(c))


def day_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of an instant (time of day dropped), NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of an instant or date, NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def leading_day(c: Column | str) -> Column:
    """The DATE a text begins with, after removing surrounding spaces.

    Order dates are read this way: a time part is ignored, and text that does
    not begin with a valid calendar day gives NULL.
    """
    head = F.substring(F.trim(_col(c)), 1, 10)
    return F.when(head.rlike(DAY_LAYOUT), head.try_cast("date"))
