"""Column expressions shared by every operator."""

from valuetrail.functions.dates import (
    day_text,
    is_unreadable_instant,
    leading_day,
    month_text,
    parse_instant,
    parse_instant_strict,
)
from valuetrail.functions.money import (
    combine_sums,
    exact_sum,
    exact_sum_or_zero,
    fixed_sum,
    overflow_sum,
    round_to_cents,
)
from valuetrail.functions.text import (
    BASE_CURRENCY,
    DEFAULT_EMAIL,
    UNICODE_WHITESPACE,
    blank,
    normalize_currency,
    standardize_email,
    standardize_phone,
    strip_whitespace,
)

__all__ = [
    "BASE_CURRENCY",
    "DEFAULT_EMAIL",
    "UNICODE_WHITESPACE",
    "combine_sums",
    "blank",
    "day_text",
    "exact_sum",
    "exact_sum_or_zero",
    "fixed_sum",
    "is_unreadable_instant",
    "leading_day",
    "month_text",
    "normalize_currency",
    "overflow_sum",
    "parse_instant",
    "parse_instant_strict",
    "round_to_cents",
    "standardize_email",
    "standardize_phone",
    "strip_whitespace",
]
