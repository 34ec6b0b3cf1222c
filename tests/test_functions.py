"""Column expressions against their definitions, including Python's own
``str.strip``, ``re``-style digit filtering and ``round``."""

from __future__ import annotations

import math
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from valuetrail.functions import (
    blank,
    is_unreadable_instant,
    leading_day,
    normalize_currency,
    parse_instant,
    parse_instant_strict,
    round_to_cents,
    standardize_email,
    standardize_phone,
    strip_whitespace,
)
from valuetrail.functions.text import UNICODE_WHITESPACE

from helpers import plan_text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_whitespace_set_is_pythons():
    every = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
    assert UNICODE_WHITESPACE == every


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("+1 (555) 123-4567", "15551234567"),
        ("15551234567", "15551234567"),
        (None, None),
        ("n/a", None),
        ("", None),
        ("  ", None),
        ("020 555 x12", "02055512"),
        ("٠١٢-٣", "٠١٢٣"),  # Arabic-Indic digits are kept as they are
        ("１２３", "１２３"),  # full-width digits are kept as they are
    ],
)
def test_standardize_phone(spark, raw, expected):
    got = one_col(spark, [raw]).select(standardize_phone("x")).first()[0]
    assert got == expected


# Basic Multilingual Plane only: the decimal digits added by the newest
# Unicode versions (which the JVM may not know yet) all lie beyond it.
BMP_TEXT = st.text(alphabet=st.characters(max_codepoint=0xFFFF, blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(BMP_TEXT, min_size=1, max_size=20))
def test_strip_and_phone_match_python(spark, values):
    rows = one_col(spark, values).select(
        "x", strip_whitespace("x").alias("s"), standardize_phone("x").alias("p")
    ).collect()
    for r in rows:
        assert r["s"] == r["x"].strip()
        digits = "".join(c for c in r["x"] if unicodedata.category(c) == "Nd")
        assert r["p"] == (digits or None)


@pytest.mark.parametrize(
    "raw, expected",
    [
        (None, "unknown@domain.com"),
        ("", "unknown@domain.com"),
        ("\t", "unknown@domain.com"),
        ("  x at y 　", "x at y"),
        (" Bo@Example.com ", "Bo@Example.com"),
    ],
)
def test_standardize_email(spark, raw, expected):
    assert one_col(spark, [raw]).select(standardize_email("x")).first()[0] == expected


@pytest.mark.parametrize(
    "raw, expected",
    [(None, "USD"), ("", "USD"), (" ", "USD"), (" gbp ", "GBP"), ("EUR ", "EUR"), ("Jpy", "JPY")],
)
def test_normalize_currency(spark, raw, expected):
    assert one_col(spark, [raw]).select(normalize_currency("x")).first()[0] == expected


def test_blank_removes_spaces_only(spark):
    rows = one_col(spark, [None, "", "  ", "\t", " ", "a"]).select(blank("x")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False]


@pytest.mark.parametrize(
    "value, expected",
    [(2.675, 2.67), (0.125, 0.12), (0.375, 0.38), (-2.675, -2.67), (5.35 * 0.5, 2.67), (1e20, 1e20)],
)
def test_round_to_cents_known(spark, value, expected):
    assert one_col(spark, [value], "double").select(round_to_cents("x")).first()[0] == expected


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
            st.integers(min_value=-10**6, max_value=10**6).map(lambda i: i / 1000),
            st.integers(min_value=0, max_value=10**6).map(lambda i: i / 1000 * 1.1),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_round_to_cents_equals_python_round(spark, values):
    rows = one_col(spark, values, "double").select("x", round_to_cents("x").alias("r")).collect()
    for r in rows:
        assert r["r"] == round(r["x"], 2)


def test_round_to_cents_special_values(spark):
    rows = one_col(spark, [math.inf, -math.inf, math.nan, None], "double").select(round_to_cents("x")).collect()
    got = [r[0] for r in rows]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2]) and got[3] is None


def test_parse_instant(spark):
    values = ["2023-01-15", " 2023-01-15 10:11:12 ", "", None, "2023-02-30", "2023-1-5",
              "2023-01-15T10:11:12", "2023-01-01 24:00:00", "not a date"]
    rows = one_col(spark, values).select(
        parse_instant("x").cast("string").alias("t"), is_unreadable_instant("x").alias("bad")
    ).collect()
    assert [r["t"] for r in rows] == ["2023-01-15 00:00:00", "2023-01-15 10:11:12", None, None,
                                      None, None, None, None, None]
    assert [r["bad"] for r in rows] == [False, False, False, False, True, True, True, True, True]


def test_parse_instant_strict_fails_on_unreadable(spark):
    with pytest.raises(Exception, match="unreadable signup_date"):
        one_col(spark, ["2023-01-01", "2023-13-01"]).select(parse_instant_strict("x")).collect()


def test_leading_day(spark):
    values = ["2023-05-01", " 2023-05-01", "2023-05-01 10:00:00", "2023-02-30", "", None, "2023/05/01"]
    rows = one_col(spark, values).select(leading_day("x").cast("string")).collect()
    assert [r[0] for r in rows] == ["2023-05-01", "2023-05-01", "2023-05-01", None, None, None, None]


def test_functions_stay_builtin(spark):
    df = one_col(spark, ["x"]).select(
        standardize_phone("x"), standardize_email("x"), normalize_currency("x"), parse_instant("x"),
        round_to_cents(F.lit(1.0)),
    )
    plan = plan_text(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
