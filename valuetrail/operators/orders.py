"""Order operators: the amount filter, quarantine, exchange-rate lookup,
conversion to US dollars and the cleaned fact table.

The rate lookup is an equi-join on (normalised currency, order day as text)
against the rates reduced to one row per key, so the order count never
changes.  The reduced rates are broadcast after a count proves them small:
orders then never shuffle for conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuetrail.functions import (
    BASE_CURRENCY,
    exact_sum,
    exact_sum_or_zero,
    leading_day,
    normalize_currency,
    round_to_cents,
)
from valuetrail.operators.sizing import broadcast_if_small
from valuetrail.sources.schemas import ORDER_COLUMNS


def _amount() -> Column:
    return F.col("total_amount")


def is_valid_amount(amount: Column | None = None) -> Column:
    """Above zero.  NaN compares above every number in Spark, so it is
    excluded explicitly; NULL fails the comparison."""
    amount = _amount() if amount is None else amount
    return (amount > 0) & ~F.isnan(amount)


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Orders whose amount is above zero; nothing else is checked.

    ``total_amount > 0`` reaches the Parquet reader as a pushed filter.
    """
    return orders.where(is_valid_amount())


def rejection_reason(amount: Column | None = None) -> Column:
    """Why the fact table drops an order, NULL when it keeps it."""
    amount = _amount() if amount is None else amount
    return (
        F.when(amount.isNull(), "missing")
        .when(F.isnan(amount), "not_a_number")
        .when(amount == 0, "zero")
        .when(amount < 0, "negative")
    )


def quarantine_rejected_orders(orders: DataFrame) -> DataFrame:
    """The orders :func:`filter_valid_orders` drops, with the reason."""
    return orders.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def rate_lookup(rates: DataFrame) -> DataFrame:
    """Rates reduced to one row per (currency, date) key.

    Keys with a NULL part can never match and are dropped.  When a key holds
    several quotes the smallest non-NULL rate is used (NULL only if every
    quote of the key is NULL); the quote side is not normalised.
    """
    return (
        rates.where(F.col("currency").isNotNull() & F.col("date").isNotNull())
        .groupBy("currency", "date")
        .agg(F.min("rate_to_usd").alias("_rate"))
        .select(
            F.col("currency").alias("_rate_currency"),
            F.col("date").alias("_rate_date"),
            "_rate",
            F.lit(True).alias("_rate_found"),
        )
    )


def attach_rates(orders: DataFrame, rates: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Add ``_currency_norm``, ``_rate`` and ``_rate_found`` to every order.

    ``lookup`` lets a caller reuse an already reduced (and possibly broadcast)
    lookup table, as the streaming jobs do.
    """
    if lookup is None:
        lookup = broadcast_if_small(rate_lookup(rates))
    o = orders.withColumn("_currency_norm", normalize_currency("currency"))
    joined = o.join(
        lookup,
        (F.col("_currency_norm") == F.col("_rate_currency")) & (F.col("order_date") == F.col("_rate_date")),
        "left",
    )
    return joined.drop("_rate_currency", "_rate_date").withColumn(
        "_rate_found", F.coalesce(F.col("_rate_found"), F.lit(False))
    )


def fx_case(base: str = BASE_CURRENCY) -> Column:
    """How an order's dollar amount is obtained (needs :func:`attach_rates`)."""
    return (
        F.when(F.col("currency").isNull(), "null_currency")
        .when(F.col("_currency_norm") == base, "usd")
        .when(~F.col("_rate_found"), "no_rate")
        .when(F.col("_rate").isNull(), "null_rate")
        .otherwise("converted")
    )


def usd_amount(base: str = BASE_CURRENCY) -> Column:
    """The conversion rule (needs :func:`attach_rates`).

    The amount passes through unrounded for a NULL, empty or base currency
    and for a missing quote; a matched NULL rate gives NULL; otherwise amount
    times rate, rounded to cents.  NaN (from a NaN rate) is stored as NULL.
    """
    converted = round_to_cents(_amount() * F.col("_rate"))
    value = F.when(
        (F.col("_currency_norm") == base) | ~F.col("_rate_found"), _amount()
    ).otherwise(converted)
    return F.nanvl(value, F.lit(None).cast("double"))


def fx_rate_lookup(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Every order, unchanged, plus rate_found and the matched rate."""
    return attach_rates(orders, rates).select(
        *orders.columns,
        F.col("_rate_found").alias("rate_found"),
        F.col("_rate").alias("rate_to_usd"),
    )


def convert_to_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Every order with a readable amount (any sign) and its dollar amount."""
    readable = orders.where(_amount().isNotNull() & ~F.isnan(_amount()))
    return attach_rates(readable, rates).select(
        "order_id", "currency", "order_date", "total_amount", usd_amount().alias("usd_amount")
    )


def clean_orders(
    orders: DataFrame,
    rates: DataFrame,
    lookup: DataFrame | None = None,
    keep_fx_case: bool = False,
) -> DataFrame:
    """The order fact table: valid orders, input columns unchanged, plus usd_amount.

    With ``keep_fx_case`` the conversion case is kept as ``fx_case`` for
    breakdowns that would otherwise have to redo the lookup.
    """
    extras = [c for c in orders.columns if c not in ORDER_COLUMNS]
    priced = attach_rates(filter_valid_orders(orders), rates, lookup)
    cols = [*ORDER_COLUMNS, usd_amount().alias("usd_amount"), *extras]
    if keep_fx_case:
        cols.append(fx_case().alias("fx_case"))
    return priced.select(*cols)


def currency_normalization(orders: DataFrame) -> DataFrame:
    """order_id, raw currency and the code used for the rate lookup."""
    return orders.select("order_id", "currency", normalize_currency("currency").alias("currency_norm"))


def cents_rounding(orders: DataFrame) -> DataFrame:
    """order_id, amount and the amount rounded to cents, for readable amounts."""
    return orders.where(_amount().isNotNull() & ~F.isnan(_amount())).select(
        "order_id", "total_amount", round_to_cents(_amount()).alias("amount_cents")
    )


def _asof_rates(keys: DataFrame, rates: DataFrame) -> DataFrame:
    """For each (currency, day) key, the latest non-NULL quote on or before it.

    Keys and quote days are merged into one table per currency and ordered
    by day; the last quote seen is carried forward.  The table holds distinct
    days only, so each currency's partition is bounded by the calendar, not by
    the number of orders.  Among several quotes of one day the smallest rate
    is used, as in the same-day lookup.
    """
    quotes = (
        rates.where(F.col("currency").isNotNull() & F.col("rate_to_usd").isNotNull() & ~F.isnan("rate_to_usd"))
        .select("currency", leading_day("date").alias("_day"), "rate_to_usd")
        .where(F.col("_day").isNotNull())
        .groupBy("currency", "_day")
        .agg(F.min("rate_to_usd").alias("_quote"))
    )
    merged = quotes.select("currency", "_day", "_quote", F.lit(0).alias("_is_key")).unionByName(
        keys.select("currency", "_day", F.lit(None).cast("double").alias("_quote"), F.lit(1).alias("_is_key"))
    )
    w = Window.partitionBy("currency").orderBy("_day", "_is_key").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.withColumn("_asof_rate", F.last("_quote", ignorenulls=True).over(w))
    return carried.where(F.col("_is_key") == 1).select("currency", "_day", "_asof_rate").distinct()


def no_rate_exposure(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue passed through unconverted because no quote exists that day.

    One row per normalised currency with such orders: orders, passed_through_usd
    (their amounts, which the fact table counts as dollars), asof_usd_value
    (the same orders converted at the latest earlier quote, rounded to cents)
    and unestimated_orders (no earlier quote, or no valid order day).
    """
    missed = (
        attach_rates(filter_valid_orders(orders), rates)
        .where(fx_case() == "no_rate")
        .select(
            F.col("_currency_norm").alias("currency"),
            leading_day("order_date").alias("_day"),
            "total_amount",
        )
    )
    keys = missed.where(F.col("_day").isNotNull()).select("currency", "_day").distinct()
    asof = broadcast_if_small(_asof_rates(keys, rates))
    priced = missed.join(asof, ["currency", "_day"], "left")
    return priced.groupBy(F.col("currency").alias("currency_norm")).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_amount").alias("passed_through_usd"),
        exact_sum_or_zero(round_to_cents(F.col("total_amount") * F.col("_asof_rate"))).alias("asof_usd_value"),
        F.count_if(F.col("_asof_rate").isNull()).alias("unestimated_orders"),
    )
