"""Correcting the fact table when exchange rates arrive after the orders were priced.

The fact table is kept in parts by order month.  A late quote can only concern
orders of its own day, so the months without late quotes are neither read nor
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuetrail.functions import BASE_CURRENCY, exact_sum, exact_sum_or_zero
from valuetrail.operators.orders import attach_rates, rate_lookup, usd_amount
from valuetrail.operators.sizing import broadcast_if_small
from valuetrail.sources.releases import PART, ReleasedTables
from valuetrail.sources.schemas import FACT_COLUMNS
from valuetrail.sources.sinks import nan_to_null

FCT_TABLE = "fct_orders"


def order_month(date: str) -> Column:
    """``yyyyMM`` of a date text as a number, and 0 for text that has none."""
    return F.coalesce(F.replace(F.substring(date, 1, 7), F.lit("-"), F.lit("")).try_cast("int"), F.lit(0))


def store_fact_table(tables: ReleasedTables, fct: DataFrame) -> None:
    """Make ``fct`` the stored fact table, in parts by order month."""
    tables.publish({FCT_TABLE: nan_to_null(fct).withColumn(PART, order_month("order_date"))})


def correct_late_rates(tables: ReleasedTables, rates: DataFrame, late: DataFrame) -> DataFrame:
    """Price stored orders again that quotes of ``late`` match; ``rates`` holds all quotes, late ones too.

    Returns per normalised currency and order date text of these orders their
    number, their dollars before and their dollars now.  A second call changes
    no order.  Orders in US dollars and orders without a late quote stay as
    they are.
    """
    keys = rate_lookup(late).select("_rate_currency", "_rate_date", F.lit(True).alias("_late"))
    lookup = rate_lookup(rates).join(keys, ["_rate_currency", "_rate_date"], "left")
    # One row per month of quotes.
    months = [r[PART] for r in late.select(order_month("date").alias(PART)).distinct().collect()]
    before = tables.read(FCT_TABLE, months)
    matched = F.coalesce("_late", F.lit(False)) & (F.col("_currency_norm") != BASE_CURRENCY)
    priced = attach_rates(before, rates, broadcast_if_small(lookup)).withColumn("_matched", matched).withColumn(
        "_new_usd", F.when(F.col("_matched"), usd_amount()).otherwise(F.col("usd_amount"))
    )
    corrected = priced.withColumn("usd_amount", F.col("_new_usd")).select(*before.columns)
    tables.publish({FCT_TABLE: corrected}, parts={FCT_TABLE: months})
    # The earlier files stay, so the comparison still reads the old amounts.
    return (
        priced.where("_matched")
        .groupBy(F.col("_currency_norm").alias("currency_norm"), "order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_sum("usd_amount").alias("old_usd"),
            exact_sum_or_zero("_new_usd").alias("new_usd"),
        )
    )


def fact_table(tables: ReleasedTables) -> DataFrame:
    """The stored fact table's public columns."""
    return tables.read(FCT_TABLE).select(*FACT_COLUMNS)
