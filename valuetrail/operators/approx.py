"""Sketch-based estimates: distinct customers, value quantiles, heavy customers.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) both merge partial sketches, so each executor
summarises its share and only small sketches cross the network, however
skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuetrail.functions import leading_day, month_text, normalize_currency
from valuetrail.operators.orders import filter_valid_orders

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact order rows and estimated distinct non-NULL customers per order month."""
    return (
        orders.withColumn("order_month", month_text(leading_day("order_date")))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.approx_count_distinct("customer_id", rsd).alias("est_customers"),
        )
    )


def approx_quantiles(
    df: DataFrame, column: str, quantiles: tuple[float, ...], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per quantile: ``quantile`` and an estimated ``value`` of ``column``."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).cast("double").alias("quantile"), F.col("value").cast("double")
    )


def approx_clv_quantiles(report: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of lifetime value."""
    return approx_quantiles(report, "lifetime_value_usd", quantiles)


def approx_amount_quantiles_by_currency(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count, estimated median and 99th-percentile amount per currency."""
    valid = filter_valid_orders(orders).withColumn("currency_norm", normalize_currency("currency"))
    est = valid.groupBy("currency_norm").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_amount", F.array(F.lit(0.5), F.lit(0.99)), accuracy).alias("_q"),
    )
    return est.select(
        "currency_norm", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def approx_heavy_customers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids placing at least ``share`` of all order rows, with their counts.

    Counting every id is a single partially aggregated pass (each executor
    sends at most one row per id), which is both cheaper and more accurate
    than a frequency sketch followed by a second verification pass; the counts
    returned are exact.  The total enters as a scalar subquery.
    """
    total = orders.agg(F.count(F.lit(1))).scalar()
    counts = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("est_orders"))
    )
    return counts.where(F.col("est_orders") >= F.lit(share) * total)
