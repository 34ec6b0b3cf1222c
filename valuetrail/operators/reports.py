"""Customer-value reports over the dimension (``dim``) and fact (``fct``) tables.

Shape of every plan here: aggregate the fact table by customer first (partial
aggregation on each executor, then one shuffle of at most one row per
customer and partition), and only then join the much smaller per-customer
result to the dimension.  A customer holding a tenth of all orders costs one
partial row per map task instead of a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuetrail.functions import (
    combine_sums,
    exact_sum,
    exact_sum_or_zero,
    fixed_sum,
    leading_day,
    month_text,
    normalize_currency,
    overflow_sum,
)
from valuetrail.operators.ranking import ntile_of_position, with_global_position
from valuetrail.session import checkpoint_root

def _usd() -> Column:
    return F.col("usd_amount")


def cohort_of(day_col: str = "signup_date"):
    """``yyyy-MM`` of a ``yyyy-MM-dd`` day text, NULL when NULL or unreadable."""
    return month_text(leading_day(day_col))


def order_totals_by_customer(fct: DataFrame) -> DataFrame:
    """Per non-NULL customer_id: orders with an order_id and their dollar sum.

    NULL customer ids can never match a customer and are dropped before the
    shuffle.  The sum stays fixed point (``_usd``) until the report casts it.
    """
    return (
        fct.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("_orders"),
            fixed_sum(_usd()).alias("_usd"),
            overflow_sum(_usd()).alias("_usd_big"),
        )
    )


def customer_order_totals(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """One row per dimension row with its order count and lifetime value.

    Customers without orders, and a NULL customer id, get 0 and 0.
    """
    totals = order_totals_by_customer(fct)
    return dim.join(totals, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "signup_date",
        F.coalesce(F.col("_orders"), F.lit(0)).alias("total_orders_placed"),
        combine_sums("_usd", "_usd_big", zero_when_null=True).alias("lifetime_value_usd"),
    )


def sort_by_lifetime_value(totals: DataFrame) -> DataFrame:
    """Highest lifetime value first; customer_id settles ties.  No rank added."""
    return totals.orderBy(F.col("lifetime_value_usd").desc(), F.col("customer_id").asc_nulls_last())


def customer_values(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """The rows of the value report in no order, for further aggregation."""
    return customer_order_totals(dim, fct).select(
        "customer_id",
        "full_name",
        "total_orders_placed",
        "lifetime_value_usd",
        cohort_of("signup_date").alias("customer_cohort"),
    )


def clv_report(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Order count, lifetime value and signup cohort per customer, highest value first."""
    return sort_by_lifetime_value(customer_values(dim, fct))


def customer_orders(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Each customer paired with each of its orders; customers without orders once.

    Written as an inner join plus the customers with no order, instead of a
    left join: adaptive execution can split a skewed partition on either side
    of an inner join, but not on the inner side of a left join, and the hot
    customer sits on the order side.  The no-order customers come from an
    anti-join against the distinct ordering ids, a partially aggregated set.
    """
    order_cols = ["order_id", "order_date", "total_amount", "currency", "status", "usd_amount"]
    d = dim.select("customer_id", "full_name", "signup_date")
    paired = d.join(fct.select("customer_id", *order_cols), "customer_id", "inner")
    ordering_ids = fct.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    lonely = d.join(ordering_ids, "customer_id", "left_anti").select(
        *d.columns, *[F.lit(None).cast(fct.schema[c].dataType).alias(c) for c in order_cols]
    )
    return paired.unionByName(lonely)


def top_customers_by_clv(report: DataFrame, k: int = 100) -> DataFrame:
    """The k customers of highest lifetime value, ranked 1..k.

    A partial top-k runs on every executor and only k rows per task reach the
    final merge; ranking the k survivors needs no shuffle of the full report.
    """
    order = [F.col("lifetime_value_usd").desc(), F.col("customer_id").asc_nulls_last()]
    top = report.orderBy(*order).limit(k)
    return top.withColumn(
        "value_rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int")
    ).orderBy("value_rank")


def clv_deciles(report: DataFrame, buckets: int = 10) -> DataFrame:
    """Lifetime-value decile of every customer, 1 holding the highest values."""
    order = [F.col("lifetime_value_usd").desc(), F.col("customer_id").asc_nulls_last()]
    placed = with_global_position(report.select("customer_id", "lifetime_value_usd"), order)
    return placed.select(
        "customer_id",
        "lifetime_value_usd",
        ntile_of_position(F.col("position"), F.col("_total"), buckets).alias("decile"),
    )


def cohort_summary(report: DataFrame) -> DataFrame:
    """Customers, buyers, orders and value per signup cohort (NULL is a cohort)."""
    return (
        report.groupBy("customer_cohort")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("total_orders_placed") > 0).alias("buyers"),
            F.sum("total_orders_placed").alias("orders"),
            exact_sum_or_zero("lifetime_value_usd").alias("lifetime_value_usd"),
        )
        .withColumn("avg_value_usd", F.col("lifetime_value_usd") / F.col("customers"))
    )


def cohort_repeat_rate(report: DataFrame) -> DataFrame:
    """Share of each cohort's customers who placed two or more orders."""
    return (
        report.groupBy("customer_cohort")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("total_orders_placed") >= 2).alias("repeat_customers"),
        )
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
    )


def order_month(col: str = "order_date"):
    """``yyyy-MM`` of the valid day an order date begins with, else NULL."""
    return month_text(leading_day(col))


def cohort_month_revenue(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Cohort-by-order-month matrix: orders, distinct customers and dollars.

    Orders are pre-aggregated per (customer, month) before meeting the
    dimension, which makes the distinct customer count a plain row count.
    """
    per_customer_month = (
        fct.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", order_month().alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            fixed_sum(_usd()).alias("_usd"),
            overflow_sum(_usd()).alias("_usd_big"),
        )
    )
    cohorts = dim.select("customer_id", cohort_of().alias("customer_cohort"))
    return (
        per_customer_month.join(cohorts, "customer_id", "inner")
        .groupBy("customer_cohort", "order_month")
        .agg(
            F.sum("_orders").alias("orders"),
            F.count(F.lit(1)).alias("customers"),
            combine_sums(F.sum("_usd"), F.sum("_usd_big"), zero_when_null=True).alias("usd_value"),
        )
    )


def customer_order_span(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """First and last order day of each dimension customer with a dated order."""
    spans = (
        fct.where(F.col("customer_id").isNotNull())
        .withColumn("_day", leading_day("order_date"))
        .where(F.col("_day").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("dated_orders"),
            F.min("_day").alias("_first"),
            F.max("_day").alias("_last"),
        )
    )
    known = spans.join(dim.select("customer_id"), "customer_id", "left_semi")
    return known.select(
        "customer_id",
        "dated_orders",
        F.date_format("_first", "yyyy-MM-dd").alias("first_order_day"),
        F.date_format("_last", "yyyy-MM-dd").alias("last_order_day"),
        F.datediff("_last", "_first").alias("span_days"),
    )


def revenue_by_status(fct: DataFrame) -> DataFrame:
    """Orders and dollars per raw status value (NULL is a status)."""
    return fct.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum_or_zero(_usd()).alias("usd_value")
    )


def daily_usd_revenue(fct: DataFrame) -> DataFrame:
    """Orders, dollars and unpriced orders per stored order_date text."""
    return fct.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum_or_zero(_usd()).alias("usd_value"),
        F.count_if(_usd().isNull()).alias("unpriced_orders"),
    )


def revenue_by_currency(fct_with_case: DataFrame) -> DataFrame:
    """Orders, local money and dollars per normalised currency.

    Needs the ``fx_case`` column of ``clean_orders(..., keep_fx_case=True)``.
    """
    return (
        fct_with_case.withColumn("currency_norm", normalize_currency("currency"))
        .groupBy("currency_norm")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            exact_sum("total_amount").alias("local_amount"),
            exact_sum_or_zero(_usd()).alias("usd_value"),
            F.count_if((F.col("fx_case") == "converted") & _usd().isNotNull()).alias("converted_orders"),
        )
    )


FX_CASES = ("null_currency", "usd", "no_rate", "null_rate", "converted")


def fx_match_breakdown(fct_with_case: DataFrame) -> DataFrame:
    """Orders, local money and dollars per conversion case, all five present.

    One global aggregation computes every case side by side; ``stack`` turns
    the single result row into five rows, so empty cases still appear.
    """
    aggs = []
    for case in FX_CASES:
        hit = F.col("fx_case") == case
        aggs += [
            F.count_if(hit).alias(f"{case}__orders"),
            exact_sum_or_zero(F.when(hit, F.col("total_amount"))).alias(f"{case}__local"),
            exact_sum_or_zero(F.when(hit, _usd())).alias(f"{case}__usd"),
        ]
    wide = fct_with_case.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__orders`, `{c}__local`, `{c}__usd`" for c in FX_CASES)
    return wide.selectExpr(
        f"stack({len(FX_CASES)}, {stack_args}) AS (fx_case, orders, local_amount, usd_value)"
    )


def _orphan_totals(dim: DataFrame, fct: DataFrame) -> DataFrame:
    per_customer = fct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        fixed_sum(_usd()).alias("_usd"),
        overflow_sum(_usd()).alias("_usd_big"),
    )
    return per_customer.join(dim.select("customer_id"), "customer_id", "left_anti")


def orphan_order_revenue(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Orders and dollars per customer id that no dimension row owns (NULL included).

    Orders are aggregated per customer id before the anti-join, so the join
    sees one row per id however many orders a hot id holds.
    """
    return _orphan_totals(dim, fct).select(
        "customer_id", "orders", combine_sums("_usd", "_usd_big", zero_when_null=True).alias("usd_value")
    )


def report_reconciliation(dim: DataFrame, fct: DataFrame, report: DataFrame) -> DataFrame:
    """One row tying the fact total to the report total plus orphan revenue.

    The report and orphan totals enter as scalar subqueries of the fact
    aggregate; each is a single-row global aggregate.
    """
    reported = report.agg(exact_sum_or_zero("lifetime_value_usd"))
    orphan = _orphan_totals(dim, fct).agg(combine_sums(F.sum("_usd"), F.sum("_usd_big"), zero_when_null=True))
    return fct.agg(
        F.count(F.lit(1)).alias("fct_rows"),
        exact_sum_or_zero(_usd()).alias("fct_usd"),
        F.count_if(_usd().isNull()).alias("null_usd_rows"),
    ).select(
        "fct_rows",
        "fct_usd",
        reported.scalar().alias("report_usd"),
        orphan.scalar().alias("orphan_usd"),
        "null_usd_rows",
    )


def customer_monthly_retention(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Share of each signup cohort ordering in each month after signup.

    One row per (customer_cohort, months_since_signup) with at least one
    ordering customer: cohort_customers (dimension customers of the cohort),
    active_customers (distinct cohort customers with a dated order that month)
    and retention_rate.  Months count from the signup month (0 = same month;
    an order dated before signup gives a negative number).  Customers without
    a signup day and orders without a valid day are left out.

    Orders are first reduced to distinct (customer, month) pairs, a partially
    aggregated set, before meeting the dimension; cohort sizes are one row per
    cohort.
    """
    months = (
        fct.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc(leading_day("order_date"), "month").alias("_month"))
        .where(F.col("_month").isNotNull())
        .distinct()
    )
    cohorts = dim.select("customer_id", F.trunc(leading_day("signup_date"), "month").alias("_cohort")).where(
        F.col("_cohort").isNotNull()
    )
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (
        months.join(cohorts, "customer_id", "inner")
        .withColumn("months_since_signup", F.months_between("_month", "_cohort").cast("int"))
        .groupBy("_cohort", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("customer_cohort"),
        "months_since_signup",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"),
    )


RFM_BUCKETS = 5


def shared_rank_scores(
    measures: DataFrame, value: str, ascending: bool, name: str, buckets: int = RFM_BUCKETS
) -> DataFrame:
    """customer_id and a 1..``buckets`` score from the rank of ``value``.

    The score is ``1 + floor(buckets * (rank - 1) / customers)``, where rank is
    1 plus the number of customers ordered strictly before (``ascending`` or
    descending value), so tied values share a score.  Ranks come from exact
    global positions (a range-partitioned sort) and the smallest position of
    each value, never from a window over the whole table.
    """
    direction = F.col(value).asc() if ascending else F.col(value).desc()
    placed = with_global_position(
        measures.select("customer_id", value), [direction, F.col("customer_id").asc()], "_pos"
    )
    firsts = placed.groupBy(value).agg(F.min("_pos").alias("_rank"))
    return placed.join(firsts, value).select(
        "customer_id",
        (F.floor(F.lit(buckets) * (F.col("_rank") - 1) / F.col("_total")) + 1).cast("int").alias(name),
    )


def customer_rfm_scores(dim: DataFrame, fct: DataFrame, buckets: int = RFM_BUCKETS) -> DataFrame:
    """Recency, frequency and monetary value with 1..5 scores per buying customer.

    One row per dimension customer with at least one order of readable day:
    recency_days (days from the customer's last order day to the latest order
    day of the fact table), frequency (those dated orders) and monetary_usd
    (their dollar sum, 0 when none is priced).  r_score is 5 for the most
    recent fifth and 1 for the least recent; f_score and m_score are 5 for the
    highest.  Tied measures share a score; rfm_cell joins the three digits.

    Orders are aggregated per customer (partially, before the shuffle) and the
    latest day enters as a scalar subquery.  The per-customer measures are
    checkpointed once, so the three rankings read them instead of the orders.
    """
    dated = (
        fct.where(F.col("customer_id").isNotNull())
        .withColumn("_day", leading_day("order_date"))
        .where(F.col("_day").isNotNull())
    )
    latest = fct.agg(F.max(leading_day("order_date"))).scalar()
    per = dated.groupBy("customer_id").agg(
        F.max("_day").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        fixed_sum(_usd()).alias("_usd"),
        overflow_sum(_usd()).alias("_usd_big"),
    )
    measures = per.join(dim.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id",
        F.datediff(latest, "_last").alias("recency_days"),
        "frequency",
        combine_sums("_usd", "_usd_big", zero_when_null=True).alias("monetary_usd"),
    )
    checkpoint_root(measures.sparkSession)
    measures = measures.checkpoint(eager=True)
    scored = (
        measures.join(shared_rank_scores(measures, "recency_days", False, "r_score", buckets), "customer_id")
        .join(shared_rank_scores(measures, "frequency", True, "f_score", buckets), "customer_id")
        .join(shared_rank_scores(measures, "monetary_usd", True, "m_score", buckets), "customer_id")
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_usd",
        "r_score",
        "f_score",
        "m_score",
        F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_cell"),
    )
