"""The customer history: every version of a customer with the period in which it held.

Periods come from neighbours in one range-partitioned sort of the versions, so
an id with a great many versions is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuetrail.functions import DEFAULT_EMAIL, leading_day, standardize_email, standardize_phone
from valuetrail.operators.customers import TS, with_signup_instant
from valuetrail.operators.ranking import with_next_row

DETAILS = ["full_name", "email", "phone"]

# Day numbers: orders without a day come before the undated version, and that before every real day.
NO_DAY, UNDATED, NEVER = -(2**31), -(2**31) + 1, 2**31 - 1
BUSY_ORDERS, MOST_BUSY = 100_000, 100  # a customer with more orders is not gathered in one task
WEEKS = 512  # slots that the weeks of a busy customer take in turn


def customer_history(customers: DataFrame, default_email: str = DEFAULT_EMAIL) -> DataFrame:
    """One row per customer id and signup instant: cleaned details, ``valid_from``, ``valid_to`` and ``is_current``.

    NULL ids form one group.  The undated version comes before all instants and
    has no ``valid_from``; the latest version has no ``valid_to``.  Rows that
    share id and instant are settled as in the customer dimension, whose rows
    are the current ones here.  Unreadable signup text fails the query.
    """
    cleaned = with_signup_instant(customers).select(
        "customer_id",
        TS,
        "full_name",
        standardize_email("email", default_email).alias("email"),
        standardize_phone("phone").alias("phone"),
    )
    # The smallest name, email and phone, missing ones last: partial results stay one row per version.
    first = F.min(F.struct(*[x for c in DETAILS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    versions = cleaned.groupBy("customer_id", TS).agg(first.alias("_details")).select(
        "customer_id", *[F.col(f"_details.{c}").alias(c) for c in DETAILS], F.col(TS).alias("valid_from")
    )
    order = [F.col("customer_id").asc_nulls_first(), F.col("valid_from").asc_nulls_first()]
    followed = with_next_row(versions, order, ["customer_id", "valid_from"])
    same = F.col("following").isNotNull() & F.col("following.customer_id").eqNullSafe(F.col("customer_id"))
    return followed.withColumn("valid_to", F.when(same, F.col("following.valid_from"))).select(
        *versions.columns, "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def _busy_customers(fct: DataFrame) -> list[int]:
    """The customers whose orders are too many for one task, at most ``MOST_BUSY`` of them, busiest first."""
    counts = fct.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    busiest = counts.where(F.col("orders") > BUSY_ORDERS).orderBy(F.desc("orders"), "customer_id").limit(MOST_BUSY)
    return [row.customer_id for row in busiest.collect()]


def point_in_time_orders(fct: DataFrame, history: DataFrame) -> DataFrame:
    """The fact table plus the customer details that held on each order's day.

    The version in force is the last one that began by the end of the order
    day, else the undated one.  ``version_case`` is ``in_force``, or tells why
    the details are NULL: ``no_customer``, ``undated_order`` or ``before_signup``.

    The periods of a customer and the time before them cover every day once, so
    each order meets one row and is shuffled once.  Busy customers are spread
    over the tasks by week, and their periods are repeated for the weeks they cover.
    """
    busy = _busy_customers(fct)
    week = lambda day: F.floor(day / 7)
    known = history.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("id"),
        F.coalesce(F.unix_date(F.to_date("valid_from")), F.lit(UNDATED)).alias("begins"),
        F.coalesce(F.unix_date(F.to_date("valid_to")), F.lit(NEVER)).alias("ends"),
        F.struct(*DETAILS, "valid_from").alias("version"),
    )
    before = known.groupBy("id").agg(F.min("begins").alias("ends")).withColumn("begins", F.lit(NO_DAY))
    first, last = week(F.col("begins")), week(F.col("ends") - 1)
    weeks = F.when(F.col("id").isin(busy), F.sequence(first, F.least(last, first + WEEKS - 1))).otherwise(F.array(F.lit(0).cast("long")))
    periods = (
        known.where("begins < ends")  # the last version of a day holds on it
        .unionByName(before, allowMissingColumns=True)
        .withColumn("week", F.explode(weeks))
        .withColumn("slot", F.pmod("week", F.lit(WEEKS)))
    )
    customer = F.col("order.customer_id")
    orders = fct.select(
        F.struct("*").alias("order"), F.coalesce(F.unix_date(leading_day("order_date")), F.lit(NO_DAY)).alias("day")
    ).withColumn("order_slot", F.when(customer.isNull() | customer.isin(busy), F.pmod(week(F.col("day")), F.lit(WEEKS))).otherwise(0))
    joined = orders.join(periods, (customer == F.col("id")) & F.expr("order_slot = slot AND day >= begins AND day < ends"), "left")
    case = (
        F.when(F.col("id").isNull(), "no_customer")
        .when(F.col("day") == NO_DAY, "undated_order")
        .when(F.col("version").isNotNull(), "in_force")
        .otherwise("before_signup")
    )
    return joined.select(
        *[F.col("order")[c].alias(c) for c in fct.columns],
        *[F.col("version")[c].alias(c) for c in [*DETAILS, "valid_from"]],
        case.alias("version_case"),
    )
